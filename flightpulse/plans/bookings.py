"""Ticket bookings: name resolution, the booking horizon, prior-year comparisons.

Bookings arrive as weekly delta files plus history extracts.  A booking is
keyed by purchase day, point of sale (POS), route and travel month; the jobs
here clean it, resolve country names, and set it against the same key a
calendar year earlier.

Prior-year comparisons are one aggregation: every source row contributes to
its own key and, shifted a calendar year forward, to the prior-year column of
a later key.  Catalyst plans a single partial/final aggregate (one shuffle on
the key) instead of a full outer join of two aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import (
    DOMESTIC,
    horizon_reason,
    is_blank_or_zero,
    month_start,
    nonzero_ratio,
    one_year_later,
    ordered_codes,
    parse_month_label,
    safe_ratio,
    sum_or_zero,
    travel_type,
    week_start,
)
from flightpulse.operators.geography import alias_map, attach_country, resolve_names, small, with_travel_type

# Delta files of the bookings feed are named Tickets_purchased_YYYYMMDD.tsv.
DELTA_PREFIX = "Tickets_purchased"
# Calendar year of the pre-crisis booking baseline.
BASELINE_YEAR = 2019
# Stands for the last day of a history without rows.
BEFORE_ALL_DAYS = dt.date(1000, 1, 1)

PURCHASE_KEY = ["purchase_date", "country_of_sale", "orig_code", "dest_code", "travel_month"]
TRAVEL_KEY = ["travel_date", "country_of_sale", "orig_code", "dest_code"]
# Both countries of a market, in order.
MARKET_CODES = ["code_1", "code_2"]
FACT_KEY = ["purchase_date", "country_of_sale", "orig_country", "dest_country", "travel_month"]


def delta_rows(deltas: DataFrame, prefix: str = DELTA_PREFIX) -> DataFrame:
    """Rows of the delta files named ``<prefix>*`` (other files are ignored)."""
    return deltas.where(F.col("source_file").startswith(prefix))


def booking_horizon_check(deltas: DataFrame) -> DataFrame:
    """Flag each delta row as inside the booking horizon or not, with the reason."""
    reason = horizon_reason("purchase_date", "travel_date")
    return deltas.select(
        "source_file",
        "purchase_date",
        "travel_date",
        reason.isNull().alias("in_horizon"),
        reason.alias("reason"),
    )


def in_horizon(df: DataFrame) -> DataFrame:
    return df.where(horizon_reason("purchase_date", "travel_date").isNull())


def booking_name_resolution(deltas: DataFrame, lookups: DataFrame, countries: DataFrame) -> DataFrame:
    """Every delta row with both route ends resolved to code, canonical name and region."""
    resolved = resolve_names(
        deltas,
        alias_map(lookups, "booking_alias"),
        countries,
        {"orig_country": "orig", "dest_country": "dest"},
    )
    return resolved.select(
        "purchase_date",
        "travel_date",
        "country_of_sale",
        "pax",
        "orig_code",
        "orig_name",
        "orig_region",
        "dest_code",
        "dest_name",
        "dest_region",
    )


def ticket_rejection_reason() -> F.Column:
    """Why a delta row is kept out of the curated fact, or NULL when it is kept."""
    null_key = (
        F.col("purchase_date").isNull()
        | F.col("country_of_sale").isNull()
        | F.col("orig_country").isNull()
        | F.col("dest_country").isNull()
    )
    return F.coalesce(horizon_reason("purchase_date", "travel_date"), F.when(null_key, F.lit("null_key")))


def curated_ticket_rows(deltas: DataFrame, prefix: str = DELTA_PREFIX) -> DataFrame:
    """Delta rows that pass the horizon check and have a full key, with ``travel_month``."""
    return (
        delta_rows(deltas, prefix)
        .where(ticket_rejection_reason().isNull())
        .withColumn("travel_month", month_start("travel_date"))
    )


def curated_ticket_fact(deltas: DataFrame, prefix: str = DELTA_PREFIX) -> DataFrame:
    """The curated booking fact: horizon-checked delta rows summed per key.

    One row per purchase day, POS, origin and destination name (as written)
    and travel month.  Rows with a NULL key column are left out (the ingest
    job quarantines them).  Duplicate lines are kept: delta files must not
    overlap.
    """
    return curated_ticket_rows(deltas, prefix).groupBy(*FACT_KEY).agg(sum_or_zero("pax").alias("pax"))


def quarantined_tickets(deltas: DataFrame, prefix: str = DELTA_PREFIX) -> DataFrame:
    """Delta rows rejected by the ingest, with the first reason that applies."""
    return (
        delta_rows(deltas, prefix)
        .withColumn("reason", ticket_rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def clean_resolved(df: DataFrame, lookups: DataFrame, countries: DataFrame) -> DataFrame:
    """Drop placeholder POS and names, resolve both ends, drop unresolved ends.

    Adds ``orig_code``, ``dest_code`` and their regions (kept for the travel type).
    """
    kept = df.where(
        ~is_blank_or_zero("country_of_sale")
        & F.col("orig_country").isNotNull()
        & (F.col("orig_country") != "0")
        & F.col("dest_country").isNotNull()
        & (F.col("dest_country") != "0")
    )
    resolved = resolve_names(
        kept, alias_map(lookups, "booking_alias"), countries, {"orig_country": "orig", "dest_country": "dest"}
    )
    return resolved.where(F.col("orig_code").isNotNull() & F.col("dest_code").isNotNull()).drop(
        "orig_name", "dest_name"
    )


def purchase_history(history: DataFrame) -> DataFrame:
    """History rows on the purchase basis with a known travel month; the purchase day may be missing."""
    return (
        history.where(F.col("basis") == "purchase")
        .withColumn("travel_month", parse_month_label("travel_month"))
        .where(F.col("travel_month").isNotNull())
    )


def _typed(df: DataFrame, codes=("orig_code", "dest_code"), regions=("orig_region", "dest_region")) -> DataFrame:
    return df.withColumn("travel_type", travel_type(codes[0], codes[1], regions[0], regions[1])).drop(*regions)


def purchase_rows(deltas: DataFrame, history: DataFrame) -> DataFrame:
    """Curated delta rows and purchase-basis history with a purchase day, names as written; ``in_history`` tells them apart."""
    cols = [*FACT_KEY, "pax"]
    old = purchase_history(history).where(F.col("purchase_date").isNotNull())
    current = curated_ticket_rows(deltas).select(*cols, F.lit(False).alias("in_history"))
    return current.unionByName(old.select(*cols, F.lit(True).alias("in_history")))


def in_baseline(year: int = BASELINE_YEAR) -> F.Column:
    """Whether a row of :func:`purchase_rows` belongs to the history of the baseline year."""
    return F.col("in_history") & (F.year("purchase_date") == year)


def bookings_by_purchase_date(
    deltas: DataFrame,
    history: DataFrame,
    lookups: DataFrame,
    countries: DataFrame,
    baseline_year: int = BASELINE_YEAR,
    by_market: bool = False,
) -> DataFrame:
    """Passengers and prior-year passengers per purchase day, POS, route and travel month.

    Current rows are the curated delta rows plus purchase-basis history.  The
    prior year comes from the history of ``baseline_year`` followed by current
    rows after it; each prior row moves one calendar year forward (29 February
    lands on 28 February) and counts up to the latest current purchase day.
    ``by_market`` prepares the rows for sums per market (see :func:`booked`).
    """
    rows = purchase_rows(deltas, history)
    baseline = clean_resolved(rows.where(in_baseline(baseline_year)), lookups, countries)
    return against_prior_year(rows, lookups, countries, baseline.agg(F.max("purchase_date")).scalar(), baseline_year=baseline_year, by_market=by_market)


def against_prior_year(
    rows: DataFrame,
    lookups: DataFrame,
    countries: DataFrame,
    last_baseline: F.Column,
    last_current: F.Column | None = None,
    baseline_year: int = BASELINE_YEAR,
    by_market: bool = False,
) -> DataFrame:
    """:func:`bookings_by_purchase_date` from its rows and the last purchase day of the baseline (NULL without one).

    ``last_current`` is the latest current purchase day.  It must be given when ``rows`` are only a part of all.
    """
    rows = clean_resolved(rows, lookups, countries)
    # Prior rows count up to the latest current purchase day.  It is read from the feeds first,
    # so that rows moved beyond it never reach the shuffle.
    if last_current is None:
        last_current = rows.agg(F.max("purchase_date")).scalar()
    in_prior = in_baseline(baseline_year) | (F.col("purchase_date") > F.coalesce(last_baseline, F.lit(BEFORE_ALL_DAYS)))
    in_prior = in_prior & (one_year_later("purchase_date") <= last_current)
    pax = F.coalesce(F.col("pax"), F.lit(0)).cast("long")
    parts = F.array(
        F.struct(F.col("purchase_date").alias("d"), F.col("travel_month").alias("m"), pax.alias("c"), F.lit(None).cast("long").alias("p")),
        F.when(
            in_prior,
            F.struct(
                one_year_later("purchase_date").alias("d"),
                one_year_later("travel_month").alias("m"),
                F.lit(0).cast("long").alias("c"),
                pax.alias("p"),
            ),
        ),
    )
    moved = rows.select(F.explode(parts).alias("x"), "country_of_sale", "orig_code", "dest_code").where(F.col("x").isNotNull())
    contributions = moved.select("country_of_sale", "orig_code", "dest_code", F.col("x.d").alias("purchase_date"), F.col("x.m").alias("travel_month"), "x.c", "x.p")
    return booked(contributions, PURCHASE_KEY, countries, by_market)


def booked(contributions: DataFrame, key: list[str], countries: DataFrame, by_market: bool) -> DataFrame:
    """Current (``c``) and prior-year (``p``) passengers summed per key, without keys where both are 0, with the travel type.

    ``by_market`` adds the :data:`MARKET_CODES` instead of the travel type and brings all rows of a market and
    day together in the one shuffle, so that sums per day (first in the key) and market need no other.
    """
    if by_market:
        codes = ordered_codes("orig_code", "dest_code")
        # The codes are added after the shuffle, which need not carry them.
        contributions = contributions.repartition(key[0], *codes).withColumns(dict(zip(MARKET_CODES, codes, strict=True)))
        key = [*key, *MARKET_CODES]
    zero = F.lit(0).cast(contributions.schema["p"].dataType)
    # Grouped by the key alone, in its order: a later grouping by the same key needs no further shuffle.
    summed = (
        contributions.groupBy(*key)
        .agg(F.sum("c").alias("pax"), F.coalesce(F.sum("p"), zero).alias("pax_prev_year"))
        .where((F.col("pax") != 0) | (F.col("pax_prev_year") != 0))
    )
    if by_market:
        return summed
    return with_travel_type(summed, countries, "orig_code", "dest_code").select(*key, "pax", "pax_prev_year", "travel_type")


def by_route(bookings: DataFrame, day: str, countries: DataFrame) -> DataFrame:
    """Bookings prepared ``by_market`` (see :func:`booked`), summed per day and route, with the travel type.

    Their number is bounded by days and pairs of countries, however many tickets there are.
    """
    summed = bookings.groupBy(day, "orig_code", "dest_code", *MARKET_CODES).agg(*[F.sum(c).alias(c) for c in ("pax", "pax_prev_year")])
    return with_travel_type(summed, countries, "orig_code", "dest_code")


def monthly_baseline_expansion(history: DataFrame, year: int = BASELINE_YEAR) -> DataFrame:
    """Daily booking baseline per route (names as written) from monthly history.

    The baseline of a travel month is the mean pax over its source rows
    (not the total over days), given to every day of that month.
    """
    keys = ["country_of_sale", "orig_country", "dest_country"]
    rows = purchase_history(history).where(F.year("travel_month") == year).dropna(subset=keys)
    means = rows.groupBy("travel_month", *keys).agg(F.avg("pax").alias("baseline"))
    return means.select(
        F.explode(F.sequence("travel_month", F.last_day("travel_month"))).alias("day"), *keys, "baseline"
    )


def bookings_by_travel_date(
    deltas: DataFrame,
    history: DataFrame,
    lookups: DataFrame,
    countries: DataFrame,
    baseline_year: int = BASELINE_YEAR,
    by_market: bool = False,
) -> DataFrame:
    """Passengers and a prior-year baseline per travel day, POS and route.

    Current rows: horizon-checked delta rows plus travel-basis history.  The
    prior year is the daily baseline estimated from ``baseline_year`` monthly
    history (days before the first current travel day) followed by current
    rows, moved one calendar year forward up to the latest current travel day.
    ``by_market`` prepares the rows for sums per market (see :func:`booked`).
    """
    cols = ["travel_date", "country_of_sale", "orig_country", "dest_country", "pax"]
    cur_d = in_horizon(delta_rows(deltas)).select(*cols)
    cur_h = history.where(F.col("basis") == "travel").select(*cols)
    current = clean_resolved(cur_d.unionByName(cur_h).where(F.col("travel_date").isNotNull()), lookups, countries)

    dims = ["country_of_sale", "orig_code", "dest_code"]
    base_rows = clean_resolved(
        purchase_history(history).where(F.year("travel_month") == baseline_year), lookups, countries
    )
    baseline = (
        base_rows.groupBy("travel_month", *dims)
        .agg(F.avg("pax").alias("value"))
        .select(F.explode(F.sequence("travel_month", F.last_day("travel_month"))).alias("day"), *dims, "value")
    )
    # Moved days count up to the latest current travel day.  Both ends are read from the feeds
    # first, so that rows moved beyond never reach the shuffle.
    first_current, last_current = (current.agg(end("travel_date")).scalar() for end in (F.min, F.max))

    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("double")
    cur_parts = current.select(
        F.explode(
            F.array(
                F.struct(F.col("travel_date").alias("d"), F.coalesce("pax", zero).alias("c"), none.alias("p")),
                F.when(
                    one_year_later("travel_date") <= last_current,
                    F.struct(one_year_later("travel_date").alias("d"), zero.alias("c"), F.col("pax").cast("double").alias("p")),
                ),
            )
        ).alias("x"),
        *dims,
    ).where(F.col("x").isNotNull())
    base_parts = baseline.where((F.col("day") < first_current) & (one_year_later("day") <= last_current)).select(
        F.struct(one_year_later("day").alias("d"), zero.alias("c"), F.col("value").alias("p")).alias("x"),
        *dims,
    )
    contributions = cur_parts.unionByName(base_parts).select(*dims, F.col("x.d").alias("travel_date"), "x.c", "x.p")
    return booked(contributions, TRAVEL_KEY, countries, by_market)


def history_delta_splice(deltas: DataFrame, history: DataFrame) -> DataFrame:
    """All purchase-basis history plus horizon-checked delta rows bought after
    the latest history purchase day, tagged by source; rows are not summed."""
    cols = ["purchase_date", "country_of_sale", "orig_country", "dest_country", "pax"]
    hist = history.where(F.col("basis") == "purchase").select(*cols)
    cut = F.coalesce(hist.agg(F.max("purchase_date")).scalar(), F.lit(BEFORE_ALL_DAYS))
    cur = in_horizon(delta_rows(deltas)).select(*cols).where(F.col("purchase_date") > cut)
    return hist.withColumn("source", F.lit("history")).unionByName(cur.withColumn("source", F.lit("current")))


def late_delta_audit(deltas: DataFrame, max_days: int = 7) -> DataFrame:
    """Per delta file, rows that arrived more than ``max_days`` after purchase."""
    rows = delta_rows(deltas).withColumn(
        "file_date",
        F.try_to_date(F.regexp_extract("source_file", rf"^{DELTA_PREFIX}_?([0-9]{{8}})", 1), "yyyyMMdd"),
    )
    late = F.datediff("file_date", "purchase_date") > max_days
    return (
        rows.groupBy("source_file")
        .agg(
            F.max("file_date").alias("file_date"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.coalesce(F.sum(F.when(late, F.coalesce("pax", F.lit(0)))), F.lit(0)).cast("long").alias("late_pax"),
            F.min(F.when(late, F.col("purchase_date"))).alias("earliest_purchase"),
        )
        .where(F.col("late_rows") > 0)
    )


def unmapped_names_report(deltas: DataFrame, history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Country names in the ticket feeds that match no booking alias, with volume."""
    names = (
        lookups.where(F.col("list_name") == "booking_alias").select(F.col("key_text").alias("alias_name")).distinct()
    )

    def ends(df: DataFrame, table: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array("orig_country", "dest_country")).alias("name"),
            F.coalesce("pax", F.lit(0)).alias("pax"),
        ).where(F.col("name").isNotNull())

    ends_all = ends(deltas, "ticket_deltas").unionByName(ends(history, "ticket_history"))
    unmapped = ends_all.join(small(names), ends_all.name == names.alias_name, "left_anti")
    return unmapped.groupBy("table_name", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pax").cast("long").alias("pax")
    )


def booking_curve(deltas: DataFrame, lookups: DataFrame, countries: DataFrame) -> DataFrame:
    """How early passengers book: their cumulative share by whole weeks before departure.

    Per origin country, travel type and travel month, each number of weeks with
    tickets has its passengers and those booked at least that early.  The share is NULL
    where a month's passengers add up to 0.
    """
    rows = _typed(clean_resolved(in_horizon(delta_rows(deltas)).where(F.col("travel_date").isNotNull()), lookups, countries))
    group = ["orig_code", "travel_type", "travel_month"]
    weeks = (F.datediff("travel_date", "purchase_date") / 7).cast("int")
    weekly = rows.groupBy("orig_code", "travel_type", month_start("travel_date").alias("travel_month"), weeks.alias("weeks_before")).agg(
        sum_or_zero("pax").cast("long").alias("pax")
    )
    earlier = Window.partitionBy(*group).orderBy(F.desc("weeks_before"))
    to_date = F.sum("pax").over(earlier)
    total = F.sum("pax").over(Window.partitionBy(*group))
    return weekly.select(*group, "weeks_before", "pax", to_date.alias("pax_to_date"), nonzero_ratio(to_date, total).alias("share"))


def domestic_share_by_country_month(purchases: DataFrame) -> DataFrame:
    """Share of booked passengers travelling domestically per origin and purchase month."""
    return (
        purchases.groupBy("orig_code", month_start("purchase_date").alias("month"))
        .agg(
            F.sum("pax").alias("pax"),
            F.sum(F.when(F.col("travel_type") == DOMESTIC, F.col("pax")).otherwise(0)).alias("domestic_pax"),
        )
        .withColumn("share", safe_ratio("domestic_pax", "pax"))
    )


def weekly_recovery_by_region(purchases: DataFrame, countries: DataFrame) -> DataFrame:
    """Weekly passengers against the prior year by origin region."""
    with_region = attach_country(purchases, countries, "orig_code", {"region": "origin_region"})
    return (
        with_region.groupBy(week_start("purchase_date").alias("week"), "origin_region")
        .agg(F.sum("pax").alias("pax"), F.sum("pax_prev_year").alias("pax_prev_year"))
        .withColumn("recovery", nonzero_ratio("pax", "pax_prev_year"))
    )


def monthly_bookings_vs_prior_year(purchases: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly passengers and prior-year passengers by origin region and travel type."""
    with_region = attach_country(purchases, countries, "orig_code", {"region": "origin_region"})
    return with_region.groupBy(
        month_start("purchase_date").alias("month"), "origin_region", "travel_type"
    ).agg(F.sum("pax").alias("pax"), F.sum("pax_prev_year").alias("pax_prev_year"))


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

# Booking alias names resolved to code, canonical name and region; the latest entry wins.
RESOLVED_BOOKING_NAMES_SQL = """
SELECT a.key_text, a.code, c.country, c.region
FROM (
    SELECT key_text, code,
           row_number() OVER (PARTITION BY key_text ORDER BY entry_no DESC) AS rn
    FROM lookups WHERE list_name = 'booking_alias'
) a
LEFT JOIN countries c ON a.code = c.code_2
WHERE a.rn = 1
"""

BOOKING_HORIZON_CHECK_SQL = """
SELECT source_file, purchase_date, travel_date, reason IS NULL AS in_horizon, reason
FROM (
    SELECT *, CASE
        WHEN travel_date IS NULL THEN 'no_travel_date'
        WHEN travel_date >= DATE '2100-01-01' THEN 'sentinel_date'
        WHEN travel_date < purchase_date THEN 'before_purchase'
        WHEN travel_date > CAST(purchase_date + INTERVAL 1 YEAR AS DATE) THEN 'beyond_one_year'
    END AS reason
    FROM ticket_deltas
)
"""

BOOKING_NAME_RESOLUTION_SQL = f"""
WITH r AS ({RESOLVED_BOOKING_NAMES_SQL})
SELECT d.purchase_date, d.travel_date, d.country_of_sale, d.pax,
       o.code AS orig_code, o.country AS orig_name, o.region AS orig_region,
       t.code AS dest_code, t.country AS dest_name, t.region AS dest_region
FROM ticket_deltas d
LEFT JOIN r o ON d.orig_country = o.key_text AND d.orig_country <> '0'
LEFT JOIN r t ON d.dest_country = t.key_text AND d.dest_country <> '0'
"""

# Delta rows of Tickets_purchased files inside the booking horizon.
HORIZON_DELTAS_SQL = """
SELECT * FROM ticket_deltas
WHERE starts_with(source_file, 'Tickets_purchased')
  AND travel_date IS NOT NULL AND travel_date < DATE '2100-01-01'
  AND travel_date >= purchase_date
  AND travel_date <= CAST(purchase_date + INTERVAL 1 YEAR AS DATE)
"""

TICKET_DELTA_INGEST_SQL = f"""
SELECT purchase_date, country_of_sale, orig_country, dest_country,
       CAST(date_trunc('month', travel_date) AS DATE) AS travel_month,
       CAST(SUM(COALESCE(pax, 0)) AS BIGINT) AS pax
FROM ({HORIZON_DELTAS_SQL})
WHERE country_of_sale IS NOT NULL AND orig_country IS NOT NULL AND dest_country IS NOT NULL
GROUP BY ALL
"""

# 'Mon yyyy' in any case to the first day of the month, else NULL.
MONTH_LABEL_SQL = """
CASE WHEN regexp_full_match(travel_month, '[A-Za-z]{3} [0-9]{4}')
     THEN CAST(try_strptime(upper(substr(travel_month, 1, 1)) || lower(substr(travel_month, 2)), '%b %Y') AS DATE)
END
"""

BOOKINGS_BY_PURCHASE_DATE_SQL = f"""
WITH r AS ({RESOLVED_BOOKING_NAMES_SQL}),
cur AS (
    SELECT purchase_date, country_of_sale, orig_country, dest_country, travel_month, pax, FALSE AS hist
    FROM ({TICKET_DELTA_INGEST_SQL})
),
hist AS (
    SELECT purchase_date, country_of_sale, orig_country, dest_country,
           {MONTH_LABEL_SQL} AS travel_month, pax, TRUE AS hist
    FROM ticket_history WHERE basis = 'purchase'
),
rows AS (
    SELECT u.purchase_date, u.country_of_sale, o.code AS orig_code, t.code AS dest_code,
           u.travel_month, COALESCE(u.pax, 0) AS pax, u.hist, o.region AS ro, t.region AS rd
    FROM (SELECT * FROM cur UNION ALL SELECT * FROM hist) u
    JOIN r o ON u.orig_country = o.key_text
    JOIN r t ON u.dest_country = t.key_text
    WHERE u.country_of_sale IS NOT NULL AND u.country_of_sale NOT IN ('', '0')
      AND u.orig_country <> '0' AND u.dest_country <> '0'
      AND o.code IS NOT NULL AND t.code IS NOT NULL
      AND u.travel_month IS NOT NULL AND u.purchase_date IS NOT NULL
),
current AS (
    SELECT purchase_date, country_of_sale, orig_code, dest_code, travel_month, ro, rd, SUM(pax) AS pax
    FROM rows GROUP BY ALL
),
base_max AS (SELECT max(purchase_date) AS m FROM rows WHERE hist AND year(purchase_date) = 2019),
cur_max AS (SELECT max(purchase_date) AS m FROM rows),
prior AS (
    SELECT * FROM (
        SELECT CAST(purchase_date + INTERVAL 1 YEAR AS DATE) AS shifted_date, country_of_sale, orig_code, dest_code,
               CAST(travel_month + INTERVAL 1 YEAR AS DATE) AS shifted_month, ro, rd, SUM(pax) AS pax_prev_year
        FROM rows
        WHERE (hist AND year(purchase_date) = 2019) OR purchase_date > (SELECT m FROM base_max)
        GROUP BY ALL
    ) WHERE shifted_date <= (SELECT m FROM cur_max)
),
j AS (
    SELECT COALESCE(c.purchase_date, p.shifted_date) AS purchase_date,
           COALESCE(c.country_of_sale, p.country_of_sale) AS country_of_sale,
           COALESCE(c.orig_code, p.orig_code) AS orig_code, COALESCE(c.dest_code, p.dest_code) AS dest_code,
           COALESCE(c.travel_month, p.shifted_month) AS travel_month,
           COALESCE(c.ro, p.ro) AS ro, COALESCE(c.rd, p.rd) AS rd,
           CAST(COALESCE(c.pax, 0) AS BIGINT) AS pax, CAST(COALESCE(p.pax_prev_year, 0) AS BIGINT) AS pax_prev_year
    FROM current c FULL JOIN prior p
      ON c.purchase_date = p.shifted_date AND c.country_of_sale = p.country_of_sale
     AND c.orig_code = p.orig_code AND c.dest_code = p.dest_code AND c.travel_month = p.shifted_month
)
SELECT purchase_date, country_of_sale, orig_code, dest_code, travel_month, pax, pax_prev_year,
       CASE WHEN orig_code = dest_code THEN 'Domestic'
            WHEN ro IS NOT NULL AND ro = rd THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM j WHERE pax <> 0 OR pax_prev_year <> 0
"""

BOOKINGS_BY_TRAVEL_DATE_SQL = f"""
WITH r AS ({RESOLVED_BOOKING_NAMES_SQL}),
src AS (
    SELECT travel_date, country_of_sale, orig_country, dest_country, pax FROM ({HORIZON_DELTAS_SQL})
    UNION ALL
    SELECT travel_date, country_of_sale, orig_country, dest_country, pax FROM ticket_history WHERE basis = 'travel'
),
rows AS (
    SELECT u.travel_date, u.country_of_sale, o.code AS orig_code, t.code AS dest_code, u.pax, o.region AS ro, t.region AS rd
    FROM src u JOIN r o ON u.orig_country = o.key_text JOIN r t ON u.dest_country = t.key_text
    WHERE u.country_of_sale IS NOT NULL AND u.country_of_sale NOT IN ('', '0')
      AND u.orig_country <> '0' AND u.dest_country <> '0'
      AND o.code IS NOT NULL AND t.code IS NOT NULL AND u.travel_date IS NOT NULL
),
current AS (
    SELECT travel_date, country_of_sale, orig_code, dest_code, ro, rd, SUM(COALESCE(pax, 0)) AS pax FROM rows GROUP BY ALL
),
base_rows AS (
    SELECT h.purchase_date, h.country_of_sale, o.code AS orig_code, t.code AS dest_code, h.pax,
           {MONTH_LABEL_SQL.replace('travel_month', 'h.travel_month')} AS month, o.region AS ro, t.region AS rd
    FROM ticket_history h JOIN r o ON h.orig_country = o.key_text JOIN r t ON h.dest_country = t.key_text
    WHERE h.basis = 'purchase'
      AND h.country_of_sale IS NOT NULL AND h.country_of_sale NOT IN ('', '0')
      AND h.orig_country <> '0' AND h.dest_country <> '0' AND o.code IS NOT NULL AND t.code IS NOT NULL
),
baseline AS (
    SELECT CAST(unnest(generate_series(month, CAST(last_day(month) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day,
           country_of_sale, orig_code, dest_code, ro, rd, value
    FROM (
        SELECT month, country_of_sale, orig_code, dest_code, ro, rd, AVG(pax) AS value
        FROM base_rows WHERE month IS NOT NULL AND year(month) = 2019 GROUP BY ALL
    )
),
source AS (
    SELECT day AS d, country_of_sale, orig_code, dest_code, ro, rd, value FROM baseline
    WHERE day < (SELECT min(travel_date) FROM current)
    UNION ALL
    SELECT travel_date, country_of_sale, orig_code, dest_code, ro, rd, CAST(pax AS DOUBLE) FROM rows
),
prior AS (
    SELECT * FROM (
        SELECT CAST(d + INTERVAL 1 YEAR AS DATE) AS shifted_date, country_of_sale, orig_code, dest_code, ro, rd,
               SUM(value) AS pax_prev_year
        FROM source GROUP BY ALL
    ) WHERE shifted_date <= (SELECT max(travel_date) FROM current)
),
j AS (
    SELECT COALESCE(c.travel_date, p.shifted_date) AS travel_date,
           COALESCE(c.country_of_sale, p.country_of_sale) AS country_of_sale,
           COALESCE(c.orig_code, p.orig_code) AS orig_code, COALESCE(c.dest_code, p.dest_code) AS dest_code,
           COALESCE(c.ro, p.ro) AS ro, COALESCE(c.rd, p.rd) AS rd,
           CAST(COALESCE(c.pax, 0) AS BIGINT) AS pax, COALESCE(p.pax_prev_year, 0.0) AS pax_prev_year
    FROM current c FULL JOIN prior p
      ON c.travel_date = p.shifted_date AND c.country_of_sale = p.country_of_sale
     AND c.orig_code = p.orig_code AND c.dest_code = p.dest_code
)
SELECT travel_date, country_of_sale, orig_code, dest_code, pax, pax_prev_year,
       CASE WHEN orig_code = dest_code THEN 'Domestic'
            WHEN ro IS NOT NULL AND ro = rd THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM j WHERE pax <> 0 OR pax_prev_year <> 0
"""

HISTORY_DELTA_SPLICE_SQL = f"""
SELECT purchase_date, country_of_sale, orig_country, dest_country, pax, 'history' AS source
FROM ticket_history WHERE basis = 'purchase'
UNION ALL
SELECT purchase_date, country_of_sale, orig_country, dest_country, pax, 'current' AS source
FROM ({HORIZON_DELTAS_SQL})
WHERE purchase_date > (SELECT max(purchase_date) FROM ticket_history WHERE basis = 'purchase')
"""

MONTHLY_BASELINE_EXPANSION_SQL = f"""
SELECT CAST(unnest(generate_series(month, CAST(last_day(month) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day,
       country_of_sale, orig_country, dest_country, baseline
FROM (
    SELECT {MONTH_LABEL_SQL} AS month, country_of_sale, orig_country, dest_country, AVG(pax) AS baseline
    FROM ticket_history
    WHERE basis = 'purchase'
      AND country_of_sale IS NOT NULL AND orig_country IS NOT NULL AND dest_country IS NOT NULL
    GROUP BY ALL
)
WHERE month IS NOT NULL AND year(month) = 2019
"""

LATE_DELTA_AUDIT_SQL = """
WITH f AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '^Tickets_purchased_?([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date
    FROM ticket_deltas WHERE starts_with(source_file, 'Tickets_purchased')
)
SELECT source_file, max(file_date) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE file_date - purchase_date > 7) AS late_rows,
       CAST(COALESCE(SUM(COALESCE(pax, 0)) FILTER (WHERE file_date - purchase_date > 7), 0) AS BIGINT) AS late_pax,
       min(purchase_date) FILTER (WHERE file_date - purchase_date > 7) AS earliest_purchase
FROM f GROUP BY source_file HAVING count(*) FILTER (WHERE file_date - purchase_date > 7) > 0
"""

UNMAPPED_NAMES_REPORT_SQL = """
WITH ends AS (
    SELECT 'ticket_deltas' AS table_name, orig_country AS name, pax FROM ticket_deltas
    UNION ALL SELECT 'ticket_deltas', dest_country, pax FROM ticket_deltas
    UNION ALL SELECT 'ticket_history', orig_country, pax FROM ticket_history
    UNION ALL SELECT 'ticket_history', dest_country, pax FROM ticket_history
)
SELECT table_name, name, count(*) AS rows, CAST(SUM(COALESCE(pax, 0)) AS BIGINT) AS pax
FROM ends
WHERE name IS NOT NULL
  AND name NOT IN (SELECT key_text FROM lookups WHERE list_name = 'booking_alias')
GROUP BY ALL
"""

MONTHLY_BOOKINGS_VS_PRIOR_YEAR_SQL = f"""
SELECT CAST(date_trunc('month', b.purchase_date) AS DATE) AS month, c.region AS origin_region, b.travel_type,
       CAST(SUM(b.pax) AS BIGINT) AS pax, CAST(SUM(b.pax_prev_year) AS BIGINT) AS pax_prev_year
FROM ({BOOKINGS_BY_PURCHASE_DATE_SQL}) b LEFT JOIN countries c ON b.orig_code = c.code_2
GROUP BY ALL
"""

DOMESTIC_SHARE_BY_COUNTRY_MONTH_SQL = f"""
SELECT orig_code, month, pax, domestic_pax, CASE WHEN pax > 0 THEN domestic_pax / pax END AS share
FROM (
    SELECT orig_code, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
           CAST(SUM(pax) AS BIGINT) AS pax,
           CAST(SUM(CASE WHEN travel_type = 'Domestic' THEN pax ELSE 0 END) AS BIGINT) AS domestic_pax
    FROM ({BOOKINGS_BY_PURCHASE_DATE_SQL}) GROUP BY ALL
)
"""

WEEKLY_RECOVERY_BY_REGION_SQL = f"""
SELECT week, origin_region, pax, pax_prev_year,
       CASE WHEN pax_prev_year <> 0 THEN pax / pax_prev_year END AS recovery
FROM (
    SELECT CAST(date_trunc('week', b.purchase_date) AS DATE) AS week, c.region AS origin_region,
           CAST(SUM(b.pax) AS BIGINT) AS pax, CAST(SUM(b.pax_prev_year) AS BIGINT) AS pax_prev_year
    FROM ({BOOKINGS_BY_PURCHASE_DATE_SQL}) b LEFT JOIN countries c ON b.orig_code = c.code_2
    GROUP BY ALL
)
"""

BOOKING_CURVE_SQL = f"""
WITH r AS ({RESOLVED_BOOKING_NAMES_SQL}),
t AS (
    SELECT o.code AS orig_code,
           CASE WHEN o.code = d.code THEN 'Domestic' WHEN o.region = d.region THEN 'Continental' ELSE 'Intercontinental' END AS travel_type,
           CAST(date_trunc('month', travel_date) AS DATE) AS travel_month,
           CAST((travel_date - purchase_date) // 7 AS INTEGER) AS weeks_before, COALESCE(pax, 0) AS pax
    FROM ticket_deltas x JOIN r o ON x.orig_country = o.key_text JOIN r d ON x.dest_country = d.key_text
    WHERE starts_with(source_file, 'Tickets_purchased') AND country_of_sale NOT IN ('', '0')
      AND orig_country <> '0' AND dest_country <> '0' AND o.code IS NOT NULL AND d.code IS NOT NULL
      AND travel_date >= purchase_date AND travel_date < DATE '2100-01-01' AND travel_date <= CAST(purchase_date + INTERVAL 1 YEAR AS DATE)
),
k AS (SELECT DISTINCT orig_code, travel_type, travel_month, weeks_before FROM t)
SELECT k.*, CAST(SUM(pax) FILTER (WHERE t.weeks_before = k.weeks_before) AS BIGINT) AS pax,
       CAST(SUM(pax) FILTER (WHERE t.weeks_before >= k.weeks_before) AS BIGINT) AS pax_to_date,
       SUM(pax) FILTER (WHERE t.weeks_before >= k.weeks_before) / nullif(SUM(pax), 0) AS share
FROM k JOIN t USING (orig_code, travel_type, travel_month)
GROUP BY k.orig_code, k.travel_type, k.travel_month, k.weeks_before
"""
