"""Travel policy: national policy series, labels, forward fill, key checks and changes.

The policy tracker holds ordinal levels (internal movement, international
travel) and an index per country, region and day.  National rows (NULL
region) make the country series.  Level labels come from the ``policy_label``
codebook, joined on the level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import nonzero_ratio, yyyymmdd_to_date
from flightpulse.operators.geography import small
from flightpulse.operators.timeseries import forward_fill, level_transitions

LEVELS = ("c7_internal_movement", "c8_international_travel")
POLICY_VALUES = ("c7_internal_movement", "c8_international_travel", "containment_health_index")
LABEL_COLUMNS = {"c7_internal_movement": "c7_label", "c8_international_travel": "c8_label"}


def national(policy: DataFrame) -> DataFrame:
    return policy.where(F.col("region_name").isNull())


def with_level_label(df: DataFrame, lookups: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, the policy codebook's label of ``column``'s level; the latest entry wins for a repeat."""
    entries = lookups.where((F.col("list_name") == "policy_label") & (F.col("key_text") == column))
    labels = entries.where(F.col("key_value").isNotNull()).groupBy(F.col("key_value").alias("_level"))
    latest = labels.agg(F.max_by("label", "entry_no").alias(name))
    return df.join(small(latest), F.col(column).cast("double") == F.col("_level"), "left").drop("_level")


def policy_codebook_labels(policy: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every tracker row with a label column for each policy level column the codebook names."""
    entries = lookups.where((F.col("list_name") == "policy_label") & F.col("key_text").isin(policy.columns))
    named = [r["key_text"] for r in entries.groupBy("key_text").agg(F.min("entry_no").alias("first")).orderBy("first").collect()]
    out = policy
    for column in named:
        out = with_level_label(out, lookups, column, f"{column}_label")
    return out.select("country_code", "region_name", "date_code", *LEVELS, *[f"{c}_label" for c in named])


def policy_series(policy: DataFrame, countries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Daily national policy levels and index per country with both codes and level labels.

    Codes come from the countries dimension by three-letter code; an unmapped
    country keeps its row with both codes NULL.
    """
    codes = countries.select(F.col("code_3").alias("_c3"), F.col("code_2").alias("country_code_2"))
    rows = national(policy)
    joined = rows.join(small(codes), rows.country_code == codes._c3, "left")
    for column, name in LABEL_COLUMNS.items():
        joined = with_level_label(joined, lookups, column, name)
    return joined.select(
        "country_name",
        F.col("_c3").alias("country_code3"),
        "country_code_2",
        yyyymmdd_to_date("date_code").alias("date"),
        *POLICY_VALUES,
        *LABEL_COLUMNS.values(),
    )


def policy_forward_fill(policy: DataFrame) -> DataFrame:
    """National policy values carried forward per country over missing values."""
    rows = national(policy).select("country_name", yyyymmdd_to_date("date_code").alias("date"), *POLICY_VALUES)
    return forward_fill(rows, ["country_name"], "date", POLICY_VALUES)


def policy_key_check(policy: DataFrame, countries: DataFrame, fail_on_national_duplicates: bool = True) -> DataFrame:
    """Per tracker code: rows, national rows, duplicated (region, day) keys and whether it maps.

    With ``fail_on_national_duplicates`` the job raises when a national key repeats.
    """
    per_key = policy.groupBy("country_code", "region_name", "date_code").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_key.groupBy("country_code").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("region_name").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("national_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"),
        F.count(F.when((F.col("_n") > 1) & F.col("region_name").isNull(), 1)).alias("_national_duplicates"),
    )
    codes = countries.select(F.col("code_3").alias("_c3")).distinct()
    out = per_code.join(small(codes), per_code.country_code == codes._c3, "left").withColumn(
        "mapped", F.col("_c3").isNotNull()
    )
    if fail_on_national_duplicates:
        guard = F.when(
            F.col("_national_duplicates") > 0,
            F.raise_error(F.concat(F.lit("policy tracker repeats a national key for "), F.col("country_code"))),
        ).otherwise(F.lit(True))
        out = out.where(guard.cast("boolean"))
    return out.select("country_code", F.col("rows").cast("long").alias("rows"), "national_rows", "duplicate_keys", "mapped")


def policy_changes(
    policy: DataFrame,
    countries: DataFrame,
    lookups: DataFrame,
    start: dt.date = dt.date(2020, 1, 1),
    as_of: dt.date = dt.date(2021, 6, 30),
) -> DataFrame:
    """One row per tightening or easing of each policy level per country in [start, as_of]."""
    series = policy_series(policy, countries, lookups).where(F.col("date").between(F.lit(start), F.lit(as_of)))
    return level_transitions(
        series,
        ["country_name"],
        "date",
        {"c7_internal_movement": "c7_label", "c8_international_travel": "c8_label"},
    )


def policy_change_impact(changes: DataFrame, series: DataFrame, purchases: DataFrame, days: int = 28) -> DataFrame:
    """Bookings against the prior year in the ``days`` before and from each policy change.

    ``changes`` are those of ``series``, whose two-letter codes name the countries; ``purchases``
    are summed over all that leave a country.  Running sums per country give
    each window as the difference of two days, so overlapping windows cost
    nothing extra.  A recovery is NULL where its window reaches outside the
    purchase days or had no passengers in the prior year.
    """
    values = ["pax", "pax_prev_year"]
    first_day, last_day = (purchases.agg(edge("purchase_date")).scalar() for edge in (F.min, F.max))
    daily = purchases.groupBy(F.col("orig_code").alias("country_code"), F.col("purchase_date").alias("day")).agg(*[F.sum(v).alias(v) for v in values])
    every_day = daily.select("country_code").distinct().select("country_code", F.explode(F.sequence(first_day, last_day)).alias("day"))
    so_far = Window.partitionBy("country_code").orderBy("day")
    sums = every_day.join(daily, ["country_code", "day"], "left").select("country_code", "day", *[F.coalesce(F.sum(v).over(so_far), F.lit(0)).alias(v) for v in values])

    codes = series.groupBy("country_name").agg(F.max("country_code_2").alias("country_code")).where("country_code is not null")
    events = changes.join(small(codes), "country_name").select("country_code", "date", "indicator", "change", "difference")
    key = ["country_code", "date", "indicator"]
    # The last day before the first window, between both, and of the second one.
    edges = {"start": -days - 1, "middle": -1, "end": days - 1}
    points = events.select("*", F.explode(F.array(*[F.struct(F.lit(e).alias("edge"), F.date_add("date", n).alias("day")) for e, n in edges.items()])).alias("x"))
    at_edges = points.select(*events.columns, "x.*").join(sums, ["country_code", "day"], "left")
    picked = [F.coalesce(F.max(F.when(F.col("edge") == e, F.col(v))), F.lit(0)).alias(f"{v}_{e}") for e in edges for v in values]
    joined = at_edges.groupBy(*key, "change", "difference").agg(*picked)

    def recovery(start: str, end: str, first: int, last: int):
        inside = (F.date_add("date", first) >= first_day) & (F.date_add("date", last) <= last_day)
        return F.when(inside, nonzero_ratio(*[F.col(f"{v}_{end}") - F.col(f"{v}_{start}") for v in values]))

    both = joined.select(
        "country_code", "date", "indicator", "change", "difference",
        recovery("start", "middle", -days, -1).alias("recovery_before"),
        recovery("middle", "end", 0, days - 1).alias("recovery_after"),
    )
    return both.withColumn("shift", F.col("recovery_after") - F.col("recovery_before"))


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

# Policy level labels; the highest entry wins for a repeated (column, level).
POLICY_LABELS_SQL = """
SELECT key_text, key_value, label FROM (
    SELECT key_text, key_value, label,
           row_number() OVER (PARTITION BY key_text, key_value ORDER BY entry_no DESC) AS rn
    FROM lookups WHERE list_name = 'policy_label'
) WHERE rn = 1
"""

POLICY_SERIES_SQL = f"""
WITH l AS ({POLICY_LABELS_SQL})
SELECT p.country_name, c.code_3 AS country_code3, c.code_2 AS country_code_2,
       CAST(try_strptime(CAST(p.date_code AS VARCHAR), '%Y%m%d') AS DATE) AS date,
       p.c7_internal_movement, p.c8_international_travel, p.containment_health_index,
       l7.label AS c7_label, l8.label AS c8_label
FROM policy_tracker p
LEFT JOIN countries c ON p.country_code = c.code_3
LEFT JOIN l l7 ON l7.key_text = 'c7_internal_movement' AND l7.key_value = p.c7_internal_movement
LEFT JOIN l l8 ON l8.key_text = 'c8_international_travel' AND l8.key_value = p.c8_international_travel
WHERE p.region_name IS NULL
"""

POLICY_FORWARD_FILL_SQL = """
SELECT country_name, date,
       last_value(c7_internal_movement IGNORE NULLS) OVER w AS c7_internal_movement,
       last_value(c8_international_travel IGNORE NULLS) OVER w AS c8_international_travel,
       last_value(containment_health_index IGNORE NULLS) OVER w AS containment_health_index
FROM (
    SELECT *, CAST(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') AS DATE) AS date
    FROM policy_tracker WHERE region_name IS NULL
)
WINDOW w AS (PARTITION BY country_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

POLICY_KEY_CHECK_SQL = """
WITH k AS (SELECT country_code, region_name, date_code, count(*) AS n FROM policy_tracker GROUP BY ALL)
SELECT country_code, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(n) FILTER (WHERE region_name IS NULL), 0) AS BIGINT) AS national_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       country_code IN (SELECT code_3 FROM countries) AS mapped
FROM k GROUP BY country_code
"""

POLICY_CODEBOOK_LABELS_SQL = f"""
WITH l AS ({POLICY_LABELS_SQL})
SELECT p.country_code, p.region_name, p.date_code, p.c7_internal_movement, p.c8_international_travel,
       l7.label AS c7_internal_movement_label, l8.label AS c8_international_travel_label
FROM policy_tracker p
LEFT JOIN l l7 ON l7.key_text = 'c7_internal_movement' AND l7.key_value = p.c7_internal_movement
LEFT JOIN l l8 ON l8.key_text = 'c8_international_travel' AND l8.key_value = p.c8_international_travel
"""

POLICY_CHANGES_SQL = f"""
WITH s AS ({POLICY_SERIES_SQL}),
u AS (
    SELECT country_name, date, 'c7_internal_movement' AS indicator, c7_internal_movement AS level, c7_label AS label FROM s
    UNION ALL
    SELECT country_name, date, 'c8_international_travel', c8_international_travel, c8_label FROM s
),
p AS (
    SELECT *, lag(level) OVER w AS prev_level, lag(label) OVER w AS previous_label
    FROM u WHERE level IS NOT NULL AND label IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2021-06-30'
    WINDOW w AS (PARTITION BY country_name, indicator ORDER BY date)
)
SELECT country_name, date, indicator, previous_label, label,
       CASE WHEN level > prev_level THEN 'More restrictive' ELSE 'Less restrictive' END AS change,
       level - prev_level AS difference
FROM p WHERE prev_level IS NOT NULL AND level <> prev_level
"""


def _policy_change_impact_sql() -> str:
    from flightpulse.plans.bookings import BOOKINGS_BY_PURCHASE_DATE_SQL

    return f"""
WITH b AS ({BOOKINGS_BY_PURCHASE_DATE_SQL}),
span AS (SELECT min(purchase_date) AS lo, max(purchase_date) AS hi FROM b),
e AS (
    SELECT s.country_code_2 AS country_code, c.date, c.indicator, c.change, c.difference FROM ({POLICY_CHANGES_SQL}) c
    JOIN (SELECT DISTINCT country_name, country_code_2 FROM ({POLICY_SERIES_SQL}) WHERE country_code_2 IS NOT NULL) s USING (country_name)
),
w AS (
    SELECT e.*, lo, hi,
           SUM(pax) FILTER (WHERE purchase_date < date) / nullif(SUM(pax_prev_year) FILTER (WHERE purchase_date < date), 0) AS rb,
           SUM(pax) FILTER (WHERE purchase_date >= date) / nullif(SUM(pax_prev_year) FILTER (WHERE purchase_date >= date), 0) AS ra
    FROM e CROSS JOIN span LEFT JOIN b ON b.orig_code = e.country_code AND purchase_date BETWEEN date - 28 AND date + 27
    GROUP BY ALL
)
SELECT country_code, date, indicator, change, difference,
       CASE WHEN date - 28 >= lo AND date - 1 <= hi THEN rb END AS recovery_before,
       CASE WHEN date >= lo AND date + 27 <= hi THEN ra END AS recovery_after,
       CASE WHEN date - 28 >= lo AND date + 27 <= hi THEN ra - rb END AS shift
FROM w
"""


POLICY_CHANGE_IMPACT_SQL = _policy_change_impact_sql()
