"""Flight capacity: scheduled and cancelled flights per country route and day.

Two carrier feeds land in one table: ``counts`` (scheduled flights and
cancellations) and ``schedule`` (planned frequency and seats).  Route
capacity puts both feeds and the prior-year counts into one aggregation;
country views then roll routes up to their origin or to both ends.

The feed names the departure country ``dep_country_code`` and the arrival
country ``arr_country_code``; the capacity tables keep the orientation the
downstream panels were built on, where the departure country is the route's
destination and the arrival country its origin.  ``orientation='as_flown'``
gives the natural orientation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import TRAVEL_TYPES, month_start, one_year_later, try_ratio
from flightpulse.operators.geography import attach_country, with_travel_type

ROUTE_KEY = ["date", "orig_code", "dest_code"]


def oriented(capacity: DataFrame, orientation: str = "feed") -> DataFrame:
    """Capacity rows with ``orig_code``/``dest_code`` and both codes present."""
    if orientation == "feed":
        o, d = "arr_country_code", "dep_country_code"
    elif orientation == "as_flown":
        o, d = "dep_country_code", "arr_country_code"
    else:
        raise ValueError(f"unknown orientation {orientation!r}")
    return capacity.where(F.col(o).isNotNull() & F.col(d).isNotNull()).withColumns(
        {"orig_code": F.col(o), "dest_code": F.col(d)}
    )


def route_capacity_counts(capacity: DataFrame, orientation: str = "feed") -> DataFrame:
    """Route capacity without names: one aggregation over both feeds and the shifted prior year.

    Counts rows contribute to their own day and, one calendar year later, to
    the prior-year columns; schedule rows contribute frequency and seats.
    Keys present only in the prior year keep NULL current counts.
    """
    rows = oriented(capacity, orientation)
    counts = rows.where(F.col("feed") == "counts")
    sched = rows.where(F.col("feed") == "schedule")
    zero = F.lit(0).cast("long")
    null = F.lit(None).cast("long")
    f = F.coalesce(F.col("sched_flight_count"), zero)
    c = F.coalesce(F.col("cancellation_count"), zero)

    def part(d, cur_f, cur_c, prev_f, prev_c, freq, seats, has_counts):
        return F.struct(
            d.alias("date"),
            cur_f.alias("f"),
            cur_c.alias("c"),
            prev_f.alias("pf"),
            prev_c.alias("pc"),
            freq.alias("freq"),
            seats.alias("seats"),
            F.lit(has_counts).alias("counts_side"),
        )

    count_parts = counts.select(
        F.explode(
            F.array(
                part(F.col("service_date"), f, c, null, null, null, null, True),
                part(one_year_later("service_date"), null, null, f, c, null, null, True),
            )
        ).alias("x"),
        "orig_code",
        "dest_code",
    )
    sched_parts = sched.select(
        part(F.col("service_date"), null, null, null, null, F.col("frequency"), F.col("seats_total"), False).alias("x"),
        "orig_code",
        "dest_code",
    )
    on_counts = F.max(F.col("x.counts_side").cast("int")) == 1
    return (
        count_parts.unionByName(sched_parts)
        .groupBy(F.col("x.date").alias("date"), "orig_code", "dest_code")
        .agg(
            F.sum("x.f").alias("flights"),
            F.sum("x.c").alias("cancellations"),
            F.when(on_counts, F.coalesce(F.sum("x.pf"), zero)).alias("flights_prev_year"),
            F.when(on_counts, F.coalesce(F.sum("x.pc"), zero)).alias("cancellations_prev_year"),
            F.sum("x.freq").alias("frequency"),
            F.sum("x.seats").alias("seats"),
        )
    )


def route_capacity(capacity: DataFrame, countries: DataFrame, orientation: str = "feed") -> DataFrame:
    """Scheduled and cancelled flights with prior-year values, plus frequency and seats,
    per country route and day, with country names and travel type."""
    out = with_travel_type(
        route_capacity_counts(capacity, orientation), countries, "orig_code", "dest_code", names=("orig_name", "dest_name")
    )
    return out.select(
        *ROUTE_KEY,
        "flights",
        "cancellations",
        "flights_prev_year",
        "cancellations_prev_year",
        "frequency",
        "seats",
        "orig_name",
        "dest_name",
        "travel_type",
    )


def country_capacity(routes: DataFrame) -> DataFrame:
    """Origin-side flights and cancellations per country and day, by travel type and in total."""
    aggs = []
    for t in TRAVEL_TYPES:
        is_t = F.col("travel_type") == t
        aggs.append(F.sum(F.when(is_t, F.col("flights"))).alias(f"flights_{t.lower()}"))
        aggs.append(F.sum(F.when(is_t, F.col("cancellations"))).alias(f"cancellations_{t.lower()}"))
    zero = F.lit(0).cast("long")
    out = routes.groupBy(F.col("orig_code").alias("country_code"), "date").agg(
        F.coalesce(F.sum("flights"), zero).alias("flights"),
        F.coalesce(F.sum("cancellations"), zero).alias("cancellations"),
        *aggs,
    )
    return out.select(
        "country_code",
        "date",
        "flights",
        "cancellations",
        *[f"flights_{t.lower()}" for t in TRAVEL_TYPES],
        *[f"cancellations_{t.lower()}" for t in TRAVEL_TYPES],
    )


def endpoint_totals(capacity: DataFrame) -> DataFrame:
    """Flights and cancellations per country and day counted at both route ends.

    Each counts row contributes once as a departure and once as an arrival,
    so a domestic flight counts twice.  A side with no rows stays NULL, and
    so do the totals.
    """
    rows = capacity.where(
        (F.col("feed") == "counts") & F.col("dep_country_code").isNotNull() & F.col("arr_country_code").isNotNull()
    )
    zero = F.lit(0).cast("long")
    f = F.coalesce(F.col("sched_flight_count"), zero)
    c = F.coalesce(F.col("cancellation_count"), zero)
    ends = rows.select(
        "service_date",
        F.explode(
            F.array(
                F.struct(F.col("dep_country_code").alias("code"), F.lit(True).alias("out"), f.alias("f"), c.alias("c")),
                F.struct(F.col("arr_country_code").alias("code"), F.lit(False).alias("out"), f.alias("f"), c.alias("c")),
            )
        ).alias("x"),
    )
    is_out = F.col("x.out")
    agg = ends.groupBy(F.col("x.code").alias("country_code"), F.col("service_date").alias("date")).agg(
        F.sum(F.when(is_out, F.col("x.f"))).alias("out_flights"),
        F.sum(F.when(~is_out, F.col("x.f"))).alias("in_flights"),
        F.sum(F.when(is_out, F.col("x.c"))).alias("out_cancellations"),
        F.sum(F.when(~is_out, F.col("x.c"))).alias("in_cancellations"),
    )
    return agg.withColumns(
        {
            "total_flights": F.col("out_flights") + F.col("in_flights"),
            "total_cancellations": F.col("out_cancellations") + F.col("in_cancellations"),
        }
    )


def travel_type_classification(capacity: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct (departure, arrival) country pair with its travel type, NULL codes included."""
    pairs = capacity.select("dep_country_code", "arr_country_code").distinct()
    return with_travel_type(pairs, countries, "dep_country_code", "arr_country_code")


def cancellation_rate_by_region_month(routes: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly cancellation share by origin region and travel type, with the prior-year share."""
    with_region = attach_country(routes, countries, "orig_code", {"region": "region"})
    zero = F.lit(0).cast("long")
    out = with_region.groupBy(month_start("date").alias("month"), "region", "travel_type").agg(
        F.coalesce(F.sum("flights"), zero).alias("flights"),
        F.coalesce(F.sum("cancellations"), zero).alias("cancellations"),
        F.coalesce(F.sum("flights_prev_year"), zero).alias("_fp"),
        F.coalesce(F.sum("cancellations_prev_year"), zero).alias("_cp"),
    )
    return out.select(
        "month",
        "region",
        "travel_type",
        "flights",
        "cancellations",
        try_ratio("cancellations", "flights").alias("rate"),
        try_ratio("_cp", "_fp").alias("rate_prev_year"),
    )


def capacity_densify(capacity: DataFrame) -> DataFrame:
    """Every observed schedule route on every observed schedule day, zero where missing.

    The output is the product of observed days and observed routes by
    definition.  Days are bounded by the calendar (a few hundred per year),
    so a subquery hands each route the whole day list, and the observed sums
    join back on the full key.
    """
    rows = capacity.where(
        (F.col("feed") == "schedule") & F.col("dep_country_code").isNotNull() & F.col("arr_country_code").isNotNull()
    )
    days = rows.agg(F.collect_set("service_date")).scalar()
    routes = rows.select("dep_country_code", "arr_country_code").distinct()
    grid = routes.select(F.explode(days).alias("date"), "*")
    zero = F.lit(0).cast("long")
    sums = rows.groupBy(F.col("service_date").alias("date"), "dep_country_code", "arr_country_code").agg(
        F.sum("frequency").alias("frequency"), F.sum("seats_total").alias("seats")
    )
    out = grid.join(sums, ["date", "dep_country_code", "arr_country_code"], "left")
    return out.select(
        "date",
        "dep_country_code",
        "arr_country_code",
        F.coalesce("frequency", zero).alias("frequency"),
        F.coalesce("seats", zero).alias("seats"),
    )


def monthly_schedule_daily_routes(capacity: DataFrame) -> DataFrame:
    """Monthly scheduled flights and seats per route, carried to each day of the month.

    Schedule rows sum per route and month; every observed route gets every
    observed month (0 where it had no schedule rows), and each month's
    values are given to every day of that month.  Months are bounded by the
    calendar, so they reach the routes like the days of :func:`capacity_densify`.
    """
    rows = capacity.where(
        (F.col("feed") == "schedule") & F.col("dep_country_code").isNotNull() & F.col("arr_country_code").isNotNull()
    ).withColumn("month", month_start("service_date"))
    months = rows.agg(F.collect_set("month")).scalar()
    routes = rows.select("dep_country_code", "arr_country_code").distinct()
    zero = F.lit(0).cast("long")
    sums = rows.groupBy("month", "dep_country_code", "arr_country_code").agg(
        F.coalesce(F.sum("frequency"), zero).alias("flights"), F.coalesce(F.sum("seats_total"), zero).alias("seats")
    )
    grid = routes.select(F.explode(months).alias("month"), "*")
    monthly = grid.join(sums, ["month", "dep_country_code", "arr_country_code"], "left")
    return monthly.select(
        F.explode(F.sequence("month", F.last_day("month"))).alias("date"),
        "dep_country_code",
        "arr_country_code",
        "month",
        F.coalesce("flights", zero).alias("flights"),
        F.coalesce("seats", zero).alias("seats"),
    )


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

ROUTE_CAPACITY_SQL = """
WITH rows AS (
    SELECT *, arr_country_code AS orig_code, dep_country_code AS dest_code
    FROM flight_capacity WHERE dep_country_code IS NOT NULL AND arr_country_code IS NOT NULL
),
cur AS (
    SELECT service_date AS date, orig_code, dest_code,
           SUM(COALESCE(sched_flight_count, 0)) AS flights, SUM(COALESCE(cancellation_count, 0)) AS cancellations
    FROM rows WHERE feed = 'counts' GROUP BY ALL
),
prior AS (
    SELECT CAST(service_date + INTERVAL 1 YEAR AS DATE) AS date, orig_code, dest_code,
           SUM(COALESCE(sched_flight_count, 0)) AS pf, SUM(COALESCE(cancellation_count, 0)) AS pc
    FROM rows WHERE feed = 'counts' GROUP BY ALL
),
counts AS (
    SELECT COALESCE(c.date, p.date) AS date, COALESCE(c.orig_code, p.orig_code) AS orig_code,
           COALESCE(c.dest_code, p.dest_code) AS dest_code, c.flights, c.cancellations,
           COALESCE(p.pf, 0) AS flights_prev_year, COALESCE(p.pc, 0) AS cancellations_prev_year
    FROM cur c FULL JOIN prior p ON c.date = p.date AND c.orig_code = p.orig_code AND c.dest_code = p.dest_code
),
sched AS (
    SELECT service_date AS date, orig_code, dest_code, SUM(frequency) AS frequency, SUM(seats_total) AS seats
    FROM rows WHERE feed = 'schedule' GROUP BY ALL
),
j AS (
    SELECT COALESCE(c.date, s.date) AS date, COALESCE(c.orig_code, s.orig_code) AS orig_code,
           COALESCE(c.dest_code, s.dest_code) AS dest_code,
           CAST(c.flights AS BIGINT) AS flights, CAST(c.cancellations AS BIGINT) AS cancellations,
           CAST(c.flights_prev_year AS BIGINT) AS flights_prev_year,
           CAST(c.cancellations_prev_year AS BIGINT) AS cancellations_prev_year,
           CAST(s.frequency AS BIGINT) AS frequency, CAST(s.seats AS BIGINT) AS seats
    FROM counts c FULL JOIN sched s ON c.date = s.date AND c.orig_code = s.orig_code AND c.dest_code = s.dest_code
)
SELECT j.*, co.country AS orig_name, cd.country AS dest_name,
       CASE WHEN j.orig_code = j.dest_code THEN 'Domestic'
            WHEN co.region IS NOT NULL AND co.region = cd.region THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM j LEFT JOIN countries co ON j.orig_code = co.code_2 LEFT JOIN countries cd ON j.dest_code = cd.code_2
"""

COUNTRY_CAPACITY_SQL = f"""
SELECT orig_code AS country_code, date,
       CAST(COALESCE(SUM(flights), 0) AS BIGINT) AS flights,
       CAST(COALESCE(SUM(cancellations), 0) AS BIGINT) AS cancellations,
       CAST(SUM(flights) FILTER (WHERE travel_type = 'Domestic') AS BIGINT) AS flights_domestic,
       CAST(SUM(flights) FILTER (WHERE travel_type = 'Continental') AS BIGINT) AS flights_continental,
       CAST(SUM(flights) FILTER (WHERE travel_type = 'Intercontinental') AS BIGINT) AS flights_intercontinental,
       CAST(SUM(cancellations) FILTER (WHERE travel_type = 'Domestic') AS BIGINT) AS cancellations_domestic,
       CAST(SUM(cancellations) FILTER (WHERE travel_type = 'Continental') AS BIGINT) AS cancellations_continental,
       CAST(SUM(cancellations) FILTER (WHERE travel_type = 'Intercontinental') AS BIGINT) AS cancellations_intercontinental
FROM ({ROUTE_CAPACITY_SQL}) GROUP BY orig_code, date
"""

ENDPOINT_TOTALS_SQL = """
WITH rows AS (
    SELECT * FROM flight_capacity
    WHERE feed = 'counts' AND dep_country_code IS NOT NULL AND arr_country_code IS NOT NULL
),
o AS (
    SELECT dep_country_code AS country_code, service_date AS date,
           SUM(COALESCE(sched_flight_count, 0)) AS f, SUM(COALESCE(cancellation_count, 0)) AS c
    FROM rows GROUP BY ALL
),
i AS (
    SELECT arr_country_code AS country_code, service_date AS date,
           SUM(COALESCE(sched_flight_count, 0)) AS f, SUM(COALESCE(cancellation_count, 0)) AS c
    FROM rows GROUP BY ALL
)
SELECT COALESCE(o.country_code, i.country_code) AS country_code, COALESCE(o.date, i.date) AS date,
       CAST(o.f AS BIGINT) AS out_flights, CAST(i.f AS BIGINT) AS in_flights,
       CAST(o.c AS BIGINT) AS out_cancellations, CAST(i.c AS BIGINT) AS in_cancellations,
       CAST(o.f + i.f AS BIGINT) AS total_flights, CAST(o.c + i.c AS BIGINT) AS total_cancellations
FROM o FULL JOIN i ON o.country_code = i.country_code AND o.date = i.date
"""

TRAVEL_TYPE_CLASSIFICATION_SQL = """
SELECT p.dep_country_code, p.arr_country_code,
       CASE WHEN p.dep_country_code = p.arr_country_code THEN 'Domestic'
            WHEN a.region IS NOT NULL AND a.region = b.region THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM (SELECT DISTINCT dep_country_code, arr_country_code FROM flight_capacity) p
LEFT JOIN countries a ON p.dep_country_code = a.code_2
LEFT JOIN countries b ON p.arr_country_code = b.code_2
"""

CAPACITY_DENSIFY_SQL = """
WITH rows AS (
    SELECT * FROM flight_capacity
    WHERE feed = 'schedule' AND dep_country_code IS NOT NULL AND arr_country_code IS NOT NULL
),
sums AS (
    SELECT service_date, dep_country_code, arr_country_code, SUM(frequency) AS f, SUM(seats_total) AS s
    FROM rows GROUP BY ALL
)
SELECT d.service_date AS date, r.dep_country_code, r.arr_country_code,
       CAST(COALESCE(s.f, 0) AS BIGINT) AS frequency, CAST(COALESCE(s.s, 0) AS BIGINT) AS seats
FROM (SELECT DISTINCT service_date FROM rows) d
CROSS JOIN (SELECT DISTINCT dep_country_code, arr_country_code FROM rows) r
LEFT JOIN sums s ON s.service_date = d.service_date AND s.dep_country_code = r.dep_country_code
                AND s.arr_country_code = r.arr_country_code
"""

CANCELLATION_RATE_BY_REGION_MONTH_SQL = f"""
SELECT month, region, travel_type, flights, cancellations,
       CASE WHEN flights <> 0 THEN cancellations / flights END AS rate,
       CASE WHEN fp <> 0 THEN cp / fp END AS rate_prev_year
FROM (
    SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, c.region, r.travel_type,
           CAST(COALESCE(SUM(r.flights), 0) AS BIGINT) AS flights,
           CAST(COALESCE(SUM(r.cancellations), 0) AS BIGINT) AS cancellations,
           COALESCE(SUM(r.flights_prev_year), 0) AS fp, COALESCE(SUM(r.cancellations_prev_year), 0) AS cp
    FROM ({ROUTE_CAPACITY_SQL}) r LEFT JOIN countries c ON r.orig_code = c.code_2
    GROUP BY ALL
)
"""
