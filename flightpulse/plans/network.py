"""The network of direct flights between countries, and where it lacks a link.

A country pair is served in a month if more flights were scheduled than
cancelled.  At most every country flies to every other, so a month's network is
small; its size does not follow the feeds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import month_start, sum_or_zero
from flightpulse.functions.shipping import ship_by_value
from flightpulse.operators.geography import small


def served_pairs(capacity: DataFrame) -> DataFrame:
    """``month, origin, destination`` of the directed pairs of different countries with flights that took off."""
    left = sum_or_zero("sched_flight_count") - sum_or_zero("cancellation_count")
    rows = capacity.where((F.col("feed") == "counts") & (F.col("dep_country_code") != F.col("arr_country_code")))
    flown = rows.groupBy(month_start("service_date").alias("month"), F.col("dep_country_code").alias("origin"), F.col("arr_country_code").alias("destination"))
    return flown.agg(left.alias("left")).where("left > 0").drop("left")


def connection_opportunities(searches: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per month and country, the searched routes without direct flights that it could link.

    ``searches`` is the search demand.  A route counts for every country that has flights from
    its origin and to its destination; ``sole_requests`` are those of routes with just one such country.
    """
    served = served_pairs(capacity)
    wanted = searches.where(F.col("orig_code") != F.col("dest_code")).groupBy(
        F.col("travel_month").alias("month"), F.col("orig_code").alias("origin"), F.col("dest_code").alias("destination")
    ).agg(F.sum("requests").alias("requests"))
    unserved = wanted.join(small(served), ["month", "origin", "destination"], "left_anti")
    first = served.select("month", "origin", F.col("destination").alias("hub_code"))
    second = served.select("month", F.col("origin").alias("hub_code"), "destination")
    linked = unserved.join(small(first), ["month", "origin"]).join(small(second), ["month", "hub_code", "destination"])
    hubs = F.count(F.lit(1)).over(Window.partitionBy("month", "origin", "destination"))
    return linked.withColumn("hubs", hubs).groupBy("month", "hub_code").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("requests").alias("requests"), F.sum(F.when(F.col("hubs") == 1, F.col("requests")).otherwise(0)).alias("sole_requests")
    )


def legs_from_each(pairs: pd.DataFrame) -> pd.DataFrame:
    """``month, country_code, legs, countries, reached`` for one month's served pairs, by widening circles."""
    onward = pairs.groupby("origin")["destination"].agg(set).to_dict()
    rows = []
    for start in onward:
        known, edge, legs = {start}, {start}, 0
        while edge := set().union(*(onward.get(country, ()) for country in edge)) - known:
            known |= edge
            legs += 1
            rows.append((pairs["month"].iloc[0], start, legs, len(edge), len(known) - 1))
    return pd.DataFrame(rows, columns=["month", "country_code", "legs", "countries", "reached"])


ship_by_value(__name__)


def country_reachability(capacity: DataFrame) -> DataFrame:
    """How many countries each one reaches in a month with each least number of flights, and with at most that many."""
    schema = "month date, country_code string, legs int, countries long, reached long"
    return served_pairs(capacity).groupBy("month").applyInPandas(legs_from_each, schema)


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

SERVED_PAIRS_SQL = """
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, dep_country_code AS o, arr_country_code AS d
FROM flight_capacity WHERE feed = 'counts' AND dep_country_code <> arr_country_code
GROUP BY ALL HAVING COALESCE(SUM(sched_flight_count), 0) > COALESCE(SUM(cancellation_count), 0)
"""


def _connection_opportunities_sql() -> str:
    from flightpulse.plans.searches import SEARCH_DEMAND_SQL

    return f"""
WITH s AS ({SERVED_PAIRS_SQL}),
r AS (
    SELECT travel_month AS month, orig_code AS o, dest_code AS d, SUM(requests) AS requests FROM ({SEARCH_DEMAND_SQL})
    WHERE orig_code <> dest_code GROUP BY ALL
),
l AS (
    SELECT r.*, a.d AS hub, count(*) OVER (PARTITION BY r.month, r.o, r.d) AS hubs
    FROM r JOIN s a ON a.month = r.month AND a.o = r.o JOIN s b ON b.month = r.month AND b.o = a.d AND b.d = r.d
    WHERE NOT EXISTS (FROM s WHERE s.month = r.month AND s.o = r.o AND s.d = r.d)
)
SELECT month, hub AS hub_code, count(*) AS routes, CAST(SUM(requests) AS BIGINT) AS requests,
       CAST(COALESCE(SUM(requests) FILTER (WHERE hubs = 1), 0) AS BIGINT) AS sole_requests
FROM l GROUP BY ALL
"""


CONNECTION_OPPORTUNITIES_SQL = _connection_opportunities_sql()

COUNTRY_REACHABILITY_SQL = f"""
WITH RECURSIVE s AS ({SERVED_PAIRS_SQL}),
w(month, o, d, legs) AS (
    SELECT month, o, d, 1 FROM s
    UNION
    SELECT w.month, w.o, s.d, legs + 1 FROM w JOIN s ON s.month = w.month AND s.o = w.d WHERE legs < 12
),
n AS (SELECT month, o, d, min(legs) AS legs FROM w WHERE o <> d GROUP BY ALL),
c AS (SELECT month, o, legs, count(*) AS countries FROM n GROUP BY ALL)
SELECT month, o AS country_code, legs, countries, CAST(SUM(countries) OVER (PARTITION BY month, o ORDER BY legs) AS BIGINT) AS reached FROM c
"""
