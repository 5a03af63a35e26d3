"""Search interest: per-topic series, the topic panel and grain-named exports.

Interest arrives long: one row per topic, geography and day.  The panel of
all topics is one aggregation keyed by geography and day, where a key is kept
only when every topic has a row for it (the inner join of the topic series,
without any join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Topics tracked by the interest feed, as the feed names them.
TOPICS = ("Coronavirus", "Maps", "Travel", "Flight", "Hotels")
# First day of the interest window.
SERIES_START = dt.date(2020, 1, 1)


def topic_series(interest: DataFrame) -> DataFrame:
    """Interest rows from the series start with a NULL geography read as '' (worldwide)."""
    return interest.where(F.col("interest_date") >= F.lit(SERIES_START)).withColumn(
        "geo_code", F.coalesce(F.col("geo_code"), F.lit(""))
    )


def topic_interest(interest: DataFrame, topic: str = "Coronavirus", as_of: dt.date = dt.date(2021, 6, 30)) -> DataFrame:
    """One topic's interest stacked over geographies from the series start to ``as_of``."""
    rows = topic_series(interest).where((F.col("topic") == topic) & (F.col("interest_date") <= F.lit(as_of)))
    return rows.select(F.col("interest_date").alias("date"), "geo_code", "interest")


def search_interest_panel(interest: DataFrame, topics=TOPICS) -> DataFrame:
    """One row per geography and day with one interest column per topic.

    Rows run from the series start to the latest interest day; a key is kept
    only when every topic has a row for it.
    """
    last = interest.agg(F.max("interest_date")).scalar()
    rows = topic_series(interest).where(F.col("interest_date") <= last)
    aggs, present = [], F.lit(True)
    for t in topics:
        is_t = F.col("topic") == t
        aggs.append(F.max(F.when(is_t, F.col("interest"))).alias(f"interest_{t.lower()}"))
        aggs.append(F.count(F.when(is_t, 1)).alias(f"_n_{t.lower()}"))
        present = present & (F.col(f"_n_{t.lower()}") > 0)
    panel = rows.groupBy(F.col("geo_code").alias("country_code"), F.col("interest_date").alias("date")).agg(*aggs)
    return panel.where(present).select("country_code", "date", *[f"interest_{t.lower()}" for t in topics])


def export_name(topic_col, max_code_length) -> F.Column:
    """``Google_<topic>`` when every code has at most two characters, else ``Google_Region_<topic>``."""
    return F.when(max_code_length <= 2, F.concat(F.lit("Google_"), topic_col)).otherwise(
        F.concat(F.lit("Google_Region_"), topic_col)
    )


def interest_export_plan(interest: DataFrame) -> DataFrame:
    """Per topic, the output name its export takes and the rows it holds."""
    rows = topic_series(interest)
    return rows.groupBy("topic").agg(
        export_name(F.col("topic"), F.max(F.length("geo_code"))).alias("output_name"),
        F.count(F.lit(1)).alias("row_count"),
    )


def export_interest_by_grain(interest: DataFrame, target_dir: str) -> DataFrame:
    """Write each topic's series as a headered CSV folder ``<target_dir>/<output name>``.

    Returns one row per topic with its output name and the number of rows
    written.  The writes loop over the plan's rows, fetched a partition at a
    time; each write is its own distributed job over that topic's rows.
    """
    plan = interest_export_plan(interest)
    rows = topic_series(interest)
    for e in plan.toLocalIterator():
        (
            rows.where(F.col("topic") == e["topic"])
            .select(F.col("interest_date").alias("date"), "geo_code", "interest")
            .write.mode("overwrite")
            .option("header", True)
            .csv(f"{target_dir}/{e['output_name']}")
        )
    return plan


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

SEARCH_INTEREST_PANEL_SQL = """
WITH s AS (
    SELECT topic, COALESCE(geo_code, '') AS geo, interest_date AS date, interest FROM interest_series
    WHERE interest_date >= DATE '2020-01-01' AND interest_date <= (SELECT max(interest_date) FROM interest_series)
)
SELECT c.geo AS country_code, c.date, c.interest AS interest_coronavirus, m.interest AS interest_maps,
       t.interest AS interest_travel, f.interest AS interest_flight, h.interest AS interest_hotels
FROM (SELECT * FROM s WHERE topic = 'Coronavirus') c
JOIN (SELECT * FROM s WHERE topic = 'Maps') m ON c.geo = m.geo AND c.date = m.date
JOIN (SELECT * FROM s WHERE topic = 'Travel') t ON c.geo = t.geo AND c.date = t.date
JOIN (SELECT * FROM s WHERE topic = 'Flight') f ON c.geo = f.geo AND c.date = f.date
JOIN (SELECT * FROM s WHERE topic = 'Hotels') h ON c.geo = h.geo AND c.date = h.date
"""

TOPIC_INTEREST_SQL = """
SELECT interest_date AS date, COALESCE(geo_code, '') AS geo_code, interest FROM interest_series
WHERE topic = 'Coronavirus' AND interest_date BETWEEN DATE '2020-01-01' AND DATE '2021-06-30'
"""

INTEREST_EXPORT_BY_GRAIN_SQL = """
SELECT topic,
       CASE WHEN max(length(COALESCE(geo_code, ''))) <= 2 THEN 'Google_' || topic
            ELSE 'Google_Region_' || topic END AS output_name,
       count(*) AS row_count
FROM interest_series WHERE interest_date >= DATE '2020-01-01' GROUP BY topic
"""
