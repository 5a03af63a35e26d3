"""Case counts: country daily series, daily increments and per-capita rates.

The case feed is cumulative and long: one row per province, day and measure
(confirmed, deaths, recovered).  Provinces are summed to countries in one
aggregation that also pivots the three measures, and new cases come from a
window partitioned by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import nonzero_ratio, per_capita, week_start
from flightpulse.operators.geography import alias_map, small
from flightpulse.operators.timeseries import increments

MEASURES = ("confirmed", "deaths", "recovered")


def case_series(cases: DataFrame) -> DataFrame:
    """Country daily cumulative counts with new cases and new deaths.

    Provinces sum per country, day and measure (NULL as 0, duplicate rows
    count twice); a measure absent on a day stays NULL.  New counts are the
    difference to the previous reported day of the country; the first day and
    downward corrections give NULL.
    """
    zero = F.lit(0).cast("long")
    daily = cases.groupBy("country_region", F.col("report_date").alias("date")).agg(
        *[
            F.sum(F.when(F.col("measure") == m, F.coalesce(F.col("cumulative"), zero))).alias(m)
            for m in MEASURES
        ]
    )
    keys = ["country_region"]
    return daily.withColumns(
        {
            "new_cases": increments("confirmed", keys, "date"),
            "new_deaths": increments("deaths", keys, "date"),
        }
    )


def daily_increments(cases: DataFrame) -> DataFrame:
    """Per province and measure, the daily increase of the cumulative count.

    Duplicate rows sum; a day with only NULL counts stays NULL.  The increase
    is NULL on the first day, next to a NULL, and for a downward correction.
    """
    keys = ["country_region", "province_state", "measure"]
    summed = cases.groupBy(*keys, "report_date").agg(F.sum("cumulative").alias("cumulative"))
    return summed.withColumn("increment", increments("cumulative", keys, "report_date"))


def case_rates(cases: DataFrame, lookups: DataFrame, countries: DataFrame) -> DataFrame:
    """Case series per two-letter country code with per-capita rates.

    Feed names map to codes through the case alias list (exact match); two
    names of one code sum into one row.  Countries without a population drop.
    """
    aliases = alias_map(lookups, "case_alias")
    series = case_series(cases)
    coded = series.join(small(aliases), series.country_region == aliases.alias_name, "inner").where(
        F.col("alias_code").isNotNull()
    )
    summed = coded.groupBy(F.col("alias_code").alias("country_code"), "date").agg(
        *[F.sum(c).alias(c) for c in (*MEASURES, "new_cases", "new_deaths")]
    )
    pop = countries.where(F.col("population_2020").isNotNull()).select(
        F.col("code_2").alias("country_code"), F.col("population_2020").alias("_pop")
    )
    joined = summed.join(small(pop), "country_code", "inner")
    return joined.select(
        "country_code",
        "date",
        *MEASURES,
        "new_cases",
        "new_deaths",
        per_capita("confirmed", "_pop", 10_000).alias("cases_per_10k"),
        per_capita("new_cases", "_pop", 100_000).alias("new_cases_per_100k"),
        per_capita("new_deaths", "_pop", 1_000_000).alias("new_deaths_per_1m"),
    )


def unmapped_case_names(cases: DataFrame, lookups: DataFrame) -> DataFrame:
    """Case-feed country names that match no case alias, with their latest confirmed count."""
    names = lookups.where(F.col("list_name") == "case_alias").select(F.col("key_text").alias("_k")).distinct()
    rows = cases.join(small(names), cases.country_region == names._k, "left_anti")
    per_day = rows.groupBy("country_region", "report_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("measure") == "confirmed", F.coalesce("cumulative", F.lit(0)))).alias("_confirmed"),
    )
    latest = F.max_by(F.struct("report_date", "_confirmed"), "report_date")
    out = per_day.groupBy("country_region").agg(F.sum("_rows").alias("rows"), latest.alias("_last"))
    return out.select(
        "country_region",
        "rows",
        F.col("_last.report_date").alias("last_date"),
        F.coalesce(F.col("_last._confirmed"), F.lit(0)).cast("long").alias("confirmed"),
    )


def imported_case_risk(trips: DataFrame, rates: DataFrame, days: int = 14) -> DataFrame:
    """Expected infected passengers per route and week, from the origin's new cases of the ``days`` before each trip.

    Every day's rate is given to the days it counts for, so trips meet their rate in a join by day.
    ``rated_passengers`` are those whose origin has a known rate; ``share`` is the
    route's part of all expected cases of its destination and week.
    """
    known = rates.where(F.col("new_cases_per_100k").isNotNull())
    ahead = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days)))
    recent = known.select(F.col("country_code").alias("orig_code"), ahead.alias("travel_date"), "new_cases_per_100k")
    summed = recent.groupBy("orig_code", "travel_date").agg(F.sum("new_cases_per_100k").alias("rate"))
    abroad = trips.where((F.col("orig_code") != F.col("dest_code")) & (F.col("pax") != 0))
    weekly = (
        abroad.groupBy("orig_code", "dest_code", "travel_date").agg(F.sum("pax").alias("pax"))
        .join(small(summed), ["orig_code", "travel_date"], "left")
        .groupBy("orig_code", "dest_code", week_start("travel_date").alias("week"))
        .agg(
            F.sum("pax").alias("passengers"),
            F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), F.col("pax"))), F.lit(0)).alias("rated_passengers"),
            F.sum(F.col("pax") * F.col("rate") / 100_000).alias("expected_cases"),
        )
    )
    arriving = F.sum("expected_cases").over(Window.partitionBy("dest_code", "week"))
    return weekly.withColumn("share", nonzero_ratio("expected_cases", arriving))


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

CASE_SERIES_SQL = """
WITH d AS (
    SELECT country_region, report_date AS date,
           SUM(COALESCE(cumulative, 0)) FILTER (WHERE measure = 'confirmed') AS confirmed,
           SUM(COALESCE(cumulative, 0)) FILTER (WHERE measure = 'deaths') AS deaths,
           SUM(COALESCE(cumulative, 0)) FILTER (WHERE measure = 'recovered') AS recovered
    FROM case_reports GROUP BY ALL
),
l AS (
    SELECT *, confirmed - lag(confirmed) OVER w AS dc, deaths - lag(deaths) OVER w AS dd
    FROM d WINDOW w AS (PARTITION BY country_region ORDER BY date)
)
SELECT country_region, date, CAST(confirmed AS BIGINT) AS confirmed, CAST(deaths AS BIGINT) AS deaths,
       CAST(recovered AS BIGINT) AS recovered,
       CAST(CASE WHEN dc >= 0 THEN dc END AS BIGINT) AS new_cases,
       CAST(CASE WHEN dd >= 0 THEN dd END AS BIGINT) AS new_deaths
FROM l
"""

DAILY_INCREMENTS_SQL = """
SELECT country_region, province_state, measure, report_date, cumulative,
       CAST(CASE WHEN cumulative - prev >= 0 THEN cumulative - prev END AS BIGINT) AS increment
FROM (
    SELECT *, lag(cumulative) OVER (PARTITION BY country_region, province_state, measure ORDER BY report_date) AS prev
    FROM (
        SELECT country_region, province_state, measure, report_date, CAST(SUM(cumulative) AS BIGINT) AS cumulative
        FROM case_reports GROUP BY ALL
    )
)
"""

CASE_RATES_SQL = f"""
WITH a AS (
    SELECT key_text, code FROM (
        SELECT key_text, code, row_number() OVER (PARTITION BY key_text ORDER BY entry_no DESC) AS rn
        FROM lookups WHERE list_name = 'case_alias'
    ) WHERE rn = 1
),
s AS (
    SELECT a.code AS country_code, c.date,
           CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
           CAST(SUM(recovered) AS BIGINT) AS recovered, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
           CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
    FROM ({CASE_SERIES_SQL}) c JOIN a ON c.country_region = a.key_text
    WHERE a.code IS NOT NULL GROUP BY ALL
)
SELECT s.*,
       CASE WHEN k.population_2020 <> 0 THEN 10000.0 * s.confirmed / k.population_2020 END AS cases_per_10k,
       CASE WHEN k.population_2020 <> 0 THEN 100000.0 * s.new_cases / k.population_2020 END AS new_cases_per_100k,
       CASE WHEN k.population_2020 <> 0 THEN 1000000.0 * s.new_deaths / k.population_2020 END AS new_deaths_per_1m
FROM s JOIN countries k ON s.country_code = k.code_2 AND k.population_2020 IS NOT NULL
"""

UNMAPPED_CASE_NAMES_SQL = """
WITH u AS (
    SELECT * FROM case_reports
    WHERE country_region NOT IN (SELECT key_text FROM lookups WHERE list_name = 'case_alias')
),
l AS (SELECT country_region, count(*) AS rows, max(report_date) AS last_date FROM u GROUP BY ALL)
SELECT l.country_region, l.rows, l.last_date,
       CAST(COALESCE((SELECT SUM(COALESCE(cumulative, 0)) FROM u
                      WHERE u.country_region = l.country_region AND u.report_date = l.last_date
                        AND u.measure = 'confirmed'), 0) AS BIGINT) AS confirmed
FROM l
"""


def _imported_case_risk_sql() -> str:
    from flightpulse.plans.bookings import BOOKINGS_BY_TRAVEL_DATE_SQL

    return f"""
WITH c AS ({CASE_RATES_SQL}),
t AS (SELECT * FROM ({BOOKINGS_BY_TRAVEL_DATE_SQL}) WHERE orig_code <> dest_code AND pax <> 0),
r AS (
    SELECT k.orig_code, k.travel_date, SUM(new_cases_per_100k) AS rate FROM (SELECT DISTINCT orig_code, travel_date FROM t) k
    JOIN c ON c.country_code = k.orig_code AND c.date BETWEEN k.travel_date - 14 AND k.travel_date - 1 GROUP BY ALL
),
w AS (
    SELECT t.orig_code, dest_code, CAST(date_trunc('week', t.travel_date) AS DATE) AS week, CAST(SUM(pax) AS BIGINT) AS passengers,
           CAST(COALESCE(SUM(pax) FILTER (WHERE rate IS NOT NULL), 0) AS BIGINT) AS rated_passengers, SUM(pax * rate / 100000) AS expected_cases
    FROM t LEFT JOIN r ON r.orig_code = t.orig_code AND r.travel_date = t.travel_date GROUP BY ALL
)
SELECT *, expected_cases / nullif(SUM(expected_cases) OVER (PARTITION BY dest_code, week), 0) AS share FROM w
"""


IMPORTED_CASE_RISK_SQL = _imported_case_risk_sql()
