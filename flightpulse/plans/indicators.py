"""Economic indicators from SDMX-JSON payloads: employment, leading indicator, prices.

Each source lands as snapshots of one SDMX cube.  The current snapshot is
decoded to one row per series and month, adjusted per source, stacked, and
given the values one and twelve rows earlier in its series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.operators.geography import small
from flightpulse.operators.timeseries import with_row_lags
from flightpulse.sources import payloads as P

SERIES_KEY = ["source", "country", "subject", "measure"]
LAGS = {"value_lst": 1, "value_lst_yr": 12}
# Price measures kept from the price cube.
PRICE_MEASURES = ("Index 2015=100", "Level, rate or national currency, s.a.")
# Measure name given to the leading indicator, which carries none.
LEADING_MEASURE = "Index 2015=100"


def indicator_lags(payloads: DataFrame) -> DataFrame:
    """Each value of the newest snapshot per source with the values 1 and 12 rows earlier."""
    decoded = P.sdmx_decode(P.newest_snapshot(payloads.where(F.col("source").startswith("sdmx_"))))
    rows = decoded.select(*SERIES_KEY, "month", "value")
    return with_row_lags(rows, SERIES_KEY, "month", "value", LAGS)


def economic_indicators(
    payloads: DataFrame,
    countries: DataFrame,
    as_of: dt.date = P.DEFAULT_AS_OF,
    exclude_countries=(),
    exclude_subjects=(),
    country_recodes: dict[str, str] | None = None,
) -> DataFrame:
    """Monthly employment, leading indicator and price series per country.

    Employment becomes ``100 - value``; the leading indicator gets the
    measure ``Index 2015=100``; prices keep two measures.  Optional country
    and subject exclusions and country-name recodes apply before the lags.
    Rows keep only countries whose name is a canonical country name.
    """
    current = P.snapshot_as_of(payloads.where(F.col("source").startswith("sdmx_")), as_of)
    rows = P.sdmx_decode(current)
    source = F.col("source")
    value = F.when(source == "sdmx_employment", F.lit(100.0) - F.col("value")).otherwise(F.col("value"))
    measure = F.when(source == "sdmx_leading", F.lit(LEADING_MEASURE)).otherwise(F.col("measure"))
    rows = rows.select("source", "country", "subject", measure.alias("measure"), "month", value.alias("value"))
    rows = rows.where(
        source.isin("sdmx_employment", "sdmx_leading")
        | ((source == "sdmx_prices") & F.col("measure").isin(*PRICE_MEASURES))
    )
    if exclude_countries:
        rows = rows.where(~F.coalesce(F.col("country").isin(*exclude_countries), F.lit(False)))
    if exclude_subjects:
        rows = rows.where(~F.coalesce(F.col("subject").isin(*exclude_subjects), F.lit(False)))
    if country_recodes:
        m = F.create_map(*[x for k, v in country_recodes.items() for x in (F.lit(k), F.lit(v))])
        rows = rows.withColumn("country", F.coalesce(F.try_element_at(m, F.col("country")), F.col("country")))
    lagged = with_row_lags(rows, ["country", "subject", "measure"], "month", "value", LAGS)
    names = countries.select(
        F.col("country").alias("_name"), F.col("code_2").alias("country_code"), F.col("code_3").alias("country_code3")
    )
    joined = lagged.join(small(names), lagged.country == names._name, "inner")
    return joined.select(
        "source", "country", "country_code", "country_code3", "subject", "measure", "month", "value", "value_lst", "value_lst_yr"
    )


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

INDICATOR_LAGS_SQL = f"""
WITH d AS (
    SELECT * FROM ({P.SDMX_DECODE_SQL}) x
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_payloads l WHERE l.source = x.source)
)
SELECT source, country, subject, measure, month, value,
       lag(value, 1) OVER w AS value_lst, lag(value, 12) OVER w AS value_lst_yr
FROM d WINDOW w AS (PARTITION BY source, country, subject, measure ORDER BY month)
"""

ECONOMIC_INDICATORS_SQL = f"""
WITH cur AS (
    SELECT * FROM ({P.SDMX_DECODE_SQL}) x
    WHERE snapshot_date = (
        SELECT max(snapshot_date) FROM landed_payloads l
        WHERE l.source = x.source AND l.snapshot_date BETWEEN DATE '2021-06-30' - INTERVAL 59 DAY AND DATE '2021-06-30'
    )
),
adj AS (
    SELECT source, country, subject,
           CASE WHEN source = 'sdmx_leading' THEN 'Index 2015=100' ELSE measure END AS measure, month,
           CASE WHEN source = 'sdmx_employment' THEN 100 - value ELSE value END AS value
    FROM cur
    WHERE source IN ('sdmx_employment', 'sdmx_leading')
       OR (source = 'sdmx_prices' AND measure IN ('Index 2015=100', 'Level, rate or national currency, s.a.'))
),
lagged AS (
    SELECT *, lag(value, 1) OVER w AS value_lst, lag(value, 12) OVER w AS value_lst_yr
    FROM adj WINDOW w AS (PARTITION BY country, subject, measure ORDER BY month)
)
SELECT l.source, l.country, c.code_2 AS country_code, c.code_3 AS country_code3, l.subject, l.measure, l.month,
       l.value, l.value_lst, l.value_lst_yr
FROM lagged l JOIN countries c ON l.country = c.country
"""
