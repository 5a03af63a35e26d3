"""Flight searches: curated search fact, location resolution and search demand.

Searches arrive as CSV files of request counts keyed by request day, point of
sale and origin/destination location codes (airports or multi-airport
cities).  Codes resolve to countries through the small locations dimension,
which is broadcast; the search fact itself is only shuffled once, by the
aggregation key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import (
    month_start,
    ordered_codes,
    valid_yyyymmdd_to_date,
    week_start,
    yyyymmdd_month_index,
    yyyymmdd_valid,
)
from flightpulse.operators.geography import resolve_locations, with_travel_type

# The one search file that repeats older data and is left out of the fact.
BACKFILL_FILE = "historical_backfill.csv"
SEARCH_COLUMNS = (
    "source_file",
    "pos",
    "date_request",
    "request_outbound_date",
    "request_origin",
    "request_destination",
    "number_of_requests",
)


def complete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any search column."""
    cond = F.lit(True)
    for c in SEARCH_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def search_files(searches: DataFrame, exclude: str = BACKFILL_FILE) -> DataFrame:
    return searches.where(F.col("source_file") != exclude)


def search_rejection_reason() -> F.Column:
    missing = F.lit(False)
    for c in SEARCH_COLUMNS:
        missing = missing | F.col(c).isNull()
    return F.when(missing, F.lit("null_column"))


def kept_search_rows(searches: DataFrame, exclude: str = BACKFILL_FILE) -> DataFrame:
    """Complete rows of the search files with typed dates and a travel month in the horizon.

    The horizon keeps travel months from the first day of the request month
    up to the request day plus one calendar year.
    """
    # The horizon in month numbers: the outbound month lies from the request
    # month to twelve months later (its first day is then never after the
    # request day plus one calendar year).  Integer tests keep the filter cheap.
    req, out = F.col("date_request"), F.col("request_outbound_date")
    horizon = (
        yyyymmdd_valid(req)
        & yyyymmdd_valid(out)
        & (yyyymmdd_month_index(out) - yyyymmdd_month_index(req)).between(0, 12)
    )
    rows = complete(search_files(searches, exclude)).where(horizon)
    return rows.select(
        "pos",
        "request_origin",
        "request_destination",
        "number_of_requests",
        valid_yyyymmdd_to_date("date_request").alias("request_date"),
        valid_yyyymmdd_to_date("request_outbound_date").alias("outbound_date"),
    ).withColumn("travel_month", month_start("outbound_date"))


SEARCH_FACT_KEY = ["request_date", "pos", "request_origin", "request_destination", "travel_month"]


def curated_search_fact(searches: DataFrame, exclude: str = BACKFILL_FILE) -> DataFrame:
    """Requests per request day, POS, origin and destination code and travel month."""
    return (
        kept_search_rows(searches, exclude)
        .groupBy(*SEARCH_FACT_KEY)
        .agg(F.sum("number_of_requests").alias("requests"))
    )


def quarantined_searches(searches: DataFrame, exclude: str = BACKFILL_FILE) -> DataFrame:
    """Search rows of the ingested files that miss a column value."""
    return (
        search_files(searches, exclude)
        .withColumn("reason", search_rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def location_resolution(searches: DataFrame, locations: DataFrame) -> DataFrame:
    """Complete search rows with origin and destination codes mapped to countries."""
    rows = complete(searches).select(
        "pos", "date_request", "request_origin", "request_destination", "number_of_requests"
    )
    return resolve_locations(rows, locations, {"request_origin": "orig_code", "request_destination": "dest_code"})


def resolved_search_rows(searches: DataFrame, locations: DataFrame) -> DataFrame:
    """Kept search rows with both ends resolved to countries (unresolved ends dropped)."""
    rows = resolve_locations(
        kept_search_rows(searches),
        locations,
        {"request_origin": "orig_code", "request_destination": "dest_code"},
    )
    return rows.where(F.col("orig_code").isNotNull() & F.col("dest_code").isNotNull())


SEARCH_KEY = ["request_date", "pos", "orig_code", "dest_code", "travel_month"]
ROUTE_DAY = ["request_date", "orig_code", "dest_code"]


def search_demand(
    searches: DataFrame, locations: DataFrame, countries: DataFrame, by_market: bool = False, key: list[str] = SEARCH_KEY
) -> DataFrame:
    """Requests per request day, POS, country route and travel month (or another ``key`` with the route), with names and travel type.

    ``by_market`` gives them per request day and market (``code_1``, ``code_2``) instead.
    """
    rows = resolved_search_rows(searches, locations)
    if by_market:
        key = ROUTE_DAY
        rows = rows.withColumns(dict(zip(key[1:], ordered_codes(*key[1:]), strict=True)))
    summed = rows.groupBy(*key).agg(F.sum("number_of_requests").alias("requests"))
    out = with_travel_type(summed, countries, "orig_code", "dest_code", names=("orig_name", "dest_name"))
    out = out.select(*key, "requests", "orig_name", "dest_name", "travel_type")
    return out.withColumnsRenamed({"orig_code": "code_1", "dest_code": "code_2"}) if by_market else out


def search_lead_time(searches: DataFrame, locations: DataFrame) -> DataFrame:
    """Requests by days and weeks to departure, outbound week and request month, per route."""
    rows = resolved_search_rows(searches, locations)
    days = F.datediff("outbound_date", "request_date")
    return (
        rows.groupBy(
            "pos",
            "orig_code",
            "dest_code",
            days.alias("days_to_departure"),
            week_start("outbound_date").alias("outbound_week"),
            F.date_format("request_date", "yyyyMM").alias("request_month"),
        )
        .agg(F.sum("number_of_requests").alias("requests"))
        .withColumn("weeks_to_departure", (F.col("days_to_departure") / 7).cast("int") + 1)
        .select(
            "pos",
            "orig_code",
            "dest_code",
            "days_to_departure",
            "weeks_to_departure",
            "outbound_week",
            "request_month",
            "requests",
        )
    )


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.

# Search rows of the ingested files with no NULL column, typed, within the travel-month horizon.
KEPT_SEARCH_ROWS_SQL = """
SELECT * FROM (
    SELECT pos, request_origin, request_destination, number_of_requests,
           CAST(try_strptime(CAST(date_request AS VARCHAR), '%Y%m%d') AS DATE) AS request_date,
           CAST(try_strptime(CAST(request_outbound_date AS VARCHAR), '%Y%m%d') AS DATE) AS outbound_date
    FROM flight_searches
    WHERE source_file <> 'historical_backfill.csv'
      AND pos IS NOT NULL AND date_request IS NOT NULL AND request_outbound_date IS NOT NULL
      AND request_origin IS NOT NULL AND request_destination IS NOT NULL AND number_of_requests IS NOT NULL
)
WHERE CAST(date_trunc('month', outbound_date) AS DATE) >= CAST(date_trunc('month', request_date) AS DATE)
  AND CAST(date_trunc('month', outbound_date) AS DATE) <= CAST(request_date + INTERVAL 1 YEAR AS DATE)
"""

SEARCH_FILE_INGEST_SQL = f"""
SELECT request_date, pos, request_origin, request_destination,
       CAST(date_trunc('month', outbound_date) AS DATE) AS travel_month,
       CAST(SUM(number_of_requests) AS BIGINT) AS requests
FROM ({KEPT_SEARCH_ROWS_SQL}) GROUP BY ALL
"""

# Location code to country: the airport wins over a city; NULL codes match nothing.
LOCATION_COUNTRIES_SQL = """
SELECT code, COALESCE(min(iso_country) FILTER (WHERE kind = 'airport'),
                      min(iso_country) FILTER (WHERE kind = 'city')) AS country
FROM locations WHERE code IS NOT NULL GROUP BY code
"""

LOCATION_RESOLUTION_SQL = f"""
WITH l AS ({LOCATION_COUNTRIES_SQL})
SELECT s.pos, s.date_request, s.request_origin, s.request_destination, s.number_of_requests,
       o.country AS orig_code, d.country AS dest_code
FROM flight_searches s
LEFT JOIN l o ON s.request_origin = o.code
LEFT JOIN l d ON s.request_destination = d.code
WHERE s.source_file IS NOT NULL AND s.pos IS NOT NULL AND s.date_request IS NOT NULL
  AND s.request_outbound_date IS NOT NULL AND s.request_origin IS NOT NULL
  AND s.request_destination IS NOT NULL AND s.number_of_requests IS NOT NULL
"""

RESOLVED_SEARCH_ROWS_SQL = f"""
SELECT k.*, o.country AS orig_code, d.country AS dest_code
FROM ({KEPT_SEARCH_ROWS_SQL}) k
JOIN ({LOCATION_COUNTRIES_SQL}) o ON k.request_origin = o.code
JOIN ({LOCATION_COUNTRIES_SQL}) d ON k.request_destination = d.code
WHERE o.country IS NOT NULL AND d.country IS NOT NULL
"""

SEARCH_DEMAND_SQL = f"""
SELECT s.*, co.country AS orig_name, cd.country AS dest_name,
       CASE WHEN s.orig_code = s.dest_code THEN 'Domestic'
            WHEN co.region IS NOT NULL AND co.region = cd.region THEN 'Continental'
            ELSE 'Intercontinental' END AS travel_type
FROM (
    SELECT request_date, pos, orig_code, dest_code, CAST(date_trunc('month', outbound_date) AS DATE) AS travel_month,
           CAST(SUM(number_of_requests) AS BIGINT) AS requests
    FROM ({RESOLVED_SEARCH_ROWS_SQL}) GROUP BY ALL
) s
LEFT JOIN countries co ON s.orig_code = co.code_2
LEFT JOIN countries cd ON s.dest_code = cd.code_2
"""

SEARCH_LEAD_TIME_SQL = f"""
SELECT pos, orig_code, dest_code, days_to_departure,
       CAST(trunc(days_to_departure / 7) AS INTEGER) + 1 AS weeks_to_departure,
       outbound_week, request_month, CAST(SUM(number_of_requests) AS BIGINT) AS requests
FROM (
    SELECT *, CAST(outbound_date - request_date AS INTEGER) AS days_to_departure,
           CAST(date_trunc('week', outbound_date) AS DATE) AS outbound_week,
           strftime(request_date, '%Y%m') AS request_month
    FROM ({RESOLVED_SEARCH_ROWS_SQL})
)
GROUP BY pos, orig_code, dest_code, days_to_departure, outbound_week, request_month
"""
