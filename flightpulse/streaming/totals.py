"""Running totals over feed files as they land (Structured Streaming).

Delta and search files land in a folder over time.  A file stream picks up
each new file once (the checkpoint records which files each micro-batch
read), a stateful aggregation keeps running totals per month and point of
sale, and every micro-batch upserts the changed totals into a versioned sink
table.  There is no watermark: a file that lands weeks late still adds to its
month, as the batch result does.  The running state holds one row per month
and point of sale, so it stays small however much data flows through.

``trigger(availableNow=True)`` processes everything landed so far and stops,
so the same job serves scheduled catch-up runs; a restart resumes from the
checkpoint without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.functions.columns import horizon_reason, month_start
from flightpulse.plans.bookings import DELTA_PREFIX
from flightpulse.functions.columns import yyyymmdd_to_date
from flightpulse.plans.searches import BACKFILL_FILE, SEARCH_COLUMNS
from flightpulse.sources.store import merge_by_key, read_current


def ticket_totals(rows: DataFrame) -> DataFrame:
    """Booking totals per purchase month and POS (works on a batch or a stream)."""
    kept = rows.where(
        F.col("source_file").startswith(DELTA_PREFIX)
        & horizon_reason("purchase_date", "travel_date").isNull()
        & F.col("country_of_sale").isNotNull()
    )
    return kept.groupBy(month_start("purchase_date").alias("purchase_month"), "country_of_sale").agg(
        F.sum(F.coalesce(F.col("pax"), F.lit(0))).cast("long").alias("pax"), F.count(F.lit(1)).alias("rows")
    )


def search_totals(rows: DataFrame) -> DataFrame:
    """Search request totals per request month and POS (works on a batch or a stream)."""
    complete = F.col("source_file") != BACKFILL_FILE
    for c in SEARCH_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (
        rows.where(complete)
        .groupBy(month_start(yyyymmdd_to_date("date_request")).alias("request_month"), "pos")
        .agg(F.sum("number_of_requests").alias("requests"))
    )


def run_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    schema,
    totals,
    keys: list[str],
    checkpoint_dir: str,
    sink_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream every file landed under ``landing_dir`` into running totals upserted into ``sink_dir``.

    A micro-batch may be bounded by its number of files or by their size, not by both.  The size suits
    feeds of many small files, since every micro-batch reads and writes the whole running state.
    Returns the sink table after the stream has caught up.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    stream = totals(reader.parquet(landing_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the changed totals twice; kept, they are computed once.
        batch.persist()
        merge_by_key(batch.sparkSession, batch, sink_dir, keys, scope=F.lit(False), version=batch_id + 1)
        batch.unpersist()

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = read_current(spark, sink_dir)
    if out is None:
        raise RuntimeError(f"no totals were committed to {sink_dir}")
    return out


def ticket_stream_totals(
    spark: SparkSession, landing_dir: str, schema, checkpoint_dir: str, sink_dir: str, files_per_batch=None, bytes_per_batch=None
) -> DataFrame:
    """Running booking totals per purchase month and POS over landed delta files."""
    return run_totals_stream(
        spark, landing_dir, schema, ticket_totals, ["purchase_month", "country_of_sale"], checkpoint_dir, sink_dir, files_per_batch, bytes_per_batch
    )


def search_stream_totals(
    spark: SparkSession, landing_dir: str, schema, checkpoint_dir: str, sink_dir: str, files_per_batch=None, bytes_per_batch=None
) -> DataFrame:
    """Running search totals per request month and POS over landed search files."""
    return run_totals_stream(
        spark, landing_dir, schema, search_totals, ["request_month", "pos"], checkpoint_dir, sink_dir, files_per_batch, bytes_per_batch
    )


# Reference SQL (DuckDB dialect) of the totals a stream ends with, over the whole feed tables.

TICKET_STREAM_TOTALS_SQL = """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, country_of_sale,
       CAST(SUM(COALESCE(pax, 0)) AS BIGINT) AS pax, count(*) AS rows
FROM ticket_deltas
WHERE starts_with(source_file, 'Tickets_purchased') AND country_of_sale IS NOT NULL
  AND travel_date IS NOT NULL AND travel_date < DATE '2100-01-01' AND travel_date >= purchase_date
  AND travel_date <= CAST(purchase_date + INTERVAL 1 YEAR AS DATE)
GROUP BY ALL
"""

SEARCH_STREAM_TOTALS_SQL = """
SELECT CAST(date_trunc('month', CAST(try_strptime(CAST(date_request AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS request_month,
       pos, CAST(SUM(number_of_requests) AS BIGINT) AS requests
FROM flight_searches
WHERE source_file <> 'historical_backfill.csv' AND pos IS NOT NULL AND date_request IS NOT NULL
  AND request_outbound_date IS NOT NULL AND request_origin IS NOT NULL AND request_destination IS NOT NULL
  AND number_of_requests IS NOT NULL
GROUP BY ALL
"""
