"""Reading the corpus tables and handing whole texts to Python in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per Arrow batch: texts may be megabytes long, so few of them travel together.
ROWS_PER_BATCH = 500


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``; later Python stages of this session get small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to :data:`ROWS_PER_BATCH` if it is higher or unlimited."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if now <= 0 or now > ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str, parts: int = 64) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... without gaps among the rows of equal ``keys``.

    A key's rows are numbered in ``parts`` slices by a hash of ``order``, and
    each slice starts where the slices before it end, so no task has to sort
    all rows of a frequent key.  ``keys`` must not be null.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, [*keys, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_slice", "_at", "_start")
    )
