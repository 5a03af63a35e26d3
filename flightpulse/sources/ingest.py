"""File-ledger ingest of landed feed files into curated fact tables.

Feeds land as files; each row carries its ``source_file``.  An ingest run
takes the files not yet recorded in the ledger, writes their kept rows
(aggregated per file batch) to the fact folder partitioned by month, writes
rejected rows with a reason to the quarantine folder, and only then records
the batch's files in the ledger.  Fact and quarantine rows of a batch live
under ``batch=<id>``; readers take only batches the ledger names, so a run
that stops midway leaves nothing visible and the next run redoes its files.
Every file is counted exactly once, however often the job runs.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.operators.geography import small
from flightpulse.sources.tables import Files


def ledger(spark: SparkSession, target: str) -> DataFrame | None:
    """``source_file, batch`` of every committed file, or None before the first run."""
    files = Files(spark)
    folder = f"{target}/ledger"
    # One folder per batch: it counts once Spark's commit marker is there, so a stopped write records nothing.
    done = [f"{folder}/{name}" for name in files.children(folder) if files.exists(f"{folder}/{name}/_SUCCESS")]
    return spark.read.parquet(*done) if done else None


def ingest_files(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    keep: Callable[[DataFrame], DataFrame],
    reject: Callable[[DataFrame], DataFrame],
    month_col: str,
) -> str | None:
    """Ingest the files of ``rows`` that the ledger does not hold yet; returns the batch id.

    ``keep`` turns raw rows into the batch's fact rows (with ``month_col``
    for partitioning); ``reject`` gives the rejected rows with a reason.
    """
    done = ledger(spark, target)
    new_rows = rows if done is None else rows.join(small(done.select("source_file")), "source_file", "left_anti")
    files = new_rows.select("source_file").distinct()
    if files.isEmpty():
        return None
    batch = uuid.uuid4().hex
    (
        keep(new_rows)
        .write.mode("overwrite")
        .partitionBy(month_col)
        .parquet(f"{target}/fact/batch={batch}")
    )
    reject(new_rows).write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch}")
    files.withColumn("batch", F.lit(batch)).write.parquet(f"{target}/ledger/{batch}")
    return batch


def committed(spark: SparkSession, target: str, part: str) -> DataFrame | None:
    """Rows of ``part`` (``fact`` or ``quarantine``) from committed batches only."""
    done = ledger(spark, target)
    if done is None or not Files(spark).exists(f"{target}/{part}"):
        return None
    rows = spark.read.option("basePath", f"{target}/{part}").parquet(f"{target}/{part}")
    batches = done.select("batch").distinct()
    return rows.join(small(batches), "batch", "left_semi").drop("batch")


def committed_sums(spark: SparkSession, target: str, key: list[str], amount: str, month_col: str) -> DataFrame | None:
    """``amount`` per ``key`` over all committed batches of a fact that holds each key once per batch.

    The key must determine the month.  Months that only one batch holds are then complete as they are
    stored; the others are summed again.
    """
    fact = committed(spark, target, "fact")
    if fact is None:
        return None
    # Files lie in <batch folder>/<month folder>/.
    folders = {tuple(path.split("/")[-3:-1]) for path in fact.inputFiles()}
    batches = Counter(month for _, month in folders if month.startswith(f"{month_col}="))
    alone = [month.removeprefix(f"{month_col}=") for month, n in batches.items() if n == 1]
    if len(alone) == len(batches):
        return fact.select(*key, amount)
    complete = F.coalesce(F.col(month_col).cast("string").isin(alone), F.lit(False))
    summed = fact.where(~complete).groupBy(*key).agg(F.sum(amount).cast("long").alias(amount))
    return fact.where(complete).select(*key, amount).unionByName(summed)
