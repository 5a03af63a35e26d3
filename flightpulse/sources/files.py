"""Readers for raw landed feed files (headered CSV and tab-separated delta files).

The jobs take Parquet tables; these readers turn raw feed drops into such
DataFrames.  Columns are matched by header name, never by position: folders are
read by each file's own header, and :func:`read_table` fails on a file whose
columns are reordered instead of silently swapping values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_name(name: str) -> str:
    """Canonical column name: trimmed, spaces as ``_`` (the feeds write both)."""
    return re.sub(r"\s+", "_", name.strip())


def read_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read headered CSV files with an explicit schema; ``NA`` stays a value, not a NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("nullValue", "")
        .csv(path)
    )


def read_deltas(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    prefix: str = "Tickets_purchased",
    sep: str = "\t",
) -> DataFrame:
    """Read the delta files named ``<prefix>*`` in ``folder`` with their file name as ``source_file``.

    ``schema`` names the columns as the files' headers write them after
    :func:`header_name` (spaces and ``_`` are equivalent).  Each file is read by
    its own header; a column that a file lacks is NULL, one outside ``schema`` is left out.
    """
    rows = read_folder(spark, folder, glob=f"{prefix}*", sep=sep)
    wanted = [(header_name(f.name), f.dataType) for f in schema.fields]
    return rows.select(
        *[(F.col(n).try_cast(kind) if n in rows.columns else F.lit(None).cast(kind)).alias(n) for n, kind in wanted], "source_file"
    )


def plain_path(c) -> Column:
    """A file path as written on disk, from the URL-encoded form Spark reports."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``file_path, header`` of every file in ``folder``: the first line of each file.

    Found by a distributed scan: the split that starts at byte 0 of a file
    reads its first line first, so the smallest row id of that split is the
    header.  Only one short row per file comes back.
    """
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder)
        .select(
            F.col("value"),
            plain_path(F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        .where(F.col("block_start") == 0)
    )
    first = lines.groupBy("file_path").agg(F.min_by("value", "row_id").alias("header"))
    return first


def read_folder(
    spark: SparkSession,
    folder: str,
    exclude=(),
    aliases: dict[str, str] | None = None,
    glob: str = "*.csv",
    sep: str = ",",
) -> DataFrame:
    """Read every CSV file of ``folder`` by its own header and stack them by column name.

    Files are grouped by header layout; each layout is one CSV scan, and the
    scans are unioned by name (columns a layout lacks are NULL).  ``aliases``
    renames header columns (``{"number_of_request": "number_of_requests"}``);
    files whose name is in ``exclude`` are skipped.  Headers are plain
    names separated by ``sep`` (none within quotes).  Values are read as text;
    cast them once stacked.
    """
    aliases = aliases or {}
    heads = file_headers(spark, folder, glob).withColumn(
        "file_name", F.element_at(F.split("file_path", "/"), -1)
    )
    if exclude:
        heads = heads.where(~F.col("file_name").isin(*exclude))
    layouts = heads.groupBy("header").agg(F.collect_list("file_path").alias("files"))
    frames = []
    for layout in layouts.toLocalIterator():
        names = [aliases.get(header_name(c), header_name(c)) for c in layout["header"].split(sep)]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        frame = (
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", sep)
            .option("enforceSchema", True)
            .option("nullValue", "")
            .csv(layout["files"])
            .withColumn("source_file", F.element_at(F.split(plain_path(F.input_file_name()), "/"), -1))
        )
        frames.append(frame)
    if not frames:
        raise ValueError(f"no files to read in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
