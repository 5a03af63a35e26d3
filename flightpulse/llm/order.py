"""Reading documents in the order of their ids, each before the next one, with one shuffle of the texts."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.operators.geography import estimated_bytes

# Stands for a null id, which comes last.
NO_ID = -(2**63)


# Stored bytes of documents that one range should hold at most, and the least number of ranges.
RANGE_BYTES = 2**29
LEAST_RANGES = 200


def descending(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``place, text, part, guest``: ranges of ids, each sorted in one partition in descending order.

    ``place`` is the id, or :data:`NO_ID`.  The document after a range's last one
    belongs to another range; it is also sent here, at the end, as a guest.
    After the last document of all comes the first.  Equal ids are ordered by a hash of the text.
    The number of ranges grows with the stored size of the documents unless ``parts`` gives it.
    """
    parts = parts or max(LEAST_RANGES, estimated_bytes(docs) // RANGE_BYTES)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    quantiles = F.percentile_approx("place", [i / parts for i in range(1, parts)], max(10_000, 10 * parts)) if parts > 1 else F.array()
    # Doubles keep the order of ids; ids too close to tell apart share a range.
    cuts = sorted({float(cut) for cut in rows.agg(quantiles.alias("cuts")).first()["cuts"] or []})
    below = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="below")
    ranged = below.transform(rows.withColumn("at", F.col("place").cast("double")))
    ranged = ranged.select("place", "text", (F.lit(len(cuts)) - F.col("below")).cast("int").alias("part"))
    tops = sorted((r["part"], r["top"]) for r in ranged.groupBy("part").agg(F.max("place").alias("top")).collect())
    # One row per range: where its first document is a guest.
    guests = docs.sparkSession.createDataFrame([(top, tops[i - 1][0]) for i, (_, top) in enumerate(tops)], "top long, host int")
    own = F.struct("part", F.lit(False).alias("guest"))
    also = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    hosts = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, also))
    sent = ranged.join(F.broadcast(guests), F.col("place") == F.col("top"), "left").withColumn("to", F.explode(hosts))
    sent = sent.select("place", "text", "to.part", "to.guest")
    return sent.repartition(max(len(tops), 1), "part").sortWithinPartitions("part", "guest", F.desc("place"), F.xxhash64("text"))
