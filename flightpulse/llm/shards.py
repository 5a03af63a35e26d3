"""Cutting documents into shards of near equal bytes without separating equal texts.

Groups of equal texts lie in the order of their digest.  The smallest capacity
under which a greedy walk along that order needs no more than the wanted
number of shards is found by binary search; the order is then cut under that
capacity.  Shards are therefore ranges of digests: a row finds its shard by
comparing its digest with the cuts, without a join.

The walk needs group sizes in order on one machine.  Neighbouring groups are
summed into runs of about a thousandth of a shard first, so at most 1000 runs
per shard, whatever the number of documents, reach the driver.

Defined cases: a null text has no bytes and is grouped with empty texts; an
empty table gives no rows; repeated rows are documents of their own.  A group
larger than a shard's share stays whole, and that shard is larger.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.llm.tables import numbered
from flightpulse.sources.tables import materialize

RUNS_PER_SHARD = 1000


def runs(sized: DataFrame, shards: int) -> DataFrame:
    """``digest`` (the first), ``bytes`` of runs of neighbouring groups, from rows of ``digest, size``."""
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes")).withColumn("block", F.substring("digest", 1, 3))
    # Running sums within 4096 blocks of the digest order; each block starts where the blocks before it end.
    blocks = groups.groupBy("block").agg(F.sum("bytes").alias("bytes"))
    so_far = Window.orderBy("block")
    starts = blocks.select(
        "block",
        (F.sum("bytes").over(so_far) - F.col("bytes")).alias("start"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("block").orderBy("digest")
    placed = groups.withColumn("offset", F.sum("bytes").over(within) - F.col("bytes")).join(F.broadcast(starts), "block")
    run = F.floor((F.col("start") + F.col("offset")) * (shards * RUNS_PER_SHARD) / F.col("total"))
    return placed.groupBy(run.alias("run")).agg(F.min("digest").alias("digest"), F.sum("bytes").alias("bytes"))


def cuts(sizes: list[int], shards: int) -> list[int]:
    """Positions at which shards after the first begin; no shard exceeds the smallest feasible capacity."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0

    def fits(capacity: int) -> bool:
        at, used = 0, 0
        while at < len(sizes) and used < shards:
            at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
            used += 1
        return at == len(sizes)

    low, high = max(sizes, default=0), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # Shards that each position onwards needs at this capacity.
    needs = [0] * (len(sizes) + 1)
    for i in range(len(sizes) - 1, -1, -1):
        needs[i] = 1 + needs[bisect_right(ends, (ends[i - 1] if i else 0) + low)]
    out, at = [], 0
    for left in range(shards, 1, -1):
        done = ends[at - 1] if at else 0
        last = bisect_right(ends, done + low)
        goal = done + (total - done) / left
        at = min(last, bisect_right(ends, goal))
        if at < last and ends[at] - goal < goal - (ends[at - 1] if at else 0):
            at += 1
        while needs[at] > left - 1:
            at += 1
        out.append(at)
    return out


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("digest"),
        )
    )
    ordered = runs(sized, shards).orderBy("digest").collect()
    begins = [ordered[i]["digest"] for i in cuts([r["bytes"] for r in ordered], shards) if i < len(ordered)]
    number = sum((F.col("digest") >= b).cast("int") for b in begins) if begins else F.lit(0)
    placed = sized.withColumn("shard", F.lit(0) + number)
    slotted = numbered(placed, ["shard"], ["doc_id", "digest"], "slot", parts=1024)
    return slotted.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
