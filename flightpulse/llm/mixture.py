"""Mixing the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words.  Document rates (expected copies,
between 0 and ``most`` copies) stay as close as possible, in entropy, to equal
rates while their words meet the target.  The convex dual has one multiplier
per source: ``rate = most / (1 + exp(-multiplier * size))``, an exponential
tilt of the odds.  Newton steps on the dual run as grouped sums over the
distinct sizes of all sources at once.

Rates become whole copies from the longest documents to the shortest, each
size carrying over what the longer ones rounded away, so a source ends within
about half a short document of its target.

Defined cases: a null or blank text has size 0 and is kept once; a null source
is a source of its own, ordered last; an empty table gives no rows.  Repeated
rows are documents of their own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.llm.tables import numbered
from flightpulse.sources.tables import materialize

NO_WORD = r"[\x20\x09-\x0D]+"


def row_key() -> Column:
    """Identifies a document.  Rows that agree in it may swap their copies."""
    return F.xxhash64("doc_id", "source", "text")


def words_in(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    # With runs of white space as one space, words are one more than the spaces between them.
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), NO_WORD, " "))
    spaces = F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))
    return F.when(plain == "", 0).otherwise(spaces + 1).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source, unnamed, source_size``).

    The sources share ``share`` times all sizes by weight.  A source stops at
    ``most`` times its size and the others share its excess.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy("unnamed", "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights))).withColumns(
        {"cap": F.lit(float(most)) * F.col("source_size"), "pool": F.lit(float(share)) * F.sum("source_size").over(everything)}
    )
    # Sources fill up in the order of cap / weight.  `level` is the words per weight if this source and all after it stay open.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "unnamed", "source")
    full_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("pool") - full_before) / open_weight)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select(
        "source", "unnamed", "source_size", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target")
    )


def rate(multiplier: Column, size: Column, most: int) -> Column:
    """Expected copies of a document; ``size`` is in mean sizes of its source."""
    return F.lit(float(most)) / (1 + F.exp(F.least(F.greatest(-multiplier * size, F.lit(-700.0)), F.lit(700.0))))


def solve(cells: DataFrame, goals: DataFrame, most: int, within: float = 1e-6, steps: int = 60) -> DataFrame:
    """``source, unnamed, multiplier, mean`` that make the expected words of each source meet its target.

    ``cells`` count the documents of each source and size.  Newton steps that
    leave the interval known to hold the solution are replaced by its middle.
    """
    # A source taken whole, ``most`` times, has no finite solution and keeps the largest multiplier.
    full = F.col("target") >= most * F.col("source_size")
    start = {"multiplier": F.when(full, F.lit(1e4)).otherwise(F.lit(0.0)), "low": F.lit(-1e4), "high": F.lit(1e4), "gap": F.lit(1.0)}
    means = cells.groupBy("source", "unnamed").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = materialize(goals.join(means, ["source", "unnamed"]).where("mean > 0").withColumns(start))
    for _ in range(steps):
        scaled = cells.join(state, ["source", "unnamed"]).withColumn("z", F.col("size") / F.col("mean"))
        own = rate(F.col("multiplier"), F.col("z"), most)
        sums = scaled.groupBy("source", "unnamed").agg(
            F.sum(own * F.col("size") * F.col("n")).alias("words"),
            F.sum(own * (1 - own / most) * F.col("z") * F.col("size") * F.col("n")).alias("slope"),
        )
        missing = F.col("target") - F.col("words")
        low = F.when(missing > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(missing > 0, F.col("high")).otherwise(F.col("multiplier"))
        newton = F.col("multiplier") + missing / F.col("slope")
        step = F.when((F.col("slope") > 0) & newton.between(low, high), newton).otherwise((low + high) / 2)
        done = full | (F.abs(missing) <= within * F.col("target"))
        state = materialize(
            state.join(sums, ["source", "unnamed"]).select(
                "source", "unnamed", "source_size", "target", "mean",
                F.when(done, F.col("multiplier")).otherwise(step).alias("multiplier"),
                low.alias("low"), high.alias("high"), F.when(done, 0.0).otherwise(F.abs(missing) / F.col("target")).alias("gap"),
            )
        )
        if not state.agg(F.max("gap")).first()[0]:
            break
    return state


def whole_copies(cells: pd.DataFrame, most: int) -> pd.DataFrame:
    """Copies for all documents of each size of one source, longest first, carrying the rounding along."""
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    carried, copies = 0.0, []
    for size, n, wanted in zip(cells["size"], cells["n"], cells["wanted"], strict=True):
        if size == 0:
            copies.append(n)
            continue
        carried += wanted * size
        take = int(min(max(round(carried / size), 0), most * n))
        carried -= take * size
        copies.append(take)
    return cells.assign(copies=copies)[["source", "unnamed", "size", "copies", "n"]]


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: int = 2) -> DataFrame:
    """``row, doc_id, source, size, source_size, target, copies`` of every row of ``docs``; see :func:`row_key`."""
    sized = materialize(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("source"),
            F.col("source").isNull().alias("unnamed"),
            words_in(F.col("text")).alias("size"),
            row_key().alias("row"),
        )
    )
    cells = materialize(sized.groupBy("source", "unnamed", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = cells.groupBy("source", "unnamed").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    goals = materialize(targets(sources, weights, share, most))
    solved = solve(cells, goals, most).select("source", "unnamed", "multiplier", "mean")
    wanted = cells.join(solved, ["source", "unnamed"], "left").withColumn(
        "wanted", F.coalesce(F.col("n") * rate(F.col("multiplier"), F.col("size") / F.col("mean"), most), F.col("n").cast("double"))
    )
    rounded = wanted.groupBy("source", "unnamed").applyInPandas(
        lambda cell: whole_copies(cell, most), "source string, unnamed boolean, size long, copies long, n long"
    )
    # Documents of one size share its copies evenly; the first ones in hash order take the remainder.
    ranked = numbered(sized, ["source", "unnamed", "size"], ["row"], "place", parts=16)
    extra = (F.col("place") < F.col("copies") % F.col("n")).cast("long")
    return (
        ranked.join(rounded, ["source", "unnamed", "size"])
        .join(goals, ["source", "unnamed"])
        .select(
            "doc_id",
            F.when(~F.col("unnamed"), F.col("source")).alias("source"),
            "row", "size", "source_size", "target",
            (F.floor(F.col("copies") / F.col("n")) + extra).alias("copies"),
        )
    )
