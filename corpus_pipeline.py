"""From raw documents to tokens: reject toxic texts, drop near-duplicates and repeated passages, mix sources, encode.

Each stage is a function of ``(spark, docs, root)``; ``root`` is the folder of
the corpus tables.  A stage sees only what the one before it kept.  All stages
but the last return the columns of ``docs``, whatever else these are called.

Defined cases: null and empty texts are not toxic, are nobody's near-duplicate, have nothing
to cut and no tokens, and each stays once.  Of repeated documents one stays.  An empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.llm import bpe, minhash, mixture, repeats, toxicity
from flightpulse.llm.jobs import vocabulary_path
from flightpulse.llm.tables import read, small_batches
from flightpulse.sources.tables import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    small_batches(spark)
    model = toxicity.learn(docs, read(spark, root, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares at least 80% of its shingles of five words."""
    small_batches(spark)
    return minhash.deduplicated(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur more than once; characters cut in half become U+FFFD."""
    small_batches(spark)
    # Columns that are called like the findings stand aside meanwhile.
    aside = {c: f"{c} of the document" for c in repeats.FOUND if c in docs.columns}
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    rest = repeats.without_repeats(docs.withColumnsRenamed(aside)).withColumn("text", text).drop(*repeats.FOUND)
    back = rest.withColumnsRenamed({new: old for old, new in aside.items()})
    return back.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights want them: not at all, once or twice."""
    copies = mixture.mix(docs).select("row", "copies").dropDuplicates(["row"])
    taken = docs.select(F.struct("*").alias("doc"), mixture.row_key().alias("row")).join(copies, "row")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the tokens of their texts as ``ids``, or as ``token_ids`` where they have ``ids`` already."""
    small_batches(spark)
    return bpe.with_tokens(docs, bpe.read_vocabulary(vocabulary_path()), "token_ids" if "ids" in docs.columns else "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each result stored before the next stage reads it."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
