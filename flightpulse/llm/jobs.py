"""One runnable function per operator: ``job(spark, root)`` reads ``<root>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.llm import bpe, centroids, contamination, fingerprints, hosts, minhash, mixture, repeats, shards, toxicity, vectors
from flightpulse.llm.tables import read

VOCABULARY = "byte_bpe_50k.json"
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out from learning."""
    docs = read(spark, root, "documents")
    model = toxicity.learn(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the reputation of its host."""
    return hosts.judge(read(spark, root, "pages"), RULES)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mixture takes from each document."""
    mixed = mixture.mix(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by shingles of four words."""
    found = minhash.near_duplicates(read(spark, root, "documents"), words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates each embedding belongs to, among those of its label."""
    return vectors.near_duplicates(read(spark, root, "embeddings"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    found = repeats.without_repeats(read(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    content = bpe.read_vocabulary(vocabulary_path())
    encoded = bpe.with_tokens(read(spark, root, "documents"), content).select("doc_id", "ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), content).cast("binary"), 256).alias("decoded_sha256"),
    )


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of the same text with its last half replaced."""
    return fingerprints.compare_edits(read(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document among 16 shards of near equal bytes."""
    placed = shards.shard(read(spark, root, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding of 64 components, its distance, and how tight the clusters are."""
    assigned, final = centroids.cluster(read(spark, root, "embeddings"))
    digests = [sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in final]
    digest = F.element_at(F.lit(digests), F.col("cluster") + 1) if digests else F.lit(None).cast("string")
    return centroids.with_inertia(assigned).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items."""
    found = contamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )
