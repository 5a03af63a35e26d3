"""The toxicity classifier learns from toxic marks alone; all texts and words are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from flightpulse.llm import toxicity


def test_the_model_steps_back_once_the_clean_part_of_the_mixture_has_negative_risk():
    in_toxic, in_mixed = np.array([0.3, 0.0]), np.array([0.2, 0.8])
    # Calling the first text toxic explains more than the mixture holds of it, so its score falls again ...
    memorised = toxicity.slope(np.array([0.9, 0.01]), in_toxic, in_mixed)
    assert memorised[0] > 0 > memorised[1]
    # ... and rises as long as the second text's alarms outweigh that.
    learning = toxicity.slope(np.array([0.5, 0.5]), in_toxic, in_mixed)
    assert learning[0] < 0 < learning[1]


def test_the_toxic_share_needs_no_clean_examples():
    rng = np.random.default_rng(2)
    toxic, mixed = np.arange(8000) < 2000, np.arange(8000) >= 2000
    truly = toxic | (rng.random(8000) < 0.15)
    suspicion = np.where(truly & (rng.random(8000) < 0.7), 2.0, 0.0)
    share = toxicity.toxic_share(suspicion, toxic / toxic.sum(), mixed / mixed.sum(), toxic.sum(), mixed.sum())
    assert 0.14 < share < 0.18


def test_labels_of_clean_texts_change_nothing(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        words = [rng.choice(["ba", "ko", "lu", "mi", "te"]) + rng.choice("xyz") for _ in range(30)]
        rows.append((i, " ".join(words + (["vileword"] if i % 7 == 0 else [])), "x"))
    docs = spark.createDataFrame([*rows, (None, "vileword", "x"), (1600, None, "x")], "doc_id long, text string, mixed string")
    marks = docs.where("doc_id % 3 > 0 and doc_id < 1500").select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"), F.lit("x").alias("text"))
    model = toxicity.learn(docs, marks)
    assert model == toxicity.learn(docs, marks.where("toxic = 1"))
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 7 == 0) for i in range(1500))
    assert scores[None] >= 0.5 > scores[1600] >= 0
    assert toxicity.learn(docs.where("false"), marks) == toxicity.learn(docs, marks.where("toxic = 0")) == toxicity.Model({}, float("-inf"))
