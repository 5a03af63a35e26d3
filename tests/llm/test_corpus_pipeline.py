"""Every pipeline stage keeps odd rows and columns of any name; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

EXTRA = ["row", "copies", "ids", "others", "doc", "kept", "size"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    shared = prose(1, 80)
    texts = {i: prose(10 + i, 60) + (" vileword" if i % 8 == 0 else "") for i in range(120)}
    texts |= {200: None, 201: "", 202: prose(300, 50) + shared, 203: prose(301, 50) + shared, 204: texts[3] + " more", 205: prose(302, 4000)}
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or ""), *[f"{c} {i}" for c in EXTRA]) for i, t in [*texts.items(), (7, texts[7]), (200, None)]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 8 == 0)) for i in range(120)] + [(7, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_decide_as_stated(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, root))
        left[name] = docs.collect()
        assert docs.columns == columns + (["token_ids"] if name == "tokens" else [])
        assert all(r[c] == f"{c} {r['doc_id']}" for r in left[name] for c in EXTRA)
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in left.items()}
    assert not any(i % 8 == 0 for i in ids["toxicity"] if i < 120) and ids["toxicity"].count(7) == 2
    assert ids["near_duplicates"] == sorted({*ids["toxicity"]} - {204})
    assert ids["repeated_passages"] == ids["near_duplicates"]
    short = {r["doc_id"]: r for r in left["repeated_passages"]}
    assert len(short[202]["text"]) < 400 and short[202]["n_chars"] == len(short[202]["text"]) and short[205]["n_chars"] > 10_000
    assert {200, 201} <= set(ids["source_mixture"]) <= set(ids["repeated_passages"])
    assert all(bool(r["token_ids"]) == bool(r["text"]) for r in left["tokens"])


def test_an_empty_table_stays_empty(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
