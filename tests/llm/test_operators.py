"""Small checks of the text operators against direct computations; all texts are made up for the tests."""

import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightpulse.llm import archives, bpe, fingerprints, graphs, hosts, minhash, mixture, repeats, runs, shards, toxicity, vectors
from flightpulse.llm.components import components

SCHEMA = "doc_id long, text string, source string, row string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and long texts, repeated rows, near copies and a column named like an internal one."""
    base, long = prose(1, 120), prose(2, 3000)
    rows = [
        (1, base, "b", "x"), (2, base + " end", "a", None), (2, base + " end", "a", None), (3, None, None, "y"),
        (4, "", "a", "y"), (None, prose(3, 50), "b", "z"), (5, long, "b", "z"), (6, prose(4, 60) + long[500:1500], None, "z"), (7, "two words", "a", "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_follow_chains(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (None, 1)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {31: 30}


def test_near_duplicates(docs):
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect())
    assert got == Counter([(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (4, 4, True), (None, None, True), (5, 5, True), (6, 6, True), (7, 7, True)])
    kept = minhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 7
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_within_a_template(spark):
    """Pages on one template are 78% alike, too little to link them; every tenth one shares 81% with the next."""
    top, end = prose(20, 200), prose(21, 243)
    bodies = [prose(100 + i, 57).split() for i in range(600)]
    for i in range(0, 600, 10):
        bodies[i + 1][:10] = bodies[i][:10]
    rows = [(i, f"{top} {' '.join(body)} {end}", "a", None) for i, body in enumerate(bodies)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - (i % 10 == 1) for i in range(600)}


def covered(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1 for j in range(i, i + length)}
        yield bytes(b for i, b in enumerate(t) if i not in gone)


@pytest.mark.parametrize("stretches", [1000, 1])
def test_repeats_are_removed(docs, monkeypatch, stretches):
    monkeypatch.setattr(repeats, "STRETCHES", stretches)
    texts = [(r["text"] or "").encode() for r in docs.collect()]
    got = [bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got) == sorted(covered(texts, 200))


def test_run_length_index_finds_all_repeats():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(12)]
    kept = list(covered(texts, 6))
    found = runs.repeated(texts, np.zeros(12, dtype=np.int64), 6)
    for i, text in enumerate(texts):
        gone = {j for t, start, end in found if t == i for j in range(start, end)}
        assert bytes(b for j, b in enumerate(text) if j not in gone) == kept[i]


def test_graph_search_finds_near_vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 16))
    both = np.concatenate([base, base[:50] + 0.01 * rng.normal(size=(50, 16))])
    both = (both / np.linalg.norm(both, axis=1, keepdims=True)).astype(np.float32)
    nodes, _ = graphs.build(both).search(both, 32)
    true = np.argsort(-(both @ both.T), axis=1)[:, :2]
    assert np.mean([set(t) <= set(n) for t, n in zip(true, nodes, strict=True)]) > 0.98


def test_vectors_link_only_within_their_label(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.01], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], 1), (5, [0.0, 0.0], 0), (6, None, 0), (7, [float("nan"), 1.0], 0), (8, [1.0, 0.0], None)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shard=2)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 9)}


def test_mixture_meets_targets(spark):
    rows = [(i, prose(i, 1 + i * 7 % 90), "abc"[i % 3], None) for i in range(300)]
    got = mixture.mix(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(got) == 3
    assert all(abs(r["taken"] - r["target"]) <= 5 and r["most"] <= 2 for r in got)


def test_mixture_and_shards_keep_odd_rows(docs):
    assert mixture.mix(docs).count() == docs.count()
    placed = shards.shard(docs, 3).collect()
    assert len(placed) == docs.count()
    assert len({r["shard"] for r in placed if r["doc_id"] == 2}) == 1
    for k in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == k)
        assert slots == list(range(len(slots)))


def test_cuts_are_minimax():
    def least(sizes, parts):
        if parts == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), least(sizes[i:], parts - 1)) for i in range(len(sizes) + 1))

    rng = random.Random(2)
    for _ in range(60):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        at = [0, *shards.cuts(sizes, 4), len(sizes)]
        assert max((sum(sizes[a:b]) for a, b in zip(at, at[1:], strict=False)), default=0) == least(sizes, 4)


def test_hosts(spark):
    urls = ["http://A.example.com/fr/1", "x://a.example.com/de/2?q", "http://a.example.com/en", None, "no url", "http://b.org/x#y", "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in hosts.judge(pages, {"org/": "allow", "com/fr/": "allow", "com/de/": "block"}).collect()}
    assert got[0] == ("a.example.com", "/fr/1", "com/fr/", "allow")
    assert got[1] == ("a.example.com", "/de/2", "com/de/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2] == "org/" and got[6][:3] == ("b.org", "", None)
    unruled = hosts.judge(pages, {"net/": "block"}).collect()
    assert len(unruled) == 7 and all(r["rule"] is None and r["verdict"] == "allow" for r in unruled)
    assert {r["verdict"] for r in hosts.judge(pages, {}).collect()} == {"allow"} and hosts.judge(pages.where("false"), {}).count() == 0
    one_bad_host = spark.createDataFrame([("bad.example", 1, 1)] * 50 + [("good.other", 0, 1)] * 50 + [("new.other", 0, 0)], "host string, bad int, seen int")
    risk = {r["host"]: r["lowest_risk"] for r in hosts.reputation(one_bad_host).collect()}
    assert risk["bad.example"] > 0.5 > risk["new.other"]


def test_toxicity_learns_from_positives_and_unlabelled_text(spark):
    rows = [(i, prose(i, 30) + (" vileword" if i % 5 == 0 else ""), None, None) for i in range(600)] + [(900, None, None, None), (901, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 600")
    scored = docs.withColumn("score", toxicity.score(F.col("text"), toxicity.learn(docs, labels))).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 600 and r["doc_id"] % 5 == 0) for r in scored)
    nothing = toxicity.learn(docs, labels.where("false"))
    assert docs.limit(3).select(toxicity.score(F.col("text"), nothing).alias("s")).where("s > 0").count() == 0


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    from flightpulse.llm.jobs import vocabulary_path

    content = bpe.read_vocabulary(vocabulary_path())
    texts = ["Hello  world's\n\n 42nd <|endoftext|> é漢字 🙂", "", None, "x" * 5000, "ab" * 2000 + " tail ", "\x00\t\u3000 mixed\r\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(vocabulary_path())
    for r in bpe.with_tokens(docs, content).withColumn("back", bpe.decode(F.col("ids"), content)).collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")


def test_fingerprints(docs):
    a, b = prose(8, 400), prose(9, 400)
    one, same, moved, other, empty = fingerprints.fingerprints([a, a, "shifted by this " + a, b, ""])
    assert one == same and empty == ""
    assert fingerprints.likeness(one, moved) > 0.8 > 0.1 > fingerprints.likeness(one, other)
    got = fingerprints.compare_edits(docs, parts=3).collect()
    rows = sorted(docs.collect(), key=lambda r: -(r["doc_id"] or -1))
    texts = [r["text"] or "" for r in rows]
    want = [hashlib.sha256(fingerprints.edited(t, n).encode()).hexdigest() for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert sorted(r["edited_sha256"] for r in got) == sorted(want)


def test_archives_round_trip(spark, tmp_path):
    about = {1: b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    payload = b"\r\n\r\nWARC/1.1 inside \xff" * 10

    def archive(version, bodies):
        more = b" 200 - - 0 f" if version == 2 else b""
        out = b"filedesc://t 0.0.0.0 20200101 text/plain%s %d\n%s\n" % (more, len(about[version]), about[version])
        for k, body in bodies:
            block = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % k + body
            out += b"http://a b/%d 1.2.3.4 20200102030405 text/html%s %d\n%s\n" % (k, more, len(block), block)
        return out

    files = [(archive(1, [(3, payload), (1, b"small"), (4, b"small")]),), (gzip.compress(archive(2, [(2, payload), (5, b"")])),), (archive(1, []),)]
    key = F.regexp_extract(F.col("head").cast("string"), r"X-Key: (\d+)", 1).cast("int")
    got = archives.convert(spark.createDataFrame(files, "content binary"), str(tmp_path / "warc"), key)
    found = {r["uri"][-1]: (r["type"], r["payload_bytes"], r["payload_digest"], r["date"]) for r in got.collect()}
    digest, date = hashlib.sha256(payload).hexdigest(), "2020-01-02T03:04:05Z"
    assert found["2"] == ("response", len(payload), digest, date)
    assert found["3"] == ("revisit", len(payload), digest, date)
    assert {found[k][0] for k in "145"} == {"response"} and len(found) == 5
