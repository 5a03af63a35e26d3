"""Benchmark passages found by winnowing equal those found by comparing all windows; all texts are made up."""

import random
import re

import pytest

from flightpulse.llm import contamination


def hits(text, items):
    """Hit words and items of a text, by comparing every window of every item with every place."""
    parts = re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    hit, found = set(), set()
    for item, words in items:
        own = re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (words or "").encode().lower())
        n = min(10, len(own))
        wanted = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(parts) - n + 1):
            if tuple(parts[i : i + n]) in wanted:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(parts), hit, found - {None}


def pieces():
    rng = random.Random(4)
    # Few distinct words, so that windows share many fingerprints without being equal.
    sentence = lambda n, words="a b c é 42".split(): " ".join(rng.choice(words) for _ in range(n))
    items = [(i, sentence(rng.randint(1, 40), ["w%d" % k for k in range(30)])) for i in range(12)]
    items += [(20, sentence(9)), (21, sentence(10)), (21, sentence(14)), (22, None), (23, ""), (24, "?!"), (None, sentence(12)), (25, "Zwölf")]
    docs = [(i, sentence(rng.randint(0, 60)), "x") for i in range(40)]
    for i in range(40, 80):
        words = rng.choice(items)[1] or "none"
        docs.append((i, f"{sentence(5)}. {words.upper() if i % 2 else words}, {sentence(6)}", "x"))
    return docs + [(90, None, "x"), (91, "", "x"), (None, items[0][1], "x"), (92, items[0][1], "x"), (92, items[0][1], "x"), (93, "w1 " * 5000 + "zwölf", "x")], items


@pytest.fixture(scope="module")
def found(spark):
    docs, items = pieces()
    tables = spark.createDataFrame(docs, "doc_id long, text string, place string"), spark.createDataFrame(items, "item_id long, text string")
    return tables, contamination.contaminated(*tables)


def test_equals_comparing_all_windows(found):
    docs, items = pieces()
    rows = sorted(found[1].collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    docs.sort(key=lambda d: (d[0] is None, d[0] or 0))
    assert len(rows) == len(docs)
    for row, (doc, text, _) in zip(rows, docs, strict=True):
        n, hit, of = hits(text, items)
        spans = [(s["start"], s["end"]) for s in row["spans"]]
        assert (row["doc_id"], row["n_words"], set(row["items"])) == (doc, n, of)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert all(b < a for (_, b), (a, _) in zip(spans, spans[1:], strict=False))


def test_empty_tables(found):
    docs, items = found[0]
    assert contamination.contaminated(docs.where("false"), items).count() == 0
    assert all(not r["spans"] and not r["items"] for r in contamination.contaminated(docs, items.where("false")).collect())
