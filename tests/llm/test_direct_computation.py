"""Whole tables and random rows against direct computations in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from flightpulse.llm import hosts, minhash, mixture

UPPER_TO_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r["text"], 4) for r in rows]
    holders = defaultdict(list)
    leader = list(range(len(rows)))

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, own in enumerate(sets):
        for j, common in Counter(j for s in own for j in holders[s]).items():
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                leader[top(i)] = top(j)
        for s in own:
            holders[s].append(i)
    names = defaultdict(list)
    for i, r in enumerate(rows):
        if r["doc_id"] is not None:
            names[top(i)].append(r["doc_id"])
    want = Counter((r["doc_id"], len(sets[i]), min(names[top(i)], default=None)) for i, r in enumerate(rows))
    got = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs, words=4).collect())
    assert got == want
    assert len({name for _, _, name in want}) < len({doc for doc, _, _ in want})


def shared_out(sizes, weights, share, most):
    """Targets of the sources, in order: those above their cap are cut, and the rest is shared out again."""
    target, left = {}, share * sum(sizes)
    while waiting := [i for i in range(len(sizes)) if i not in target]:
        unit = left / sum(weights[i % len(weights)] for i in waiting)
        above = [i for i in waiting if unit * weights[i % len(weights)] > most * sizes[i]]
        if not above:
            return target | {i: unit * weights[i % len(weights)] for i in waiting}
        for i in above:
            target[i] = most * sizes[i]
            left -= target[i]
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 900, 40, 300], [1, 2, 3, 4000, 5, 600], [7]])
def test_mixture_targets(spark, sizes):
    # Names sort by code point, and the source without a name comes last.
    names = [chr(65 + 7 * i) for i in range(len(sizes) - 1)] + [None]
    docs = spark.createDataFrame([(i, "word " * size, name) for i, (size, name) in enumerate(zip(sizes, names))], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["target"] for r in mixture.mix(docs).collect()}
    assert got == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2))


def prior_strength(groups):
    """Outcomes that the prior of a level weighs, from ``(bad, seen)`` of its members."""
    groups = [g for g in groups if g[1]]
    seen, bad = sum(n for _, n in groups), sum(b for b, _ in groups)
    share, others = bad / seen, len(groups) - 1
    noise, room = share * (1 - share), seen - sum(n * n for _, n in groups) / seen - others
    spread = sum(n * (b / n - share) ** 2 for b, n in groups)
    rho = (spread - noise * others) / (noise * room) if noise > 0 and room > 0 else 0.1
    rho = min(max(rho, 0.001), 0.999)
    return (1 - rho) / rho


def test_host_risk_is_the_posterior_mean(spark):
    rng = random.Random(4)
    rows = []
    for host in [f"{h}.{d}.{s}" for s in ("com", "net") for d in ("one", "two", "six") for h in "abc"]:
        risk = rng.random()
        rows += [(host, int(rng.random() < risk), 1) for _ in range(rng.randint(0, 30))] + [(host, 0, 0)]
    levels = [defaultdict(lambda: [0, 0]) for _ in range(4)]
    for host, bad, seen in rows:
        for depth, level in enumerate(levels):
            name = ".".join(host.split(".")[3 - depth :])
            level[name][0] += bad
            level[name][1] += seen
    want = {"": levels[0][""][0] / levels[0][""][1]}
    for level in levels[1:]:
        weight = prior_strength(level.values())
        for name, (bad, seen) in level.items():
            above = want[name.partition(".")[2]]
            want[name] = (bad + above * weight) / (seen + weight)
    got = {r["host"]: r["risk"] for r in hosts.reputation(spark.createDataFrame(rows, "host string, bad int, seen int")).collect()}
    assert got == pytest.approx({host: want[host] for host in levels[3]})
