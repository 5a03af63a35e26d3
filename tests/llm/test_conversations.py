"""Repairs equal the best of all possible edits, tried one by one; all messages are made up for the tests."""

import hashlib
import itertools
import random
import re

from flightpulse.llm import conversations

NAMES = {"u": "user", "a": "assistant"}


def best_of_all(rows):
    """The least ``(cost, letters, repaired text)`` over every way to edit ``rows`` of role and text."""
    options, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        cut = bool(said) and said[-1] not in ".!?"
        ways = [(3, "D", None)]
        if said and (role, text) not in seen:
            ways += [(cut, "K", (role, text))] + [(2 + cut, "R", (name, text)) for name in NAMES.values()]
        seen.add((role, text))
        options.append(ways)
    gaps = [[(2 * len(names), "I" * len(names), [(NAMES[n], "") for n in names]) for k in range(3) for names in itertools.product("ua", repeat=k)]] * (len(rows) + 1)
    best = None
    for ways in itertools.product(*options):
        for added in itertools.product(*gaps):
            cost, letters, out = 0, "", []
            for i, (extra, more, said) in enumerate(added):
                cost, letters, out = cost + extra, letters + more, out + said
                if i < len(ways):
                    extra, more, row = ways[i]
                    cost, letters, out = cost + extra, letters + more, out + ([row] if row else [])
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in out)):
                found = (cost, letters, "\n".join(f"{role}:{text}" for role, text in out))
                best = min(best or found, found)
    return best


def repaired(rows):
    repair = conversations.Repair()
    for turn, (role, text) in enumerate(rows):
        repair.add(turn, role, text)
    return repair.result()


def test_equals_the_best_of_all_edits():
    rng = random.Random(7)
    for _ in range(150):
        rows = [(rng.choice(["user", "assistant", "system", "user", "assistant", " ", "tool"]), rng.choice(["Yes.", "No!", "and then", "", " \n", "Why? "])) for _ in range(rng.randint(0, 3))]
        cost, letters, text = best_of_all(rows)
        assert repaired(rows)[5:] == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), rows


def whole_list(rows):
    """The same shortest path with letters kept as text and costs apart, for conversations too long to try all edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insertions(paths):
        for _ in range(2):
            for state, (cost, letters) in list(paths.items()):
                for to in follows[state]:
                    if to in NAMES:
                        paths[to] = min(paths.get(to, (9e9, "")), (cost + 2, letters + "I"))
        return paths

    paths, seen = insertions({"": (0, "")}), set()
    for role, text in rows:
        new = {state: (cost + 3, letters + "D") for state, (cost, letters) in paths.items()}
        if text.strip() and (role, text) not in seen:
            cut = text.strip()[-1] not in ".!?"
            for state, (cost, letters) in paths.items():
                for to in follows[state]:
                    if to == role[0] or to in NAMES:
                        kept = to == role[0]
                        new[to] = min(new.get(to, (9e9, "")), (cost + cut + (0 if kept else 2), letters + ("K" if kept else "R")))
        seen.add((role, text))
        paths = insertions(new)
    return min(paths[s] for s in ("", "a") if s in paths)


def test_long_conversations():
    rng = random.Random(8)
    for roles in (["user"], ["user", "assistant"], ["user", "assistant", "system"], ["system"]):
        rows = [(rng.choice(roles), rng.choice(["", f"{i}.", f"{i}", f"{i}!"])) for i in range(700)]
        assert repaired(rows)[5:7] == whole_list(rows)


def test_table_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 5, "user", "Bye", "x"), (1, 5, "user", "Bye", "x"),
        (2, None, None, "Who?", "x"), (2, 3, "assistant", None, "x"), (None, 1, "user", "No id.", "x"), (3, 2**60, "system", "Rules.", "x"), (3, None, "user", "First.", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    got = {r["conv_id"]: tuple(r)[1:8] for r in conversations.repair(table).collect()}
    assert got == {
        1: (3, 0, 1, 1, 1, 6, "KKDD"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 1, 2, "KR"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert conversations.repair(table.where("false")).count() == 0
