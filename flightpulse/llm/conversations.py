"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system message and then pairs of a user
and an assistant message, or nothing at all.  Each message is kept, given another role or
deleted, and empty messages may be inserted.  Blank and repeated messages must
go; a message that breaks off may stay at a cost.

The cheapest repair is a shortest path through the rows of a conversation and the
roles said so far.  A path's weight is one whole number: its high digits
are the cost, and below them each edit's letter has a digit of fixed width at
the place of the edit, with zeros after the last one.  So the smaller of two
numbers is the cheaper repair and, at equal cost, the one whose letters come first
in ASCII order.

Rows are read in order, and every path carries the running digest of its repaired text, so
neither texts nor rows are gathered.  Letters that all open paths share are final
and leave the numbers, which keeps them short.  A path that costs :data:`BRIDGE` more than the
best one is dropped, because the best one can always take over its ending for less.
What grows with a conversation is its list of letters and 16 bytes per
distinct message.

Defined cases: a null role or text counts as one space, so such a text is blank and such a role
cannot be kept.  Rows come by turn, nulls first; rows of equal turn by role and text.
Rows without a conversation id are one conversation.  An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
UNFINISHED = 1
# No ending costs more than this from one state than from another: insert a reply, delete a system message.
BRIDGE = 5
# Edit letters by digit, in ASCII order; 0 stands after the last letter.
LETTERS = " DIKR"
DIGIT = 3
# What has been said so far, and which roles may follow: nothing, a system, a user or an assistant message.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass(slots=True)
class Path:
    """A way to repair the rows so far: its weight, number of letters in it, and the digest of the repaired text."""

    weight: int
    letters: int
    digest: object
    empty: bool


class Repair:
    """The cheapest repair of one conversation, fed row by row."""

    def __init__(self):
        self.width = 64
        self.final: list[str] = []
        self.paths = {"": Path(0, 0, sha256(), True)}
        self.seen: set[bytes] = set()
        self.turns: list[int] = []
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last: str | None = None
        self._insert()

    def weight(self, path: Path, cost: int, letter: str) -> int:
        """The weight of ``path`` after one more edit."""
        return path.weight + (cost << DIGIT * self.width) + (LETTERS.index(letter) << DIGIT * (self.width - 1 - path.letters))

    def _say(self, path: Path, weight: int, role: str, text: str) -> Path:
        digest = path.digest.copy()
        digest.update((("" if path.empty else "\n") + f"{role}:{text}").encode())
        return Path(weight, path.letters + 1, digest, False)

    def _insert(self) -> None:
        """Let every path go on with an inserted message where that beats the paths already there."""
        for _ in range(2):
            found = {}
            for state, path in self.paths.items():
                for role in FOLLOWS[state].keys() & ROLES.keys():
                    weight = self.weight(path, INSERT, "I")
                    if role not in self.paths or weight < self.paths[role].weight:
                        if role not in found or weight < found[role][0]:
                            found[role] = (weight, path)
            self.paths |= {role: self._say(path, weight, ROLES[role], "") for role, (weight, path) in found.items()}
        limit = (min(p.weight for p in self.paths.values()) >> DIGIT * self.width) + BRIDGE
        self.paths = {s: p for s, p in self.paths.items() if p.weight >> DIGIT * self.width <= limit}

    def _make_room(self) -> None:
        """Move the letters that all paths share out of the weights; widen these if they are still nearly full."""
        if max(p.letters for p in self.paths.values()) + 3 <= self.width:
            return
        low = (1 << DIGIT * self.width) - 1
        some = next(iter(self.paths.values())).weight & low
        differing = max((some ^ (p.weight & low)).bit_length() for p in self.paths.values())
        shared = min(self.width - -(-differing // DIGIT), min(p.letters for p in self.paths.values()))
        self.final += [LETTERS[some >> DIGIT * (self.width - 1 - i) & 7] for i in range(shared)]
        rest = (1 << DIGIT * (self.width - shared)) - 1
        wider = self.width if shared > self.width // 2 else 2 * self.width
        for p in self.paths.values():
            cost, letters = p.weight >> DIGIT * self.width, p.weight & rest
            p.weight = (cost << DIGIT * wider) + (letters << DIGIT * (wider - self.width + shared))
            p.letters -= shared
        self.width = wider

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next row."""
        if turn is not None:
            if not self.turns or turn != self.turns[-1]:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        said = text.rstrip(SPACE)
        message = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        blank, repeated = not said, message in self.seen
        self.seen.add(message)
        cut = not (blank or repeated or said.endswith(ENDS))
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut

        self._make_room()
        found = {state: (self.weight(path, DELETE, "D"), path, None) for state, path in self.paths.items()}
        if not (blank or repeated):
            for state, path in self.paths.items():
                for after in FOLLOWS[state]:
                    if after == initial:
                        weight = self.weight(path, KEEP + cut * UNFINISHED, "K")
                    elif after in ROLES:
                        weight = self.weight(path, REROLE + cut * UNFINISHED, "R")
                    else:
                        continue
                    if after not in found or weight < found[after][0]:
                        found[after] = (weight, path, role if after == initial else ROLES[after])
        self.paths = {
            state: Path(weight, path.letters + 1, path.digest, path.empty) if name is None else self._say(path, weight, name, text)
            for state, (weight, path, name) in found.items()
        }
        self._insert()

    def result(self) -> tuple:
        """The values of :data:`RESULT`."""
        best = min((self.paths[s] for s in COMPLETE if s in self.paths), key=lambda p: p.weight)
        letters = [LETTERS[best.weight >> DIGIT * (self.width - 1 - i) & 7] for i in range(best.letters)]
        gaps = self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        cost = best.weight >> DIGIT * self.width
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.final + letters), best.digest.hexdigest()


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from rows that come in order; a conversation may span batches."""
    names = ["conv", *(part.split()[0] for part in RESULT.split(", "))]
    current, repair = None, None
    for rows in batches:
        done = []
        for conv, turn, role, text in zip(rows["conv"], rows["turn"], rows["role"], rows["text"], strict=True):
            if repair is None or conv != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = conv, Repair()
            repair.add(None if turn is None else int(turn), role, text)
        yield pd.DataFrame(done, columns=names)
    if repair is not None:
        yield pd.DataFrame([(current, *repair.result())], columns=names)


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id``, faults, least cost, edit letters and digest of the repaired text per conversation.

    ``conversations`` has ``conv_id, turn, role, text``.  The letters are K (keep),
    R (another role), D (delete) and I (insert).  ``gaps`` counts the turn numbers missing
    between the first and the last; ``illegal`` counts neighbours whose roles do not follow each other.
    """
    rows = conversations.select(
        F.col("conv_id").cast("string").alias("conv"),
        # As text, turns stay exact beside nulls.
        F.col("turn").cast("long").alias("order"),
        F.col("turn").cast("long").cast("string").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("order"), "role", "text").drop("order")
    found = ordered.mapInPandas(_repaired, f"conv string, {RESULT}")
    return found.withColumn("conv", F.col("conv").cast(conversations.schema["conv_id"].dataType)).withColumnRenamed("conv", "conv_id")
