"""Toxicity scores from a classifier that learns from confirmed toxic texts and unlabelled text.

Only confirmed toxic texts count as labels.  Everything else is a mixture of
clean and toxic text, whose toxic share (the class prior) is known or
estimated.  The risk of calling a clean text toxic is therefore measured on
the mixture and corrected by what toxic texts contribute to it; when the
corrected part turns negative, the model has begun to memorise the toxic
examples and takes a step back (the non-negative risk estimator).

Features are the distinct lower-cased words of the whole text and their beginnings.  A model is a
plain dictionary of word weights and a bias, so scoring is one set
intersection per text.

Defined cases: a null or empty text has no words and gets the bias alone.
Without a confirmed toxic text, or where no word tells toxic texts apart, every score is 0.
Repeated rows get equal scores; documents without an id are scored but not learnt from; other
columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.sources.tables import materialize

WORD = re.compile(r"[^\W\d_]+")
# Letters of a word's beginning that join its inflections.
STEM = 5


@dataclass(frozen=True)
class Model:
    """``score = sigmoid(bias + sum of the weights of the text's distinct words)``."""

    weights: dict[str, float]
    bias: float


def words(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text, and their beginnings with a hyphen."""
    found = set(WORD.findall(text.lower())) if text else set()
    return found | {w[:STEM] + "-" for w in found}


def drawn(doc_id: Column, rows: int, of: int) -> Column:
    """True for about ``rows`` of ``of`` ids, by a hash of the id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 11) < int(min(1.0, rows / max(of, 1)) * 2**53)


def sample_words(docs: DataFrame, toxic_ids: DataFrame, rows: int) -> DataFrame:
    """``toxic, mixed, words``: distinct word sets of about ``rows`` confirmed toxic documents and ``rows`` of all.

    ``mixed`` marks the unlabelled mixture, drawn from all documents whatever is known about them.  Only the
    drawn ids travel to the texts.  Texts with the same words count once, so copies
    of a toxic text do not make its other words suspect.
    """
    known = docs.where("doc_id is not null")
    confirmed = toxic_ids.where("doc_id is not null").distinct()
    picked = materialize(confirmed.where(drawn(F.col("doc_id"), rows, confirmed.count())).select(F.col("doc_id").alias("toxic_id")))
    marked = known.select("doc_id", "text", drawn(F.col("doc_id"), rows, known.select("doc_id").count()).alias("mixed")).join(
        F.broadcast(picked), F.col("doc_id") == F.col("toxic_id"), "left"
    )

    @F.pandas_udf("array<string>")
    def distinct_words(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(words(t)))

    taken = marked.where("mixed or toxic_id is not null").select("mixed", F.col("toxic_id").isNotNull().alias("toxic"), distinct_words("text").alias("words"))
    return taken.groupBy("words").agg(F.max("toxic").alias("toxic"), F.max("mixed").alias("mixed"))


def telling_words(sample: DataFrame, strength: float = 5.0, ratio: float = 2.0) -> list[str]:
    """Words in at least 5 texts that are ``ratio`` times as common, or as rare, among toxic texts as in the mixture.

    The two shares must also differ by ``strength`` standard errors.
    """
    toxic, mixed = sample.agg(F.count_if("toxic"), F.count_if("mixed")).first()
    if not toxic or not mixed:
        return []
    counts = sample.select("toxic", "mixed", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if("mixed").alias("m"))
    share = (F.col("t") + F.col("m")) / (toxic + mixed)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / mixed))
    among, all_over = F.col("t") / toxic, F.col("m") / mixed
    apart = F.greatest(among, all_over) >= ratio * F.least(among, all_over)
    found = counts.where((F.col("t") + F.col("m") >= 5) & apart & (F.abs(among - all_over) > strength * error))
    return sorted(r["word"] for r in found.select("word").collect())


class Texts:
    """Which telling words occur in which texts, as one list of word numbers."""

    def __init__(self, texts: list[list[str]], vocabulary: list[str]):
        at = {w: i for i, w in enumerate(vocabulary)}
        self.width = len(vocabulary)
        self.word = np.array([at[w] for ws in texts for w in ws], dtype=np.int64)
        self.text = np.repeat(np.arange(len(texts)), [len(ws) for ws in texts])
        self.count = len(texts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the summed weights of its words."""
        return np.bincount(self.text, weights=weights[self.word], minlength=self.count)

    def spread(self, amounts: np.ndarray) -> np.ndarray:
        """Per word, the summed amounts of its texts."""
        return np.bincount(self.word, weights=amounts[self.text], minlength=self.width)


def toxic_share(suspicion: np.ndarray, in_toxic: np.ndarray, in_mixed: np.ndarray, toxic: int, mixed: int) -> float:
    """The toxic share of the mixture, estimated without one text known to be clean.

    Whatever toxic texts do above some suspicion, the toxic part of the mixture does too.  So the
    mixture's share above it, divided by theirs, is never less than the toxic share, and
    meets it where no clean text is that suspicious.  The least such ratio counts, with
    one standard error added to the one share and taken from the other.
    """
    order = np.argsort(-suspicion, kind="stable")
    last = np.append(np.diff(suspicion[order]) != 0, True)
    above, among = np.cumsum(in_mixed[order])[last], np.cumsum(in_toxic[order])[last]
    high = above + np.sqrt(above * np.maximum(1 - above, 0) / mixed) + 1 / mixed
    low = among - np.sqrt(among * np.maximum(1 - among, 0) / toxic) - 1 / toxic
    return float(min(1.0, (high[low > 0] / low[low > 0]).min(initial=1.0)))


def slope(said: np.ndarray, in_toxic: np.ndarray, in_mixed: np.ndarray) -> np.ndarray:
    """How each text's score should fall, by the non-negative risk estimator.

    ``in_toxic`` and ``in_mixed`` weigh the texts; the first sums to the toxic share, the second to 1.
    A text's loss is how far its score is off, which no single text can drive up without bound.
    The risk of calling clean texts toxic is the mixture's less its toxic part.  Where that
    is negative, the model has begun to memorise toxic examples and steps back.
    """
    steepness = said * (1 - said)
    alarms = (in_mixed - in_toxic) * steepness
    alarm_risk = (in_mixed - in_toxic) @ said
    return alarms - in_toxic * steepness if alarm_risk >= 0 else -alarms


def fit(
    texts: list[list[str]], toxic: np.ndarray, mixed: np.ndarray, vocabulary: list[str], prior: float | None = None, steps: int = 500, rate: float = 0.1, l2: float = 1e-5
) -> Model:
    """Train on confirmed toxic texts against the mixture.

    ``texts`` are the distinct sets of telling words; ``toxic`` and ``mixed`` say how many texts of each
    kind have them.  ``prior`` is the toxic share of the mixture, by default :func:`toxic_share`.
    """
    if not vocabulary:
        return Model({}, float("-inf"))
    rows = Texts(texts, vocabulary)
    in_toxic, in_mixed = toxic / toxic.sum(), mixed / mixed.sum()
    if prior is None:
        shares = [(rows.spread(part * among.sum()) + 0.5) / (among.sum() + 1) for part, among in ((in_toxic, toxic), (in_mixed, mixed))]
        prior = toxic_share(rows.sums(np.log(shares[0] / shares[1])), in_toxic, in_mixed, toxic.sum(), mixed.sum())
    in_toxic = prior * in_toxic

    theta = np.zeros(len(vocabulary) + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        fall = slope(sigmoid(rows.sums(theta[:-1]) + theta[-1]), in_toxic, in_mixed)
        down = np.append(rows.spread(fall) + l2 * theta[:-1], fall.sum())
        first, second = 0.9 * first + 0.1 * down, 0.999 * second + 0.001 * down**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(dict(zip(vocabulary, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-np.clip(x, -30, 30))), 1e-9, 1 - 1e-9)


def score(text: Column, model: Model) -> Column:
    """The model's score of a text column, between 0 and 1."""
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = frozenset(weights)
        for texts in batches:
            sums = np.array([bias + sum(weights[w] for w in sorted(known & words(t))) for t in texts], dtype=float)
            yield pd.Series(np.exp(-np.logaddexp(0, -sums)))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 50_000, prior: float | None = None) -> Model:
    """A model from about ``rows`` confirmed toxic documents and ``rows`` of all documents, without the held-out fifth.

    Of ``labels`` (``doc_id, toxic``) only toxic marks are used.  ``prior`` is the toxic share of all documents, if known.
    """
    open_to_learn = ~held_out(F.col("doc_id"))
    sample = materialize(sample_words(docs.where(open_to_learn), labels.where(open_to_learn & (F.col("toxic") == 1)).select("doc_id"), rows))
    vocabulary = telling_words(sample)
    known = F.array_intersect("words", F.lit(vocabulary) if vocabulary else F.array().cast("array<string>"))
    found = sample.groupBy(known.alias("words")).agg(F.count_if("toxic").alias("toxic"), F.count_if("mixed").alias("mixed")).collect()
    found.sort(key=lambda r: r["words"])
    toxic, mixed = (np.array([r[c] for r in found], dtype=float) for c in ("toxic", "mixed"))
    return fit([r["words"] for r in found], toxic, mixed, vocabulary, prior)
