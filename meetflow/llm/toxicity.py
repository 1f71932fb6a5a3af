"""Toxicity scores from class-conditional Kneser-Ney language models.

Two character models, one of toxic and one of ordinary labelled texts, predict
each character from the ones before it. Both interpolate with continuation
counts of shorter n-grams, and both use the same weight for it, taken from the
counts of the two classes together. An n-gram that neither class has seen
therefore adds nothing of its own: the two likelihoods differ as they do for the
longest ending that is known, which keeps rare expressions from deciding.
Whole words have a pair of models of their own, which back off to the counts of
both classes together in the same way. A text's score compares the classes'
log-likelihoods per character and per word; a word that the models have not seen
counts by the likelihoods of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetflow.llm.ngrams import WORDS, Texts, gram_counts, suffix
from meetflow.llm.shared import cut

ORDER = 6
DISCOUNT = 0.75
# Labelled documents, at most, that a model learns from. This also bounds the n-grams
# it holds: they lie within words, so there are about as many as different words.
MAX_LABELLED = 60_000
# Different labelled texts, at most, that turn likelihoods into a probability.
CALIBRATION_TEXTS = 4_000
# Times a word must occur in toxic texts to have a ratio, and counts it gets from both classes.
MIN_WORDS, SHARED = 3, 2.0
# A word tells the classes apart by as much as its characters' log-ratios add up to beyond this.
TELLING = 3.0
CACHE_SLOTS = 1 << 20


@dataclass
class Model:
    """Log-likelihood ratios, toxic to ordinary, of the n-grams of each length."""

    grams: list[np.ndarray]
    ratios: list[np.ndarray]
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    word_ratios: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -30.0]))
    _cache: tuple | None = None

    def __getstate__(self):
        return {**self.__dict__, "_cache": None}

    def _look_up(self, last: np.ndarray, reach: np.ndarray) -> np.ndarray:
        found, todo = np.zeros(len(last)), np.ones(len(last), bool)
        for size in range(len(self.grams), 0, -1):
            known = self.grams[size - 1]
            at = np.flatnonzero(todo & (reach >= size))
            if len(known) and len(at):
                wanted = suffix(last[at], size)
                place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = known[place] == wanted
                found[at[hit]] = self.ratios[size - 1][place[hit]]
                todo[at[hit]] = False
        return found

    def ratio(self, last: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """The ratio at each position; n-grams met before come from a cache."""
        if self._cache is None:
            self._cache = np.zeros(CACHE_SLOTS, np.uint64), np.zeros(CACHE_SLOTS)
        keys, values = self._cache
        reach = np.minimum(reach, len(self.grams))
        grams = suffix(last, reach)
        slots = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        found = values[slots]
        if len(missed := np.flatnonzero(keys[slots] != grams)):
            unique, first, back = np.unique(grams[missed], return_index=True, return_inverse=True)
            fresh = self._look_up(unique, reach[missed][first])
            found[missed] = fresh[back]
            places = slots[missed][first]
            keys[places], values[places] = unique, fresh
            # two new n-grams may share a slot: its value must be that of the key kept
            values[places] = fresh[np.searchsorted(unique, keys[places])]
        return found

    def word_ratio(self, words: np.ndarray) -> np.ndarray:
        """The ratio of each hashed word; 0 for one that is rare or unknown."""
        if not len(self.words):
            return np.zeros(len(words))
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.word_ratios[place], 0)

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: the mean log-ratio of characters; the logs of two means over
        words, of what their characters' ratios add up to beyond ``TELLING`` and of
        their own squared positive ratios; and 1.

        Both let a few telling expressions stand out in a long text."""

        def values(last: np.ndarray, reach: np.ndarray, words: np.ndarray) -> Iterator[np.ndarray]:
            ratio = self.ratio(last, reach)
            yield ratio
            ends = np.flatnonzero(words)
            for telling in (
                np.maximum(np.diff(ratio.cumsum()[ends], prepend=0) - TELLING, 0),
                np.square(np.maximum(self.word_ratio(words[ends]), 0)),
            ):
                of_words = np.zeros(len(words))
                of_words[ends] = telling
                yield of_words
            yield words > 0
            yield np.ones(len(ratio))

        total, beyond, squares, n_words, n = Texts(column).sums(values, 5).T
        n_words = np.maximum(n_words, 1)
        return np.stack([total / n, np.log(beyond / n_words + 1e-3), np.log(squares / n_words + 1e-3), np.ones(len(n))], 1)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights, -30, 30)))


def kneser_ney(grams: np.ndarray, counts: np.ndarray, discount: float = DISCOUNT, order: int = ORDER) -> Model:
    """A model from packed n-grams (sorted, unique) and their counts by class,
    toxic first. Each position of the texts counts once, at its longest n-gram."""
    size = np.zeros(len(grams), np.int64)
    for k in range(order):
        size += (grams >> np.uint64(8 * k)) > 0
    known, seen = [grams[size == order]], [counts[size == order].astype(float)]
    for n in range(order - 1, 0, -1):
        # a shorter n-gram counts the different longer ones that end in it; one
        # at the start of a word has no longer one and keeps its own count
        ends = np.concatenate([suffix(known[0], n), grams[size == n]])
        types = np.concatenate([(seen[0] > 0).astype(float), counts[size == n]])
        shorter, at = np.unique(ends, return_inverse=True)
        known.insert(0, shorter)
        seen.insert(0, np.stack([np.bincount(at, types[:, k], len(shorter)) for k in (0, 1)], 1))
    pooled = seen[0].sum(1, keepdims=True)
    chances = [(seen[0] + pooled / max(pooled.sum(), 1)) / (seen[0].sum(0) + 1)]
    for n in range(1, order):
        context, at = np.unique(known[n] >> np.uint64(8), return_inverse=True)
        total = np.stack([np.bincount(at, seen[n][:, k], len(context)) for k in (0, 1)], 1)
        backoff = discount * np.bincount(at, minlength=len(context))[:, None]
        shorter = chances[n - 1][np.searchsorted(known[n - 1], suffix(known[n], n))]
        chances.append((seen[n] + backoff[at] * shorter) / (total + backoff)[at])
    return Model(known, [np.log(c[:, 0] / c[:, 1]) for c in chances])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * w)
    return w


def word_ratios(toxic: np.ndarray, ordinary: np.ndarray, all_toxic: int, all_ordinary: int) -> np.ndarray:
    """Log-likelihood ratios of words from their counts in each class. ``SHARED``
    counts are added to each word, split between the classes as all words are."""
    part = all_toxic / (all_toxic + all_ordinary)
    return np.log((toxic + SHARED * part) / all_toxic) - np.log((ordinary + SHARED * (1 - part)) / all_ordinary)


def _columns(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a bounded set of texts, sorted, and their counts."""
    table = counts.toPandas()
    grams = table["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["toxic"].to_numpy()[order], table["ordinary"].to_numpy()[order]


def train(labelled: DataFrame, order: int = ORDER, calibration_texts: int = CALIBRATION_TEXTS) -> Model:
    """Fit a model to ``labelled``: ``text`` and ``toxic`` (1, 0; null is ignored).

    Counts come from three quarters of the rows, chosen by the text's hash; of
    the others, up to ``calibration_texts`` and their copies fit the final probability. Without
    examples of both classes every text scores 0.
    """
    rows = labelled.where("toxic in (0, 1) and text is not null")
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(4))
    counts = gram_counts(rows.where(fold != 0).select(F.col("toxic").cast("string").alias("kind"), "text"), order, whole_words=True)

    def of(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))

    counts = cut(counts)
    grams, toxic, ordinary = _columns(
        counts.groupBy("gram").agg(of("1").alias("toxic"), of("0").alias("ordinary")).where("toxic + ordinary > 0")
    )
    if not toxic.any() or not ordinary.any():
        return Model([], [])
    model = kneser_ney(grams, np.stack([toxic, ordinary], 1), order=order)
    by_word = counts.groupBy("gram").agg(of("1" + WORDS).alias("toxic"), of("0" + WORDS).alias("ordinary"))
    total = by_word.agg(F.sum("toxic"), F.sum("ordinary")).first()
    model.words, toxic, ordinary = _columns(by_word.where(F.col("toxic") >= MIN_WORDS))
    model.word_ratios = word_ratios(toxic, ordinary, *total)
    hashed = rows.where(fold == 0).select("toxic", "text", F.xxhash64("text").alias("h"))
    # drawn by hash alone, so that the texts stay where they are
    sample = hashed.join(F.broadcast(hashed.select("h").distinct().orderBy("h").limit(calibration_texts)), "h").select("toxic", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.float64()), *map(pa.array, x.T[:3])], ["y", "mean", "beyond", "words"])

    measured = sample.mapInArrow(measure, "y double, mean double, beyond double, words double").toPandas()
    if measured["y"].nunique() == 2:
        x = np.column_stack([measured["mean"], measured["beyond"], measured["words"], np.ones(len(measured))])
        model.weights = _logistic(x, measured["y"].to_numpy())
    else:
        model.weights = np.array([20.0, 0.0, 0.0, -1.0])
    return model


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``(text, toxic)`` of the labelled documents, at most ``most`` of them.

    The labels are drawn by a hash of ``doc_id`` before any text is read, so the
    few that are sent to all tasks find their texts without a shuffle."""
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1: higher if toxic is likelier.

    The whole text counts. Null and empty texts get the score of no evidence."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(place)) < threshold))

    return documents.mapInArrow(keep, documents.schema)
