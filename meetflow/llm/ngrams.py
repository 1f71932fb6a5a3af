"""Character n-grams of many texts at once, as packed integers in numpy.

Texts are read as UTF-8 bytes with A-Z lower-cased; every run of characters
between ASCII letters and non-ASCII characters counts as a gap. An n-gram lies
within a word, with the gap before or after it as a possible first or last
character, and is packed into a 64-bit integer, last byte lowest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GAP = 0x20
LONGEST = 8
BLOCK = 1 << 19  # bytes handled at once, whatever the length of a text
# An odd number and its inverse modulo 2^64: the base of the words' hashes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORDS = "/words"
MERGE_AT = 1 << 20  # n-grams a task holds before it hands its counts on

_CODES = np.full(256, GAP, np.uint8)
_CODES[0x80:] = np.arange(0x80, 0x100)
for _upper, _lower in zip(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
    _CODES[_upper] = _CODES[_lower] = _lower


class Texts:
    """The bytes of a batch of texts, joined, with a gap around each text."""

    def __init__(self, column: pa.Array):
        raw = [(t.as_py() or "").encode() for t in column]
        self.codes = _CODES[np.frombuffer(b" " * LONGEST + b" ".join(raw) + b" ", np.uint8)]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        self.starts = LONGEST + np.cumsum(sizes) - sizes

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(start, last, reach, words)`` for successive blocks of positions: the
        last eight bytes up to a position, packed; the length of the longest
        n-gram that ends there (over eight if the word began earlier); and, at the
        gap after a word, a hash of the word, else 0.

        Blocks end at gaps, but a word of over ``BLOCK`` bytes is cut."""
        start = LONGEST
        while start < len(self.codes):
            gap = np.flatnonzero(self.codes[start + BLOCK : start + 2 * BLOCK] == GAP)[:1]
            stop = start + BLOCK + (int(gap[0]) + 1 if len(gap) else 0)
            codes = self.codes[start - LONGEST : stop]
            at = np.arange(len(codes), dtype=np.int32)
            gap_at = np.maximum.accumulate(np.where(codes == GAP, at, np.int32(-1)))
            last = codes.astype(np.uint64)
            powers = np.full(len(codes), BASE, np.uint64).cumprod()
            sums = (last * powers).cumsum()
            ends = np.flatnonzero((codes[1:] == GAP) & (codes[:-1] != GAP)) + 1
            before = np.maximum(gap_at[ends - 1], 0)
            # the difference over the power at the word's start depends on its bytes only
            shift = np.full(len(codes), INVERSE, np.uint64).cumprod()[before]
            words = np.zeros(len(codes), np.uint64)
            words[ends] = (sums[ends - 1] - sums[before]) * shift | np.uint64(1)
            for step in (1, 2, 4):
                last[step:] |= last[:-step] << np.uint64(8 * step)
            yield start, last[LONGEST:], (at[1:] - gap_at[:-1] + 1)[LONGEST - 1 :], words[LONGEST:]
            start = stop

    def sums(self, values: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]], width: int) -> np.ndarray:
        """For each text, the sums over its positions of the ``width`` arrays
        that ``values(last, reach, words)`` yields for a block."""
        totals = np.zeros((len(self.starts), width))
        for start, last, reach, words in self.blocks():
            first = np.searchsorted(self.starts, start, "right") - 1
            end = np.searchsorted(self.starts, start + len(last), "left")
            cuts = np.maximum(self.starts[first:end] - start, 0)
            for i, value in enumerate(values(last, reach, words)):
                totals[first:end, i] += np.add.reduceat(value, cuts, dtype=np.float64)
        return totals


def suffix(last: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The last ``size`` bytes (at most eight) of packed n-grams."""
    bits = (8 * np.asarray(size)).astype(np.uint64)
    mask = np.where(bits >= 64, np.uint64(0xFFFFFFFFFFFFFFFF), (np.uint64(1) << (bits & np.uint64(63))) - np.uint64(1))
    return last & mask


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)


def gram_counts(texts: DataFrame, size: int, whole_words: bool = False) -> DataFrame:
    """``(kind, gram, n)``: how often each n-gram occurs in the texts of a kind.

    ``texts`` has ``kind string, text string``. Every position counts once, for
    the longest n-gram of at most ``size`` bytes that ends there. With
    ``whole_words``, hashes of words are counted, too, under the kind's name with
    ``WORDS`` after it. Tasks add up
    their own counts first, so rows shuffled follow the vocabulary, not the text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def rows(kind: str) -> pa.RecordBatch:
            grams, n = _merged(held.pop(kind))
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], ["kind", "gram", "n"])

        def add(kind: str, grams: np.ndarray) -> None:
            held.setdefault(kind, []).append(np.unique(grams, return_counts=True))

        for batch in batches:
            kinds = np.array(batch.column(0).to_pylist(), object)
            for kind in set(kinds) - {None}:
                for _, last, reach, words in Texts(batch.column(1).filter(pa.array(kinds == kind))).blocks():
                    add(kind, suffix(last, np.minimum(reach, size))[reach > 1])
                    if whole_words:
                        add(kind + WORDS, words[words > 0])
                for name in [k for k, own in held.items() if sum(len(g) for g, _ in own) > MERGE_AT]:
                    held[name] = [_merged(held[name])]
                    if len(held[name][0][0]) > MERGE_AT // 2:
                        yield rows(name)
        for kind in list(held):
            yield rows(kind)

    counted = texts.select("kind", "text").mapInArrow(count, "kind string, gram long, n long")
    return counted.groupBy("kind", "gram").sum("n").withColumnRenamed("sum(n)", "n")
