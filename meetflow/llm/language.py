"""Language identification with bit-sliced Bloom filters of n-grams.

One filter per language holds the n-grams typical of it. The filters are stored
bit-sliced: a slot has one bit for each language, so a single look-up tells all
languages that contain an n-gram. A text's n-grams are counted per language,
the counts are corrected for each filter's false positives, and the language
with the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetflow.llm.ngrams import Texts, gram_counts, suffix
from meetflow.llm.shared import cut

SIZE = 4
# Slots of a filter: at least 2^21, and eight for each n-gram of the largest language.
SLOTS_LOG2 = 21
SLOTS_PER_GRAM = 8
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# An n-gram belongs to a language if it is at least this part as frequent there
# as in the language where it is most frequent.
TYPICAL = 0.3
UNKNOWN = "und"


@dataclass
class LanguageFilter:
    languages: list[str]
    slices: np.ndarray  # one row of slots for every 64 languages
    false_positives: np.ndarray

    def contained(self, grams: np.ndarray) -> list[np.ndarray]:
        """For every 64 languages, the bits of those that contain each n-gram."""
        bits = self.slices.shape[1].bit_length() - 1
        slots = [((grams * np.uint64(h)) >> np.uint64(64 - bits)).astype(np.int64) for h in HASHES]
        return [row[slots[0]] & row[slots[1]] for row in self.slices]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the winner's part of the two largest counts."""

        def values(last: np.ndarray, reach: np.ndarray, _: np.ndarray) -> Iterator[np.ndarray]:
            masks = self.contained(suffix(last, np.minimum(reach, SIZE)))
            yield reach > 1
            for i in range(len(self.languages)):
                yield ((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(bool) & (reach > 1)

        counts = Texts(column).sums(values, 1 + len(self.languages))
        share = counts[:, 1:] / np.maximum(counts[:, :1], 1)
        share = np.clip((share - self.false_positives) / np.maximum(1 - self.false_positives, 1e-9), 0, 1)
        best = share.argmax(1)
        ordered = np.sort(share, 1)
        top, second = ordered[:, -1], ordered[:, -2] if len(self.languages) > 1 else np.zeros(len(share))
        certainty = np.divide(top, top + second, out=np.full(len(top), 1 / len(self.languages)), where=top > 0)
        letters = [t.is_valid and any(map(str.isalpha, t.as_py())) for t in column]
        names = [self.languages[i] if has else UNKNOWN for i, has in zip(best, letters)]
        return names, np.where(letters, certainty, 0.0)


def build_filter(grams: dict[str, np.ndarray]) -> LanguageFilter:
    """Filters from the packed n-grams of each language."""
    languages = sorted(grams)
    bits = max(SLOTS_LOG2, (SLOTS_PER_GRAM * max(map(len, grams.values()), default=0)).bit_length())
    slices = np.zeros((-(-len(languages) // 64) or 1, 1 << bits), np.uint64)
    filled = []
    for i, name in enumerate(languages):
        bit = np.uint64(1) << np.uint64(i % 64)
        for h in HASHES:
            slices[i // 64, (grams[name] * np.uint64(h)) >> np.uint64(64 - bits)] |= bit
        filled.append(np.count_nonzero(slices[i // 64] & bit) / (1 << bits))
    return LanguageFilter(languages, slices, np.array(filled) ** len(HASHES))


def train(labelled: DataFrame, typical: float = TYPICAL) -> LanguageFilter:
    """Filters from all rows of ``labelled`` (``text``, ``lang``) with a language.

    They hold every typical n-gram. As an n-gram has ``SIZE`` bytes at most, a
    language has no more of them than its alphabet allows.
    """
    counts = cut(gram_counts(labelled.where("lang is not null").select(F.col("lang").alias("kind"), "text"), SIZE))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "kind").withColumn("rate", F.col("n") / F.col("total"))
    typical_grams = cut(
        rates.groupBy("gram")
        .agg(F.max("rate").alias("most"), F.collect_list(F.struct("kind", "rate", "n")).alias("kinds"))
        .select("gram", F.explode(F.filter("kinds", lambda k: k["rate"] >= F.col("most") * typical)).alias("k"))
        .select("gram", "k.*")
    )
    found = {}
    for row in totals.select("kind").orderBy("kind").collect():  # one row for each language
        own = typical_grams.where(F.col("kind") == row["kind"]).select("gram")
        found[row["kind"]] = own.toPandas()["gram"].to_numpy(np.int64).view(np.uint64)
    return build_filter(found)


def identify(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text.

    A null text or one without letters is ``und`` with score 0, as is every text
    if no language was learnt."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if languages.languages:
                names, score = languages.predict(batch.column(1))
            else:
                names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, lang_pred string, score double")
