"""Near-duplicate documents by SimHash fingerprints.

The 64 bits of a fingerprint hold two blocks of 31 bits. If two fingerprints
differ in few bits, one block differs in at most half of them. The codewords of
the Hamming code of length 31 are the anchors of a block: every block lies
within one bit of exactly one anchor. A fingerprint is listed at its own
anchor and at every anchor within that radius plus the block's threshold, so
the two fingerprints of a pair meet at an anchor, where their full distance is
compared. Equal fingerprints are one entry, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetflow.llm.shared import connected_components, cut

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
BLOCK = 31  # bits of a block: a Hamming code's length
CHUNK = 50_000  # shingles hashed at once


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words.

    Words are what white space separates, with A-Z lower-cased; shingles are
    hashed with XXH64. A bit is set if more than half of the hashes set it.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := [xxh64_intdigest(s, SEED) for s in islice(joined, CHUNK)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint's bits as a long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(compute, "doc_id long, fingerprint long")


def _syndrome(block: Column) -> Column:
    """The position (from 1) of the bit to flip for the nearest codeword; 0 if none."""
    total = F.lit(0)
    for j in range(5):
        checked = sum(1 << (p - 1) for p in range(1, BLOCK + 1) if p >> j & 1)
        total = total + (F.bit_count(block.bitwiseAND(F.lit(checked))) % 2) * (1 << j)
    return total


def _flips(radius: int) -> list[list[int]]:
    """For each syndrome, all flips of up to ``radius`` bits that lead to a codeword."""
    found: list[list[int]] = [[] for _ in range(BLOCK + 1)]
    for n in range(radius + 1):
        for places in combinations(range(1, BLOCK + 1), n):
            syndrome = 0
            for p in places:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in places))
    return found


def _at_anchors(prints: DataFrame, radius: int) -> DataFrame:
    """Rows of ``prints`` at every anchor within ``radius`` bits, for both blocks."""
    flips = F.array(*(F.array(*(F.lit(m).cast("long") for m in masks)) for masks in _flips(radius)))
    mask = F.lit((1 << BLOCK) - 1)
    blocks = F.array(
        *(
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", i * BLOCK).bitwiseAND(mask).alias("bits"))
            for i in (0, 1)
        )
    )
    return (
        prints.select("id", "fingerprint", F.explode(blocks).alias("b"))
        .select("id", "fingerprint", "b.block", "b.bits", F.explode(F.element_at(flips, _syndrome(F.col("b.bits")) + 1)).alias("flip"))
        .select("id", "fingerprint", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("anchor"))
    )


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints at most
    ``max_distance`` bits apart. ``prints`` has ``id`` and a unique ``fingerprint``."""
    own = _at_anchors(prints, 1)
    near = _at_anchors(prints, 1 + max_distance // 2).select(
        "block", "anchor", F.col("id").alias("other"), F.col("fingerprint").alias("other_print")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print")))
    return own.join(near, ["block", "anchor"]).where((F.col("id") != F.col("other")) & (distance <= max_distance)).select(F.col("id").alias("a"), F.col("other").alias("b"))


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Texts without words share fingerprint 0. Every row
    counts, repeated ones too; one without ``doc_id`` gets the group's id.
    """
    prints = cut(fingerprints(documents, shingle))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"))
    groups = connected_components(linked_fingerprints(distinct, max_distance))
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one
    with the smallest ``doc_id``. Documents without an id are kept."""
    dropped = near_duplicate_groups(documents, shingle, max_distance).where("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
