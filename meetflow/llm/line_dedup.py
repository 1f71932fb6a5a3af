"""Drop lines that many documents repeat, keeping one copy of each.

Lines are compared by a 128-bit hash of their key. Only hashes travel: they are
range-partitioned and sorted by hash, document and position, so a line that a third
of the corpus repeats spreads over many ranges. Each range is streamed in order for
the first occurrence of a line in a document; what it counts for a line is merged
with the ranges beside it that hold the line, too. What comes back for a document is
a bitmap of its dropped lines, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetflow.llm.shared import UPPER, cut

SPACES = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
SALTS = 16


def dropped_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, text_hash, dropped)`` of the documents that lose lines.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters found in at least
    ``min_documents`` documents lose all their lines except in the largest
    ``doc_id`` that holds them. ``dropped`` is a bitmap: element ``i`` has the bits of
    positions ``64 * i`` to ``64 * i + 63`` (from 0), up to the last dropped line.
    """
    key = F.btrim(F.col("line"), F.lit(SPACES))
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
        .select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .select("doc_id", "text_hash", "position", F.translate(key, UPPER, UPPER.lower()).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "position")
    )
    lines = cut(lines)
    line = ["h1", "h2", "doc_id"]
    ranged = lines.select(*line, "position").repartitionByRange(*line).sortWithinPartitions(*line, "position")
    repeated = (
        # reads the ranges as they are sorted, without another shuffle
        ranged.withColumn("earlier", F.lag("position").over(Window.partitionBy(*line).orderBy("position")))
        .where("earlier is null")
        .groupBy("h1", "h2")
        .agg(F.count("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    # a line found all over the corpus meets its keeper in several tasks
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(salted, ["h1", "h2", "salt"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .withColumn("before", F.lag("word", 1, -1).over(Window.partitionBy("doc_id", "text_hash").orderBy("word")))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("word", "before", "bits"))).alias("words"))
        .select("doc_id", "text_hash", F.expr("flatten(transform(words, w -> concat(array_repeat(0L, w.word - w.before - 1), array(w.bits))))").alias("dropped"))
    )


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each row of ``documents`` as a struct ``document``, with its ``kept`` text,
    ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line and is kept as an empty text. Rows
    without ``doc_id`` neither lose lines nor count as holders.
    """
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda _, i: F.coalesce(F.getbit(F.get("dropped", F.floor(i / 64).cast("int")), F.pmod(i, F.lit(64))), F.lit(0)) == 0)
    count = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    return rows.join(dropped_lines(documents, min_chars, min_documents), ["doc_id", "text_hash"], "left").select(
        "document",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(count, F.lit(0)).cast("long").alias("n_dropped"),
    )
