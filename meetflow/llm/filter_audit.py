"""Show how text filters interact: what each removes in every order they can run in.

The length and repetition filters read a sparse document-term matrix. Tasks build
it in shards of whole documents: compressed sparse rows whose columns are words,
first numbered within the shard. A global dictionary, split into buckets by the
words' hashes, then numbers every distinct word of the corpus, and each shard's
columns are renamed to it. What is shuffled follows the shards' vocabularies, not
their texts. A row's sum is the document's number of words, its nonzero entries are
its distinct words.

Documents are then counted by the set of filters they fail. There are at most 32
such sets, from which all 120 orders follow without looking at a document again.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetflow.llm.shared import stored

# A shard is closed at this number of words; a longer document is one shard.
SHARD_WORDS = 1 << 20
# Parts of the global dictionary; a task holds the words of one at a time.
BUCKETS = 1 << 10

MIN_WORDS = 100
FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy
SYMBOLS = "[#$%&*|]"


def _shards(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``text``) as matrix shards with columns of their own.

    Row ``i`` of a shard has the entries ``offsets[i]`` up to ``offsets[i + 1]`` of
    ``terms`` and ``counts``. Terms are positions in the shard's ``vocabulary``, which
    lists its words by bucket, separated by blanks.
    """
    ints, row = T.ArrayType(T.IntegerType()), rows.schema["row"].dataType
    schema = T.StructType().add("shard", T.LongType()).add("rows", T.ArrayType(row))
    schema = schema.add("offsets", ints).add("terms", ints).add("counts", ints)
    schema = schema.add("vocabulary", T.ArrayType(T.StructType().add("bucket", T.IntegerType()).add("words", T.BinaryType())))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32

        def shard(number: int) -> pa.RecordBatch:
            sizes, width = np.fromiter(map(len, codes), np.int64, len(codes)), max(len(numbers), 1)
            buckets = np.fromiter(map(zlib.crc32, numbers), np.int64, len(numbers)) % BUCKETS
            order = np.argsort(buckets, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            cells = np.repeat(np.arange(len(codes)), sizes) * width + place[np.concatenate(codes)]
            cells, counts = np.unique(cells, return_counts=True)
            offsets = np.searchsorted(cells, np.arange(len(codes) + 1) * width)
            words, (names, cuts) = np.array([*numbers, None], object)[order], np.unique(buckets[order], return_index=True)
            joined = [b" ".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)])]
            values = [
                pa.concat_arrays(held),
                pa.array(offsets, pa.int32()),
                pa.array(cells % width, pa.int32()),
                pa.array(counts, pa.int32()),
                pa.StructArray.from_arrays([pa.array(names, pa.int32()), pa.array(joined, pa.binary())], ["bucket", "words"]),
            ]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
            return pa.RecordBatch.from_arrays([pa.array([first + number], pa.int64()), *lists], schema.names)

        done, held, codes, total = 0, [], [], 0
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column(1)):
                words = (text.as_py() or b"").split()  # at ASCII white space, as the column is binary
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                total += len(words)
                if total >= SHARD_WORDS:
                    held.append(batch.column(0).slice(start, i + 1 - start))
                    yield shard(done)
                    done, start, total = done + 1, i + 1, 0
                    held, codes = [], []
                    numbers.clear()
            held.append(batch.column(0).slice(start))
        if codes:
            yield shard(done)

    return rows.select("row", F.col("text").cast("binary").alias("text")).mapInArrow(build, schema)


def _number_words(vocabularies: DataFrame) -> DataFrame:
    """``(shard, bucket, ids)``: the global number of each word in ``(shard, bucket, words)``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers = None, defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in batches:
            ids = []
            for bucket, words in zip(batch.column(1).to_pylist(), batch.column(2)):
                if bucket != current:
                    current = bucket
                    numbers.clear()
                found = words.as_py().split()
                ids.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)) * BUCKETS + bucket)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int64()))], ["shard", "bucket", "ids"])

    # in order of shards, so that a task that runs again gives the same numbers
    ordered = vocabularies.repartition("bucket").sortWithinPartitions("bucket", "shard")
    return ordered.select("shard", "bucket", "words").mapInArrow(number, "shard long, bucket int, ids array<long>")


def term_matrix(rows: DataFrame) -> DataFrame:
    """The document-term matrix of ``rows`` (``row``: any struct, ``text``), in shards.

    Returns ``shard``, ``rows``, ``offsets``, ``terms`` (numbers of the
    global dictionary, with gaps) and ``counts``. Words are runs of characters other than ASCII
    white space, case-sensitive; a null text has none. The table lies below the
    shared checkpoint folder.
    """
    spark = rows.sparkSession
    shards = stored(spark, _shards(rows), "term_shards", rows_at_once=1)
    ids = _number_words(shards.select("shard", F.inline("vocabulary")))
    # bounded by the vocabulary of a shard
    ids = ids.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("bucket", "ids"))).alias("ids"))
    joined = shards.join(ids.select("shard", F.flatten("ids.ids").alias("ids")), "shard", "left")
    matrix = joined.select("shard", "rows", "offsets", F.expr("transform(terms, t -> ids[t])").alias("terms"), "counts")
    return stored(spark, matrix, "term_matrix", rows_at_once=1)


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def failed_filters(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, text_hash, failed)`` of every document: the filters A to D that it fails, as bits.

    A: fewer than 100 words; B: under 80% of the words are distinct; C: over 10% of
    the characters are A-Z; D: holds one of ``#$%&*|``. ``part`` is the language,
    empty for null.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.char_length(text)
    digest = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    seen = capitals.cast("int") * _bit("C") + text.rlike(SYMBOLS).cast("int") * _bit("D")
    row = F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("text_hash"), seen.alias("seen"))
    matrix = term_matrix(documents.select(row.alias("row"), "text"))
    sums = """transform(rows, (r, i) -> struct(r as row, offsets[i + 1] - offsets[i] as kinds,
        aggregate(slice(counts, offsets[i] + 1, offsets[i + 1] - offsets[i]), 0L, (a, b) -> a + b) as words))"""
    short, dull = F.col("words") < MIN_WORDS, 100 * F.col("kinds") < 80 * F.col("words")
    failed = F.col("seen") + short.cast("int") * _bit("A") + dull.cast("int") * _bit("B")
    return matrix.select(F.inline(F.expr(sums))).select("row.*", "kinds", "words").select("doc_id", "part", "text_hash", failed.alias("failed"))


def _effects() -> list[tuple]:
    """What happens to a document that fails a set of filters, at each step of each order."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = _bit(name)
            for failed in range(1 << len(FILTERS)):
                fails, gone = bool(failed & own), bool(failed & earlier)
                # as many orders remove the document by each filter that it fails
                share = 120 // failed.bit_count() if fails else 0
                rows.append((failed, order, step, not (gone or fails), fails and not gone, fails and gone, failed == own, share))
            earlier |= own
    return rows


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for each language, order of the five filters and step in that order.

    Filter E removes copies: documents whose text a smaller ``doc_id`` has, whether
    or not that one is removed; rows that repeat a ``doc_id`` and its text are
    copies, too. Returns ``part``, ``filter_order``, ``step``, and the documents
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing its filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here although of good quality, or toxic), and
    ``shapley``, what its filter removes at any step, summed over all orders.
    Without documents there are no rows.
    """
    spark = documents.sparkSession
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad")
    )
    alike = ["part", "failed", "good", "bad"]
    rows = failed_filters(documents).join(known, "doc_id", "left").select("doc_id", "text_hash", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("bad", F.lit(False)).alias("bad"))
    rows = stored(spark, rows, "failed_filters")
    # all documents count as copies but the first one of each text: no text's rows need to meet
    firsts = rows.groupBy("text_hash").agg(F.min(F.struct("doc_id", *alike)).alias("first")).select("first.*").groupBy(*alike).count()
    copy = F.col("failed") + _bit("E")
    counts = (
        rows.groupBy(*alike).count().withColumn("failed", copy)
        .unionByName(firsts)
        .unionByName(firsts.withColumn("failed", copy).withColumn("count", -F.col("count")))
        .groupBy(*alike).agg(F.sum("count").alias("n"))
    )
    effects = spark.createDataFrame(
        _effects(), "failed int, filter_order string, step int, kept boolean, removed boolean, redundant boolean, alone boolean, share int"
    )

    def total(of: str) -> F.Column:
        return F.sum(F.when(F.expr(of), F.col("n")).otherwise(0)).alias(of.split()[-1])

    return (
        counts.join(F.broadcast(effects), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            *map(total, ("kept", "removed", "redundant")),
            total("alone").alias("unique_fails"),
            total("removed and good").alias("good_lost"),
            total("removed and bad").alias("toxic_lost"),
            F.sum(F.col("n") * F.col("share")).alias("shapley"),
        )
    )
