"""The best documents for each of a set of queries, ranked by the words they share.

Documents are reduced to the words that queries ask for and indexed in shards. In
a shard, each word's posting list is split into blocks of similar documents. A
block keeps the greatest value that any of its documents has for each word, and so
an upper bound of what they can score for a query. Only a block whose bound stays
below the worst score still wanted is skipped: results are those of scoring every
document.

The worst score still wanted starts from a sample of the documents: what the last
place takes there, it takes at least in the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetflow.llm.decontamination import words
from meetflow.llm.shared import stored

TOP = 50
# Words of queries that tasks hold at once; more queries are answered in several passes.
QUERY_WORDS = 200_000
POSTINGS = 1 << 21  # entries of one shard
BLOCK = 32  # documents of a block
CENTRES = 32  # documents that the others of a shard are grouped around
SAMPLE = 32  # one document in so many sets the first bounds

NO_ID = -(1 << 63)  # stands for a null id in arrays
# A-Z in lower case, digits and other bytes of words as they are, the rest blank.
_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def _forward(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: a document's number of words, and those in ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(vocabulary)})
    width = max(len(vocabulary), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            codes, sizes = [], []
            for text in batch.column(1):
                found = (text.as_py() or b"").translate(_BYTES).split()
                coded = np.fromiter(map(number, found, repeat(-1)), np.int64, len(found))
                codes.append(coded[coded >= 0] + len(codes) * width)
                sizes.append(len(found))
            cells, counts = np.unique(np.concatenate([*codes, np.zeros(0, np.int64)]), return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(len(sizes) + 1) * width), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (cells % width, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _entries(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of ``rows`` are, and where each row's begin among them."""
    sizes = starts[rows + 1] - starts[rows]
    cuts = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts[rows] - cuts, sizes), cuts


def _by_similarity(starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Rows in groups around the centre most similar to them, nearest first."""
    best, nearest = np.full(len(starts) - 1, -1.0), np.zeros(len(starts) - 1, np.int64)
    norms = np.sqrt(np.add.reduceat(np.square(values, dtype=np.float64), starts[:-1]))
    for i in range(0, len(norms), -(-len(norms) // CENTRES)):
        own, direction = slice(starts[i], starts[i + 1]), np.zeros(width)
        direction[terms[own]] = values[own] / norms[i]
        similar = np.add.reduceat(direction[terms] * values, starts[:-1]) / norms
        nearest[similar > best] = i
        best = np.maximum(best, similar)
    return np.lexsort((-best, nearest))


class Shard:
    """An index of some documents, for ``queries`` (arrays of terms).

    Row ``i`` has the entries ``starts[i]`` up to ``starts[i + 1]`` of ``terms`` and
    ``values``, and at least one. ``rows`` tells which rows these were before they
    were grouped by similarity. As posting lists keep that order, ``BLOCK``
    neighbours in a list are similar documents.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, queries: list[np.ndarray]):
        self.rows = _by_similarity(starts, terms, values, width)
        at, cuts = _entries(starts, self.rows)
        self.starts, self.terms, self.values, self.width = np.append(cuts, len(terms)), terms[at], values[at], width
        order = np.argsort(self.terms, kind="stable")
        self.postings = np.repeat(np.arange(len(cuts)), np.diff(self.starts))[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(width + 1))
        self.highest = np.zeros(width, np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        self.highest[held] = np.maximum.reduceat(self.values[order], self.lists[held])
        self.queries, self.blocks = queries, {}
        self.asking: dict[int, list[int]] = {}
        for i, query in enumerate(queries):
            for term in query.tolist():
                self.asking.setdefault(term, []).append(i)

    def _blocks(self, term: int) -> tuple:
        """The posting list of ``term``, and its blocks' summaries: terms, greatest
        values, where they begin. They hold the terms that a query with ``term`` can ask for."""
        if term not in self.blocks:
            rows = self.postings[self.lists[term] : self.lists[term + 1]]
            asked = np.zeros(self.width, bool)
            for i in self.asking[term]:
                asked[self.queries[i]] = True
            at, cuts = _entries(self.starts, rows)
            at = at[asked[self.terms[at]]]
            block = np.searchsorted(self.starts[rows], at, "right") - 1
            cells = block // BLOCK * self.width + self.terms[at]
            order = np.argsort(cells, kind="stable")
            cells, cuts = np.unique(cells[order], return_index=True)
            greatest = np.maximum.reduceat(self.values[at][order], cuts)
            self.blocks[term] = rows, cells % self.width, greatest, np.searchsorted(cells, np.arange(0, len(rows), BLOCK) // BLOCK * self.width)
        return self.blocks[term]

    def search(self, query: np.ndarray, weights: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``wanted`` (1 or more), and their scores.

        ``weights`` holds the weight of each term of ``query``, else 0."""
        reach = weights[query] * self.highest[query]
        order = np.argsort(reach)
        chosen = np.zeros(len(self.rows), bool)
        # rows with none but the weakest words, which together stay below, can't be wanted
        for term in query[order[np.cumsum(reach[order]) >= wanted]].tolist():
            if self.lists[term] < self.lists[term + 1]:
                rows, summary, greatest, cuts = self._blocks(term)
                bounds = np.add.reduceat(weights[summary] * greatest, cuts)
                chosen[rows[np.repeat(bounds >= wanted, BLOCK)[: len(rows)]]] = True
        rows = np.flatnonzero(chosen)
        if not len(rows):
            return rows, rows
        at, cuts = _entries(self.starts, rows)
        scores = np.add.reduceat(weights[self.terms[at]] * self.values[at], cuts)
        return self.rows[rows[scores >= wanted]], scores[scores >= wanted]


def _search(forward: DataFrame, queries: list[np.ndarray], weights: np.ndarray, wanted: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """``(query, doc_id, score)``: of each task's documents, the ``top`` best for each query."""
    shared = forward.sparkSession.sparkContext.broadcast((queries, weights, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, wanted = shared.value
        wanted, own = wanted.copy(), np.zeros(len(weights), np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def answer(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["doc_id"].fill_null(NO_ID).to_numpy()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            terms = table["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            damping = 50 + 50 * table["n"].to_numpy() * documents // length
            values = 1_000_000_000 * counts // (1_000 * counts + 20 * np.repeat(damping, sizes))
            shard = Shard(np.append(0, np.cumsum(sizes, dtype=np.int64)), terms, values, len(weights), queries)
            for i, query in enumerate(queries):
                own[query] = weights[query]
                rows, scores = shard.search(query, own, wanted[i])
                own[query] = 0
                if len(rows):
                    found, scores = np.append(best[i][0], ids[rows]), np.append(best[i][1], scores)
                    order = np.lexsort((found, -scores))[:top]
                    best[i] = found[order], scores[order]
                    if len(order) == top:
                        wanted[i] = max(wanted[i], scores[order[-1]])

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= POSTINGS:
                answer(held)
                held, entries = [], 0
        if held:
            answer(held)
        for i, (found, scores) in enumerate(best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(found), pa.int32()), pa.array(found), pa.array(scores)], ["query", "doc_id", "score"])

    wordy = forward.where("size(terms) > 0").select("doc_id", "n", "terms", "counts")
    return wordy.mapInArrow(search, "query int, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _pass(documents: DataFrame, items: list, item_type: str, top: int) -> DataFrame | None:
    spark = documents.sparkSession
    vocabulary = sorted({w for _, own in items for w in own})
    numbers = {w: i for i, w in enumerate(vocabulary)}
    queries = [np.array([numbers[w] for w in own], np.int64) for _, own in items]
    forward = stored(spark, _forward(documents, vocabulary), "query_words")
    n, length = forward.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n:
        return None
    holders = {r["term"]: r["count"] for r in forward.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    wanted = np.ones(len(queries), np.int64)
    sample = forward.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    for row in _ranked(_search(sample, queries, weights, wanted, n, length, top), top).where(F.col("rank") == top).collect():
        wanted[row["query"]] = row["score"]
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query int, item_id {item_type}")
    found = _ranked(_search(forward, queries, weights, wanted, n, length, top), top)
    doc_id: Column = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return found.join(F.broadcast(ids), "query").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each item of ``queries``.

    A word of an item adds ``weight * tf * 10^9 div (1000 * tf + 20 * m)``, where the
    weight falls with the number of documents that hold the word, and ``m`` grows
    with the document's length (see ``_pass`` and ``_search``). Documents score above
    0 to be listed; equal scores are ranked by ``doc_id``, a null one first. Rows of
    ``queries`` that share an ``item_id`` are one item with the words of all. Items
    and documents without words match nothing, and rows of ``documents`` that
    repeat each other are ranked one by one.
    """
    spark, kind = documents.sparkSession, queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", words(F.col("text")).alias("words")).groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words"))
    asked = stored(spark, asked.where("size(words) > 0"), "queries")
    passes = -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // QUERY_WORDS)
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for i in range(passes):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        found = _pass(documents, [(r["item_id"], r["words"]) for r in own.collect()], kind, top)
        result = result if found is None else found if i == 0 else result.unionByName(found)
    return result
