"""Find and remove training text that repeats passages of a benchmark.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item; an
item with fewer words is one window. Documents are scanned for seeds, which are
about half a window long: a window of ``n`` words always covers one whole seed
that starts at a multiple of the seed's length, so only every seventh position
of a document is hashed. Each seed found in the broadcast set of benchmark
seeds is then verified: the windows around it are compared, word for word, with
the benchmark's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetflow.llm.shared import cut, lower_ascii

WINDOW = 13
# A document is contaminated from this share of hit words on: one in twenty.
WORDS_PER_HIT = 20
# Benchmark words broadcast at once (some tens of MB); a larger benchmark is
# matched in several passes, each against a part of its items.
BROADCAST_WORDS = 500_000

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of ``text``: runs of a-z, 0-9 and non-ASCII characters."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), SEPARATORS), ""), F.array().cast("array<string>"))


def _seed_size(window: Column) -> Column:
    return F.floor((window + 1) / 2).cast("int")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, words, size)``: items that have words, with their window's size."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    return items.withColumn("size", F.least(F.lit(window), F.size("words")))


def _find(documents: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """Every document once (``at`` 0), and a row for each window found in it."""
    seeds = (
        items.withColumn("seed_size", _seed_size(F.col("size")))
        .select("size", "seed_size", F.explode(F.expr("transform(sequence(1, size(words) - seed_size + 1), i -> xxhash64(slice(words, i, seed_size)))")).alias("seed"))
        .distinct()
    )
    windows = (
        items.select("item_id", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> concat_ws(' ', slice(words, i, size)))")).alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    # a seed takes along the words that a window around it can reach, not its whole document
    longest = max(sizes, default=0)
    scans = ", ".join(
        f"transform(if(size(words) < {g}, array(), sequence(1, size(words) - {g - 1}, {g})), i -> struct({g} as seed_size, i as seed_at, xxhash64(slice(words, i, {g})) as seed, "
        f"slice(words, greatest(1, i + {g - longest}), {2 * longest}) as near))"
        for g in sorted({(n + 1) // 2 for n in sizes})
    )
    whole = "array(struct(0 as seed_size, 0 as seed_at, 0L as seed, cast(array() as array<string>) as near))"
    counted = documents.withColumn("n_words", F.size("words"))
    scanned = counted.select("doc_id", "text_hash", "n_words", F.explode(F.expr(f"concat({whole}, {scans})" if scans else whole)).alias("s"))
    scanned = scanned.select("doc_id", "text_hash", "n_words", "s.*")
    starts = "if(seed_size = 0, array(0), sequence(greatest(1, seed_at + seed_size - size), least(seed_at, n_words - size + 1)))"
    near = (
        scanned.join(F.broadcast(seeds), ["seed_size", "seed"], "left")
        .where("seed_size = 0 or (size is not null and n_words >= size)")
        .select("doc_id", "text_hash", "n_words", "near", F.expr(f"greatest(1, seed_at + seed_size - {longest})").alias("first"), "size", F.explode(F.expr(starts)).alias("at"))
        .select("doc_id", "text_hash", "n_words", "size", "at", F.expr("if(at = 0, null, concat_ws(' ', slice(near, at - first + 1, size)))").alias("passage"))
    )
    return near.join(F.broadcast(windows), "passage", "left").where("at = 0 or items is not null").drop("passage")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: the benchmark passages it repeats.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (ids of the items met, as sorted strings), ``spans``
    (disjoint runs of hit words, counted from 1) and ``contaminated``: at least
    one word in ``WORDS_PER_HIT`` is hit. A null or empty text has no words and
    is clean. Items without words match nothing, and a null item id is not
    listed. Exact repeats of a document row give one row.
    """
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    items = cut(benchmark_windows(benchmark, window))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # at most `window` values
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = -(-total // BROADCAST_WORDS) or 1
    found = None
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        hits = _find(docs, chosen, sizes)
        found = hits if found is None else found.unionByName(hits)
    # windows that overlap or touch form one run, which begins where no earlier window reaches
    document = ["doc_id", "text_hash"]
    up_to = Window.partitionBy(*document).orderBy("at").rowsBetween
    reach = F.max(F.col("at") + F.col("size")).over(up_to(Window.unboundedPreceding, -1))
    begins = (F.col("at") > F.coalesce(reach, F.lit(0))).cast("int")
    runs = (
        found.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(up_to(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*document, "run")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("at").alias("at"),
            (F.max(F.col("at") + F.col("size")) - F.min("at")).alias("size"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    hit = F.col("run") > 0  # run 0 is the document itself
    return (
        runs.groupBy(*document)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum(F.when(hit, F.col("size"))), F.lit(0)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.collect_list(F.when(hit, F.struct("at", "size")))).alias("spans"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))
        .select("doc_id", "text_hash", "n_words", "n_hit", "items", "spans", "contaminated")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the contaminated ones."""
    bad = contamination(documents, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = documents["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(documents["text"]) == bad["_hash"])
    return documents.join(bad, same, "left_anti")


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with every benchmark passage cut out of ``text``; the words
    around it, and what separates them, stay as they are."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = contamination(documents, benchmark, window).where("n_hit > 0").select("doc_id", "text_hash", "spans")
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_hash"] == found["text_hash"])
    pieces = F.regexp_extract_all("text", F.lit(f"({word}{gap})"), F.lit(1))
    kept = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (i + 1 >= s["at"]) & (i + 1 < s["at"] + s["size"])))
    clean = F.concat(F.regexp_extract("text", f"^({gap})", 1), F.array_join(kept, ""))
    return (
        rows.join(found, same, "left")
        .select(F.col("row").withField("text", F.when(F.col("spans").isNotNull(), clean).otherwise(F.col("text"))).alias("row"))
        .select("row.*")
    )
