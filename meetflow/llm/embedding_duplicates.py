"""Near-duplicate embeddings by NN-descent.

A graph of nearest neighbours starts from random splits of the vectors and is
refined by comparing the neighbours of each vector's neighbours. Its edges at or
above the threshold are links. A list of neighbours that is full of links may
hide more of them: vectors with such lists search again outside their own group,
until no link joins two groups, and then each group is compared block by block.
Samples of vectors, compared with all others, audit the recall; while it is too
low, new splits extend the graph.

Equal vectors are one entry with a count, however many rows share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetflow.llm.shared import connected_components, cut

THRESHOLD = 0.93
NEIGHBOURS = 8
SPLITS = 8
LEAF = 256  # vectors compared with one another at once
BLOCK = 1024  # vectors of a large group compared at once
ROUNDS = 2
AUDITED, RECALL, ATTEMPTS = 256, 0.99, 4
EDGES = "id long, other long, cosine double"


def units(vectors: pd.Series | list) -> np.ndarray:
    """Rows of unit length, in double precision."""
    x = np.array(list(vectors), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(ids: np.ndarray, x: np.ndarray, groups: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of other groups for each vector in ``x``."""
    k = min(k, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"id": [], "other": [], "cosine": []})
    cosine = x @ x.T
    cosine[groups[:, None] == groups] = -2
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    found = pd.DataFrame({"id": np.repeat(ids, k), "other": ids[near].ravel(), "cosine": np.take_along_axis(cosine, near, 1).ravel()})
    return found[found["cosine"] > -2]


def _usable(vectors: DataFrame) -> DataFrame:
    """``(id, n, space, embedding)`` of the distinct vectors that can link."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.struct("label", F.size("embedding").alias("size")).alias("space"), "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    )


def _start(points: DataFrame, seed: int) -> DataFrame:
    """Edges to the nearest vectors within the leaves of random splits."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, rows in frame.groupby(frame["embedding"].map(len)):
                planes = np.random.default_rng([seed, size]).normal(size=(size, SPLITS * 32))
                sides = (units(rows["embedding"]) @ planes > 0).reshape(len(rows), SPLITS, 32)
                codes = sides @ (1 << np.arange(32, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(rows["id"]), pa.array(list(codes), pa.list_(pa.int64()))], ["id", "codes"])

    sizes = points.groupBy("space").agg(F.count("*").alias("in_space"))
    codes = points.select("id", "embedding").mapInArrow(split, "id long, codes array<long>")
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.col("in_space") / LEAF))).cast("int")
    placed = (
        points.join(codes, "id")
        .join(sizes, "space")
        .select("id", "group", "space", "embedding", depth.alias("depth"), F.posexplode("codes").alias("split", "code"))
        .withColumn("leaf", F.expr("code & (shiftleft(1L, depth) - 1)"))
        .drop("depth", "code")
    )
    # a leaf with too many vectors, such as copies with small changes, is dealt out at random
    full = placed.groupBy("space", "split", "leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("parts"))
    dealt = placed.join(full, ["space", "split", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id", "split", F.lit(seed)), F.col("parts")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return nearest(rows["id"].to_numpy(), units(rows["embedding"]), rows["group"].to_numpy(), NEIGHBOURS)

    return dealt.groupBy("space", "split", "leaf", "part").applyInPandas(compare, EDGES)


def _best(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    return edges.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _refine(graph: DataFrame, points: DataFrame) -> DataFrame:
    """Edges found by comparing the vectors around each vector with one another."""
    around = graph.select(F.col("id").alias("hub"), F.col("other").alias("id")).unionByName(graph.select(F.col("other").alias("hub"), "id")).distinct()
    # a hub's neighbours are dealt out in parts of a bounded size
    order = Window.partitionBy("hub").orderBy(F.xxhash64("id"))
    parts = around.withColumn("part", F.floor((F.row_number().over(order) - 1) / (4 * NEIGHBOURS)))
    rows = parts.join(points.select("id", "group", "embedding"), "id").repartition("hub", "part").sortWithinPartitions("hub", "part")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, ids, groups = units(frame["embedding"]) if len(frame) else None, frame["id"].to_numpy(), frame["group"].to_numpy()
            cuts = np.flatnonzero((frame["hub"].diff() != 0) | (frame["part"].diff() != 0)).tolist()
            found = [nearest(ids[a:b], x[a:b], groups[a:b], NEIGHBOURS) for a, b in zip(cuts, [*cuts[1:], len(frame)])]
            if found:
                yield pd.concat(found).drop_duplicates(["id", "other"])

    return rows.select("hub", "part", "id", "group", "embedding").mapInPandas(compare, EDGES)


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))


def _join_groups(points: DataFrame, graph: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """``(id, component)`` of all linked vectors, and the links that join them.

    Two vectors whose lists are both full of nearer links miss the link between
    them. It matters if nothing else joins their groups, so the vectors with full
    lists look for their nearest ones in other groups as long as that finds links.
    """
    links = graph.where(F.col("cosine") >= threshold)
    full = links.groupBy("id").agg(F.count("*").alias("n_found")).where(F.col("n_found") >= NEIGHBOURS).select("id")
    full = cut(points.select("id", "space", "embedding").join(full, "id"))
    while True:
        groups = cut(_groups(links))
        asking = full.join(groups.withColumnRenamed("component", "group"), "id")
        several = asking.groupBy("space").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("space")
        asking = cut(asking.join(several, "space"))
        if asking.isEmpty():
            return groups, links
        outward = cut(_best(_start(asking, seed)))
        for _ in range(ROUNDS):
            outward = cut(_best(outward.unionByName(_refine(outward.unionByName(links), asking))))
        found = outward.where(F.col("cosine") >= threshold)
        if found.isEmpty():
            return groups, links
        links = cut(links.unionByName(found))
        seed += ATTEMPTS


def _count_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(id, component, links)``: vectors linked to each, within its group."""
    members = points.join(groups, "id").select("id", "n", "embedding", "component")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # every pair of blocks meets in one task; a block's rows go where it is either one of the pair
    pairs = F.expr("transform(sequence(0, blocks - 1), i -> struct(least(i, block) as low, greatest(i, block) as high))")
    dealt = dealt.select("component", "id", "n", "embedding", "block", F.explode(pairs).alias("pair"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, n, block = units(rows["embedding"]), rows["n"].to_numpy(), rows["block"].to_numpy()
        low = block == block.min()
        if low.all():
            return pd.DataFrame({"id": rows["id"], "links": ((x @ x.T >= threshold) | np.eye(len(x), dtype=bool)) @ n - 1})
        linked = x[low] @ x[~low].T >= threshold
        links = np.zeros(len(x), np.int64)
        links[low], links[~low] = linked @ n[~low], linked.T @ n[low]
        return pd.DataFrame({"id": rows["id"], "links": links})

    counted = dealt.groupBy("component", "pair").applyInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return groups.join(counted, "id")


def _audit(points: DataFrame, found: DataFrame, threshold: float) -> float:
    """The part of the links of two samples, one of all vectors and one of those
    with links, that was found; their links are counted against all vectors."""
    linked = points.join(found.select("id"), "id", "left_semi").select(points.columns)
    sample = pd.concat([p.orderBy(F.xxhash64("id")).limit(AUDITED).toPandas() for p in (points, linked)]).drop_duplicates("id")
    sample["space"] = sample["space"].map(tuple)
    asked = {space: (rows["id"].to_numpy(), units(rows["embedding"])) for space, rows in sample.groupby("space")}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for space, rows in frame.groupby([frame["label"], frame["size"]]):
                if space in asked:
                    ids, x = asked[space]
                    linked = (x @ units(rows["embedding"]).T >= threshold) & (ids[:, None] != rows["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "links": linked @ rows["n"].to_numpy()})

    truth = points.select("id", "n", "space.label", "space.size", "embedding").mapInPandas(count, "id long, links long")
    truth = truth.groupBy("id").agg(F.sum("links").alias("links"))
    own = points.select("id", (F.col("n") - 1).alias("copies"))
    got = truth.join(own, "id").join(found.select("id", F.col("links").alias("got")), "id", "left")
    row = got.agg(F.sum("links").alias("all"), F.sum(F.greatest(F.coalesce(F.col("got") - F.col("copies"), F.lit(0)), F.lit(0))).alias("got")).first()
    return row["got"] / row["all"] if row["all"] else 1.0


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``vectors``.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and the
    row with that id is kept. A vector that is null, empty, zero or holds a null
    or non-finite number links with nothing, nor does one without a label or an
    id; a row without an id is kept. Raises ``RuntimeError`` if too many links stay
    unfound.
    """
    points = cut(_usable(vectors.select(F.col("vec_id").cast("long"), "label", "embedding")).withColumn("group", F.col("id")))
    graph = joining = None
    for attempt in range(ATTEMPTS):
        start = _start(points, attempt)
        graph = cut(_best(start if graph is None else start.unionByName(graph)))
        for _ in range(ROUNDS):
            graph = cut(_best(graph.unionByName(_refine(graph, points))))
        groups, joining = _join_groups(points, graph if joining is None else graph.unionByName(joining).distinct(), threshold, attempt)
        found = cut(_count_links(points, groups, threshold))
        if (recall := _audit(points, found, threshold)) >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the sampled vectors' links were found")
    entries = points.join(found, "id", "left").select(
        F.col("space.label").alias("label"),
        "embedding",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce("links", F.col("n") - 1).alias("n_links"),
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").join(entries, ["label", "embedding"], "left")
    known = F.col("vec_id").isNotNull()
    component = F.when(known, F.coalesce("component_id", "vec_id"))
    links = F.when(known, F.col("n_links"))
    return rows.select("vec_id", F.coalesce(links, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
