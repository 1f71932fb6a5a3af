"""Latest row per key: the reduction behind every upsert view.

A keyed table where a later write overwrites an earlier one holds, per key, the
values of the row with the greatest ordering tuple. Expressed as ``max_by``
over a struct, the reduction is an ordinary aggregate: each task reduces its
rows per key before the shuffle, so a key holding a tenth of the feed costs one
row per task rather than one huge group, and the same function compacts
already-reduced outputs (reducing twice gives the same rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    skip_null_keys: bool = True,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    ``order`` compares as a tuple with nulls lowest, so a null ``rsvp_id``
    loses to any id at the same time. Null values of the winning row are kept
    (a later null overwrites). Rows tied on the whole order are interchangeable.
    """
    rows = df
    if skip_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    if not values:
        # the ordering columns are all there is to keep, so they travel once
        latest = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_latest"))
        return latest.select(*keys, *[F.col("_latest").getField(o).alias(o) for o in order])
    reduced = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values], *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]),
                 F.struct(*[F.col(o) for o in order])).alias("_latest")
    )
    return reduced.select(
        *keys,
        *[F.col("_latest").getField(v).alias(v) for v in values],
        *[F.col("_latest").getField(f"_o{i}").alias(o) for i, o in enumerate(order)],
    )
