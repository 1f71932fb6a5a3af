"""The country and US state dimensions, and the size check that lets them broadcast.

Both dimensions are small reference tables (a few hundred rows). Joins against
them broadcast the dimension so the feed never shuffles for enrichment, but only
after a bounded count proves the table is small; a table past the bound joins
with an ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The largest dimension, in rows, that joins by broadcast.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    return not df.isStreaming and df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned unmarked and the planner falls back to a
    shuffle join.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def dimension_scan(countries: DataFrame, us_states: DataFrame) -> DataFrame:
    """Both dimensions as one ``(kind, code, name)`` table, values unchanged."""
    return countries.select(
        F.lit("country").alias("kind"),
        F.col("country_code").alias("code"),
        F.col("country_name").alias("name"),
    ).unionByName(
        us_states.select(
            F.lit("state").alias("kind"),
            F.col("code").alias("code"),
            F.col("state_name").alias("name"),
        )
    )
