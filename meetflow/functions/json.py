"""JSON encoding of stored rows, as the lookup answers return them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def rows_to_json(*cols) -> Column:
    """Encode columns as one JSON object, writing null fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
