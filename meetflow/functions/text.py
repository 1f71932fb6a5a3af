"""Time formatting used by the views and the published documents.

All three format in the session time zone, which ``meetflow.session.prepare``
pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from meetflow.functions._cols import as_col


def epoch_ms_to_text(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, rounded down to the second.

    ``1704067199999`` gives ``2023-12-31 23:59:59``. Null stays null.
    """
    seconds = F.floor(as_col(ms) / F.lit(1000))
    return F.from_unixtime(seconds, "yyyy-MM-dd HH:mm:ss")


def clock_label(ts) -> Column:
    """Hour and minute without padding or date: 09:00 gives ``9:0``."""
    return F.date_format(as_col(ts), "H:m")


def iso_millis(ts) -> Column:
    """ISO-8601 with milliseconds and ``Z``: ``2024-01-01T12:00:00.000Z``."""
    return F.date_format(as_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
