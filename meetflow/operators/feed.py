"""The enriched feed: flat RSVP rows with the country name attached.

Every report and view starts here. The decoded feed table and the decoded raw
log both reduce to the same flat shape:

``timestamp, rsvp_id, event_id, event_name, time, group_id, group_country,
group_state, group_city, topic_name, group_name, country_code, country_name``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.operators.decode import rsvp_flatten
from meetflow.operators.enrich import country_enrich


def flat_records(records: DataFrame) -> DataFrame:
    """Flatten the decoded feed table (``log_ts`` becomes ``timestamp``)."""
    return rsvp_flatten(records, ts="log_ts", keep=[F.col("rsvp_id")])


def enriched_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Flat feed rows whose group country is a known code, with its name."""
    from meetflow.sources.tables import spread

    return country_enrich(spread(flat_records(records)), countries, country_col="group_country")


def enriched_log(log: DataFrame, countries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode raw log records and enrich them.

    Returns one row per input record whose group country is a known code:
    ``partition, offset, timestamp, rsvp_id`` and the flat RSVP fields plus
    ``country_code`` and ``country_name``, plus the ``extra`` log columns.
    A ``valid`` column on the log (the landed log has one) is trusted instead
    of checking each payload again. Works on a stream.
    """
    from meetflow.operators.decode import FLAT_RSVP, decode_rsvp
    from meetflow.sources.tables import spread

    valid = "valid" if "valid" in log.columns else None
    envelope = ["partition", "offset", "timestamp", "value", *extra, *([valid] if valid else [])]
    decoded = decode_rsvp(spread(log.select(*envelope)), keep=("partition", "offset", "timestamp", *extra), valid=valid,
                          schema=FLAT_RSVP)
    flat = rsvp_flatten(decoded, ts="timestamp", keep=["partition", "offset", "rsvp_id", *extra])
    # Spark filters out null join keys before the join and would parse each payload
    # once more for it; this key is never null, and no country code equals its default
    keyed = flat.withColumn("_country", F.coalesce("group_country", F.lit("\0")))
    return country_enrich(keyed, countries, country_col="_country").drop("_country")


ENRICHED_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "event_id",
    "event_name",
    "time",
    "group_id",
    "group_country",
    "group_state",
    "group_city",
    "topic_name",
    "group_name",
    "country_code",
    "country_name",
]
