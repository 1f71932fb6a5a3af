"""Fixed schemas of the feed, the raw log, the dimensions and the keyed views.

Every field of an RSVP is nullable. Ids are read as ``bigint`` because some
exceed 32 bits; a value that does not fit its declared type decodes as null.
"""

from pyspark.sql import types as T

TOPIC = T.StructType(
    [
        T.StructField("urlkey", T.StringType()),
        T.StructField("topic_name", T.StringType()),
    ]
)

VENUE = T.StructType(
    [
        T.StructField("venue_name", T.StringType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("venue_id", T.LongType()),
    ]
)

MEMBER = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("photo", T.StringType()),
        T.StructField("member_name", T.StringType()),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("event_url", T.StringType()),
    ]
)

GROUP = T.StructType(
    [
        T.StructField("group_topics", T.ArrayType(TOPIC)),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_lon", T.FloatType()),
        T.StructField("group_urlname", T.StringType()),
        T.StructField("group_state", T.StringType()),
        T.StructField("group_lat", T.FloatType()),
    ]
)

# One decoded RSVP, as the feed publishes it.
RSVP = T.StructType(
    [
        T.StructField("venue", VENUE),
        T.StructField("visibility", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("guests", T.IntegerType()),
        T.StructField("member", MEMBER),
        T.StructField("rsvp_id", T.LongType()),
        T.StructField("mtime", T.LongType()),
        T.StructField("event", EVENT),
        T.StructField("group", GROUP),
    ]
)

# The decoded feed table: the record timestamp plus the RSVP fields.
RECORDS = T.StructType(
    [
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("rsvp_id", T.LongType()),
        T.StructField("mtime", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("guests", T.IntegerType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("venue", VENUE),
        T.StructField("member", MEMBER),
        T.StructField("event", EVENT),
        T.StructField("group", GROUP),
    ]
)

# The raw log as landed: position, timestamp, landing batch and payload.
RAW_LOG = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
    ]
)

US_STATES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("state_name", T.StringType()),
    ]
)

# Requests for lookups in the keyed views.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("argument", T.StringType()),
    ]
)

# The keyed event view: one row per event id, all text except the topics.
EVENT_VIEW = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("group_name", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("group_city", T.StringType()),
    ]
)

EVENT_VIEW_COLUMNS = [f.name for f in EVENT_VIEW.fields]
