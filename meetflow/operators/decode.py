"""Decoding raw log payloads into RSVP records, and flattening them.

A payload is read as UTF-8 with invalid bytes replaced by U+FFFD, then parsed
with the fixed RSVP schema. A field of the wrong type decodes as null without
losing the rest of the record; a payload that is not exactly one JSON object
(empty, truncated, an array, or an object followed by more text) decodes to a
record whose fields are all null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from meetflow import schemas
from meetflow.functions._cols import as_col

# Fields of the enriched feed, in the order the reports and views read them.
FLAT_FIELDS = [
    ("event_id", "event.event_id"),
    ("event_name", "event.event_name"),
    ("time", "event.time"),
    ("group_id", "group.group_id"),
    ("group_country", "group.group_country"),
    ("group_state", "group.group_state"),
    ("group_city", "group.group_city"),
    ("topic_name", "group.group_topics.topic_name"),
    ("group_name", "group.group_name"),
]

# The fields above and the RSVP's id, as a schema; and the country alone.
FLAT_RSVP = (
    T.StructType()
    .add("rsvp_id", "long")
    .add("event", T.StructType().add("event_id", "string").add("event_name", "string").add("time", "long"))
    .add(
        "group",
        T.StructType()
        .add("group_id", "long")
        .add("group_country", "string")
        .add("group_state", "string")
        .add("group_city", "string")
        .add("group_topics", T.ArrayType(T.StructType().add("topic_name", "string")))
        .add("group_name", "string"),
    )
)
COUNTRY_ONLY = T.StructType().add("group", T.StructType().add("group_country", "string"))


def payload_text(value="value") -> Column:
    """The payload as a string, invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(as_col(value).cast("string"))


# Characters JSON allows around a value.
JSON_BLANKS = " \t\n\r"


def is_json_object(text) -> Column:
    """True when ``text`` is exactly one JSON object, false otherwise (never null).

    The text is parsed as the only element of a JSON array with the strict
    variant parser, which rejects what plain JSON forbids (single quotes, NaN,
    leading zeros, trailing commas). Inside the array, anything after the
    object other than blanks is a syntax error, so an object followed by stray
    bytes or by a second object is rejected; the array must hold exactly one
    element, and the text, blanks aside, must start with ``{`` and end with ``}``.
    """
    t = as_col(text)
    body = F.btrim(t, F.lit(JSON_BLANKS))
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    one_element = F.call_function("variant_get", wrapped, F.lit("$[1]")).isNull()
    return F.coalesce(
        body.startswith("{") & body.endswith("}") & wrapped.isNotNull() & one_element,
        F.lit(False),
    )


def _any_text(kind: T.DataType) -> T.DataType:
    """``kind`` with variants in place of text, so that a value's own type is kept."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_any_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _any_text(f.dataType)) for f in kind.fields])
    return kind


def _true_text(value: Column, kind: T.DataType) -> Column:
    """A value parsed by ``_any_text(kind)`` as ``kind``: text that is none becomes null."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _true_text(v, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [_true_text(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def json_to_columns(df: DataFrame, schema: T.StructType, value="value", keep=(), valid: str | None = None) -> DataFrame:
    """Decode a payload column with ``schema`` into top-level columns.

    ``keep`` names envelope columns to carry along; the payload itself is
    dropped. ``valid`` names a column that already says whether the payload is
    one JSON object (as the landed log stores it), saving a second parse.
    Spark would read a number or an object as text; here it is null.
    """
    text = payload_text(value)
    ok = F.col(valid) if valid else is_json_object(text)
    parsed = df.select(*keep, F.when(ok, F.from_json(text, _any_text(schema))).alias("_r"))
    fields = [_true_text(F.col("_r").getField(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return parsed.select(*keep, *fields)


def decode_rsvp(log: DataFrame, value="value", keep=("partition", "offset", "timestamp"),
                valid: str | None = None, schema: T.StructType = schemas.RSVP) -> DataFrame:
    """Decode raw log records into ``keep`` columns plus the RSVP fields in ``schema``."""
    return json_to_columns(log, schema, value=value, keep=keep, valid=valid)


def topic_names(group_topics="group.group_topics") -> Column:
    """The ``topic_name`` of each topic record, in order, repeats and nulls kept.

    A null list gives null and an empty list an empty list.
    """
    return as_col(group_topics).getField("topic_name")


def rsvp_flatten(rsvps: DataFrame, ts="log_ts", keep=()) -> DataFrame:
    """Record time plus the nine event and group fields the jobs use."""
    return rsvps.select(
        *keep,
        F.col(ts).alias("timestamp"),
        *[F.col(path).alias(name) for name, path in FLAT_FIELDS],
    )


def decode_rejects(log: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw records that no report or view can use, with the reason.

    ``unparseable``: the payload is not one JSON object. ``unknown_country``:
    it is, but its group country is null or matches no country code exactly.
    Copies of a log position count once.
    """
    from meetflow.sources.tables import spread

    text = payload_text("value")
    positions = ("partition", "offset", "timestamp")
    checked = spread(log.select(*positions, "value")).select(*positions, "value", is_json_object(text).alias("_valid"))
    decoded = json_to_columns(checked, COUNTRY_ONLY, keep=(*positions, "_valid"), valid="_valid").select(
        *positions, "_valid", "group.group_country"
    )
    from meetflow.sources.dimensions import bounded_broadcast

    codes = countries.select(F.col("country_code").alias("_code")).distinct()
    known = decoded.join(bounded_broadcast(codes), F.col("_valid") & (F.col("group_country") == F.col("_code")), "left")
    rejects = known.where("_code is null").select(
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("_valid"), "unknown_country").otherwise("unparseable").alias("reason"),
        F.when(F.col("_valid"), F.col("group_country")).alias("group_country"),
    )
    return rejects.dropDuplicates(["partition", "offset"])
