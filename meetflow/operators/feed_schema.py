"""Which fields and JSON types the records of a log really carry."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from meetflow import schemas
from meetflow.operators.decode import payload_text
from meetflow.sources.tables import spread

ELEMENT = "[]"
FOUND = "path string, json_type string, records long, first_seen long, last_seen long"


def json_type(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def fields(record: dict) -> set[tuple[str, str]]:
    """``(path, json_type)`` of every field and array element at any depth."""
    found, open_values = set(), [(None, record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        else:
            inner = [(path + ELEMENT, v) for v in value]
        found.update((p, json_type(v)) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def known_fields(schema: T.DataType, path: str = "") -> set[str]:
    """The paths of all fields below ``schema``."""
    if isinstance(schema, T.ArrayType):
        return known_fields(schema.elementType, path + ELEMENT)
    if not isinstance(schema, T.StructType):
        return set()
    names = {f"{path}.{f.name}" if path else f.name: f.dataType for f in schema.fields}
    return set(names).union(*(known_fields(kind, name) for name, kind in names.items()))


def feed_schema(log: DataFrame, schema: T.StructType = schemas.RSVP) -> DataFrame:
    """Per path and JSON type: the records that hold it, and when it was first and last seen.

    ``log`` holds each record once and says whether it is ``valid``; others don't count.
    ``known`` tells whether ``schema`` has the field. Arrays add ``[]`` to a path. Each
    task counts its own records, so only a few rows per path are shuffled.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[tuple[str, str], list[int]] = {}
            for text, at in zip(frame["text"], frame["at"]):
                # numbers are read as floats, since Python refuses very long integers
                for key in fields(json.loads(text, parse_int=float, strict=False)):
                    entry = seen.setdefault(key, [0, at, at])
                    entry[0] += 1
                    entry[1], entry[2] = min(entry[1], at), max(entry[2], at)
            # a name may hold half of a surrogate pair, which no UTF-8 text can
            yield pd.DataFrame(
                [(path.encode("utf-8", "replace").decode(), kind, *entry) for (path, kind), entry in seen.items()],
                columns=["path", "json_type", "records", "first_seen", "last_seen"],
            )

    texts = spread(log.where("valid").select("value", "timestamp")).select(payload_text("value").alias("text"), F.unix_micros("timestamp").alias("at"))
    found = texts.mapInPandas(count, FOUND).groupBy("path", "json_type")
    total = found.agg(F.sum("records").alias("records"), F.min("first_seen").alias("low"), F.max("last_seen").alias("high"))
    return total.select(
        "path",
        "json_type",
        F.regexp_replace("path", r"(\[\])+$", "").isin(sorted(known_fields(schema))).alias("known"),
        "records",
        F.timestamp_micros("low").alias("first_seen"),
        F.timestamp_micros("high").alias("last_seen"),
    )
