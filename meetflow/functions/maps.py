"""Single-entry maps, the record shape of the reports' statistics.

A report's ``statistics`` is a list of maps with one entry each
(``[{"Japan": 3}, {"Peru": 1}]``). The merge functions combine such lists by
key with native array expressions, so they run inside whole-stage codegen
rather than in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from meetflow.functions._cols import as_col


def entry_map(key, value) -> Column:
    """A map with exactly one entry, ``key -> value``."""
    return F.create_map(as_col(key), as_col(value))


def sorted_entry_maps(entries, key: str, value: str) -> Column:
    """Turn an array of ``(key, value)`` structs into single-entry maps sorted by key.

    Structs sort by their first field, so sorting before building the maps
    orders the list by key in code point order.
    """
    return F.transform(F.sort_array(as_col(entries)), lambda e: F.create_map(e[key], e[value]))


def _pairs(maps: Column) -> Column:
    """Flatten an array of maps into one array of ``(key, value)`` entries."""
    return F.flatten(F.transform(maps, lambda m: F.map_entries(m)))


def merge_count_maps(maps) -> Column:
    """Sum the values of an array of single-entry maps by key.

    Returns one single-entry map per distinct key, sorted by key.
    """
    pairs = _pairs(as_col(maps))
    keys = F.array_sort(F.array_distinct(F.transform(pairs, lambda p: p["key"])))
    return F.transform(
        keys,
        lambda k: F.create_map(
            k,
            F.aggregate(
                F.filter(pairs, lambda p: p["key"] == k),
                F.lit(0).cast("bigint"),
                lambda acc, p: acc + p["value"],
            ),
        ),
    )


def merge_set_maps(maps) -> Column:
    """Union the list values of an array of single-entry maps by key.

    Returns one single-entry map per distinct key, sorted by key, whose value
    holds the distinct list elements in ascending order.
    """
    pairs = _pairs(as_col(maps))
    keys = F.array_sort(F.array_distinct(F.transform(pairs, lambda p: p["key"])))
    return F.transform(
        keys,
        lambda k: F.create_map(
            k,
            F.array_sort(
                F.array_distinct(
                    F.flatten(F.transform(F.filter(pairs, lambda p: p["key"] == k), lambda p: p["value"]))
                )
            ),
        ),
    )
