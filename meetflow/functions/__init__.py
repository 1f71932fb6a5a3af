"""Column expressions shared by the operators: time labels, maps and JSON."""

from meetflow.functions.text import clock_label, epoch_ms_to_text, iso_millis
from meetflow.functions.maps import entry_map, merge_count_maps, merge_set_maps, sorted_entry_maps
from meetflow.functions.json import rows_to_json

__all__ = [
    "clock_label",
    "entry_map",
    "epoch_ms_to_text",
    "iso_millis",
    "merge_count_maps",
    "merge_set_maps",
    "rows_to_json",
    "sorted_entry_maps",
]
