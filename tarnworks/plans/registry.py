"""Parse a table's layout settings from the table registry or a command.

Each setting is optional. Multiple values are separated by spaces:

    partition_by    day(ts) par_a bucket(par_b:16)
    sort_by         sort_c sort_a
    distribution    none, hash or range
    compression     a codec, such as zstd or snappy
    target_mib      the size of compacted files
    bloom_filters   sort_c
    metrics         sort_b:counts id_1:truncate(8)
"""

import re
from collections.abc import Mapping
from dataclasses import replace

from tarnworks.functions.numbers import MIB
from tarnworks.plans import layout as layouts
from tarnworks.plans.layout import (
    DAILY,
    HOURLY,
    TIME_TRANSFORMS,
    Layout,
    PartitionField,
)
from tarnworks.schemas import RECORD_SCHEMA

LAYOUT_SETTINGS = (
    "partition_by",
    "sort_by",
    "distribution",
    "compression",
    "target_mib",
    "bloom_filters",
    "metrics",
)


def get_registered_layout(entry: Mapping[str, object]) -> Layout:
    """Return a registry entry's layout: the default for its table_group, with its overrides."""
    layout = with_settings(HOURLY if entry["table_group"] == "hourly" else DAILY, entry)
    layout.check(RECORD_SCHEMA)
    return layout


def with_settings(layout: Layout, settings: Mapping[str, object]) -> Layout:
    """Return ``layout`` overridden by the `LAYOUT_SETTINGS` in ``settings`` that aren't None."""
    overrides = {}
    for name in LAYOUT_SETTINGS:
        if (value := settings.get(name)) is None:
            continue
        match name:
            case "partition_by":
                overrides[name] = tuple(map(_parse_partition_field, value.split()))
            case "sort_by" | "bloom_filters":
                overrides[name] = tuple(value.split())
            case "metrics":
                overrides[name] = dict(
                    entry.partition(":")[::2] for entry in value.split()
                )
            case "target_mib":
                overrides["target_file_bytes"] = int(value) * MIB
            case _:
                overrides[name] = value
    return replace(layout, **overrides)


def _parse_partition_field(text: str) -> PartitionField:
    match re.split(r"[(:)]", text):
        case [column]:
            return layouts.identity(column)
        case [unit, column, ""] if unit in TIME_TRANSFORMS:
            return layouts.period(unit, column)
        case ["bucket", column, num_buckets, ""]:
            return layouts.bucket(column, int(num_buckets))
        case ["truncate", column, width, ""]:
            return layouts.truncate(column, int(width))
    raise ValueError(f"unknown partition transform {text!r}")
