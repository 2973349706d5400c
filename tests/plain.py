"""Plain Python reference implementations of the library's Spark computations."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Row

from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.tables.table import Table
from tests.rows import collect_dicts, nulls_first

UINT32_MASK = 0xFFFFFFFF


def murmur3(data: bytes) -> int:
    """Compute the 32-bit x86 Murmur3 hash with seed 0."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & UINT32_MASK

    state = 0
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & UINT32_MASK, 15)
            * 0x1B873593
            & UINT32_MASK
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & UINT32_MASK
    return state ^ state >> 16


def bucket(value: str | int, num_buckets: int) -> int:
    data = (
        value.encode()
        if isinstance(value, str)
        else value.to_bytes(8, "little", signed=True)
    )
    return (murmur3(data) & 0x7FFFFFFF) % num_buckets


def key_hash(row: dict) -> int:
    lookup_key = "|".join(row[name] for name in LOOKUP_COLUMNS if row[name] is not None)
    return int.from_bytes(
        xxhash.xxh64(lookup_key.encode(), seed=42).digest(), signed=True
    )


def hour_of(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def hours_since_epoch(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1)) // timedelta(hours=1)


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def compute_totals(rows: list[dict]) -> tuple[int, int]:
    """Return ``(row_count, cnt_1_sum)``."""
    return len(rows), sum(row["cnt_1"] or 0 for row in rows)


def plain_bytes(rows: list[dict]) -> int:
    """Return the uncompressed size in bytes of rows containing only a timestamp and strings."""
    return sum(
        8 + sum(4 + len(v) for v in row.values() if isinstance(v, str)) for row in rows
    )


def read_live_files(table: Table) -> dict[tuple, list[list[dict]]]:
    """Read each live file with PyArrow, preserving row order and grouping files by partition."""
    files_by_partition = group_by(
        collect_dicts(table.refresh().files()),
        lambda file: tuple(file["partition"].values()),
    )
    return {
        partition: [
            pq.ParquetFile(file["file_path"].removeprefix("file:")).read().to_pylist()
            for file in files
        ]
        for partition, files in files_by_partition.items()
    }


def assert_sorted_across_files(table: Table, *columns: str) -> None:
    for files in read_live_files(table).values():
        runs = [
            [nulls_first(*[row[name] for name in columns]) for row in file]
            for file in files
        ]
        keys = [
            key
            for run in sorted(runs, key=lambda run: (run[0], run[-1]))
            for key in run
        ]
        assert keys == sorted(keys)


def get_live_paths(table: Table) -> set[str]:
    return {
        row["file_path"]
        for row in collect_dicts(table.refresh().files().select("file_path"))
    }


def get_commits(table: Table) -> list[Row]:
    return table.refresh().history().orderBy("number").collect()
