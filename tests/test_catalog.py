"""Tests for the catalog reports, using small inputs with hand-computed results."""

from datetime import timedelta

import pytest

from tarnworks.catalog import health, partitions, skipping
from tarnworks.functions.numbers import GIB, MIB
from tarnworks.schemas import (
    DATA_FILE_SCHEMA,
    QUERY_LOG_SCHEMA,
    REGISTRY_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from tests.plain import hours_since_epoch
from tests.rows import NOON, index_by_key, make_df

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
AT_NOON = hours_since_epoch(NOON)


def make_data_file(size_mib: float = 1, keys: str | None = None, **values) -> dict:
    """Build a live data file entry in the hourly table's noon partition.

    ``keys`` holds the lower and upper bounds of sort_a, one character each.
    """
    defaults = {
        "table_name": "hours",
        "ts_hour": AT_NOON,
        "par_a": "NORD",
        "record_count": 10,
    }
    bounds = dict(zip(("sort_a_lower", "sort_a_upper"), keys or ""))
    return (
        defaults
        | {"file_size_in_bytes": int(size_mib * MIB), "added_snapshot_id": 1}
        | bounds
        | values
    )


def make_catalog_df(spark, *files: dict):
    return make_df(
        spark,
        [file | {"file_path": f"f{n}"} for n, file in enumerate(files)],
        DATA_FILE_SCHEMA,
    )


def snapshots(spark, *commits: tuple):
    columns = ("snapshot_id", "operation", "committed_at")
    return make_df(
        spark,
        [dict(zip(columns, commit), table_name="hours") for commit in commits],
        SNAPSHOT_SCHEMA,
    )


@pytest.fixture
def registry(spark):
    tables = [
        {"table_name": n, "table_group": g}
        for n, g in (("hours", "hourly"), ("days", "daily"))
    ]
    return make_df(spark, tables, REGISTRY_SCHEMA)


def test_partition_sizes_count_live_files_only(spark):
    files_df = make_catalog_df(
        spark,
        make_data_file(1),
        make_data_file(5),
        make_data_file(2, par_a="OST"),
        make_data_file(99, removed_snapshot_id=2),
    )
    assert index_by_key(
        partitions.partition_summary(files_df).drop("table_name", "ts_hour"), "par_a"
    ) == {
        "NORD": (2, 20, 6 * MIB, MIB, 3 * MIB, 5 * MIB, 0.75),
        "OST": (1, 10, 2 * MIB, 2 * MIB, 2 * MIB, 2 * MIB, 0.25),
    }
    top_df = partitions.top_partitions(files_df, 1)
    assert top_df.collect() == [("hours", 1, AT_NOON, "NORD", 2, 6 * MIB, 0.75)]


def test_rank_bands_end_at_ranks_50_and_60(spark):
    files_df = make_catalog_df(
        spark, *[make_data_file(size, par_a=str(size)) for size in range(1, 64)]
    )
    bands_df = partitions.summarize_rank_bands(files_df).select(
        "band", "partition_count", "min_size", "max_size"
    )
    assert index_by_key(bands_df, "band") == {
        "top": (50, 14 * MIB, 63 * MIB),
        "middle": (10, 4 * MIB, 13 * MIB),
        "tail": (3, MIB, 3 * MIB),
    }


def test_growth_is_null_after_missing_hour(spark, registry):
    gib_by_hour = {0: 50, 1: 55, 24: 100}
    files = [
        make_data_file(1024 * size, ts_hour=hour) for hour, size in gib_by_hour.items()
    ] + [make_data_file(table_name="days")]
    result_df = partitions.growth_by_hour(make_catalog_df(spark, *files), registry)
    assert index_by_key(result_df.drop("table_name", "total_bytes"), "ts_hour") == {
        0: (None, None, 75 * GIB, 50 * GIB, "ok"),
        1: (50 * GIB, 1.1, 55 * GIB, 55 * GIB, "size_dynamically"),
        24: (None, None, 75 * GIB, 100 * GIB, "redesign"),
    }


def test_healthy_file_size_range_is_inclusive(spark):
    files_df = make_catalog_df(
        spark,
        make_data_file(384),
        make_data_file(921.6),
        make_data_file(921.7),
        make_data_file(383.9, par_a="OST"),
    )
    result_df = health.daily_file_health(files_df)
    assert result_df.collect() == [
        ("hours", NOON.date(), 4, 1, 1, 2, 1, 3, 1, 1, "safe")
    ]


def test_small_file_alert_applies_only_to_compaction_output(spark, registry):
    files = [
        make_data_file(),
        make_data_file(2),
        make_data_file(par_a="OST"),
        make_data_file(500, par_a="SUD"),
    ]
    files += [
        make_data_file(ts_hour=0),
        make_data_file(ts_hour=0),
        make_data_file(ts_hour=0, added_snapshot_id=2),
    ]
    snapshots_df = snapshots(spark, (1, "replace"), (2, "append"))
    result_df = health.small_files_after_compaction(
        make_catalog_df(spark, *files), snapshots_df, registry
    )
    assert result_df.collect() == [("hours", AT_NOON, 4, 3, MIB, ["NORD", "OST"])]


def test_append_is_late_only_after_scheduled_compaction_start(spark, registry):
    snapshots_df = snapshots(
        spark, (1, "append", NOON + 105 * MINUTE), (2, "append", NOON + 106 * MINUTE)
    )
    result_df = health.find_late_appends(
        make_catalog_df(
            spark, make_data_file(), make_data_file(3, added_snapshot_id=2)
        ),
        snapshots_df,
        registry,
    )
    assert result_df.select("scheduled_at", "late_files", "late_bytes").collect() == [
        (NOON + 105 * MINUTE, 1, 3 * MIB)
    ]


def test_compaction_audit_checks_unnecessary_rewrites_and_record_and_file_counts(spark):
    removed_files = [
        make_data_file(size, removed_snapshot_id=2) for size in (400, 50, 50)
    ]
    files_df = make_catalog_df(
        spark, *removed_files, *[make_data_file(125, added_snapshot_id=2)] * 4
    )
    snapshots_df = snapshots(spark, (1, "append"), (2, "replace"), (3, "replace"))
    assert index_by_key(
        health.audit_compactions(snapshots_df, files_df).drop("table_name"),
        "snapshot_id",
    ) == {
        2: (3, 4, 500 * MIB, 500 * MIB, False, 4, 400 * MIB, 0.8),
        3: (0, 0, 0, 0, True, 0, 0, None),
    }
    assert health.check_file_counts(snapshots_df, files_df).collect() == [
        (2, "hours", 1, 1, 4, 1)
    ]


def test_ranges_sharing_a_bound_add_depth_but_do_not_overlap(spark):
    files_df = make_catalog_df(
        spark,
        make_data_file(keys="ac"),
        make_data_file(keys="cf"),
        make_data_file(keys="de"),
        make_data_file(keys="za"),
        make_data_file(),
    )
    assert skipping.range_overlap(files_df, ["par_a"], "sort_a").collect() == [
        ("NORD", 3, 2, 1, 2)
    ]


def test_reads_skip_files_by_time_range_partition_and_bounds(spark, registry):
    files = [
        make_data_file(129, "ac"),
        make_data_file(keys="df"),
        make_data_file(par_a="OST"),
        make_data_file(ts_hour=AT_NOON + 1),
    ]
    files.append(make_data_file(table_name="days", ts_hour=AT_NOON - 12))
    base_read = {"table_name": "hours", "ts_from": NOON, "ts_until": NOON + HOUR}
    reads = [
        base_read | {"par_a_in": ["NORD", "NORD", None], "sort_a": "c"},
        base_read | {"par_a_in": ["NORD"], "par_a_func": "upper", "sort_a": "x"},
        base_read | {"table_name": "days"},
        base_read | {"table_name": "unknown"},
    ]
    query_log_df = make_df(
        spark,
        [read | {"query_id": n} for n, read in enumerate(reads)],
        QUERY_LOG_SCHEMA,
    )
    assert index_by_key(
        skipping.estimate_file_skipping(
            query_log_df, make_catalog_df(spark, *files), registry
        ),
        "query_id",
    ) == {
        0: (4, 2, 1, 3, 129 * MIB, 2, 75.0),
        1: (4, 3, 1, 3, MIB, 1, 75.0),
        2: (1, 1, 1, 0, MIB, 1, 0.0),
        3: (0, 0, 0, 0, 0, 0, None),
    }
