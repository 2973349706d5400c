"""Test streams that restart between input files and must replay their last micro-batch."""

from datetime import timedelta
from pathlib import Path

import pytest

from tarnworks.loading.quarantine import get_quarantine_table
from tarnworks.plans.layout import DAILY, HOURLY
from tarnworks.schemas import LANDING_ROW_SCHEMA, RECORD_SCHEMA, STATUS_UPDATE_SCHEMA
from tarnworks.session import get_checkpoint_dir
from tarnworks.streaming import records
from tarnworks.streaming.runner import FileStream
from tarnworks.streaming.statuses import LedgerState, StuckJobMonitor
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NAN,
    NOON,
    to_multiset,
    index_by_key,
    make_df,
    make_job,
    make_record,
    update,
    write_file,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
JOBS = [make_job(number, "20250609100000000") for number in range(3)]


def make_landing_row(**overrides) -> dict:
    return {"file_path": "f", "table_name": "table_a", "landed_at": NOON} | make_record(
        **overrides
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an input file and runs the stream.

    Each call first deletes the latest checkpoint commit, if any, to simulate a crash
    before the previous micro-batch was marked complete.
    """
    stream = FileStream(spark, f"{tmp_path}/inbox", f"{tmp_path}/checkpoint")

    def run_stream(start_query, rows, schema=LANDING_ROW_SCHEMA):
        commit_files = sorted(Path(stream.checkpoint).glob("progress/commits/[0-9]*"))
        for path in commit_files[-1:]:
            path.unlink()
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        write_file(Path(stream.inbox) / f"{len(commit_files)}.parquet", rows, schema)
        start_query(stream).awaitTermination()

    return run_stream


def test_records_are_appended_once_or_quarantined(spark, tmp_path, deliver):
    lake = Lake(spark, f"{tmp_path}/lake", {"table_a": HOURLY, "table_e": DAILY})
    first_batch = [
        make_landing_row(cnt_1=1),
        make_landing_row(cnt_1=1),
        make_landing_row(ts=None),
        make_landing_row(table_name="other"),
    ]
    for rows in (
        first_batch,
        [
            make_landing_row(table_name="table_e"),
            make_landing_row(cnt_1=5, ts=NOON - 400 * DAY),
        ],
    ):
        deliver(lambda stream: records.append_records(stream, lake), rows)
    hour = plain.hours_since_epoch(NOON)
    assert index_by_key(
        lake.partition_totals().drop("par_a"), "table_name", "ts_hour"
    ) == {
        ("table_a", hour): (2, 2),
        ("table_a", hour - 400 * 24): (1, 5),
        ("table_e", hour - 12): (1, 0),
    }
    rejected_df = get_quarantine_table(lake).read().select("reason", "table_name")
    assert index_by_key(rejected_df, "reason") == {
        "null ts": ("table_a",),
        "unregistered table": ("other",),
    }
    assert lake.table("table_a").version.number == 2


def test_late_rows_are_counted_in_event_time_window(spark, tmp_path, deliver):
    volume_table = records.get_volume_table(spark, f"{tmp_path}/volume")
    first_batch = [
        make_landing_row(cnt_1=1),
        make_landing_row(par_a=None),
        make_landing_row(ts=None),
        make_landing_row(ts=NOON + 90 * DAY),
    ]
    for rows in (
        first_batch,
        [make_landing_row(cnt_1=2, ts=NOON + HOUR / 2, landed_at=NOON + 99 * DAY)],
    ):
        deliver(lambda stream: records.count_hourly_volume(stream, volume_table), rows)
    assert index_by_key(
        volume_table.read().drop("table_name"), "window_start", "par_a"
    ) == {
        (NOON, "NORD"): (2, 3, NOON + 99 * DAY),
        (NOON, None): (1, 0, NOON),
        (NOON + 90 * DAY, "NORD"): (1, 0, NOON),
    }


def test_each_record_is_routed_exactly_once(spark, tmp_path, deliver):
    late_ts = NOON - DAY - timedelta.resolution
    output_dir = f"{tmp_path}/routes"
    for rows in (
        [make_landing_row(ts=NOON - DAY), make_landing_row(ts=None)],
        [make_landing_row(ts=late_ts)] * 2,
    ):
        deliver(lambda stream: records.route_by_lateness(stream, output_dir), rows)
    totals_df = records.summarize_routes(spark, output_dir).drop(
        "table_name", "landed_day"
    )
    assert index_by_key(totals_df, "route") == {
        "main": (1, NOON - DAY, NOON - DAY),
        "recovery": (2, late_ts, late_ts),
        "rejected": (1, None, None),
    }


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path, deliver):
    table = records.get_distinct_records_table(spark, f"{tmp_path}/records")
    original = make_landing_row(id_1="r", val_1=NAN, tval_1=[None, NAN])
    near_duplicates = [
        original | {"tval_1": [NAN, None]},
        original | {"table_name": "table_b"},
    ]
    late_duplicate = original | {"file_path": "g", "landed_at": NOON + 400 * DAY}
    for rows in (
        [original, original, make_landing_row(par_b=None)],
        [late_duplicate, *near_duplicates],
    ):
        deliver(lambda stream: records.deduplicate_records(stream, table), rows)
    expected = [
        {n: row[n] for n in ("table_name", *RECORD_SCHEMA.names)}
        for row in (original, *near_duplicates)
    ]
    assert to_multiset(table.read().drop("fingerprint")) == to_multiset(expected)


def test_late_update_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    state = LedgerState(spark, f"{tmp_path}/state")
    claim = update(2, JOBS[0], "IN_PROGRESS", NOON + HOUR, "second")
    success_update = update(3, JOBS[0], "SUCCESS", NOON + HOUR)
    first_batch = [claim, claim, success_update, update(4, JOBS[1], "x", NOON)]
    for rows in (
        first_batch,
        [claim, update(1, JOBS[0], "IN_PROGRESS", NOON, "first")],
    ):
        deliver(state.follow, rows, STATUS_UPDATE_SCHEMA)
    assert index_by_key(state.jobs().drop("conn_id", "k_2", "k_3", "ts"), "k_1") == {
        0: ("SUCCESS", NOON + HOUR, "second", 2),
        1: ("x", NOON, None, 0),
    }


def test_alerts_use_event_time_and_can_be_retracted(spark, tmp_path, deliver):
    monitor = StuckJobMonitor(spark, f"{tmp_path}/watch")

    def get_alerts(now=None) -> dict:
        return index_by_key(
            monitor.alerts(now).select("update_id", "released_at"), "update_id"
        )

    claims = [update(number, JOBS[number], "IN_PROGRESS", NOON) for number in (0, 1)]
    recent_claim = update(2, JOBS[2], "IN_PROGRESS", NOON + 3 * HOUR)
    deliver(monitor.follow, [*claims, recent_claim], STATUS_UPDATE_SCHEMA)
    assert get_alerts() == {0: (None,), 1: (None,)}

    after_timeout_ts = NOON + 2 * HOUR + timedelta.resolution
    on_time_update = update(3, JOBS[0], "SUCCESS", NOON + 2 * HOUR)
    deliver(
        monitor.follow,
        [on_time_update, update(4, JOBS[1], "FAILURE", after_timeout_ts)],
        STATUS_UPDATE_SCHEMA,
    )
    assert get_alerts() == {1: (after_timeout_ts,)}

    monitor.take_in(make_df(spark, claims, STATUS_UPDATE_SCHEMA), "delivered again")
    assert get_alerts(NOON + 6 * HOUR) == {1: (after_timeout_ts,), 2: (None,)}


@pytest.mark.parametrize(
    ("follower", "kept"), [(LedgerState, "jobs"), (StuckJobMonitor, "claims")]
)
def test_micro_batch_writes_only_changed_rows(spark, tmp_path, follower, kept):
    for hour in range(5):
        jobs = [make_job(number, f"202506090{hour}0000000") for number in range(20)]
        claims = [
            update(100 * hour + n, job, "IN_PROGRESS", NOON)
            for n, job in enumerate(jobs)
        ]
        write_file(tmp_path / "inbox" / f"{hour}.parquet", claims, STATUS_UPDATE_SCHEMA)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    checkpoints_before = set(checkpoint_dir.glob("*/rows-*"))
    stream = FileStream(
        spark,
        f"{tmp_path}/inbox",
        f"{tmp_path}/checkpoint",
        files_per_batch=1,
        batches_per_compaction=5,
    )
    follower(spark, str(tmp_path)).follow(stream).awaitTermination()

    files_by_snapshot = (
        Table(spark, f"{tmp_path}/{kept}").known_files().groupBy("added_snapshot_id")
    )
    assert [
        row_count for _, row_count in files_by_snapshot.sum("record_count").collect()
    ] == [20] * 5
    assert Table(spark, f"{tmp_path}/updates").files().count() == 1
    assert set(checkpoint_dir.glob("*/rows-*")) == checkpoints_before
