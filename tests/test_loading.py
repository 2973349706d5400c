import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tarnworks.ledger.store import Ledger
from tarnworks.loading import lag
from tarnworks.loading.append import append_pending_jobs, append_untracked_batches
from tarnworks.loading.batches import compute_source_totals, summarise_committed_batches
from tarnworks.loading.loader import Loader
from tarnworks.loading.planning import write_job_manifests
from tarnworks.loading.quarantine import get_quarantine_table
from tarnworks.loading.recovery import Recovery
from tarnworks.maintenance.requests import CompactionRequestQueue
from tarnworks.plans.bounds import RecoveryBounds, is_due_for_append
from tarnworks.plans.layout import DAILY, HOURLY
from tarnworks.schemas import (
    JOB_SCHEMA,
    LANDING_ROW_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)
from tarnworks.sources.landing import SMALL_FILE_ROWS, LandingFiles, LandingTable
from tarnworks.sources.outputs import read_saved
from tarnworks.sources.paths import collect_file_paths, read_files, read_from_manifest
from tarnworks.steps import run_with_bisection
from tarnworks.tables.lake import Lake
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NOON,
    SimulatedCrash,
    to_multiset,
    index_by_key,
    collect_dicts,
    make_df,
    make_job,
    make_edge_case_records,
    make_record,
    write_file,
)

RUN_AT = datetime(2025, 6, 10, 4)
FRESH = "20250609120000000"
LEFT_BEHIND = "20250608120000000"


@pytest.fixture
def land(tmp_path):
    """Return a function that writes records to a landing file."""
    return lambda name, *records: write_file(tmp_path / "landing" / name, records)


@pytest.fixture
def loader_of(spark, tmp_path):
    def make_loader(*jobs: dict) -> Loader:
        ledger = Ledger.of(make_df(spark, jobs, JOB_SCHEMA), f"{tmp_path}/ledger")
        lake = Lake(spark, f"{tmp_path}/lake", {"table_a": HOURLY, "table_e": DAILY})
        return Loader(ledger, lake, LandingFiles("parquet"), str(tmp_path))

    return make_loader


def get_ledger_state(loader: Loader) -> dict:
    return index_by_key(
        loader.ledger.jobs().select("k_1", "status", "stat_desc"), "k_1"
    )


def count_stored_ids(table: Table) -> Counter:
    return Counter(
        row["id_1"] for row in collect_dicts(table.refresh().read().select("id_1"))
    )


def inject_crash(
    monkeypatch, target, method_name: str, after: bool, should_crash=lambda *args: True
) -> None:
    original_method = getattr(target, method_name)

    def crash_wrapper(*args):
        if after or not should_crash(*args):
            original_method(*args)
        if should_crash(*args):
            raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crash_wrapper)


def test_append_loads_exactly_once_across_repeated_crashes(
    loader_of, land, monkeypatch
):
    first_path = land(
        "a b+[1].parquet",
        make_record(id_1="a"),
        make_record(id_1="a"),
        make_record(par_b=None),
    )
    second_path = land("second.parquet", make_record(id_1="b"))
    land("unlisted.parquet", make_record(id_1="unlisted"))
    loader = loader_of(
        make_job(1, FRESH, [first_path, first_path]),
        make_job(2, FRESH, [second_path], stat_desc="earlier", conn_id="db_b"),
        # Simulate a truncated JSON file list.
        make_job(3, FRESH, param='{"files": [', stat_desc="kept"),
        make_job(4, FRESH),
        make_job(5, LEFT_BEHIND, [second_path]),
        make_job(6, FRESH, [second_path], table_name="unregistered"),
    )

    def is_target_table(table, *_):
        return table.path.endswith("table_a")

    crash_points = [
        (Table, "commit_append", False, is_target_table),
        (Table, "commit_append", True, is_target_table),
        (
            Ledger,
            "set_status",
            False,
            lambda ledger, changes, step: step.endswith("finished"),
        ),
    ]
    for expected_version, crash_point in enumerate(crash_points):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, *crash_point)
            append_pending_jobs(loader, RUN_AT, jobs_per_batch=2)
        assert loader.lake.table("table_a").version.number == expected_version
    assert get_ledger_state(loader)[1][0] == "IN_PROGRESS"

    outcomes_df = append_pending_jobs(loader, RUN_AT, jobs_per_batch=2)
    assert index_by_key(
        outcomes_df.select("k_1", "rows_loaded", "rows_rejected"), "k_1"
    ) == {
        1: (2, 1),
        2: (1, 0),
        3: (0, 0),
        4: (0, 0),
    }
    assert get_ledger_state(loader) == {
        1: ("SUCCESS", "append_202506100400_0001_table_a"),
        2: ("SUCCESS", "append_202506100400_0002_table_a"),
        3: ("FAILURE", "kept"),
        4: ("SUCCESS", "append_202506100400_0001_table_a"),
        5: ("WAIT_SCHEDULING", None),
        6: ("WAIT_SCHEDULING", None),
    }
    assert count_stored_ids(loader.lake.table("table_a")) == {"a": 2, "b": 1}
    rejected_df = get_quarantine_table(loader.lake).read().select("reason", "file_path")
    assert collect_dicts(rejected_df) == [
        {"reason": "null par_b", "file_path": first_path}
    ]


def test_missing_or_corrupt_files_fail_only_affected_jobs(
    spark, loader_of, land, tmp_path, monkeypatch
):
    valid_path, shared_path, corrupt_page_path = (
        land(f"{name} 1%.parquet", make_record(id_1=name))
        for name in ("good", "shared", "deep")
    )
    missing_path = f"{tmp_path}/landing/missing.parquet"
    truncated_path = land("cut.parquet", make_record())
    # Simulate corruption: remove one file's footer and overwrite the other's first page.
    Path(truncated_path).write_bytes(Path(truncated_path).read_bytes()[:100])
    Path(corrupt_page_path).write_bytes(
        b"PAR1" + bytes(40) + Path(corrupt_page_path).read_bytes()[44:]
    )
    job_paths = [
        [valid_path],
        [shared_path, missing_path, truncated_path],
        [shared_path],
        [truncated_path],
        [corrupt_page_path],
        [missing_path],
    ]
    jobs = [make_job(job_id, FRESH, paths) for job_id, paths in enumerate(job_paths)]
    jobs[3]["stat_desc"] = "old"
    loader = loader_of(*jobs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Table, "commit_append", after=True)
        append_pending_jobs(loader, RUN_AT)
    assert [get_ledger_state(loader)[n] for n in (3, 4)] == [
        ("FAILURE", "old"),
        ("FAILURE", None),
    ]

    outcomes_df = append_pending_jobs(loader, RUN_AT)
    assert index_by_key(
        outcomes_df.select("k_1", "status", "reason", "bad_files", "rows_loaded"), "k_1"
    ) == {
        0: ("SUCCESS", None, [], 1),
        1: ("FAILURE", "missing_file", [truncated_path, missing_path], 0),
        2: ("SUCCESS", None, [], 1),
        3: ("FAILURE", "corrupt_file", [truncated_path], 0),
        4: ("FAILURE", "corrupt_file", [corrupt_page_path], 0),
        5: ("FAILURE", "missing_file", [missing_path], 0),
    }
    failures = collect_dicts(
        read_saved(spark, f"{loader.run_folder('append_202506100400')}/failures")
    )
    assert len(failures) == 5 and all(
        row["file_path"] and row["error"] for row in failures
    )

    land("missing.parquet", make_record(id_1="late"))
    Recovery.prepare(loader, RUN_AT.date()).run()
    assert count_stored_ids(loader.lake.table("table_a")) == {
        "good": 1,
        "shared": 1,
        "late": 1,
    }


def test_non_canonical_paths_load_or_fail_only_affected_jobs(loader_of, land, tmp_path):
    landing_dir = Path(land("a.parquet", make_record(id_1="a"))).parent
    # Synthetic path variants.
    valid_paths = [
        f"{landing_dir}//a.parquet",
        f"{landing_dir}/./a.parquet",
        f"file://{landing_dir}/.//a.parquet",
    ]
    valid_paths += [land("two\nlines.parquet", make_record(id_1="a"))]
    invalid_paths = [
        f"{landing_dir}/../landing/a.parquet",
        "a.parquet",
        "nowhere://host/a",
        f"{landing_dir}/\x00",
    ]
    loader = loader_of(
        *[
            make_job(n, FRESH, [path])
            for n, path in enumerate(valid_paths + invalid_paths)
        ]
    )
    outcomes_df = append_pending_jobs(loader, RUN_AT).orderBy("k_1")
    assert outcomes_df.select("rows_loaded", "bad_files").collect() == [
        *[(1, [])] * len(valid_paths),
        *[(0, [path]) for path in invalid_paths],
    ]
    assert count_stored_ids(loader.lake.table("table_a")) == {"a": len(valid_paths)}


def test_file_scan_is_used_only_for_large_or_schema_mismatched_files(
    spark, land, tmp_path, monkeypatch
):
    edge_cases = make_edge_case_records()
    file_contents = [edge_cases[n : n + 1] for n in range(1200)] + [
        edge_cases,
        [make_record()] * (SMALL_FILE_ROWS + 1),
    ]
    rows_by_path = {
        land(f"{n}.parquet", *rows): rows for n, rows in enumerate(file_contents)
    }
    *_, shared_path, large_path = rows_by_path
    partial_schema_path = write_file(
        tmp_path / "narrow.parquet", [make_record()], RECORD_SCHEMA[:3]
    )
    rows_by_path[partial_schema_path] = [make_record()]
    manifest = [{"file_path": path, "batch_id": "a"} for path in rows_by_path]
    manifest += [
        {"file_path": path, "batch_id": "b"} for path in (shared_path, large_path)
    ]
    scanned_paths = set()

    def spy_read_files(paths, *args):
        scanned_paths.update(collect_file_paths(paths))
        return read_files(paths, *args)

    monkeypatch.setattr("tarnworks.sources.landing.read_files", spy_read_files)
    manifest_df = make_df(
        spark, manifest, build_schema(file_path=STRING, batch_id=STRING)
    )
    actual_df = (
        LandingFiles("parquet")
        .read(manifest_df)
        .select(*manifest_df.columns, *RECORD_SCHEMA.names)
    )
    assert to_multiset(actual_df) == to_multiset(
        entry | row for entry in manifest for row in rows_by_path[entry["file_path"]]
    )
    assert scanned_paths == {f"file:{large_path}", f"file:{partial_schema_path}"}


def test_single_failed_read_detects_all_files_with_corrupt_pages(
    loader_of, land, monkeypatch
):
    paths = [land(f"{n}.parquet", make_record(id_1=str(n))) for n in range(6)]
    for path in map(Path, paths[1:]):
        # Simulate corruption in the first Parquet page.
        path.write_bytes(b"PAR1" + bytes(40) + path.read_bytes()[44:])
    original_read, read_calls = LandingFiles.read, []
    monkeypatch.setattr(
        LandingFiles,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    loader = loader_of(*[make_job(n, FRESH, [path]) for n, path in enumerate(paths)])
    reason_counts = Counter(
        row.reason for row in append_pending_jobs(loader, RUN_AT).collect()
    )
    assert reason_counts == {None: 1, "corrupt_file": 5} and len(read_calls) == 2


def test_table_batches_are_read_sequentially_and_fail_independently(
    loader_of, land, monkeypatch
):
    original_read, read_calls = LandingFiles.read, []

    def read_or_fail(landing, manifest_df):
        read_calls.append([Path(row.file_path).stem for row in manifest_df.collect()])
        if read_calls[-1] == ["0"]:
            raise OSError("the store is down")
        return original_read(landing, manifest_df)

    monkeypatch.setattr(LandingFiles, "read", read_or_fail)
    loader = loader_of(
        *[
            make_job(n, FRESH, [land(f"{n}.parquet", make_record(id_1=str(n)))])
            for n in (0, 1)
        ]
    )
    outcomes_df = append_pending_jobs(loader, RUN_AT, jobs_per_batch=1)
    assert read_calls == [["0"], ["1"]]
    assert index_by_key(outcomes_df.select("k_1", "reason"), "k_1") == {
        0: ("batch_failed",),
        1: (None,),
    }


def test_backlog_is_read_in_bulk_and_committed_per_batch(spark, loader_of, monkeypatch):
    rows = [
        make_record(file_path=str(n), cnt_1=n, par_b=b)
        for n in range(5)
        for b in ("M", None)
    ]
    loader = loader_of(*[make_job(n, FRESH, [str(n), "0"]) for n in range(5)])
    loader = replace(
        loader, landing=LandingTable(make_df(spark, rows, LANDING_ROW_SCHEMA))
    )
    original_read, read_calls = LandingTable.read, []
    monkeypatch.setattr(
        LandingTable,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    append_pending_jobs(loader, RUN_AT, jobs_per_batch=1)

    assert len(read_calls) == 2
    batch_ids = [f"append_202506100400_{n:04d}_table_a" for n in range(1, 6)]
    assert [
        commit.batch_id for commit in plain.get_commits(loader.lake.table("table_a"))
    ] == batch_ids
    assert index_by_key(
        summarise_committed_batches(loader.lake, "table_a"), "batch_id"
    ) == {batch_id: (1, 2 if n else 1, n) for n, batch_id in enumerate(batch_ids)}
    assert get_quarantine_table(loader.lake).read().count() == 9


def test_bisection_isolates_failing_batch_in_few_attempts():
    batch_ids = [f"{n:03d}" for n in range(256)]
    attempts = []

    def process_batches(subset):
        attempts.append(subset)
        if "100" in subset:
            raise OSError("the store is down")
        return subset

    succeeded_ids = [
        batch_id
        for subset in run_with_bisection(batch_ids, process_batches)
        for batch_id in subset
    ]
    assert succeeded_ids == batch_ids[:100] + batch_ids[101:] and len(attempts) == 17


def test_restart_does_not_reload_jobs_claimed_by_another_run(
    loader_of, land, monkeypatch
):
    jobs = [
        make_job(n, FRESH, [land(f"{n}.parquet", make_record(id_1=str(n)))])
        for n in (1, 2)
    ]
    loader = loader_of(*jobs)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Ledger, "set_status", after=False)
        append_pending_jobs(loader, RUN_AT)
    append_pending_jobs(loader, RUN_AT + timedelta(minutes=5), limit=1)

    append_pending_jobs(loader, RUN_AT)
    assert count_stored_ids(loader.lake.table("table_a")) == {"1": 1}
    assert get_ledger_state(loader) == {
        1: ("SUCCESS", "append_202506100405_0001_table_a"),
        2: ("FAILURE", "append_202506100400_0001_table_a"),
    }


def test_recovery_skips_committed_batches_and_tolerates_missing_file(
    spark, loader_of, land, tmp_path
):
    committed_path = land("before.parquet", make_record(id_1="before"))
    uncommitted_path = land(
        "failed.parquet", make_record(id_1="again", ts=datetime(2025, 6, 8, 12, 5))
    )
    loader = loader_of(
        make_job(
            1, LEFT_BEHIND, [committed_path], status="FAILURE", stat_desc="committed"
        ),
        make_job(
            2,
            LEFT_BEHIND,
            [uncommitted_path],
            status="FAILURE",
            stat_desc="never committed",
        ),
        make_job(
            3,
            LEFT_BEHIND,
            [f"{tmp_path}/missing"],
            table_name="table_e",
            stat_desc="committed",
        ),
        make_job(4, FRESH, [uncommitted_path]),
    )
    table = loader.lake.table("table_a")
    table.append(spark.read.parquet(committed_path), "committed")

    for run_hour in (4, 13):
        outcomes_df = Recovery.prepare(loader, RUN_AT.date(), run_hour).run()
        assert index_by_key(outcomes_df.select("k_1", "action"), "k_1") == {
            1: ("corrected",),
            2: ("loaded",),
            3: ("failed",),
        }
    assert get_ledger_state(loader) == {
        1: ("SUCCESS", "committed"),
        2: ("SUCCESS", "recovery_20250610_table_a"),
        3: ("FAILURE", "committed"),
        4: ("WAIT_SCHEDULING", None),
    }

    queue = CompactionRequestQueue(spark, loader.folder)
    assert index_by_key(queue.requests(), "run_name") == {
        "reprocess_20250610_h": (
            None,
            "2025-06-08T12:00:00+09:00",
            "2025-06-08T13:00:00+09:00",
            ["table_a"],
        )
    }
    paths_before = plain.get_live_paths(table)
    for _ in range(2):
        queue.work_off(loader.lake)
    assert len(paths_before & plain.get_live_paths(table)) == 1
    assert [commit.operation for commit in plain.get_commits(table)] == [
        "append",
        "append",
        "replace",
    ]
    assert count_stored_ids(table) == {"before": 1, "again": 1}


def test_recovery_writes_backlog_alert_at_loop_limit(spark, loader_of, land):
    jobs = [
        make_job(n, LEFT_BEHIND, [land(f"{n}.parquet", make_record(id_1=str(n)))])
        for n in (2, 3, 4, 5)
    ]
    loader = loader_of(make_job(1, LEFT_BEHIND, param=None), *jobs)
    for _ in range(2):
        loops_df = Recovery.prepare(loader, RUN_AT.date()).run_in_loops(
            limit=2, last_loop=1
        )
        assert index_by_key(loops_df, "loop_no") == {
            0: ("table_a", 0, 1, 1, True, 4),
            1: ("table_a", 0, 1, 1, True, 3),
        }
    alert_df = read_saved(
        spark, f"{loader.run_folder('recovery_20250610_loop1')}/backlog_alert"
    )
    assert alert_df.select("table_name", "remaining").collect() == [("table_a", 3)]
    assert count_stored_ids(loader.lake.table("table_a")) == {"2": 1, "3": 1}


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2025-06-03", None),
        (None, "2025-06-04"),
        ("2025-06-04", "2025-06-04"),
        ("2025-06-03", "2025-06-09T00:00:01"),
        ("2025-06-03", "2025-06-08T15:00:01Z"),
    ],
)
def test_rejects_unsafe_manual_recovery_ranges(start, end):
    with pytest.raises(ValueError):
        RecoveryBounds.manual(RUN_AT, start, end)


def test_append_and_recovery_select_disjoint_jobs(spark):
    bounds = RecoveryBounds.scheduled(RUN_AT)
    assert bounds == RecoveryBounds(
        "20250608000000000", "20250610000000000", "20250609040000000"
    )
    timestamps = [
        "20250607235959999",
        bounds.ts_from,
        "20250609035959999",
        bounds.wait_bound,
    ]
    pending_df = make_df(
        spark,
        [make_job(job_id, ts) for job_id, ts in enumerate(timestamps)],
        JOB_SCHEMA,
    )
    ownership_df = pending_df.select(
        "k_1", bounds.takes().alias("a"), is_due_for_append(RUN_AT).alias("b")
    )
    assert index_by_key(ownership_df, "k_1") == {
        0: (False, False),
        1: (True, False),
        2: (True, False),
        3: (False, True),
    }


def test_untracked_batches_are_committed_once_per_batch_id(spark, tmp_path):
    rows = [
        make_record(cnt_1=n) | {"batch_id": batch_id}
        for n, batch_id in enumerate(["a/1", "a/1", "b"])
    ]
    lake = Lake(spark, str(tmp_path), {"table_a": HOURLY})
    input_df = make_df(spark, rows, build_schema(RECORD_SCHEMA, batch_id=STRING))
    for batch_ids in (["a/1"], ["a/1", "b", "empty"]):
        append_untracked_batches(
            lake, input_df, dict.fromkeys(batch_ids, "table_a"), f"{tmp_path}/successes"
        )
    assert index_by_key(summarise_committed_batches(lake, "table_a"), "batch_id") == {
        "a/1": (1, 2, 1),
        "b": (1, 1, 2),
        "empty": (1, 0, 0),
    }


def test_manifests_are_written_oldest_job_first(spark, tmp_path):
    jobs = [
        make_job(1, FRESH, ["c"]),
        make_job(2, LEFT_BEHIND, ["b", "a"]),
        make_job(3, FRESH, param="cut"),
    ]
    write_job_manifests(make_df(spark, jobs, JOB_SCHEMA), str(tmp_path))
    part_files = sorted(tmp_path.glob("paths/*/table_name=table_a/part-*"))
    assert "".join(part_file.read_text() for part_file in part_files).split() == [
        "b",
        "a",
        "c",
    ]
    assert read_saved(spark, f"{tmp_path}/unreadable_jobs").select("k_1").collect() == [
        (3,)
    ]


def test_manifest_read_loads_exactly_the_listed_files(spark, land, tmp_path):
    listed_path = land("listed*.parquet", make_record(cnt_1=2), make_record(ts=None))
    land("listed too.parquet", make_record(cnt_1=100))
    (tmp_path / "list").write_text(f"{listed_path}\n\n")
    records_df = read_from_manifest(spark, f"{tmp_path}/list", "parquet", RECORD_SCHEMA)
    assert to_multiset(records_df.drop("file_path")) == to_multiset(
        [make_record(cnt_1=2), make_record(ts=None)]
    )
    assert compute_source_totals(records_df).collect() == [(2, 1, 2, NOON, NOON)]

    (tmp_path / "broken").write_text(f"{listed_path}\n{tmp_path}/gone.parquet\n")
    with pytest.raises(AnalysisException, match="gone.parquet"):
        read_from_manifest(spark, f"{tmp_path}/broken", "parquet", RECORD_SCHEMA)


def test_estimated_lag_percentiles_are_within_rank_tolerance(spark):
    rng = random.Random(2)
    lags = [-0.5, -90] + [7] * 3000 + [rng.expovariate(1 / 600) for _ in range(9000)]
    rows = [
        make_record(table_name="table_a", landed_at=NOON + timedelta(seconds=seconds))
        for seconds in lags
    ]
    rows += [
        make_record(table_name="b", landed_at=NOON - timedelta(seconds=0.5)),
        make_record(ts=None),
    ]
    lag_stats = lag.estimate_record_lag_percentiles(
        make_df(spark, rows, LANDING_ROW_SCHEMA).repartition(4)
    )
    lag_stats = index_by_key(lag_stats, "table_name", "ts_day")
    assert lag_stats.pop(("b", date(2025, 6, 9))) == (1, -1, -1, -1, -1)

    ((count, max_lag, *estimates),) = lag_stats.values()
    sorted_lags = sorted(seconds // 1 for seconds in lags)
    assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
    for quantile, estimate in zip(lag.PERCENTILES.values(), estimates):
        assert sorted_lags[int((quantile - 0.005) * count)] <= estimate
        assert estimate <= sorted_lags[int((quantile + 0.005) * count)]
