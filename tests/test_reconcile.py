"""Test reconciliation and repair of loaded data on small inputs with hand-computed results."""

from datetime import datetime, timedelta

from tarnworks.loading import lag, reconcile
from tarnworks.loading.repair import repair_table
from tarnworks.migration.create import store_records
from tarnworks.schemas import JOB_SCHEMA, LANDING_ROW_SCHEMA, REGISTRY_SCHEMA
from tests import plain
from tests.rows import (
    NAN,
    NOON,
    to_multiset,
    index_by_key,
    make_df,
    make_job,
    make_record,
)

HOUR = timedelta(hours=1)
LONG_AGO = datetime(2020, 1, 1)


def make_landing_df(spark, **records_by_path: list[dict]):
    rows = [
        {"table_name": "table_a", "file_path": path} | r
        for path, records in records_by_path.items()
        for r in records
    ]
    return make_df(spark, rows, LANDING_ROW_SCHEMA)


def test_reconcile_counts_ignores_rows_before_landing_zone_start(spark):
    landing_df = make_landing_df(
        spark,
        f=[
            make_record(),
            make_record(par_b=None),
            make_record(par_a="OST"),
            make_record(table_name="b"),
        ],
    )
    stored_df = make_df(
        spark, [make_record(), make_record(par_a="SUD"), make_record(ts=LONG_AGO)]
    )
    result_df = reconcile.reconcile_counts(landing_df, stored_df, "table_a", NOON).drop(
        "hour_start"
    )
    assert index_by_key(result_df, "par_a") == {
        "NORD": (1, 1, 0, "equal"),
        "OST": (1, 0, -1, "missing"),
        "SUD": (0, 1, 1, "surplus"),
    }


def test_duplicate_detection_covers_all_days_and_columns(spark):
    duplicate = make_record(val_1=NAN, tval_1=[None, NAN])
    old_record = make_record(ts=LONG_AGO)
    near_duplicates = [
        make_record(id_1="r", tval_3=[1.0]),
        make_record(id_1="r", tval_3=[2.0]),
    ]
    stored_df = make_df(
        spark, [*[duplicate] * 5, old_record, old_record, *near_duplicates]
    )
    result_df = reconcile.find_duplicate_records(
        make_landing_df(spark, f=[duplicate] * 2 + near_duplicates),
        stored_df,
        "table_a",
    )
    assert index_by_key(result_df.drop("par_a"), "hour_start") == {
        NOON: (1, 4, 1, 3),
        LONG_AGO: (1, 1, None, None),
    }


def test_jobs_past_retention_are_checked_against_table_data(spark):
    loaded = make_record(id_1="there")
    missing = make_record(id_1="absent")
    landing_df = make_landing_df(
        spark, a=[loaded, loaded], b=[missing], unlisted=[missing, make_record(ts=None)]
    )
    job_paths = [["a", "a"], ["b"], ["a", "b"], ["gone"]]
    jobs = [
        make_job(n, "20250603000000000", paths, status="FAILURE")
        for n, paths in enumerate(job_paths)
    ]
    jobs = make_df(
        spark,
        [*jobs, make_job(9, "20250609000000000", ["a"], status="FAILURE")],
        JOB_SCHEMA,
    )
    result_df = reconcile.check_jobs_past_retention(
        jobs, landing_df, make_df(spark, [loaded]), "table_a", NOON
    )
    assert index_by_key(
        result_df.select("k_1", "source_rows", "found_rows", "verdict"), "k_1"
    ) == {
        0: (2, 2, "LOADED"),
        1: (1, 0, "NOT_LOADED"),
        2: (3, 2, "PARTIAL"),
        3: (0, 0, "NO_SOURCE"),
    }
    assert reconcile.find_unlisted_files(landing_df, jobs).collect() == [
        ("unlisted", "table_a", 2, 1, None)
    ]


def test_backlog_includes_every_hour_and_undated_jobs(spark):
    jobs = [
        make_job(1, "20250609120000000"),
        make_job(2, "2025060912"),
        make_job(3, "x", status="SUCCESS"),
    ]
    jobs += [
        make_job(4, "20250609123000000", status="SUCCESS", updated_at=NOON + 2 * HOUR)
    ]
    registry_df = make_df(spark, [{"table_name": "table_a"}], REGISTRY_SCHEMA)
    result_df = lag.compute_hourly_backlog(
        make_df(spark, jobs, JOB_SCHEMA), registry_df, NOON + 3.5 * HOUR, limit=1
    )
    assert index_by_key(result_df.drop("table_name", "conn_id"), "hour_start") == {
        NOON: (2, 0, 2, 2 / 12),
        NOON + HOUR: (0, 0, 2, 0.0),
        NOON + 2 * HOUR: (0, 1, 1, 0.0),
        NOON + 3 * HOUR: (0, 0, 1, 0.0),
        None: (2, 1, 1, None),
    }


def test_repair_fixes_only_discrepancies_confirmed_by_landing_zone(spark, tmp_path):
    duplicate, missing, pending = (
        make_record(id_1=name, val_1=NAN) for name in ("doubled", "lost", "waiting")
    )
    unmatched = make_record(par_a="OST")
    out_of_range = make_record(ts=LONG_AGO)
    next_hour_record = make_record(ts=NOON + HOUR)
    landing_df = make_landing_df(
        spark,
        done=[duplicate, missing, missing, next_hour_record, out_of_range],
        due=[duplicate, missing, pending],
    )
    jobs_df = make_df(
        spark,
        [make_job(1, "1", ["done"], status="SUCCESS"), make_job(2, "2", ["due"])],
        JOB_SCHEMA,
    )
    unchanged = [unmatched, unmatched, out_of_range, out_of_range]
    table = store_records(
        make_df(spark, [*[duplicate] * 5, missing, *unchanged]), str(tmp_path)
    )
    paths_before = plain.get_live_paths(table)

    changes_df = repair_table(table, "table_a", landing_df, jobs_df, start=NOON)
    assert sorted(changes_df.drop("partition").collect()) == [(0, 1), (3, 1)]
    assert to_multiset(table.read()) == to_multiset(
        [duplicate, duplicate, missing, missing, next_hour_record, *unchanged]
    )
    assert len(paths_before & plain.get_live_paths(table)) == 2
    assert repair_table(table, "table_a", landing_df, jobs_df, start=NOON).isEmpty()
    assert [commit.operation for commit in plain.get_commits(table)] == [
        "append",
        "overwrite",
    ]
