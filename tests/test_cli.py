"""End-to-end CLI tests covering the lifecycle of an installation."""

from datetime import timedelta
from pathlib import Path

import pytest

from tarnworks import cli
from tarnworks.functions.clock import local_now
from tarnworks.ledger.store import Ledger
from tarnworks.schemas import JOB_SCHEMA, LANDING_ROW_SCHEMA, STATUS_UPDATE_SCHEMA
from tarnworks.sources.outputs import read_saved
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NOON,
    to_multiset,
    index_by_key,
    make_job,
    make_record,
    update,
    write_file,
)

RECORDS = [make_record(id_1=str(n)) for n in range(3)]


def run(*arguments) -> None:
    cli.main([str(argument) for argument in arguments])


def install(home: Path) -> Path:
    (home / "tables.csv").write_text(
        "table_name,table_group,com_num_executor,com_max_concurrent_file_group\n"
        "table_a,hourly,12,10\n"
        "table_e,daily,8,10\n"
    )
    return home


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Set up a home directory: append two jobs separately, recover a third, compact their hour."""
    home = install(tmp_path_factory.mktemp("home"))
    files = [
        write_file(home / "landing" / f"{n}.parquet", [row])
        for n, row in enumerate(RECORDS)
    ]
    jobs = [make_job(n, "20250609120000000", [path]) for n, path in enumerate(files)]
    jobs[2]["status"] = "FAILURE"
    jobs_path = write_file(home / "new_jobs.parquet", jobs, JOB_SCHEMA)

    run("enter-jobs", home, jobs_path)
    run("append", home, "--at", "2025-06-09T03:05:00Z", "--jobs-per-batch", 1)
    run("enter-jobs", home, jobs_path)
    run("recover", home, "--day", "2025-06-10", "--tables", "table_a")
    run("compact-recovered", home)
    return home


def test_reports_run_on_exported_catalog(spark, home, tmp_path):
    assert to_multiset(
        Table(spark, f"{home}/lake/tables/table_a").read()
    ) == to_multiset(RECORDS)
    run("export", home, tmp_path)

    def run_report(name, *options):
        run("query", name, tmp_path, "--output", tmp_path / name, *options)
        return spark.read.parquet(f"{tmp_path}/{name}")

    partitions_df = run_report("partition_report").select(
        "ts_hour", "par_a", "file_count", "record_count"
    )
    assert partitions_df.collect() == [(plain.hours_since_epoch(NOON), "NORD", 1, 3)]
    audit_df = run_report("compaction_before_after").select(
        "files_before", "files_after", "records_kept"
    )
    assert audit_df.collect() == [(3, 1, True)]
    assert index_by_key(
        run_report("batch_compression").select("batch_id", "jobs"), "batch_id"
    ).keys() >= {
        "append_202506091205_0001_table_a",
        "append_202506091205_0002_table_a",
    }
    assert run_report("missing_file_audit").isEmpty()
    assert run_report("job_ownership", "--at", "2025-06-11T04:00").isEmpty()


def test_nightly_run_lists_replaced_files_for_deletion_after_snapshots_expire(
    spark, home
):
    table = Table(spark, f"{home}/lake/tables/table_a")
    known_paths = {row.file_path for row in table.known_files().collect()}
    run_date = (local_now() + timedelta(days=5)).date()
    run("night", home, "--day", run_date)

    deletion_paths = set(
        index_by_key(
            read_saved(spark, f"{home}/nights/{run_date}/deletion_list"), "file_path"
        )
    )
    assert {
        path for path in deletion_paths if "/ledger/" not in path
    } == known_paths - plain.get_live_paths(table)
    assert not deletion_paths & plain.get_live_paths(Table(spark, f"{home}/ledger"))
    assert all(Path(path.removeprefix("file:")).exists() for path in deletion_paths)
    assert to_multiset(table.read()) == to_multiset(RECORDS)


@pytest.mark.parametrize(
    "arguments",
    [
        ["compact-hours", "--start", "2025-06-09T12:00", "--end", "2025-06-09T13:00"],
        ["compact-day", "--day", "2025-06-09", "--target-mib", "64"],
        ["compact-hours", "--by-size", "--min-files", "2"],
        ["binpack", "--start", "2025-06-09"],
        ["zorder", "--tables", "table_a", "--columns", "sort_a", "id_1"],
    ],
    ids=lambda arguments: arguments[0],
)
def test_rewrite_commands_preserve_rows(spark, home, arguments):
    run(arguments[0], home, *arguments[1:])
    assert to_multiset(
        Table(spark, f"{home}/lake/tables/table_a").read()
    ) == to_multiset(RECORDS)


def test_sql_command_applies_filters(spark, home, tmp_path):
    statement = "SELECT id_1 FROM table_a UNION ALL SELECT id_1 FROM table_e"
    filter_args = ["--days", "2025-06-09", "--keys", "par_a=NORD", "id_1=0,2"]
    run("sql", home, statement, *filter_args, "--output", tmp_path / "found")
    assert sorted(spark.read.parquet(f"{tmp_path}/found").collect()) == [("0",), ("2",)]
    with pytest.raises(ValueError, match="column=value"):
        run("sql", home, statement, "--keys", "par_a")


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        ({"start": "2025-06-09T12:00"}, (1, 1, 1)),
        ({"end": "2025-06-09T12:00"}, (1, 0, 0)),
        ({"days": [NOON.date()], "keys": ["id_1=7"]}, (1, 1, 0)),
    ],
)
def test_explain_distinguishes_partition_pruning_from_file_skipping(
    spark, home, wanted, expected
):
    assert cli.explain(spark, str(home), "table_a", **wanted).first()[:3] == expected


def test_compaction_sizing_falls_back_to_configured_executors_for_small_input(
    spark, home
):
    sizing_df = cli.size_compaction(
        spark, str(home), start="2025-06-09T12:00", end="2025-06-09T13:00"
    )
    (row,) = sizing_df.collect()
    assert (row.table_name, row.executors, row.basis) == ("table_a", 12, "fallback")
    assert row.total_bytes > 0


def test_stuck_jobs_are_reconciled_against_committed_batch_ids(spark, tmp_path):
    home = install(tmp_path)
    landing_row = make_record(file_path="f", table_name="table_a", landed_at=NOON)
    write_file(home / "inbox" / "0.parquet", [landing_row], LANDING_ROW_SCHEMA)
    run("stream", home, home / "inbox")
    (commit,) = plain.get_commits(Table(spark, f"{home}/lake/tables/table_a"))

    jobs = [make_job(n, "20250609120000000") for n in range(3)]
    batch_ids = [commit.batch_id, "never committed", "slow"]
    claims = [
        update(n, jobs[n], "IN_PROGRESS", NOON, batch_id)
        for n, batch_id in enumerate(batch_ids)
    ]
    failure = update(3, jobs[2], "FAILURE", NOON + timedelta(hours=4))
    run("enter-jobs", home, write_file(home / "jobs.parquet", jobs, JOB_SCHEMA))
    run(
        "merge-statuses",
        home,
        write_file(home / "claims.parquet", claims, STATUS_UPDATE_SCHEMA),
    )
    run("alerts", home, "--at", "2025-06-09T15:00")
    run(
        "merge-statuses",
        home,
        write_file(home / "failure.parquet", [failure], STATUS_UPDATE_SCHEMA),
    )
    run("release-stuck", home, "--at", "2025-06-09T15:00")

    ledger_df = Ledger(spark, f"{home}/ledger").jobs()
    assert index_by_key(ledger_df.select("k_1", "status", "stat_desc"), "k_1") == {
        0: ("SUCCESS", commit.batch_id),
        1: ("WAIT_SCHEDULING", "never committed"),
        2: ("FAILURE", "slow"),
    }


def test_table_uses_registry_settings_until_altered(spark, tmp_path):
    (tmp_path / "tables.csv").write_text(
        "table_name,table_group,com_num_executor,com_max_concurrent_file_group,"
        "compression,partition_by\n"
        "table_a,daily,12,10,snappy,day(ts) truncate(par_b:3)\n"
    )
    landing_row = make_record(file_path="f", table_name="table_a", landed_at=NOON)
    inbox = Path(
        write_file(
            tmp_path / "inbox" / "0.parquet", [landing_row] * 2, LANDING_ROW_SCHEMA
        )
    ).parent
    run("stream", tmp_path, inbox)
    table = Table(spark, f"{tmp_path}/lake/tables/table_a")

    def get_partitions_and_codecs() -> list[str]:
        return [
            Path(path).parent.name + Path(path).suffixes[-2]
            for path in plain.get_live_paths(table)
        ]

    assert get_partitions_and_codecs() == ["part=2025-06-09@MRA.snappy"]
    run("alter", tmp_path, "table_a", "partition_by=hour(ts) par_a", "compression=zstd")
    assert get_partitions_and_codecs() == ["part=2025-06-09@MRA.snappy"]
    run(
        "compact-hours",
        tmp_path,
        "--start",
        "2025-06-09T12:00",
        "--end",
        "2025-06-09T13:00",
    )
    assert get_partitions_and_codecs() == [
        f"part={plain.hours_since_epoch(NOON)}@NORD.zstd"
    ]
    run("add-key-hash", tmp_path, "table_a")
    run("alter", tmp_path, "table_a", "compression=gzip")
    run("rewrite-old", tmp_path, "table_a")
    assert get_partitions_and_codecs() == [
        f"part=2025-06-09@NORD@{plain.bucket(plain.key_hash(landing_row), 64)}.gz"
    ]
    run(
        "repair",
        tmp_path,
        "table_a",
        write_file(tmp_path / "sent.parquet", [landing_row], LANDING_ROW_SCHEMA),
    )
    assert to_multiset(table.refresh().read()) == to_multiset(
        [make_record(hash_val=plain.key_hash(landing_row))]
    )


@pytest.mark.parametrize(
    "setting",
    [
        "sort_by=unknown",
        "bloom_filters=val_arr_1",
        "partition_by=week(ts)",
        "partition_by=day(par_a)",
        "partition_by=bucket(par_b:0)",
        "compression=zip",
        "metrics=sort_a:some",
        "colour=red",
    ],
)
def test_invalid_settings_are_rejected_before_any_write(spark, tmp_path, setting):
    with pytest.raises(ValueError):
        run("alter", install(tmp_path), "table_a", setting)
    assert not (tmp_path / "lake").exists()


def test_append_fails_on_missing_file(spark, tmp_path):
    home = install(tmp_path)
    jobs = [make_job(1, "20250609120000000", [f"{home}/missing.parquet"])]
    run("enter-jobs", home, write_file(home / "jobs.parquet", jobs, JOB_SCHEMA))
    with pytest.raises(SystemExit, match="1 logged error"):
        run("append", home, "--at", "2025-06-09T12:05")
    assert Ledger(spark, f"{home}/ledger").jobs().first().status == "FAILURE"


def test_list_command_describes_every_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(len(line.split()) > 4 for line in lines)


def test_query_command_rejects_unknown_query_and_unsupported_option(spark, tmp_path):
    with pytest.raises(ValueError, match="no query"):
        run("query", "unknown", tmp_path)
    with pytest.raises(ValueError, match="time of the run"):
        run("query", "query_lint", tmp_path, "--at", "2025-06-10")
