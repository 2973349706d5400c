from datetime import timedelta

from tarnworks.runs import schedule
from tarnworks.schemas import RUN_SCHEMA, SNAPSHOT_SCHEMA
from tests.rows import NOON, index_by_key, make_df

SECOND = timedelta(seconds=1)


def run(run_id: int, start: int, end: int | None, **overrides) -> dict:
    """Build an hourly compaction run for table_a, with start and end in seconds after noon."""
    timestamps = {
        "started_at": NOON + start * SECOND,
        "ended_at": end and NOON + end * SECOND,
    }
    defaults = {"job_kind": "hourly_compaction", "table_name": "table_a"}
    return {"run_id": run_id} | defaults | timestamps | overrides


def test_counts_concurrent_appends_to_compacted_table(spark):
    def make_commit(offset_seconds: int, **overrides) -> dict:
        defaults = {"table_name": "table_a", "operation": "append"}
        return defaults | {"committed_at": NOON + offset_seconds * SECOND} | overrides

    runs = [
        run(1, 10, 200),
        run(2, 300, 400),
        run(3, 0, None),
        run(4, 0, 500, job_kind="append"),
    ]
    runs += [run(5, 8, 100), run(6, 10, 200, table_name="without snapshots")]
    commits = [
        make_commit(offset_seconds) for offset_seconds in (9, 10, 70, 70, 199, 200)
    ]
    commits += [
        make_commit(310, table_name="table_b"),
        make_commit(320, operation="replace"),
    ]
    result_df = schedule.count_concurrent_appends(
        make_df(spark, runs, RUN_SCHEMA), make_df(spark, commits, SNAPSHOT_SCHEMA)
    )
    assert index_by_key(result_df.drop("table_name", "job_kind"), "run_id") == {
        1: (True, 4, NOON + 10 * SECOND, NOON + 199 * SECOND),
        2: (True, 0, None, None),
        5: (False, None, None, None),
        6: (False, None, None, None),
    }


def test_adjacent_runs_do_not_overlap(spark):
    runs = [
        run(1, 0, 60),
        run(2, 60, 120),
        run(3, 59, 61, job_kind="recovery"),
        run(4, 0, None),
    ]
    result_df = schedule.find_overlapping_runs(make_df(spark, runs, RUN_SCHEMA)).drop(
        "table_name", "job_kind"
    )
    assert index_by_key(result_df, "run_id") == {1: (1, 0), 2: (1, 0), 3: (2, 2)}


def test_slot_length_covers_p99_run_duration(spark):
    small_sample = [run(n, 0, 60, job_kind="few") for n in range(11)] + [
        run(11, 0, 310, job_kind="few")
    ]
    large_sample = [run(n, 0, 300, job_kind="many") for n in range(99)] + [
        run(99, 0, 9000, job_kind="many")
    ]
    assert index_by_key(
        schedule.compute_slot_lengths(
            make_df(spark, small_sample + large_sample, RUN_SCHEMA)
        ),
        "job_kind",
    ) == {
        "few": (12, 310, 60, 310, 10),
        "many": (100, 9000, 300, 300, 5),
    }
