"""Test the run cost and health reports on small inputs with hand-computed results."""

from datetime import timedelta

import pytest

from tarnworks.runs import costs, health
from tarnworks.schemas import RUN_SCHEMA, TASK_SCHEMA
from tests.rows import NAN, NOON, index_by_key, collect_dicts, make_df


def make_compaction_run(**values) -> dict:
    defaults = {
        "job_kind": "hourly_compaction",
        "table_name": "a",
        "size_gb": 10.0,
        "executors": 5,
    }
    return (
        defaults
        | {"app_seconds": 20.0, "dcu": 1.0, "max_concurrent": 2, "spill_bytes": 0}
        | values
    )


def load(size_gb: float, executors: int, seconds: float) -> dict:
    return {
        "job_kind": "append",
        "size_gb": size_gb,
        "executors": executors,
        "app_seconds": seconds,
    }


def test_tuning_variant_must_beat_baseline_by_noise_margin(spark):
    dcu_by_setting = {"baseline": 1.0, "cheap": 0.8, "alike": 1.1, "dear": 1.2}
    runs = [
        make_compaction_run(setting=setting, dcu=cost)
        for setting, cost in dcu_by_setting.items()
    ]
    runs += [
        make_compaction_run(setting="cheap", dcu=NAN),
        make_compaction_run(setting="cheap", size_gb=0.0),
    ]
    runs += [
        make_compaction_run(setting="alone", table_name="b"),
        make_compaction_run(),
    ]
    actual = index_by_key(
        costs.evaluate_tuning_variants(make_df(spark, runs, RUN_SCHEMA)).drop(
            "job_kind", "table_name"
        ),
        "setting",
    )
    assert actual["cheap"] == pytest.approx((1, 2.0, 0.08, 40.0, 0.8, "better"))
    assert {setting: row[-1] for setting, row in actual.items()} == {
        "baseline": "baseline",
        "cheap": "better",
        "alike": "noise",
        "dear": "worse",
        "alone": "no_baseline",
    }


def test_sizing_skips_cheapest_executor_count_if_any_run_spills(spark):
    runs = [
        make_compaction_run(executors=4, dcu=0.5, spill_bytes=spill) for spill in (0, 1)
    ]
    runs += [make_compaction_run(executors=8), make_compaction_run(executors=12)]
    result_df = costs.calibrate_sizing(make_df(spark, runs, RUN_SCHEMA))
    assert index_by_key(
        result_df.select("executors", "spill_runs", "coefficient", "chosen"),
        "executors",
    ) == {
        4: (1, 0.4, False),
        8: (0, 0.8, True),
        12: (0, 1.2, False),
    }


def test_headroom_calibration_controls_for_input_size(spark):
    sizes = [4.05 + 0.05 * step for step in range(79)]
    runs = [load(size, 16, 10 * size) for size in sizes] + [load(4.1, 40, 41.0)]
    result_df = costs.calibrate_headroom(make_df(spark, runs, RUN_SCHEMA))
    assert index_by_key(
        result_df.select("cores_per_task", "slowdown", "chosen"), "cores_per_task"
    ) == {
        1.0: (pytest.approx(1), True),
        1.5: (pytest.approx(1), False),
        4.0: (None, False),
    }


@pytest.mark.parametrize(
    ("seconds", "chosen"),
    [((55, 44, 51, 51), [1.5]), ((80, 64, 50, 40), [])],
    ids=["plateau", "still getting faster"],
)
def test_headroom_is_chosen_only_when_runtime_plateaus(spark, seconds, chosen):
    runs = [
        load(8.0, executors, float(s))
        for executors, s in zip((16, 24, 32, 60), seconds)
    ] * 5
    result_rows = collect_dicts(
        costs.calibrate_headroom(make_df(spark, runs, RUN_SCHEMA))
    )
    assert [row["cores_per_task"] for row in result_rows if row["chosen"]] == chosen


def test_run_health_at_thresholds(spark):
    timestamps = {"started_at": NOON, "ended_at": NOON + timedelta(seconds=32)}
    sizes = {"input_bytes": 20, "output_bytes": 10, "shuffle_bytes": 14}
    runs = [
        make_compaction_run(
            run_id=1,
            spill_bytes=1,
            memory_pct=90.0,
            idle_pct=20.0,
            **timestamps,
            **sizes
        ),
        make_compaction_run(
            run_id=2,
            memory_pct=60.0,
            idle_pct=21.0,
            file_groups=[{}] * 3,
            output_bytes=0,
        ),
        make_compaction_run(
            run_id=3, memory_pct=95.0, idle_pct=21.0, file_groups=[{}] * 2
        ),
        make_compaction_run(run_id=4, spill_bytes=None, idle_pct=NAN),
        make_compaction_run(run_id=5, job_kind="append"),
    ]
    tasks = [{"task_id": n, "run_id": 1, "failed": n == 0} for n in (0, 0, 1, 2, 3)]
    assert index_by_key(
        health.check_run_health(
            make_df(spark, runs, RUN_SCHEMA), make_df(spark, tasks, TASK_SCHEMA)
        ),
        "run_id",
    ) == {
        1: (True, 2.0, 1.4, 12.0, 0.25, "grow", "none"),
        2: (False, None, None, None, None, "shrink", "concurrency_limit"),
        3: (False, None, None, None, None, "keep", "too_many_executors"),
        4: (None,) * 7,
    }


def test_skew_counts_each_successful_task_once(spark):
    task_metrics = [
        (1, 1, 0, False, 10, 100, 10),
        *[(2, 1, 0, False, 30, 300, None)] * 2,
        (3, 1, 0, True, 99, 9999, 0),
        (4, 1, 1, False, None, 0, 0),
        (5, 1, 1, False, None, 1, None),
    ]
    tasks_df = make_df(
        spark, [dict(zip(TASK_SCHEMA.names, row)) for row in task_metrics], TASK_SCHEMA
    )
    assert index_by_key(
        health.compute_stage_skew(tasks_df).drop("run_id"), "stage_no"
    ) == {
        0: (2, 20.0, 10.0, 100, 300, False, 0.1),
        1: (2, None, None, 0, 1, True, None),
    }


def test_wave_duration_equals_slowest_file_group(spark):
    columns = ("wave", "size_bytes", "sample_seconds", "write_seconds")
    groups = [(1, 60, 5, 25), (1, 30, None, 10), (2, 10, 2, 8), (None, 99, 99, 99)]
    runs = [
        make_compaction_run(
            run_id=1, file_groups=[dict(zip(columns, group)) for group in groups]
        )
    ]
    assert index_by_key(
        health.compute_wave_shares(make_df(spark, runs, RUN_SCHEMA)).drop("run_id"),
        "wave",
    ) == {
        1: (2, 90, 30, 0.9, 0.75),
        2: (1, 10, 10, 0.1, 0.25),
    }
