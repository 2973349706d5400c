import random
import statistics
from datetime import timedelta

import pytest

from tarnworks.runs import queries
from tarnworks.runs.forecasts import predict_durations
from tarnworks.schemas import RUN_SCHEMA
from tarnworks.sources.outputs import read_saved
from tests.rows import NAN, NOON, index_by_key, collect_dicts, make_df
from tests.sql_check import data_dir

DAY = timedelta(days=1)


def make_synthetic_runs(count: int, started_at, first_id: int = 0) -> list[dict]:
    """Generate runs whose duration is startup overhead plus work per executor, with noise."""
    rng, runs = random.Random(first_id), []
    for i in range(count):
        size_gb = rng.uniform(5, 80)
        executors = rng.choice([8, 12, 16])
        runs.append(
            {
                "run_id": first_id + i,
                "job_kind": "hourly_compaction",
                "started_at": started_at,
                "size_gb": size_gb,
                "executors": executors,
                "max_concurrent": 10,
                "app_seconds": (15 + 25 * size_gb / executors)
                * rng.uniform(0.95, 1.05),
            }
        )
    return runs


def test_predicts_holdout_runs_without_label_leakage(spark, tmp_path):
    train_runs, holdout_runs = make_synthetic_runs(
        150, NOON - DAY
    ), make_synthetic_runs(40, NOON, 1000)
    invalid_overrides = [
        {"app_seconds": NAN},
        {"app_seconds": None},
        {"size_gb": 0.0},
        {"executors": None},
    ]
    train_runs += [train_runs[0] | override for override in invalid_overrides]

    def predict(runs, name):
        predictions_df = predict_durations(
            make_df(spark, runs, RUN_SCHEMA), NOON, f"{tmp_path}/{name}"
        )
        return index_by_key(
            predictions_df.select("run_id", "predicted_seconds"), "run_id"
        )

    predictions = predict(train_runs + holdout_runs, "labelled")
    assert predictions == {
        run["run_id"]: (pytest.approx(run["app_seconds"], rel=0.1),)
        for run in holdout_runs
    }
    assert predictions == predict(
        train_runs + [run | {"app_seconds": None} for run in holdout_runs], "unlabelled"
    )
    assert set(predict(holdout_runs, "untrained").values()) == {(None,)}
    (report,) = collect_dicts(read_saved(spark, f"{tmp_path}/labelled"))
    assert report["model_error"] < 0.2 * report["mean_guess_error"]


def test_model_error_is_less_than_half_of_median_baseline(spark):
    runs = collect_dicts(queries.compaction_duration_model(spark, data_dir("sf0.1")))
    assert all(run["predicted_seconds"] > 0 for run in runs)
    labelled_runs = [
        run for run in runs if 0 < (run["actual_seconds"] or 0) < float("inf")
    ]
    median = statistics.median(run["actual_seconds"] for run in labelled_runs)
    model_error = sum(
        abs(run["actual_seconds"] - run["predicted_seconds"]) for run in labelled_runs
    )
    assert model_error < 0.5 * sum(
        abs(run["actual_seconds"] - median) for run in labelled_runs
    )
