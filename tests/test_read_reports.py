"""Test the query log and array readings reports on small inputs with hand-computed results."""

from datetime import datetime, timedelta

from tarnworks.reads import arrays, costs, habits
from tarnworks.schemas import QUERY_LOG_SCHEMA
from tests.rows import NAN, NOON, index_by_key, make_df, make_record

WELL_FORMED_READ = {
    "table_name": "a",
    "ts_from": NOON,
    "par_a_in": [],
    "sort_a": "",
    "sort_c": "c",
}


def make_reads_df(spark, *overrides: dict):
    rows = [
        WELL_FORMED_READ | {"query_id": query_id} | override
        for query_id, override in enumerate(overrides)
    ]
    return make_df(spark, rows, QUERY_LOG_SCHEMA)


def test_unnest_pads_shorter_arrays_with_nulls(spark):
    rows = [
        make_record(id_1="r", val_arr_1=[7], yn_arr=["Y", None, "N"]),
        make_record(val_arr_1=[]),
        make_record(),
    ]
    result_df = arrays.unnest(make_df(spark, rows), ["id_1"]).select(
        "pos", "id_1", "arr_1", "yn", "t_3"
    )
    assert index_by_key(result_df, "pos") == {
        1: ("r", 7, "Y", None),
        2: ("r", None, None, None),
        3: ("r", None, "N", None),
    }


def test_only_finite_readings_are_summarised(spark):
    rows = [
        make_record(
            sort_a="k", val_arr_3=[1.0, NAN, 5.0, None], yn_arr=["Y", "Y", "y"]
        ),
        make_record(
            sort_a="k",
            val_arr_3=[float("inf"), 3.0],
            yn_arr=["Y", "Y"],
            val_arr_2=[2**31 - 1] * 3,
        ),
        make_record(),
    ]
    result_df = arrays.summarise_readings(make_df(spark, rows)).drop("ts_day", "par_a")
    assert index_by_key(result_df, "sort_a") == {
        "k": (2, 3, 1.0, 5.0, 3.0, 2, 2.0, 3 * (2**31 - 1)),
        None: (1, 0, None, None, None, 0, None, 0),
    }


def test_equally_fast_layouts_share_rank(spark):
    timings = [
        ("x", 10, 1),
        ("x", 30, 1),
        ("y", 20, None),
        ("z", 50, 2),
        ("z", None, 1),
    ]
    columns = ("layout", "elapsed_ms", "output_rows")
    result_df = costs.rank_layouts(
        make_reads_df(
            spark, *[dict(zip(columns, t), bench_case="c") for t in timings], {}
        )
    )
    assert index_by_key(
        result_df.drop("bench_case", "avg_physical_rows"), "layout"
    ) == {
        "x": (2, 20.0, 1, 1.0, False),
        "y": (1, 20.0, 1, 1.0, False),
        "z": (1, 50.0, 3, 2.5, False),
    }


def test_efficiency_is_null_when_nothing_was_scanned(spark):
    metric_columns = QUERY_LOG_SCHEMA.names[-8:]
    reads = [
        dict(zip(metric_columns, values))
        for values in ([9, 2, 8, 3, 200, 5, 20, 50], [0] * 8, [])
    ]
    assert index_by_key(
        costs.compute_read_efficiency(make_reads_df(spark, *reads)).drop("table_name"),
        "query_id",
    ) == {
        0: (75.0, 0.25, 0.25, "io"),
        1: (None, None, None, "even"),
    }


def test_lint_reports_costliest_finding_per_read(spark):
    reads_df = make_reads_df(
        spark,
        {"physical_bytes": 10},
        {"ts_form": "instant", "sort_a": None},
        {"ts_from": None, "par_a_in": None},
        {"par_a_func": "upper", "sort_c": None, "physical_bytes": 30},
        {"sort_c": None, "physical_bytes": 99, "bench_case": "left out"},
    )
    assert index_by_key(habits.lint_reads(reads_df).drop("table_name"), "query_id") == {
        0: ([], "ok"),
        1: (["sort_a"], "ts_equality"),
        2: (["ts", "par_a"], "all_days_scanned"),
        3: (["sort_c"], "function_on_par_a"),
        4: (["sort_c"], "weak_file_skipping"),
    }
    assert index_by_key(
        costs.compute_lint_costs(reads_df).drop("table_name", "avg_elapsed_ms"),
        "finding",
    ) == {
        "ok": (1, 10, 0.25, 1.0),
        "function_on_par_a": (1, 30, 0.75, 3.0),
    }


def test_sort_order_advice_at_thresholds(spark):
    filter_counts = {
        "keep_sort": (7, 3, 0),
        "consider_zorder": (6, 3, 1),
        "no_signal": (6, 2, 2),
    }
    reads = [
        overrides | {"table_name": advice}
        for advice, counts in filter_counts.items()
        for overrides, count in zip(({"sort_c": None}, {"sort_a": None}, {}), counts)
        for _ in range(count)
    ]
    result_df = habits.compute_filter_usage(make_reads_df(spark, *reads)).select(
        "table_name", "sort_a_share", "advice"
    )
    assert index_by_key(result_df, "table_name") == {
        advice: ((a_only_count + both_count) / 10, advice)
        for advice, (a_only_count, _, both_count) in filter_counts.items()
    }


def test_incorrect_time_filters_miss_boundary_rows(spark):
    day = datetime(2025, 6, 9)
    rows = [
        make_record(ts=day + timedelta(seconds=s))
        for s in (0, 3599, 3599.5, 23 * 3600, 86399.5)
    ]
    assert index_by_key(
        habits.count_rows_missed_by_time_filters(make_df(spark, rows)),
        "grain",
        "period_start",
    ) == {
        ("hour", day): (3, 1, 2, 1),
        ("hour", day.replace(hour=23)): (2, 1, 1, 1),
        ("day", day): (5, 1, 4, 1),
    }
