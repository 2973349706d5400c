"""Tests for table design metrics that SQL can't express, checked against plain Python."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tarnworks.defaults import LOOKUP_HOUR, LOOKUP_KEYS
from tarnworks.design import queries, sketches, trials
from tarnworks.design.bloom import estimate_bloom_filter_gain
from tarnworks.design.sort_orders import compare_sort_orders
from tarnworks.plans import filters
from tarnworks.plans.layout import DAILY
from tarnworks.reads.queries import hash_key_lookup
from tarnworks.schemas import QUERY_LOG_SCHEMA, LOOKUP_COLUMNS
from tests import plain
from tests.rows import (
    NOON,
    index_by_key,
    collect_dicts,
    make_df,
    make_edge_case_records,
    make_record,
    write_inputs,
)

HOUR = timedelta(hours=1)
HASH_COLLISION_RECORDS = [
    make_record(sort_a=a, sort_b=b, sort_c="c") for a, b in (("x|y", "z"), ("x", "y|z"))
]
RECORDS = make_edge_case_records(150) + HASH_COLLISION_RECORDS


def make_logged_read(query_id: int, row: dict, **values) -> dict:
    """Build a query log entry that looks up a record by its keys."""
    defaults = {
        "query_id": query_id,
        "table_name": "table_a",
        "ts_from": datetime(2025, 5, 31, 10, 25),
        "ts_until": NOON + HOUR,
        "par_a_in": [row["par_a"], row["par_a"], None],
    }
    return defaults | {name: row[name] for name in LOOKUP_COLUMNS} | values


READS = [
    make_logged_read(query_id, row)
    for query_id, row in enumerate(RECORDS[:40] + HASH_COLLISION_RECORDS)
]
READS += [
    make_logged_read(100, RECORDS[0], ts_until=LOOKUP_HOUR),
    make_logged_read(101, RECORDS[0], par_a_in=[]),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), table_a=RECORDS, query_log=READS
    )


def test_transform_cardinality(spark, inputs):
    transforms = {
        "year": ("ts", lambda ts: ts.year),
        "month": ("ts", lambda ts: (ts.year, ts.month)),
        "day": ("ts", datetime.date),
        "hour": ("ts", plain.hour_of),
        "identity": ("par_b", str),
        "truncate_3": ("par_b", lambda code: code[:3]),
        "bucket_16": ("par_b", lambda code: plain.bucket(code, 16)),
        "void": ("par_b", lambda code: None),
        "truncate_10": ("cnt_2", lambda count: None if count is None else count // 10),
    }
    expected = {}
    for name, (column, transform) in transforms.items():
        pair_counts = Counter((row["par_a"], transform(row[column])) for row in RECORDS)
        before = len({row[column] for row in RECORDS})
        after = len({pair[1] for pair in pair_counts})
        reduction = pytest.approx(100 * (before - after) / before)
        expected[name] = (
            before,
            after,
            len(pair_counts),
            max(pair_counts.values()),
            reduction,
        )
    assert (
        index_by_key(queries.transform_cardinality(spark, inputs), "transform")
        == expected
    )


def test_layout_scorecard(spark, inputs):
    layouts = {
        "identity": lambda row: row["par_b"],
        "hour": lambda row: row["ts"].hour,
        "truncate": lambda row: row["par_b"][:3],
        "bucket": lambda row: plain.bucket(row["par_b"], 16),
        "hash": lambda row: plain.bucket(plain.key_hash(row), 64),
    }
    expected = {}
    for name, transform in layouts.items():
        for day, rows in plain.group_by(RECORDS, lambda row: row["ts"].date()).items():
            sizes = Counter((row["par_a"], transform(row)) for row in rows).values()
            files = {
                (r["par_a"], transform(r), r["ts"].hour, r["ts"].minute // 10)
                for r in rows
            }
            skew = pytest.approx(max(sizes) * len(sizes) / len(rows))
            expected[name, day] = (len(sizes), min(sizes), max(sizes), skew, len(files))
    assert (
        index_by_key(queries.layout_scorecard(spark, inputs), "layout", "ts_day")
        == expected
    )


def test_hash_key_lookup(spark, inputs):
    expected = {}
    for read in READS:
        if all(read[name] is not None for name in LOOKUP_COLUMNS):
            rows = [
                row
                for row in RECORDS
                if read["ts_from"] <= row["ts"] < read["ts_until"]
            ]
            rows = [row for row in rows if row["par_a"] in read["par_a_in"]]
            hash_matches = [
                row for row in rows if plain.key_hash(row) == plain.key_hash(read)
            ]
            exact_matches = [
                row
                for row in hash_matches
                if all(row[n] == read[n] for n in LOOKUP_COLUMNS)
            ]
            expected[read["query_id"]] = (
                plain.key_hash(read),
                len(hash_matches),
                len(exact_matches),
            )
    assert expected[40][1:] == (2, 1)
    assert index_by_key(hash_key_lookup(spark, inputs), "query_id") == expected


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(6)
    rows = RECORDS + [
        make_record(
            ts=NOON - rng.randrange(30) * HOUR, sort_c=f"C{rng.randrange(4000):04d}"
        )
        for _ in range(3000)
    ]
    reads = READS + [
        make_logged_read(200 + n, make_record(sort_c=f"C{n * 37:04d}"))
        for n in range(100)
    ]
    input_dfs = make_df(spark, rows), make_df(spark, reads, QUERY_LOG_SCHEMA)
    actual = index_by_key(
        estimate_bloom_filter_gain(*input_dfs, "table_a", "sort_c"), "query_id"
    )

    non_null_rows = [row for row in rows if row["sort_c"] is not None]
    files = plain.group_by(
        non_null_rows, lambda row: (plain.hour_of(row["ts"]), row["par_a"])
    )
    files = {
        key: {row["sort_c"] for row in file_rows} for key, file_rows in files.items()
    }
    expected = {}
    for read in (read for read in reads if read["sort_c"] is not None):
        candidates = [
            values
            for (hour, par_a), values in files.items()
            if read["ts_from"] < hour + HOUR and hour < read["ts_until"]
            if par_a in read["par_a_in"]
            and min(values) <= read["sort_c"] <= max(values)
        ]
        expected[read["query_id"]] = len(candidates), sum(
            read["sort_c"] in values for values in candidates
        )
    assert {key: counts[:2] for key, counts in actual.items()} == expected
    assert all(
        matches <= positives <= candidates
        for candidates, matches, positives in actual.values()
    )
    candidates, matches, positives = map(sum, zip(*actual.values()))
    assert positives - matches < 0.02 * (candidates - matches)


def test_merged_sketches_estimate_cardinality_within_tolerance(spark):
    rows = RECORDS + [
        make_record(ts=NOON + n % 3 * 8 * HOUR, sort_c=f"c{n % 20_000}", sort_b="")
        for n in range(45_000)
    ]
    sketch_dfs = [
        sketches.build_hourly_sketches(make_df(spark, rows[start::2]))
        for start in (0, 1)
    ]
    estimates_df = sketches.estimate_cardinality(sketch_dfs[0].union(sketch_dfs[1]))
    actual = index_by_key(estimates_df, "grain", "period_start", "column_name")

    grains = {
        "hour": lambda row: plain.hour_of(row["ts"]),
        "day": lambda row: plain.hour_of(row["ts"]).replace(hour=0),
        "all": lambda row: None,
    }
    expected = {}
    for grain, get_period_start in grains.items():
        for start, group in plain.group_by(rows, get_period_start).items():
            for name in LOOKUP_COLUMNS:
                values = [row[name] for row in group if row[name] is not None]
                distinct_count = pytest.approx(len(set(values)), rel=0.03)
                expected[grain, start, name] = len(values), distinct_count
    assert actual == expected


def test_approx_cardinality_query_matches_distinct_counts(spark, inputs):
    overall_df = queries.approx_cardinality(spark, inputs).filter("grain = 'all'")
    assert index_by_key(
        overall_df.select("column_name", "estimate"), "column_name"
    ) == {
        name: (len({row[name] for row in RECORDS} - {None}),) for name in LOOKUP_COLUMNS
    }


def test_only_distribution_mode_none_writes_overlapping_files(spark, tmp_path):
    repartitioned_df = make_df(spark, RECORDS).repartition(3)
    comparison_df = trials.compare_distributions(repartitioned_df, DAILY, str(tmp_path))
    actual = index_by_key(comparison_df, "mode", "ts_day", "par_a")
    partitions = plain.group_by(RECORDS, lambda row: (row["ts"].date(), row["par_a"]))
    assert len(actual) == 3 * len(partitions)
    for key, rows in partitions.items():
        assert (
            actual["hash", *key]
            == actual["range", *key]
            == (*plain.compute_totals(rows), 1, 0)
        )
        assert actual["none", *key][:2] == plain.compute_totals(rows)
    assert actual["none", NOON.date(), "NORD"][2:] == (3, 2)


def test_large_partition_files_overlap_with_hash_but_not_range_distribution(
    spark, tmp_path
):
    df = make_df(
        spark, [make_record(sort_a=f"{n * 7919 % 1000:04d}") for n in range(1000)]
    )
    comparison_df = trials.compare_distributions(
        df, replace(DAILY, target_file_bytes=9000), str(tmp_path)
    )
    actual = index_by_key(
        comparison_df.select("mode", "files", "overlapping_files"), "mode"
    )
    assert (actual["hash"], actual["range"]) == ((4, 3), (4, 0))


def test_lookup_reads_one_file_by_first_sort_key_and_all_files_by_second(spark):
    # A 4x4 grid of keys in four files. Timestamps fall within one minute, ordered by sort_c first.
    grid = [
        make_record(
            sort_a=f"a{a}", sort_c=f"c{c}", ts=NOON.replace(second=c, microsecond=a)
        )
        for a in range(4)
        for c in range(4)
    ]
    sort_keys = ("sort_a", "sort_c")
    comparison_df = compare_sort_orders(
        make_df(spark, grid), [sort_keys, ["ts"]], [*sort_keys, "sort_b"], 4
    )
    assert index_by_key(comparison_df, "sort_order", "filter_column") == {
        ("sort_a,sort_c", "sort_a"): (4, 4, 16, 0.25),
        ("sort_a,sort_c", "sort_c"): (4, 16, 16, 1.0),
        ("ts", "sort_a"): (4, 16, 16, 1.0),
        ("ts", "sort_c"): (4, 4, 16, 0.25),
    }


def test_file_settings_change_sizes_but_not_row_counts(spark, inputs):
    actual = {
        row["setting"]: row
        for row in collect_dicts(queries.file_settings_trial(spark, inputs))
    }
    assert {row["row_count"] for row in actual.values()} == {len(RECORDS)}
    baseline_bytes = actual["zstd"]["stored_bytes"]
    assert baseline_bytes != actual["snappy"]["stored_bytes"]
    for row in actual.values():
        assert row["size_ratio"] == pytest.approx(row["stored_bytes"] / baseline_bytes)


def test_all_layouts_return_expected_lookup_results(spark, inputs):
    actual = index_by_key(
        queries.layout_read_benchmark(spark, inputs), "layout", "lookup"
    )
    key_matches = [row for row in RECORDS if LOOKUP_KEYS.items() <= row.items()]
    matches = {
        "day": [row for row in key_matches if row["ts"].date() == LOOKUP_HOUR.date()],
        "hour": [row for row in key_matches if plain.hour_of(row["ts"]) == LOOKUP_HOUR],
    }
    assert len(actual) == 8
    for (layout, lookup), (
        count,
        total,
        file_count,
        files_read,
        size,
        seconds,
    ) in actual.items():
        elements = [
            element for row in matches[lookup] for element in row["val_arr_2"] or []
        ]
        assert (count, total) == (len(elements), sum(filter(None, elements)))
        assert (
            files_read
            == (2 if lookup == "day" and layout.startswith("hour") else 1)
            < file_count
        )
        assert size > 0 and seconds > 0


def test_benchmark_fails_when_results_differ_between_layouts(spark, tmp_path):
    row = make_record(val_arr_2=[1])
    tables = {
        name: trials.write_layout_tables(
            make_df(spark, [row] * copies), {name: DAILY}, str(tmp_path)
        )[name]
        for name, copies in (("once", 1), ("twice", 2))
    }
    with pytest.raises(RuntimeError, match="disagree"):
        trials.benchmark_reads(
            tables, {"hour": [filters.in_hours(NOON)]}, "val_arr_2", 1
        )


def test_distribution_advice_balances_read_and_write_costs(spark, tmp_path):
    def make_reads(table, count, **values):
        return [{"table_name": table, "elapsed_ms": 10_000} | values] * count

    expected = {
        "unread": ("none", "rarely_read"),
        "scanned": ("hash", "no_reads_by_sort_key"),
        "uncompacted": ("range", "no_compaction_sorts_later"),
        "busy": ("range", "reads_repay_the_sort"),
        "quiet": ("hash", "compaction_sorts_soon_enough"),
    }
    runs = [
        {"table_name": t, "job_kind": "append", "app_seconds": 500.0} for t in expected
    ]
    runs += [
        {"table_name": t, "job_kind": "daily_compaction"} for t in ("busy", "quiet")
    ]
    runs += [{"table_name": "quiet", "job_kind": "append", "app_seconds": float("nan")}]
    input_dir = write_inputs(
        tmp_path,
        lake_tables=[{"table_name": table} for table in expected],
        run_metrics=runs,
        data_files=[
            {"table_name": table, "file_size_in_bytes": 1} for table in expected
        ],
        query_log=make_reads("unread", 9, sort_a="k", bench_case="trial")
        + make_reads("scanned", 3)
        + make_reads("uncompacted", 1, sort_a="k")
        + make_reads("busy", 2, sort_a="k")
        + make_reads("quiet", 1, sort_a="k"),
    )
    advice_df = queries.distribution_mode_advice(spark, input_dir)
    assert (
        index_by_key(advice_df.select("table_name", "advice", "reason"), "table_name")
        == expected
    )
