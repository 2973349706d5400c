import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnworks.operators import quantiles, ranges
from tarnworks.operators.boxes import EDGES, sum_enclosing_boxes
from tarnworks.operators.cells import with_range_bucket
from tarnworks.operators.compare import find_differing_rows
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.running import (
    WindowAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from tarnworks.schemas import INT, LONG, STRING, TIME, build_schema
from tests.plain import group_by
from tests.rows import NOON, EDGE_CASE_KEYS, index_by_key, collect_dicts, make_df

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_SCHEMA = build_schema(id=LONG, key=STRING, value=LONG)


def make_skewed_rows(count: int = 400) -> list[dict]:
    """Generate rows where about half share one hot key. Keys and values may be null."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "", "a", "b", "z"]
    values = [None, 7, 7, 7, *range(-5, 20)]
    return [
        {"id": n, "key": rng.choice(keys), "value": rng.choice(values)}
        for n in range(count)
    ]


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_span_partition_boundaries(spark):
    rows = make_skewed_rows()
    result_df = with_running_aggregates(
        make_df(spark, rows, SKEWED_SCHEMA),
        ["key"],
        ["id"],
        before=WindowAggregate("before", "sum", "value"),
        after=WindowAggregate("after", "min", "value"),
        overall=WindowAggregate("all", "max", "value"),
    )
    expected = {}
    for group in group_by(rows, lambda row: row["key"]).values():
        values = [row["value"] for row in group]
        for index, row in enumerate(group):
            before, after, overall = (
                [value for value in frame if value is not None]
                for frame in (values[:index], values[index + 1 :], values)
            )
            expected[row["id"]] = (sum(before), min(after, default=None), max(overall))
    assert index_by_key(result_df.drop("key", "value"), "id") == expected


def test_running_total_distributes_hot_key_across_tasks(spark):
    hot_key_df = spark.range(3000).withColumn("key", F.lit("hot"))
    result_df = with_running_aggregates(
        hot_key_df, ["key"], ["id"], before=WindowAggregate("before", "sum", "id")
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("before"))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) <= 1700
    assert max(stats[2] for stats in partition_stats) == sum(range(2999))


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_group(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    rows = make_skewed_rows()
    result_df = top_n_per_group(
        make_df(spark, rows, SKEWED_SCHEMA), ["key"], ["id"], 3, "place"
    )
    groups = group_by(rows, lambda row: row["key"]).values()
    expected = {
        row["id"]: (n,) for group in groups for n, row in enumerate(group[:3], start=1)
    }
    assert index_by_key(result_df.select("id", "place"), "id") == expected


def test_exact_percentiles_interpolate(spark):
    rows = [row for row in make_skewed_rows() if row["value"] is not None]
    rows.append({"id": -1, "key": "single", "value": 4})
    percentiles = {"p50": 0.5, "p95": 0.95, "p100": 1.0}
    actual = quantiles.compute_exact_percentiles(
        make_df(spark, rows, SKEWED_SCHEMA), ["key"], "value", percentiles
    )
    actual = index_by_key(actual, "key")
    for key, group in group_by(rows, lambda row: row["key"]).items():
        expected = np.quantile(
            [row["value"] for row in group], list(percentiles.values())
        )
        assert actual[key] == pytest.approx(tuple(expected))


def test_range_buckets_follow_value_rank(spark):
    rows = [row for row in make_skewed_rows() if row["value"] is not None]
    input_df = make_df(spark, rows, SKEWED_SCHEMA)
    bounds_df = quantiles.compute_quantile_bounds(input_df, ["key"], "value", 12)
    bucketed_df = with_range_bucket(
        lookup_join(input_df, bounds_df, ["key"]), "cell", "value", "bounds", 12
    )
    expected = {
        row["id"]: (
            12 * sum(other["value"] < row["value"] for other in group) // len(group),
        )
        for group in group_by(rows, lambda row: row["key"]).values()
        for row in group
    }
    assert index_by_key(bucketed_df.select("id", "cell"), "id") == expected


def test_blocks_cover_each_hour_of_range_once(spark):
    intervals = [
        (5, 6),
        (5, 5),
        (9, 2),
        (-30, 30),
        (24, 48),
        (23, 49),
        (700, 2400),
        (-800, 25_000),
    ]
    schema = build_schema(start=INT, stop=INT)
    input_df = make_df(
        spark, [{"start": start, "stop": stop} for start, stop in intervals], schema
    )
    blocks = collect_dicts(ranges.with_covering_blocks(input_df, "start", "stop"))
    for start, stop in intervals:
        interval_blocks = [
            block
            for block in blocks
            if (block["start"], block["stop"]) == (start, stop)
        ]
        hours = [
            b["block_start"] + hour
            for b in interval_blocks
            for hour in range(b["block_hours"])
        ]
        assert sorted(hours) == list(range(start, stop))
        assert all(
            block["block_start"] % block["block_hours"] == 0
            for block in interval_blocks
        )
        assert len(interval_blocks) < 150


def test_range_aggregates_match_nested_loop(spark):
    rng = random.Random(5)

    def random_timestamp():
        return NOON + timedelta(minutes=rng.randrange(12))

    facts = [
        {"key": r["key"], "ts": random_timestamp(), "amount": r["value"]}
        for r in make_skewed_rows(200)
    ]
    intervals = [
        {**r, "ts_from": random_timestamp(), "ts_until": random_timestamp()}
        for r in make_skewed_rows(80)
    ]
    result_df = ranges.aggregate_over_ranges(
        make_df(
            spark,
            intervals,
            build_schema(id=LONG, key=STRING, ts_from=TIME, ts_until=TIME),
        ),
        make_df(spark, facts, build_schema(key=STRING, ts=TIME, amount=LONG)),
        ["key"],
        ["id"],
    )
    expected = {}
    for interval in intervals:
        key_facts = [fact for fact in facts if fact["key"] == interval["key"]]
        matches = [
            fact
            for fact in key_facts
            if interval["ts_from"] <= fact["ts"] < interval["ts_until"]
        ]
        timestamps = [fact["ts"] for fact in matches]
        amount = sum(fact["amount"] or 0 for fact in matches)
        if interval["ts_from"] < interval["ts_until"]:
            ts_bounds = min(timestamps, default=None), max(timestamps, default=None)
            expected[interval["id"]] = (len(matches), amount, *ts_bounds)
    assert index_by_key(result_df, "id") == expected


def test_range_aggregates_support_sub_minute_bounds_and_optional_keys(spark):
    rng = random.Random(6)

    def add_random_fields(row: dict, *ts_columns: str) -> dict:
        offsets = [-0.5, 0, 0.000001, 30, 59.999999, 60, 61, 120, 125, 170, 180]
        ts_values = {
            name: NOON + timedelta(seconds=rng.choice(offsets)) for name in ts_columns
        }
        return (
            row
            | ts_values
            | {"part": rng.choice([None, "", "p"]), "amount": row["value"]}
        )

    facts = [add_random_fields(row, "ts") for row in make_skewed_rows(200)]
    intervals = [
        add_random_fields(row, "ts_from", "ts_until") for row in make_skewed_rows(60)
    ]
    key_schema = build_schema(key=STRING, part=STRING)
    result_df = ranges.aggregate_over_ranges(
        make_df(
            spark,
            intervals,
            build_schema(key_schema, id=LONG, ts_from=TIME, ts_until=TIME),
        ),
        make_df(spark, facts, build_schema(key_schema, ts=TIME, amount=LONG)),
        ["key"],
        ["id"],
        optional=["part"],
    )
    expected = {}
    for interval in intervals:
        key_facts = [
            f
            for f in facts
            if f["key"] == interval["key"] and interval["part"] in (None, f["part"])
        ]
        timestamps = [
            fact["ts"]
            for fact in key_facts
            if interval["ts_from"] <= fact["ts"] < interval["ts_until"]
        ]
        if interval["ts_from"] < interval["ts_until"]:
            expected[interval["id"]] = (
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
    assert index_by_key(result_df.drop("amount"), "id") == expected


@pytest.mark.parametrize("tile_rows", [25, 100_000])
def test_enclosing_box_sums_match_nested_loop(spark, tile_rows):
    rng = random.Random(9)
    coords = EDGE_CASE_KEYS + list("abcdefg")
    points = [
        {**r, "x": rng.choice(coords), "y": rng.choice(coords)}
        for r in make_skewed_rows(150)
    ]
    points.append({"id": -1, "key": "no boxes", "x": "a", "y": "a"})
    boxes = [
        {
            "key": row["key"],
            "weight": row["id"],
            **{edge: rng.choice(coords) for edge in EDGES},
        }
        for row in make_skewed_rows(200)
    ]

    def encloses(box, point):
        pairs = [(box[f"{axis}_low"], point[axis]) for axis in "xy"]
        pairs += [(point[axis], box[f"{axis}_high"]) for axis in "xy"]
        return box["key"] == point["key"] and all(
            None in p or p[0] <= p[1] for p in pairs
        )

    result_df = sum_enclosing_boxes(
        make_df(spark, points, build_schema(id=LONG, key=STRING, x=STRING, y=STRING)),
        make_df(
            spark,
            boxes,
            build_schema(key=STRING, weight=LONG, **dict.fromkeys(EDGES, STRING)),
        ),
        ["key"],
        ["weight"],
        tile_rows,
    )
    expected_weights = {
        p["id"]: (sum(b["weight"] for b in boxes if encloses(b, p)),) for p in points
    }
    assert index_by_key(result_df.select("id", "weight"), "id") == expected_weights
    expected_counts = {
        p["id"]: (sum(b["key"] == p["key"] for b in boxes),) for p in points
    }
    assert (
        index_by_key(result_df.select("id", "matching_boxes"), "id") == expected_counts
    )


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("count").agg(F.count("id").alias("rows"))
    assert "skew=true" in get_executed_plan(totals_df)
    assert index_by_key(totals_df, "count") == {1: (10_000,), 10_000: (10_000,)}


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100)
    assert "Broadcast" in get_executed_plan(
        lookup_join(df, materialize_lookup_table(df, 10_000), ["id"])
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(df, materialize_lookup_table(df, 100), ["id"])
    )


def test_find_differing_rows_compares_duplicate_counts(spark):
    versions = [[1, 1, None], [None, 1, 1], [1, None, 2]]
    dfs = [
        make_df(spark, [{"id": n} for n in ids], build_schema(id=LONG))
        for ids in versions
    ]
    assert find_differing_rows(dfs[:2]).isEmpty()
    assert index_by_key(find_differing_rows(dfs), "id") == {
        1: ([2, 2, 1],),
        2: ([0, 0, 1],),
    }
