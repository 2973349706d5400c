from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tarnworks.functions import clock, hashing, numbers, text
from tarnworks.functions.job_files import parse_job_files, sum_file_sizes
from tarnworks.plans import layout
from tarnworks.schemas import (
    DOUBLE,
    INT,
    LONG,
    RECORD_SCHEMA,
    STRING,
    TIME,
    build_schema,
)
from tests import plain
from tests.rows import NAN, EDGE_CASE_KEYS, make_df, make_edge_case_records, make_record


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over one column, named "value" by default."""

    def run(expression, values, data_type, column="value"):
        df = make_df(
            spark,
            [{column: value} for value in values],
            build_schema(**{column: data_type}),
        )
        return df.select(expression.alias("result")).toArrow()["result"].to_pylist()

    return run


def test_murmur3_text_matches_reference_for_every_tail_length(evaluate):
    values = [key for key in EDGE_CASE_KEYS if key is not None] + [
        "ÿ~abcdefgh"[:n] for n in range(11)
    ]
    hashes = evaluate(hashing.murmur3_text(F.col("value")), ["MRA10", *values], STRING)
    assert hashes == [601926802, *[plain.murmur3(value.encode()) for value in values]]


def test_bucket_handles_integers_and_nulls(evaluate):
    values = [34, 0, -1, 2**63 - 1, -(2**63)]
    buckets = evaluate(hashing.bucket(F.col("value"), LONG, 64), [None, *values], LONG)
    assert buckets == [None, *[plain.bucket(value, 64) for value in values]]
    assert buckets[1] == 2017239379 % 64
    with pytest.raises(TypeError):
        hashing.bucket(F.col("value"), DOUBLE, 4)


def test_key_hash_skips_nulls_but_not_empty_strings(spark):
    rows = make_edge_case_records(60)
    hashes = make_df(spark, rows).select(hashing.key_hash()).toArrow()[0].to_pylist()
    assert hashes == [plain.key_hash(row) for row in rows]


def test_fingerprints_match_only_for_equal_records(spark):
    equal_rows = [
        make_record(val_1=zero, val_2=NAN, tval_1=[zero, NAN, None])
        for zero in (0.0, -0.0)
    ]
    distinct_rows = [
        make_record(),
        make_record(ts=make_record()["ts"].replace(microsecond=1)),
        make_record(sort_a=""),
        make_record(sort_b=""),
        make_record(yn_arr=[]),
        make_record(yn_arr=[None]),
        make_record(yn_arr=[""]),
    ]
    fingerprints = (
        make_df(spark, equal_rows + distinct_rows)
        .select(hashing.row_fingerprint(RECORD_SCHEMA))
        .toArrow()[0]
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(fingerprints.unique()) == len(distinct_rows) + 1


def test_hour_functions_ignore_session_time_zone(evaluate):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    times = [
        datetime(2026, 8, 11, 13),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        new_york_dst_gap,
    ]
    assert evaluate(clock.epoch_hour(F.col("value")), times, TIME)[:2] == [496237, -1]
    assert evaluate(clock.floor_to_hour("value"), times, TIME) == [
        plain.hour_of(t) for t in times
    ]


def test_parse_stamp_returns_null_for_invalid_timestamps(evaluate):
    invalid = [
        "20250609120000",
        "20250230120000000",
        "20250609240000000",
        "2025060912000000x",
    ]
    invalid += ["20250609120000000\n", "２0250609120000000", "20250609126000000", None]
    times = evaluate(
        clock.parse_stamp(F.col("value")), ["20250309023000123", *invalid], STRING
    )
    assert times == [datetime(2025, 3, 9, 2, 30, 0, 123000)] + [None] * len(invalid)


def test_time_parameter_conversion_and_validation():
    assert clock.local_time("2025-06-02T15:00:00Z") == datetime(2025, 6, 3)
    assert clock.local_time("2025-06-02T15:00:00") == datetime(2025, 6, 2, 15)
    assert (
        clock.format_stamp(datetime(2025, 6, 3, 4, 5, 6, 7999)) == "20250603040506007"
    )
    with pytest.raises(ValueError):
        clock.timestamp_literal(datetime.now(timezone.utc))
    for invalid_date in ("20250603", "2025-6-3", "2025-02-30", "2025-06-03T00"):
        with pytest.raises(ValueError):
            clock.strict_date(invalid_date)


def test_parse_job_files_returns_null_on_type_mismatch(evaluate):
    entries = '{"size": 5, "file_path": "a", "x": 1}, {"file_path": 7, "size": "5"}, {"size": 1.0}'
    # Synthetic examples of malformed param values.
    invalid = [None, "", '{"files": [', '{"files": 1}', "[]", '{"files": []} x', "{}"]
    params = [f'{{"files": [{entries}, null]}}', '{"files": []}', *invalid]
    parsed, empty, *rest = evaluate(parse_job_files(), params, STRING, "param")
    assert [tuple(entry.values()) for entry in parsed] == [("a", 5)] + [
        (None, None)
    ] * 3
    assert empty == [] and rest == [None] * len(invalid)


def test_parse_job_files_requires_single_json_object_and_allows_duplicate_keys(
    evaluate,
):
    entry = '{"file_path": "a", "size": 5}'
    param = f'{{"files": [{entry}]}}'
    valid = [
        f" {param}\n",
        f'{{"note": 1, "note": 2, "mark": [], "files": [{entry}]}}',
        '{"files": [{"x": {"y": 1, "y": 2}, "x": 2, "size": 5, "file_path": "a"}]}',
    ]
    # Synthetic strings that start like a param but are not a single valid JSON object.
    invalid = [
        f"{param},{param}",
        f"{param}] junk",
        f"{param}]}}",
        f"{param} {param}",
        f"[{param}]",
    ]
    invalid += [
        f'{param},{{"mark": ""}}]',
        param.replace('"', "'"),
        '{"files": [], "x": NaN}',
    ]
    actual = evaluate(parse_job_files(), valid + invalid, STRING, "param")
    assert actual == [[{"file_path": "a", "size": 5}]] * len(valid) + [None] * len(
        invalid
    )


def test_sum_file_sizes_ignores_nulls(spark):
    files_expr = "array(named_struct('size', 3L), named_struct('size', NULL)) AS files"
    assert spark.sql(f"SELECT {files_expr}").select(sum_file_sizes()).first()[0] == 3


def test_truncated_upper_bound_is_at_least_the_original_value(evaluate):
    cases = {
        "abc": "abc",
        "abcd": "abd",
        "a한글x": "a한긁",
        "ab\ud7ffx": "ab\ue000",
        "ab\uffffx": "ab\U00010000",
        "ab\U0010ffffx": None,
        None: None,
    }
    bound = F.expr(text.truncated_upper_bound_sql("value", 3))
    assert evaluate(bound, list(cases), STRING) == list(cases.values())


def test_prefix_upper_bound():
    assert text.prefix_upper_bound("MRA") == "MRB"
    assert text.prefix_upper_bound("a\ud7ff") == "a\ue000"
    assert text.prefix_upper_bound("a\U0010ffff") == "b"
    assert text.prefix_upper_bound("") is None


def test_encoded_folder_names_are_short_path_safe_and_unique(evaluate):
    values = [*EDGE_CASE_KEYS, "~null", "..", "_hidden", "a@b", "x" * 500, "x" * 501]
    names = evaluate(text.encode_folder_name(F.col("value")), values, STRING)
    assert len(set(names)) == len(values)
    assert all(
        name.isascii() and len(name) <= 64 and not set(name) & set("/=@")
        for name in names
    )


def test_integer_division_is_exact_beyond_double_precision(evaluate):
    values = [-11, -10, 0, 1, 10, 2**60 + 1]
    column = F.col("value")
    assert evaluate(numbers.floor_div(column, 10), values, LONG) == [
        v // 10 for v in values
    ]
    assert evaluate(numbers.ceil_div(column, 10), values, LONG) == [
        -(-v // 10) for v in values
    ]


@pytest.mark.parametrize(
    ("field", "kind", "value", "expected"),
    [
        (
            layout.period("year", "value"),
            TIME,
            datetime(2025, 6, 9, 23),
            date(2025, 1, 1),
        ),
        (
            layout.period("month", "value"),
            TIME,
            datetime(2025, 6, 30, 23),
            date(2025, 6, 1),
        ),
        (
            layout.period("day", "value"),
            TIME,
            datetime(2025, 6, 9, 23),
            date(2025, 6, 9),
        ),
        (layout.truncate("value", 3), STRING, "😀한글x", "😀한글"),
        (layout.truncate("value", 10), INT, -1, -10),
        (layout.truncate("value", 10), INT, -(2**31), -2147483650),
        (layout.void("value"), STRING, "x", None),
    ],
)
def test_partition_transforms(evaluate, field, kind, value, expected):
    assert evaluate(field.apply(F.col("value"), kind), [value, None], kind) == [
        expected,
        None,
    ]
