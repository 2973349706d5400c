from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tarnworks.migration import evolution, legacy, queries
from tarnworks.migration.create import store_records
from tarnworks.plans import filters
from tarnworks.plans.layout import (
    DAILY,
    DAILY_BY_BUCKET,
    DAILY_BY_CODE,
    DAILY_BY_PREFIX,
    HOURLY,
    THREE_SORT_KEYS,
)
from tarnworks.schemas import LOOKUP_COLUMNS
from tarnworks.sources.legacy import read_orc_table, read_text_table
from tarnworks.sources.outputs import read_saved
from tarnworks.tables.table import Table
from tests import plain
from tests.rows import (
    NOON,
    to_multiset,
    index_by_key,
    make_df,
    nulls_first,
    make_edge_case_records,
    make_record,
    write_inputs,
)

RECORDS = make_edge_case_records(90)
EARLY, LATE = RECORDS[:50], RECORDS[50:]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("inputs"), table_a=RECORDS)


def test_legacy_lines_are_parsed_or_rejected(spark, tmp_path):
    valid_line = r"2025-06-09 12:00:00.000001,NORD,MRA10, a,,\N,-1.50,\N,-7,007,1;\N,,\N,2,Y;;\N,,,"
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    invalid_lines = {
        "": "1 fields",
        valid_line + ",": "19 fields",
        valid_line.replace("06-09", "02-30"): "bad ts",
        valid_line.replace(".000001", ""): "bad ts",
        valid_line.replace("-1.50", "1e3"): "bad val_1",
        valid_line.replace("-7", "2147483648"): "bad cnt_1",
        valid_line.replace("007", " 7"): "bad cnt_2",
        valid_line.replace(r"1;\N", "1;"): "bad val_arr_1",
        valid_line.replace(r"1;\N", "1;2147483648"): "bad val_arr_1",
        valid_line.replace(",2,Y", "," + "2.5;" * 50_000 + "NaN,Y"): "bad val_arr_4",
        valid_line.replace("NORD", r"\N"): "null par_a",
    }
    partition_dir = tmp_path / "text" / "dt=20250609" / "sort_b=007"
    partition_dir.mkdir(parents=True)
    (partition_dir / "lines").write_text(
        "\n".join([valid_line, valid_line, *invalid_lines]) + "\n"
    )

    for _ in range(2):
        table = legacy.migrate_lines(
            read_text_table(spark, f"{tmp_path}/text"), str(tmp_path)
        )
    expected_record = make_record(
        ts=NOON.replace(microsecond=1),
        **{
            "sort_a": " a",
            "sort_b": "007",
            "sort_c": "",
            "val_1": -1.5,
            "cnt_1": -7,
            "cnt_2": 7,
        },
        **{
            "val_arr_1": [1, None],
            "val_arr_2": [],
            "val_arr_4": [2.0],
            "yn_arr": ["Y", "", None],
        },
        **{"tval_1": [], "tval_2": [], "tval_3": []},
    )
    assert to_multiset(table.read()) == to_multiset([expected_record, expected_record])
    rejected_df = read_saved(spark, f"{tmp_path}/rejected/legacy_lines")
    assert index_by_key(rejected_df, "line") == {
        line: ("20250609", "007", reason) for line, reason in invalid_lines.items()
    }


def test_vertical_split_preserves_rows_and_divides_array_columns(spark, tmp_path):
    make_df(spark, RECORDS).write.orc(f"{tmp_path}/orc/dt=20250609")
    array_groups = [("val_arr_2",), ("val_arr_3", "yn_arr")]
    source_df = read_orc_table(spark, f"{tmp_path}/orc")
    split_tables = legacy.split_table_vertically(
        source_df, str(tmp_path), arrays=array_groups
    )
    for table, array_columns in zip(split_tables, array_groups):
        assert table.schema.names[11:] == list(array_columns)
        assert to_multiset(table.read()) == to_multiset(
            {n: row[n] for n in table.schema.names} for row in RECORDS
        )
    element_counts_df = (
        legacy.compute_split_table_totals(split_tables)
        .groupBy("sibling")
        .agg(F.sum("elements"))
    )
    assert index_by_key(element_counts_df, "sibling") == {
        table_number: (
            sum(len(row[name] or []) for row in RECORDS for name in array_columns),
        )
        for table_number, array_columns in enumerate(array_groups, start=1)
    }


def test_table_stays_readable_during_partition_evolution(spark, tmp_path):
    table = store_records(make_df(spark, EARLY), f"{tmp_path}/table", DAILY_BY_CODE)
    paths_before = plain.get_live_paths(table)
    evolution.change_layout(table, HOURLY)
    assert plain.get_live_paths(table) == paths_before

    table.append(make_df(spark, LATE))
    expected = [row for row in RECORDS if row["ts"] >= NOON and row["par_b"] == "MRA10"]
    assert to_multiset(
        table.scan(filters.in_hours(NOON), *filters.keys(par_b="MRA10"))
    ) == to_multiset(expected)

    summary_df = evolution.finish_repartitioning(table, "par_b", f"{tmp_path}/report")
    totals_df = summary_df.agg(
        *[F.sum(name) for name in ("mixed_rows", "row_count", "moved_rows")]
    )
    assert totals_df.first() == (len(RECORDS), len(RECORDS), len(EARLY))
    assert not paths_before & plain.get_live_paths(table)
    assert to_multiset(table.read()) == to_multiset(RECORDS)
    plain.assert_sorted_across_files(table, "sort_a", "sort_c")
    report_df = read_saved(spark, f"{tmp_path}/report").filter(
        "moment = 'before' AND layout_no = 0"
    )
    assert report_df.agg(F.sum("files")).first()[0] == len(paths_before)


def test_rewrite_applies_new_sort_order_to_existing_files(spark, tmp_path):
    table = store_records(
        make_df(spark, EARLY), str(tmp_path), replace(DAILY, sort_by=("id_1",))
    )
    with pytest.raises(ValueError, match="no column"):
        evolution.change_sort_order(table, "unknown")
    evolution.change_sort_order(table, "sort_c")
    table.append(make_df(spark, LATE))
    evolution.rewrite_old_layout_files(table)

    expected = {}
    for partition_key, rows in plain.group_by(
        RECORDS, lambda row: (row["ts"].date(), row["par_a"])
    ).items():
        sorted_values = sorted((row["sort_c"] for row in rows), key=nulls_first)
        for value in sorted_values:
            first_position = sorted_values.index(value) + 1
            expected[*partition_key, value] = (
                first_position,
                first_position + sorted_values.count(value) - 1,
            )
    assert (
        index_by_key(
            evolution.get_sort_key_positions(table), "ts_day", "par_a", "sort_c"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("layout", "third_field"),
    [
        (DAILY_BY_BUCKET, lambda code: plain.bucket(code, 16)),
        (DAILY_BY_PREFIX, lambda code: code[:3]),
    ],
    ids=["bucket", "prefix"],
)
def test_code_filter_prunes_partitions(spark, tmp_path, layout, third_field):
    layout_without_metrics = replace(layout, default_metrics="none")
    table = store_records(
        make_df(spark, RECORDS), str(tmp_path), layout_without_metrics
    )
    plain.assert_sorted_across_files(table, *THREE_SORT_KEYS)
    actual_df = table.scan(filters.one_of("par_b", "MRA11"))
    assert to_multiset(actual_df) == to_multiset(
        row for row in RECORDS if row["par_b"] == "MRA11"
    )
    matching_partition_rows = [
        row for row in RECORDS if third_field(row["par_b"]) == third_field("MRA11")
    ]
    assert len(actual_df.inputFiles()) == len(
        {(row["ts"].date(), row["par_a"]) for row in matching_partition_rows}
    )


def test_bucket_relayout_matches_python_reference(spark, inputs):
    def get_partition_key(row):
        return row["ts"].date(), row["par_a"], plain.bucket(row["par_b"], 16)

    expected = {
        key: (
            len(rows),
            len({row["par_b"] for row in rows}),
            plain.compute_totals(rows)[1],
        )
        for key, rows in plain.group_by(RECORDS, get_partition_key).items()
    }
    assert (
        index_by_key(
            queries.bucket_relayout(spark, inputs), "ts_day", "par_a", "bucket"
        )
        == expected
    )


def test_hash_key_backfill_matches_python_reference(spark, inputs):
    expected = [
        {name: row[name] for name in ("ts", "par_a", *LOOKUP_COLUMNS)}
        | {
            "hash_val": plain.key_hash(row),
            "bucket": plain.bucket(plain.key_hash(row), 64),
        }
        for row in RECORDS
    ]
    assert to_multiset(queries.hash_key_backfill(spark, inputs)) == to_multiset(
        expected
    )
