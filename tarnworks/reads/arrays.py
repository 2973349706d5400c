"""Unnest and aggregate the readings in a record's array columns, which are aligned by position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import finite_or_null, total
from tarnworks.functions.records import ts_day

# Maps each array column to its output column after unnesting.
READING_COLUMNS = {
    "val_arr_1": "arr_1",
    "val_arr_2": "arr_2",
    "val_arr_3": "arr_3",
    "val_arr_4": "arr_4",
    "yn_arr": "yn",
    "tval_1": "t_1",
    "tval_2": "t_2",
    "tval_3": "t_3",
}


def unnest(
    records: DataFrame,
    passthrough_columns: Sequence[str],
    array_columns: Mapping[str, str] = READING_COLUMNS,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode the arrays into one row per 1-based ``pos``, padding shorter arrays with nulls.

    With ``keep_empty``, a record with no array elements produces one row of nulls at position 1.
    """
    max_size_expr = f"greatest({int(keep_empty)}, {', '.join(f'array_size({a})' for a in array_columns)})"
    position_expr = (
        f"explode(if({max_size_expr} > 0, sequence(1, {max_size_expr}), NULL)) AS pos"
    )
    element_exprs = [
        f"get({array}, pos - 1) AS {name}" for array, name in array_columns.items()
    ]
    return records.selectExpr(
        *passthrough_columns, *array_columns, position_expr
    ).selectExpr(*passthrough_columns, "pos", *element_exprs)


def summarise_readings(records: DataFrame) -> DataFrame:
    """Aggregate finite val_arr_3 readings by day, par_a and sort_a, overall and for flag 'Y'."""
    group_columns = ["ts_day", "par_a", "sort_a"]
    array_columns = {
        name: READING_COLUMNS[name] for name in ("val_arr_2", "val_arr_3", "yn_arr")
    }
    readings = unnest(
        records.select("*", ts_day()), group_columns, array_columns, keep_empty=True
    )
    reading = finite_or_null("arr_3")
    flagged_reading = F.when(F.col("yn") == "Y", reading)
    return readings.groupBy(*group_columns).agg(
        F.expr("count_if(pos = 1) AS row_count"),
        F.count(reading).alias("readings"),
        F.min(reading).alias("min_reading"),
        F.max(reading).alias("max_reading"),
        F.avg(reading).alias("avg_reading"),
        F.count(flagged_reading).alias("flagged_readings"),
        F.avg(flagged_reading).alias("avg_flagged"),
        total("arr_2").alias("arr_2_sum"),
    )
