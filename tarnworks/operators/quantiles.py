"""Equal-frequency bucket boundaries and exact percentiles per group."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.operators.running import WindowAggregate, with_running_aggregates


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, frequency: str = "1L"
) -> DataFrame:
    """Return each group's distinct values with ``value_rows``, ``rows_below`` and ``group_rows``.

    ``frequency`` is a column or SQL expression for the number of rows each input row represents.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.expr(f"sum({frequency}) AS value_rows")
    )
    return with_running_aggregates(
        counts_df,
        group_cols,
        [value_col],
        rows_below=WindowAggregate("before", "sum", "value_rows"),
        group_rows=WindowAggregate("all", "sum", "value_rows"),
    )


def compute_quantile_bounds(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_buckets: int | str,
    frequency: str = "1L",
) -> DataFrame:
    """Compute ``bounds`` per group: the sorted upper bounds of every bucket except the last.

    ``num_buckets`` is an integer or one of ``group_cols``. A value's bucket index,
    floor(num_buckets * rows_below / group_rows), equals the number of bounds below it.
    """
    ranked_df = rank_distinct_values(df, group_cols, value_col, frequency).selectExpr(
        *group_cols,
        value_col,
        f"({num_buckets} * rows_below) div group_rows AS _first",
        f"least(({num_buckets} * (rows_below + value_rows)) div group_rows, {num_buckets} - 1) AS _next",
    )
    bounds_df = ranked_df.filter("_next > _first").selectExpr(
        *group_cols,
        f"explode(array_repeat({value_col}, int(_next - _first))) AS _bound",
    )
    return bounds_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("_bound")).alias("bounds")
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per group without collecting a group in one task."""
    percentile_exprs = []
    for name, fraction in fractions.items():
        position = f"({Decimal(str(fraction)):f}BD * (group_rows - 1))"
        lower = f"max(if(rows_below <= floor({position}), double({value_col}), NULL))"
        upper = f"max(if(rows_below <= ceil({position}), double({value_col}), NULL))"
        weight = f"double(max({position} - floor({position})))"
        percentile_exprs.append(
            F.expr(f"{lower} + ({upper} - {lower}) * {weight}").alias(name)
        )
    return (
        rank_distinct_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(*percentile_exprs)
    )
