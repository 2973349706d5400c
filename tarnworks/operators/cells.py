"""Assign values to range buckets defined by sorted boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_range_bucket(
    df: DataFrame, output_col: str, value_col: str, bounds_col: str, max_buckets: int
) -> DataFrame:
    """Add a bucket index: the number of boundaries below ``value_col``, found by binary search.

    Rows with no boundaries get bucket 0. Wrap nullable values in a struct, which sorts nulls first.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range((max_buckets - 1).bit_length())):
        step = 1 << bit
        is_below_sql = f"get({bounds_col}, {output_col} | {step - 1}) < {value_col}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} | if({is_below_sql}, {step}, 0)")
        )
    return df


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage after ``df`` without merging any partitions.

    Binary searches over wide rows quickly exceed the JVM's 8,000-byte method size limit for JIT
    compilation, above which methods are only interpreted.
    """
    return df.coalesce(1 << 30)
