"""Exact distinct counts of the candidate key columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_hour
from tarnworks.functions.records import ts_day, ts_hour
from tarnworks.operators.joins import union_all
from tarnworks.plans.layout import TIME_TRANSFORMS, PartitionField
from tarnworks.schemas import LOOKUP_COLUMNS, STRING

# Equality filter columns at each level, in addition to the day.
FILTER_LEVELS = {
    "day": (),
    "hour": ("ts_hour",),
    "hour+par_a": ("ts_hour", "par_a"),
    "hour+par_a+par_b": ("ts_hour", "par_a", "par_b"),
    "hour+par_a+sort_a": ("ts_hour", "par_a", "sort_a"),
    "hour+par_a+sort_b": ("ts_hour", "par_a", "sort_b"),
}


def daily_cardinality(
    records: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS
) -> DataFrame:
    """Count rows and distinct values per day and par_a. Daily totals have a null par_a."""
    key_counts = records.groupBy(ts_day(), "par_a", *columns).agg(
        F.count("*").alias("copies")
    )
    counts = key_counts.groupingSets(
        [["ts_day", "par_a"], ["ts_day"]], "ts_day", "par_a"
    ).agg(
        F.sum("copies").alias("row_count"),
        *[F.count_distinct(name).alias(f"{name}_values") for name in columns],
    )
    row_share = F.col("row_count") / F.max("row_count").over(
        Window.partitionBy("ts_day")
    )
    count_columns = [f"{name}_values" for name in columns]
    return counts.select(
        "ts_day", "par_a", "row_count", row_share.alias("row_share"), *count_columns
    )


def cardinality_by_level(
    records: DataFrame,
    levels: Mapping[str, Sequence[str]] = FILTER_LEVELS,
    columns: Sequence[str] = LOOKUP_COLUMNS,
) -> DataFrame:
    """Compute each column's average and maximum distinct count per day and filter level."""
    max_keys = max(len(level_keys) for level_keys in levels.values())
    group_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                F.expr(
                    f"string({level_keys[i] if i < len(level_keys) else 'NULL'}) AS key_{i}"
                )
                for i in range(max_keys)
            ],
        )
        for level, level_keys in levels.items()
    ]
    filter_columns = list(
        dict.fromkeys(name for level_keys in levels.values() for name in level_keys)
    )
    with_time_keys = records.select("*", ts_day(), ts_hour())

    def count_distinct_per_group(batch: list[str]) -> DataFrame:
        distinct_keys = with_time_keys.select(
            "ts_day", *dict.fromkeys([*filter_columns, *batch])
        ).distinct()
        counts = (
            distinct_keys.select("ts_day", F.inline(F.array(*group_structs)), *batch)
            .groupBy("ts_day", "level", *[f"key_{i}" for i in range(max_keys)])
            .agg(*[F.count_distinct(name).alias(name) for name in batch])
        )
        return counts.unpivot(
            ["ts_day", "level"], batch, "column_name", "distinct_values"
        )

    # Columns outside the filter levels have higher cardinality. Counting them separately lets
    # the remaining columns be counted on far fewer distinct rows.
    coarse_columns = [name for name in columns if name in filter_columns]
    column_batches = [
        coarse_columns,
        *[[name] for name in columns if name not in coarse_columns],
    ]
    return (
        union_all(
            [count_distinct_per_group(batch) for batch in column_batches if batch]
        )
        .groupBy("ts_day", "level", "column_name")
        .agg(
            F.count("*").alias("group_count"),
            F.avg("distinct_values").alias("avg_distinct"),
            F.max("distinct_values").alias("max_distinct"),
        )
    )


def compare_transforms(
    records: DataFrame, transforms: Mapping[str, PartitionField]
) -> DataFrame:
    """Count the partitions that each transform would produce, alone and combined with par_a."""
    source_columns = list(dict.fromkeys(field.source for field in transforms.values()))
    partition_stats = (
        union_all(
            [
                _apply_transforms(records, source, transforms)
                for source in source_columns
            ]
        )
        .groupBy("transform", "source", "par_a", "result")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("transform", "source")
        .agg(
            F.count_distinct("result").alias("result_values"),
            F.count("*").alias("combinations"),
            F.max("copies").alias("largest_rows"),
        )
    )
    counts_with_null = [
        f"count(DISTINCT {name}) + max(int({name} IS NULL)) AS {name}"
        for name in source_columns
    ]
    source_counts = records.selectExpr(*counts_with_null).unpivot(
        [], source_columns, "source", "source_values"
    )
    return partition_stats.join(source_counts, "source").selectExpr(
        "transform",
        "source_values",
        "result_values",
        "combinations",
        "largest_rows",
        "100 * (source_values - result_values) / source_values AS reduction_pct",
    )


def score_layouts(
    records: DataFrame,
    candidates: Mapping[str, PartitionField],
    batch_minutes: int = 10,
) -> DataFrame:
    """Compute daily partition counts and skew for layouts by day, par_a and one candidate field.

    ``append_files`` is the number of files that appending every ``batch_minutes`` would write:
    one for each partition that a batch touches.
    """
    batch_index = F.expr(f"(hour(ts) * 60 + minute(ts)) div {batch_minutes} AS slot")
    batch_key = ["ts_day", "par_a", "slot"]
    file_dfs = []
    for name, field in candidates.items():
        data_type = records.schema[field.source].dataType
        source_col = F.col(field.source).alias("source")
        source_df = records.select(
            ts_day(), "par_a", batch_index, source_col, F.lit(1).alias("copies")
        )
        if data_type == STRING:
            # String transforms are expensive, so pre-aggregate to one row per batch and value.
            source_df = source_df.groupBy(*batch_key, "source").agg(
                F.count("*").alias("copies")
            )
        row_counts = source_df.groupBy(
            *batch_key, field.apply(F.col("source"), data_type).alias("value")
        ).agg(F.sum("copies").alias("copies"), F.lit(name).alias("layout"))
        file_dfs.append(row_counts.withColumn("value", F.col("value").cast("string")))
    partitions = (
        union_all(file_dfs)
        .groupBy("layout", "ts_day", "par_a", "value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("files"))
    )
    return partitions.groupBy("layout", "ts_day").agg(
        F.count("*").alias("partition_count"),
        F.min("row_count").alias("min_rows"),
        F.max("row_count").alias("max_rows"),
        F.expr("max(row_count) / avg(row_count) AS skew"),
        F.sum("files").alias("append_files"),
    )


def _apply_transforms(
    records: DataFrame, source: str, transforms: Mapping[str, PartitionField]
) -> DataFrame:
    """Count rows (``copies``) per par_a and ``source`` value, then apply each matching transform."""
    source_transforms = {
        name: field for name, field in transforms.items() if field.source == source
    }
    # All time transforms span whole hours, so truncate timestamps to the hour before the shuffle.
    is_time_based = all(
        field.transform in TIME_TRANSFORMS for field in source_transforms.values()
    )
    value_col = floor_to_hour(source).alias(source) if is_time_based else source
    transform_structs = [
        F.struct(
            F.lit(name).alias("transform"),
            F.lit(source).alias("source"),
            F.array(field.of(records.schema).cast("string")).alias("result"),
        )
        for name, field in source_transforms.items()
    ]
    value_counts = records.groupBy("par_a", value_col).agg(F.count("*").alias("copies"))
    return value_counts.select("par_a", "copies", F.inline(F.array(*transform_structs)))
