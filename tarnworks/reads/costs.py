"""Cost and efficiency metrics for logged queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.reads.habits import get_lint_finding


def rank_layouts(query_log: DataFrame) -> DataFrame:
    """Average each benchmark case's repetitions per layout, and rank the layouts by time."""
    layout_stats = (
        query_log.dropna(subset=["bench_case", "layout", "elapsed_ms"])
        .groupBy("bench_case", "layout")
        .agg(
            F.count("*").alias("repetitions"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
            F.avg("physical_rows").alias("avg_physical_rows"),
            F.min("output_rows").alias("fewest"),
            F.max("output_rows").alias("most"),
        )
    )
    case_window = Window.partitionBy("bench_case")
    return layout_stats.withColumns(
        {
            "speed_rank": F.rank().over(case_window.orderBy("avg_elapsed_ms")),
            "ratio_to_best": F.try_divide(
                "avg_elapsed_ms", F.min("avg_elapsed_ms").over(case_window)
            ),
            "same_output": F.min("fewest")
            .over(case_window)
            .eqNullSafe(F.max("most").over(case_window)),
        }
    ).drop("fewest", "most")


def compute_read_efficiency(query_log: DataFrame) -> DataFrame:
    """Compute each timed query's scan efficiency and whether it was I/O-bound or CPU-bound."""
    return query_log.filter("elapsed_ms IS NOT NULL").selectExpr(
        "query_id",
        "table_name",
        "try_divide(100D * (physical_rows - output_rows), physical_rows) AS filtered_pct",
        "try_divide(cpu_ms, scheduled_ms) AS cpu_utilisation",
        "try_divide(physical_bytes, logical_bytes) AS physical_to_logical",
        """
        CASE WHEN blocked_ms > cpu_ms THEN 'io'
             WHEN blocked_ms < cpu_ms THEN 'cpu'
             WHEN blocked_ms = cpu_ms THEN 'even' END AS bottleneck
        """,
    )


def compute_lint_costs(query_log: DataFrame) -> DataFrame:
    """Compare each lint finding's scan cost with the table's 'ok' queries, excluding benchmarks."""
    measured_queries = query_log.filter(
        "bench_case IS NULL AND physical_bytes IS NOT NULL"
    )
    finding_stats = (
        measured_queries.withColumn("finding", get_lint_finding())
        .groupBy("table_name", "finding")
        .agg(
            F.count("*").alias("queries"),
            F.sum("physical_bytes").alias("physical_bytes"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        )
    )
    table_window = Window.partitionBy("table_name")
    bytes_per_query = F.col("physical_bytes") / F.col("queries")
    baseline_bytes = F.max(F.when(F.col("finding") == "ok", bytes_per_query)).over(
        table_window
    )
    return finding_stats.withColumns(
        {
            "bytes_share": F.try_divide(
                "physical_bytes", F.sum("physical_bytes").over(table_window)
            ),
            "bytes_ratio_to_ok": F.try_divide(bytes_per_query, baseline_bytes),
        }
    )
