"""Filter usage statistics, query linting and the impact of incorrect time filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.clock import floor_to_day, floor_to_hour

# SQL predicates that check whether a logged query filters on each column.
HAS_FILTER = {
    "ts": "coalesce(ts_from, ts_until) IS NOT NULL",
    "par_a": "par_a_in IS NOT NULL",
    "par_b": "par_b IS NOT NULL",
    "sort_a": "sort_a IS NOT NULL",
    "sort_b": "sort_b IS NOT NULL",
    "sort_c": "sort_c IS NOT NULL",
}
REQUIRED_FILTERS = ("ts", "par_a", "sort_a", "sort_c")

# Minimum percentage of queries needed to recommend keeping the sort order (filters on sort_a
# without sort_c) or considering Z-order (filters on sort_c without sort_a).
KEEP_SORT_PERCENT, ZORDER_PERCENT = 70, 30


def compute_filter_usage(query_log: DataFrame) -> DataFrame:
    """Compute filter usage rates and sort order advice per table, excluding benchmark queries."""
    share_exprs = [
        F.expr(f"avg(int({predicate})) AS {name}_share")
        for name, predicate in HAS_FILTER.items()
    ]
    advice_expr = f"""
        CASE WHEN 100 * sort_a_only >= {KEEP_SORT_PERCENT} * queries THEN 'keep_sort'
             WHEN 100 * sort_c_only >= {ZORDER_PERCENT} * queries THEN 'consider_zorder'
             ELSE 'no_signal' END
    """
    return (
        query_log.filter("bench_case IS NULL")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("queries"),
            *share_exprs,
            F.expr("count_if(sort_a IS NOT NULL AND sort_c IS NULL) AS sort_a_only"),
            F.expr("count_if(sort_c IS NOT NULL AND sort_a IS NULL) AS sort_c_only"),
        )
        .withColumn("advice", F.expr(advice_expr))
    )


def get_lint_finding() -> Column:
    """Return an expression for a logged query's most severe lint finding, or 'ok'."""
    return F.expr(f"""
        CASE WHEN ts_form = 'instant' THEN 'ts_equality'
             WHEN NOT {HAS_FILTER["ts"]} THEN 'all_days_scanned'
             WHEN par_a_in IS NULL THEN 'all_par_a_scanned'
             WHEN par_a_func IS NOT NULL THEN 'function_on_par_a'
             WHEN sort_a IS NULL THEN 'no_file_skipping'
             WHEN sort_c IS NULL THEN 'weak_file_skipping'
             ELSE 'ok' END
        """)


def lint_reads(query_log: DataFrame) -> DataFrame:
    """Report each query's missing required filters and its finding from `get_lint_finding`."""
    missing_filters = ", ".join(
        f"if({HAS_FILTER[name]}, NULL, '{name}')" for name in REQUIRED_FILTERS
    )
    return query_log.select(
        "query_id",
        "table_name",
        F.expr(f"array_compact(array({missing_filters})) AS missing_filters"),
        get_lint_finding().alias("finding"),
    )


def count_rows_missed_by_time_filters(records: DataFrame) -> DataFrame:
    """Count rows per day and hour matched by ``ts = start`` or missed by ending at second 59."""
    hourly_counts = (
        records.select("ts", floor_to_hour("ts").alias("hour_start"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("all_rows"),
            F.expr("count_if(ts = hour_start) AS at_start"),
            F.expr("count_if(ts > hour_start + INTERVAL 3599 SECONDS) AS at_end"),
        )
        .withColumn("day_start", floor_to_day("hour_start"))
    )
    periods_expr = """
        stack(2,
            'hour', hour_start, true, true,
            'day', day_start, hour(hour_start) = 0, hour(hour_start) = 23
        ) AS (grain, period_start, opens, closes)
    """
    missed_rows_expr = "sum(if(closes, at_end, 0))"
    return (
        hourly_counts.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(all_rows) AS row_count"),
            F.expr("sum(if(opens, at_start, 0)) AS equality_rows"),
            F.expr(f"sum(all_rows) - {missed_rows_expr} AS between_rows"),
            F.expr(f"{missed_rows_expr} AS lost_rows"),
        )
    )
