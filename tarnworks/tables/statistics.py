"""Per-file column statistics used for data skipping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tarnworks.functions.text import truncated_upper_bound_sql
from tarnworks.plans.layout import METRICS_MODE_PATTERN, Layout
from tarnworks.schemas import LONG, STRING, build_schema


def get_scalar_columns(schema: StructType) -> list[str]:
    """Return the columns that support min/max bounds, which excludes arrays, maps and structs."""
    return [field.name for field in schema if isinstance(field.dataType, AtomicType)]


def get_metrics_modes(schema: StructType, layout: Layout) -> dict[str, str]:
    """Return the metrics mode of each scalar column."""
    return {
        name: layout.metrics.get(name, layout.default_metrics)
        for name in get_scalar_columns(schema)
    }


def aggregate_column_statistics(schema: StructType, modes: Mapping[str, str]) -> Column:
    """Aggregate rows into a struct of ``record_count`` and the `build_statistics_sql` fields."""
    stats_exprs = build_statistics_sql(
        schema, modes, "count_if(`{}` IS NULL)", "min(`{}`)", "max(`{}`)"
    )
    return F.expr(f"struct({', '.join(['count(*) AS record_count', *stats_exprs])})")


def build_statistics_sql(
    schema: StructType,
    modes: Mapping[str, str],
    null_count_template: str = "`{}_nulls`",
    min_template: str = "`{}_lower`",
    max_template: str = "`{}_upper`",
) -> list[str]:
    """Build SQL for ``<column>_nulls``, ``_lower`` and ``_upper`` from exact-value templates.

    Mode 'none' skips the column and 'counts' emits only its null count. 'truncate(N)' truncates
    string bounds to N code points while ensuring that they still bound every value.
    """
    stats_exprs = []
    for name, mode in modes.items():
        mode_match = METRICS_MODE_PATTERN.fullmatch(mode)
        if not mode_match:
            raise ValueError(f"unknown metrics mode {mode!r} for {name}")
        if mode == "none":
            continue
        stats_exprs.append(f"{null_count_template.format(name)} AS `{name}_nulls`")
        if mode == "counts":
            continue
        lower = min_template.format(name)
        upper = max_template.format(name)
        if mode_match[1] and schema[name].dataType == STRING:
            width = int(mode_match[1])
            lower = f"left({lower}, {width})"
            upper = truncated_upper_bound_sql(upper, width)
        stats_exprs += [f"{lower} AS `{name}_lower`", f"{upper} AS `{name}_upper`"]
    return stats_exprs


def build_statistics_schema(schema: StructType) -> StructType:
    """Build the schema of all statistics that any metrics mode can produce for ``schema``."""
    fields = {}
    for name in get_scalar_columns(schema):
        data_type = schema[name].dataType
        fields |= {
            f"{name}_nulls": LONG,
            f"{name}_lower": data_type,
            f"{name}_upper": data_type,
        }
    return build_schema(**fields)
