"""Z-order compaction, which enables data skipping for filters on any of the clustered columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.maintenance.compaction import find_files_in_range, get_rewrite_layout
from tarnworks.operators.cells import break_codegen_stage, with_range_bucket
from tarnworks.operators.joins import lookup_join, materialize_lookup_table
from tarnworks.operators.quantiles import compute_quantile_bounds
from tarnworks.tables.changes import rewrite_files
from tarnworks.tables.table import Table

CELL_BITS = 8
NUM_CELLS = 1 << CELL_BITS
MAX_COLUMNS = 7


@dataclass(frozen=True)
class Grid:
    """Quantile buckets (cells) per partition and column.

    Bucketing by rank instead of by raw bytes avoids skew.
    """

    partition: Column
    columns: Sequence[str]
    bounds: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, partition: Column, columns: Sequence[str]) -> "Grid":
        """Compute the exact quantile grid for ``df`` in a single scan of only ``columns``."""
        if not 1 <= len(columns) <= MAX_COLUMNS:
            raise ValueError(f"a Z-order takes 1 to {MAX_COLUMNS} columns")

        def unpivot_column(column: str) -> Column:
            """Wrap ``column`` in a struct with the others null, so mixed types rank in one pass."""
            value = F.struct(
                *[F.when(F.lit(c == column), F.col(c)).alias(c) for c in columns]
            )
            return F.struct(F.lit(column).alias("_column"), value.alias("_value"))

        unpivoted = df.select(
            partition.alias("_partition"),
            F.inline(F.array(*map(unpivot_column, columns))),
        )
        bounds = compute_quantile_bounds(
            unpivoted, ["_partition", "_column"], "_value", NUM_CELLS
        )
        pivot_sql = "first(transform(bounds, b -> struct(b.{0} AS {0}))) FILTER (WHERE _column = '{0}')"
        partition_bounds = bounds.groupBy("_partition").agg(
            *[
                F.expr(pivot_sql.format(name)).alias(f"{name}_bounds")
                for name in columns
            ]
        )
        return cls(partition, columns, materialize_lookup_table(partition_bounds))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_cell`` per column, and ``z_value``, which interleaves the cells' bits.

        A single join and bit-spreading lookup tables keep the generated code small enough to
        compile.
        """
        bucketed = lookup_join(
            df.withColumn("_partition", self.partition), self.bounds, ["_partition"]
        )
        spread_lookup = ", ".join(
            f"{_spread_bits(cell, len(self.columns))}L" for cell in range(NUM_CELLS)
        )
        bit_exprs = []
        for bit_offset, column in enumerate(reversed(self.columns)):
            bucketed = bucketed.withColumn("_value", F.struct(column))
            bucketed = with_range_bucket(
                bucketed, f"{column}_cell", "_value", f"{column}_bounds", NUM_CELLS
            )
            bit_exprs.append(
                f"shiftleft(get(array({spread_lookup}), {column}_cell), {bit_offset})"
            )
        with_cells = bucketed.drop("_value", *self.bounds.columns)
        return with_cells.withColumn("z_value", F.expr(" | ".join(bit_exprs)))


def compact_in_z_order(
    table: Table,
    columns: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
    target_bytes: int | None = None,
) -> Grid:
    """Rewrite the partitions in the range by ascending z_value, in one commit; return the grid.

    Rows take many times their on-disk size during a sort. Unless ``target_bytes`` is set, files are
    therefore capped at what a task can sort in memory, which may be below the table's target size.
    """
    files = find_files_in_range(table.refresh(), start, end)
    grid = Grid.fit(table.read(files), table.partition_of_rows(), columns)
    layout = get_rewrite_layout(
        table, target_bytes, distribution="range", sort_by=("z_value",)
    )
    rewrite_files(
        table,
        files,
        layout,
        add_columns=lambda df: break_codegen_stage(grid.locate(df)),
        fit_tasks=target_bytes is None,
    )
    return grid


def _spread_bits(cell: int, stride: int) -> int:
    """Move bit i of ``cell`` to position i * ``stride``, for bit interleaving."""
    return sum((cell >> bit & 1) << bit * stride for bit in range(CELL_BITS))
