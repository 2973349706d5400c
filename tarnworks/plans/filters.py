"""Read filters for row filtering, file skipping and partition pruning.

Time filters are half-open ranges. They don't drop rows at day or hour boundaries, and unlike
``date_trunc(...) = ...`` they are pushed down to the Parquet reader.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tarnworks.functions.clock import DAY, HOUR, start_of_day, timestamp_literal
from tarnworks.functions.text import prefix_upper_bound
from tarnworks.plans.layout import TIME_TRANSFORMS, PartitionField


@dataclass(frozen=True)
class Filter:
    """Matches rows where ``column`` is one of ``values`` or within one of the half-open ``ranges``."""

    column: str
    values: tuple = ()
    ranges: tuple[tuple, ...] = ()

    def __or__(self, other: "Filter") -> "Filter":
        if other.column != self.column:
            raise ValueError("only filters on the same column can be alternatives")
        return Filter(
            self.column, self.values + other.values, self.ranges + other.ranges
        )

    def on_rows(self) -> Column:
        """Return the row-level predicate."""
        value = F.col(self.column)
        predicates = [
            (value >= _to_literal(low)) & _is_below(value, high)
            for low, high in self.ranges
        ]
        if self.values:
            predicates.append(value.isin([_to_literal(v) for v in self.values]))
        return _any_of(predicates)

    def on_bounds(self, lower: Column, upper: Column) -> Column:
        """Return whether a file with these inclusive bounds may contain matching rows."""
        predicates = [_to_literal(v).between(lower, upper) for v in self.values]
        predicates += [
            (upper >= _to_literal(low)) & _is_below(lower, high)
            for low, high in self.ranges
        ]
        return _might_match(_any_of(predicates))

    def on_partition(
        self, field: PartitionField, value: Column, data_type: DataType
    ) -> Column:
        """Return whether the partition with this ``value`` of ``field`` may contain matching rows."""

        def to_partition_value(source_value) -> Column:
            return field.apply(_to_literal(source_value), data_type)

        predicates = [value == to_partition_value(v) for v in self.values]
        for low, high in self.ranges:
            if field.transform == "bucket":
                predicates.append(F.lit(True))
            elif field.transform in TIME_TRANSFORMS and high is not None:
                inclusive_high = high - timedelta.resolution
                predicates.append(
                    value.between(
                        to_partition_value(low), to_partition_value(inclusive_high)
                    )
                )
            else:
                predicates.append(
                    (value >= to_partition_value(low)) & _is_below(value, high)
                )
        return _might_match(_any_of(predicates))


def one_of(column: str, *values) -> Filter:
    """Match rows where ``column`` equals one of ``values``."""
    return Filter(column, values=values)


def keys(**wanted) -> list[Filter]:
    """Build one filter per named column, matching a single value or a list of values."""
    return [
        (
            one_of(column, *value)
            if isinstance(value, list | tuple)
            else one_of(column, value)
        )
        for column, value in wanted.items()
    ]


def in_range(column: str, start, stop=None) -> Filter:
    """Match rows where ``start <= column < stop``. Omit ``stop`` for no upper bound."""
    return Filter(column, ranges=((start, stop),))


def starts_with(column: str, prefix: str) -> Filter:
    """Match rows where ``column`` starts with ``prefix``."""
    return in_range(column, prefix, prefix_upper_bound(prefix))


def on_days(*days: date) -> Filter:
    """Match rows where ``ts`` falls on one of ``days``."""
    return Filter(
        "ts", ranges=tuple((start_of_day(day), start_of_day(day) + DAY) for day in days)
    )


def through_days(start_date: date, end_date: date) -> Filter:
    """Match rows where ``ts`` falls on any day from ``start_date`` to ``end_date``, inclusive."""
    return in_range("ts", start_of_day(start_date), start_of_day(end_date) + DAY)


def in_hours(*hour_starts: datetime) -> Filter:
    """Match rows where ``ts`` falls in an hour beginning at one of ``hour_starts``."""
    return Filter("ts", ranges=tuple((start, start + HOUR) for start in hour_starts))


def _to_literal(value) -> Column:
    return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)


def _is_below(value: Column, stop) -> Column:
    return F.lit(True) if stop is None else value < _to_literal(stop)


def _any_of(predicates: Iterable[Column]) -> Column:
    return reduce(or_, predicates, F.lit(False))


def _might_match(predicate: Column) -> Column:
    """Treat null as a match, since a file with a missing bound or partition value can't be pruned."""
    return F.coalesce(predicate, F.lit(True))
