"""Record validation and control totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.clock import epoch_hour
from tarnworks.functions.numbers import total
from tarnworks.schemas import REQUIRED_COLUMNS


def has_required_values() -> Column:
    """Check whether all required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def rejection_reason() -> Column:
    """Return a message naming the first null required column, or null for a valid record."""
    cases = " ".join(
        f"WHEN {name} IS NULL THEN 'null {name}'" for name in REQUIRED_COLUMNS
    )
    return F.expr(f"CASE {cases} END")


def ts_day() -> Column:
    """Return the date of a record's ``ts``."""
    return F.to_date("ts").alias("ts_day")


def ts_hour() -> Column:
    """Return the epoch hour of a record's ``ts``."""
    return epoch_hour("ts").alias("ts_hour")


def control_totals() -> list[Column]:
    """Return the ``row_count`` and ``cnt_1_sum`` aggregates that loads and rewrites must preserve."""
    return [F.count("*").alias("row_count"), total("cnt_1").alias("cnt_1_sum")]
