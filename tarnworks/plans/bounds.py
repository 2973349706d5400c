"""Job selection rules for append and recovery runs.

Append runs select jobs that have been pending for up to a day. Recovery runs select failed jobs
and pending jobs older than the append lookback window. No job is eligible for both.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.clock import DAY, local_time, start_of_day, format_stamp

APPEND_INTERVAL = timedelta(minutes=5)
APPEND_LOOKBACK = timedelta(hours=24)
RECOVERY_RANGE = timedelta(days=2)
RECOVERY_HOUR = 4
SNAPSHOT_RETENTION = timedelta(days=3)

# Delay between a partition's start time and its scheduled compaction.
HOURLY_COMPACTION_DELAY = timedelta(minutes=105)
DAILY_COMPACTION_DELAY = timedelta(hours=25)


def is_due_for_append(run_at: datetime) -> Column:
    """Return a predicate for jobs eligible for an append run at ``run_at``."""
    within_lookback = F.col("ts") >= format_stamp(run_at - APPEND_LOOKBACK)
    return (F.col("status") == "WAIT_SCHEDULING") & within_lookback


@dataclass(frozen=True)
class RecoveryBounds:
    """Ledger timestamp range for a recovery run. Pending jobs qualify only before ``wait_bound``."""

    ts_from: str
    ts_to: str
    wait_bound: str

    @classmethod
    def scheduled(cls, run_at: datetime) -> "RecoveryBounds":
        """Return bounds covering the two full days before the run date."""
        today = start_of_day(run_at)
        return cls(
            format_stamp(today - RECOVERY_RANGE),
            format_stamp(today),
            format_stamp(run_at - APPEND_LOOKBACK),
        )

    @classmethod
    def manual(
        cls, run_at: datetime, start: str | None, end: str | None
    ) -> "RecoveryBounds":
        """Parse a user-supplied ISO time range, which must end before the append lookback window."""
        if not start or not end:
            raise ValueError("a manual range needs both a start and an end")
        start_time = local_time(start)
        end_time = local_time(end)
        if start_time >= end_time:
            raise ValueError(f"the start {start_time} is not before the end {end_time}")
        if end_time > start_of_day(run_at) - DAY:
            raise ValueError(
                f"the end {end_time} is after yesterday 00:00, where the append works"
            )
        return cls(
            format_stamp(start_time), format_stamp(end_time), format_stamp(end_time)
        )

    def takes(self) -> Column:
        """Return a predicate for jobs eligible for this recovery run."""
        ts, status = F.col("ts"), F.col("status")
        is_stale = (status == "WAIT_SCHEDULING") & (ts < self.wait_bound)
        return (
            (ts >= self.ts_from)
            & (ts < self.ts_to)
            & ((status == "FAILURE") | is_stale)
        )


def make_override_suffix(tables: Sequence[str] | None, *overrides: str | None) -> str:
    """Return a suffix distinguishing a run with overrides from the scheduled run at the same time."""
    if tables is None and not any(overrides):
        return ""
    return f"_{zlib.crc32(repr([sorted(tables or []), *overrides]).encode()):08x}"


def validate_retention(retention: timedelta) -> None:
    """Reject a retention period that could expire the receipts of jobs still eligible for recovery."""
    if retention <= RECOVERY_RANGE:
        raise ValueError(
            f"snapshots must be kept longer than the recovery range, {RECOVERY_RANGE}"
        )
