"""File size thresholds for compaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.plans.layout import TARGET_FILE_BYTES

# Ratios of the target size below which a file is small and above which it is oversized.
SMALL_SHARE, OVERSIZED_SHARE = 0.75, 1.8

# Minimum number of small or oversized files in a partition to justify a rewrite.
MIN_INPUT_FILES = 5


def is_small(target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """Return whether ``file_size_in_bytes`` is below the minimum size threshold."""
    return F.col("file_size_in_bytes") < target_bytes * SMALL_SHARE


def is_oversized(target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """Return whether ``file_size_in_bytes`` is above the maximum size threshold."""
    return F.col("file_size_in_bytes") > target_bytes * OVERSIZED_SHARE
