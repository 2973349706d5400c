"""Table layouts: partition transforms, sort order and file settings."""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, IntegralType, StructType

from tarnworks.functions import hashing
from tarnworks.functions.clock import epoch_hour
from tarnworks.functions.numbers import MIB
from tarnworks.schemas import DATE, INT, LONG, REQUIRED_COLUMNS, STRING, TIME

TARGET_FILE_BYTES = 512 * MIB
TIME_TRANSFORMS = ("year", "month", "day", "hour")
DISTRIBUTIONS = ("none", "hash", "range")
CODECS = ("zstd", "snappy", "gzip", "lz4_raw", "uncompressed")
METRICS_MODE_PATTERN = re.compile(r"none|counts|full|truncate\(([1-9]\d*)\)")


@dataclass(frozen=True)
class PartitionField:
    """A partition value derived from a source column, so readers only filter on that column."""

    name: str
    source: str
    transform: str
    size: int | None = None

    def apply(self, value: Column, data_type: DataType) -> Column:
        """Apply the partition transform to a source ``value`` of type ``data_type``."""
        match self.transform:
            case "identity":
                return value
            case "year" | "month":
                return F.trunc(F.to_date(value), self.transform)
            case "day":
                return F.to_date(value)
            case "hour":
                return epoch_hour(value)
            case "truncate" if data_type == STRING:
                return F.substring(value, 1, self.size)
            case "truncate":
                return value.cast("long") - F.pmod(value, F.lit(self.size))
            case "bucket":
                return hashing.bucket(value, data_type, self.size)
            case "void":
                return F.lit(None).cast(data_type)
        raise ValueError(f"unknown partition transform {self.transform!r}")

    def suits(self, data_type: DataType) -> bool:
        """Return whether the transform is valid for a source column of type ``data_type``."""
        if self.transform in ("truncate", "bucket"):
            return self.size > 0 and (
                data_type == STRING or isinstance(data_type, IntegralType)
            )
        return data_type == TIME or self.transform not in TIME_TRANSFORMS

    def of(self, schema: StructType) -> Column:
        """Return the partition value expression for a DataFrame with this ``schema``."""
        return self.apply(F.col(self.source), schema[self.source].dataType)

    def value_type(self, schema: StructType) -> DataType:
        """Return the data type of the partition value."""
        source_type = schema[self.source].dataType
        if self.transform in ("hour", "bucket"):
            return INT
        if self.transform in TIME_TRANSFORMS:
            return DATE
        return (
            LONG
            if self.transform == "truncate" and source_type != STRING
            else source_type
        )


def identity(column: str) -> PartitionField:
    """Partition by the column's value."""
    return PartitionField(column, column, "identity")


def period(unit: str, column: str = "ts") -> PartitionField:
    """Partition by 'year', 'month', 'day' or 'hour'."""
    if unit not in TIME_TRANSFORMS:
        raise ValueError(f"unit must be one of {TIME_TRANSFORMS}, not {unit!r}")
    return PartitionField(f"{column}_{unit}", column, unit)


def truncate(column: str, width: int) -> PartitionField:
    """Partition by a string prefix, or by an integer rounded down to a multiple of ``width``."""
    return PartitionField(f"{column}_truncate_{width}", column, "truncate", width)


def bucket(column: str, num_buckets: int) -> PartitionField:
    """Partition into a fixed number of hash buckets. Equality filters prune them; ranges don't."""
    return PartitionField(
        f"{column}_bucket_{num_buckets}", column, "bucket", num_buckets
    )


def void(column: str) -> PartitionField:
    """Map all rows to a single null partition, as a placeholder for a dropped partition field."""
    return PartitionField(f"{column}_void", column, "void")


@dataclass(frozen=True)
class Layout:
    """Write settings for a table's data files.

    ``distribution`` controls how rows are distributed across files: 'none' writes them without a
    shuffle or sort; 'hash' shuffles by partition and sorts each file; 'range' also sorts across
    the files of a partition, so that their key ranges don't overlap.

    Rewrites produce files of ``target_file_bytes``. Loads don't know the compression ratio in
    advance and need high parallelism, so their files hold ``load_file_bytes`` before compression.

    ``metrics`` maps a column to 'none', 'counts', 'truncate(N)' or 'full', which controls the
    statistics stored per file; other scalar columns use ``default_metrics``. Rows with a null in a
    ``required`` column fail the write.
    """

    partition_by: tuple[PartitionField, ...] = ()
    sort_by: tuple[str, ...] = ()
    distribution: str = "range"
    required: tuple[str, ...] = ()
    target_file_bytes: int = TARGET_FILE_BYTES
    load_file_bytes: int = 128 * MIB
    default_metrics: str = "truncate(16)"
    metrics: dict[str, str] = field(default_factory=dict)
    compression: str = "zstd"
    row_group_bytes: int = 128 * MIB
    page_bytes: int = MIB
    dictionary_bytes: int = 2 * MIB
    bloom_filters: tuple[str, ...] = ()
    bloom_filter_bytes: int = MIB

    def __post_init__(self):
        if self.distribution not in DISTRIBUTIONS:
            raise ValueError(f"distribution must be one of {DISTRIBUTIONS}")
        if self.compression not in CODECS:
            raise ValueError(
                f"unknown codec {self.compression!r}; choose one of {CODECS}"
            )
        if min(self.target_file_bytes, self.load_file_bytes) <= 0:
            raise ValueError("file sizes must be positive")
        for mode in (self.default_metrics, *self.metrics.values()):
            if not METRICS_MODE_PATTERN.fullmatch(mode):
                raise ValueError(f"unknown metrics mode {mode!r}")

    def check(self, schema: StructType) -> None:
        """Raise ValueError if the layout is incompatible with ``schema``."""
        source_columns = [field.source for field in self.partition_by]
        scalar_columns = {
            field.name for field in schema if isinstance(field.dataType, AtomicType)
        }
        if (
            invalid_columns := {
                *source_columns,
                *self.sort_by,
                *self.metrics,
                *self.bloom_filters,
            }
            - scalar_columns
        ):
            raise ValueError(
                f"the table has no column {', '.join(sorted(invalid_columns))} of single values"
            )
        for partition_field in self.partition_by:
            if not partition_field.suits(schema[partition_field.source].dataType):
                raise ValueError(
                    f"the transform {partition_field.name} doesn't suit its column"
                )

    def file_bytes(self, is_load: bool) -> int:
        """Return the target file size for a load or a rewrite."""
        target_bytes = self.target_file_bytes
        return min(self.load_file_bytes, target_bytes) if is_load else target_bytes

    @classmethod
    def from_record(cls, record: dict) -> "Layout":
        """Deserialize a layout from a JSON record produced with ``dataclasses.asdict``."""
        settings = {
            k: tuple(v) if isinstance(v, list) else v for k, v in record.items()
        }
        partition_fields = tuple(
            PartitionField(**entry) for entry in record["partition_by"]
        )
        return cls(**settings | {"partition_by": partition_fields})

    def parquet_options(self) -> dict[str, str | int]:
        """Return the file settings as options for Spark's Parquet writer."""
        return {
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.dictionary.page.size": self.dictionary_bytes,
            "parquet.bloom.filter.max.bytes": self.bloom_filter_bytes,
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.enabled#{name}": "true"
                for name in self.bloom_filters
            },
        }


def make_record_layout(
    unit: str, *extra_fields: PartitionField, sort_by: tuple[str, ...]
) -> Layout:
    """Build a record layout partitioned by a time ``unit`` of ts, par_a and ``extra_fields``."""
    return Layout(
        (period(unit), identity("par_a"), *extra_fields),
        sort_by,
        required=REQUIRED_COLUMNS,
    )


TWO_SORT_KEYS = ("sort_a", "sort_c")
THREE_SORT_KEYS = ("sort_a", "sort_b", "sort_c")

HOURLY = make_record_layout("hour", sort_by=TWO_SORT_KEYS)
DAILY = make_record_layout("day", sort_by=TWO_SORT_KEYS)
DAILY_BY_CODE = make_record_layout("day", identity("par_b"), sort_by=THREE_SORT_KEYS)
DAILY_BY_BUCKET = make_record_layout(
    "day", bucket("par_b", 16), sort_by=THREE_SORT_KEYS
)
DAILY_BY_PREFIX = make_record_layout(
    "day", truncate("par_b", 3), sort_by=THREE_SORT_KEYS
)
DAILY_BY_KEY_HASH = make_record_layout(
    "day", bucket("hash_val", 64), sort_by=("hash_val",)
)
