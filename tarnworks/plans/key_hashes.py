"""Stored hashes of composite keys, computed automatically for writers and readers.

The hash column's metadata lists its key columns. Every write populates the column, and a read that
filters on all of the keys also filters on the hash, which prunes the scan to that hash's bucket.
"""

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarnworks.functions.hashing import key_hash
from tarnworks.plans.filters import Filter, one_of
from tarnworks.schemas import LONG, STRING

HASH_KEYS_METADATA_KEY = "hash_of"


def with_hash_column(schema: StructType, name: str, keys: Sequence[str]) -> StructType:
    """Return ``schema`` with an added column for the hash of the string columns ``keys``."""
    string_columns = {field.name for field in schema if field.dataType == STRING}
    if name in schema.names or not keys or not string_columns.issuperset(keys):
        raise ValueError(
            f"{name} must be a new column, and a hash of existing text columns"
        )
    return StructType(
        [
            *schema,
            StructField(name, LONG, metadata={HASH_KEYS_METADATA_KEY: list(keys)}),
        ]
    )


def get_hash_columns(schema: StructType) -> dict[str, list[str]]:
    """Map each hash column to its key columns."""
    return {
        field.name: field.metadata[HASH_KEYS_METADATA_KEY]
        for field in schema
        if HASH_KEYS_METADATA_KEY in field.metadata
    }


def with_key_hashes(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with all hash columns of ``schema`` populated."""
    return df.withColumns(
        {name: key_hash(keys) for name, keys in get_hash_columns(schema).items()}
    )


def derive_hash_filters(
    schema: StructType, filters: Sequence[Filter]
) -> Iterator[Filter]:
    """Yield a filter for each hash column whose keys all have equality or IN filters."""
    values_by_column = {
        predicate.column: predicate.values
        for predicate in filters
        if not predicate.ranges
    }
    for name, keys in get_hash_columns(schema).items():
        if values_by_column.keys() >= set(keys):
            key_combinations = product(
                *[map(F.lit, values_by_column[key]) for key in keys]
            )
            yield one_of(name, *map(key_hash, key_combinations))
