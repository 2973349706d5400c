"""Joins against lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import MIB, total
from tarnworks.session import materialize_with_metrics

BROADCAST_BYTES = 128 * MIB


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys`` using null-safe equality.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed
    keys of ``df`` across tasks. It can only split a join that has its own shuffle on both sides. A
    plain join would reuse the shuffle of an aggregated ``lookup_df``; null-safe keys prevent that.
    """
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def materialize_lookup_table(
    df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` for a `lookup_join` whose other side is expensive to shuffle.

    The uncompressed size is measured during materialization. The result is broadcast only if it
    fits within ``max_bytes``; otherwise the join shuffles as usual.
    """
    materialized_df, (size_bytes,) = materialize_with_metrics(
        df, total(F.octet_length(F.to_json(F.struct("*"))))
    )
    return F.broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
