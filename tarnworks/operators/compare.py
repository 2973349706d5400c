"""Compare the contents of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.operators.joins import union_all


def find_differing_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the distinct rows whose counts differ across ``dfs``, with the counts in ``copies``.

    Compares any number of DataFrames in one shuffle, with duplicates pre-aggregated map-side.
    """
    tagged_dfs = [df.withColumn("_version", F.lit(i)) for i, df in enumerate(dfs)]
    counts = F.array(*[F.count_if(F.col("_version") == i) for i in range(len(dfs))])
    counts_df = (
        union_all(tagged_dfs).groupBy(*dfs[0].columns).agg(counts.alias("copies"))
    )
    return counts_df.filter("array_min(copies) != array_max(copies)")
