"""Preview the first rows of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, columns: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows by ``columns``, numbered. Each task keeps only its top N."""
    top_rows = df.select(*columns).orderBy(*columns).limit(num_rows)
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("first_rows")
    )
    return sorted_rows.selectExpr("posexplode(first_rows)").selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
