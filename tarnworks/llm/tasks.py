"""Helpers for running NumPy code in Spark tasks on blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarnworks.functions.numbers import MIB
from tarnworks.llm.arrays import slice_by_weight
from tarnworks.operators.arrow import distribute_library
from tarnworks.operators.joins import materialize_lookup_table

BLOCK_BYTES = MIB // 2
BROADCAST_BYTES = 32 * MIB
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * MIB


def sanitize_text(text: Column | str) -> Column:
    """Normalise text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def text_key(text: Column | str) -> Column:
    """Return a 128-bit hash of the text as a join key, since ids may be null or duplicated."""
    return F.unhex(F.md5(sanitize_text(text)))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a corpus join: broadcast if its measured size is small, else shuffle."""
    return materialize_lookup_table(df, BROADCAST_BYTES)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about ``block_bytes``. A longer text gets its own slice and is not split."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def map_column(
    func: Callable[..., pa.Array],
    columns: Sequence[Column],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in blocks sized by the first column."""
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_blocks(*arrays: pa.Array) -> pa.Array:
        blocks = text_slices(arrays[0], block_bytes)
        results = [
            func(*[array[block] for array in arrays]).cast(arrow_type)
            for block in blocks
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_blocks, spark_type)(*columns)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the library to executors and set a small Arrow batch size if none is configured.

    Spark's default of 10,000 rows is tens of megabytes of text, and each task holds several copies.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
