"""Read corpus tables and split documents into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.sources.inputs import get_input_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read documents, labels, benchmark, pages or embeddings without enforcing a schema."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held out from training. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def filter_training_rows(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the rows that have a non-null id and are not held out."""
    return df.filter(F.col(id_col).isNotNull() & ~held_out(id_col))
