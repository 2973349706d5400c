"""Materialize a data directory's fact table in a layout that supports pruning."""

import hashlib

from pyspark.sql import SparkSession

from tarnworks.defaults import FACT_TABLE
from tarnworks.migration.create import store_records
from tarnworks.plans.layout import HOURLY, Layout
from tarnworks.session import get_checkpoint_dir
from tarnworks.sources.folders import Folder
from tarnworks.sources.inputs import get_input_path, read_input
from tarnworks.tables.table import Table


def get_or_create_fact_table(
    spark: SparkSession, data_dir: str, layout: Layout = HOURLY
) -> Table:
    """Return the data directory's fact table, stored in ``layout``.

    The first call in a Spark application writes the table. Later calls detect the committed write
    and reuse the table, as long as the input's size and modification time are unchanged.
    """
    source = Folder(spark, get_input_path(data_dir, FACT_TABLE))
    cache_key = (source.path, source.total_bytes(), source.modified_at(), layout)
    digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]
    path = f"{get_checkpoint_dir(spark)}/tarnworks/{spark.sparkContext.applicationId}/{digest}"
    return store_records(read_input(spark, data_dir, FACT_TABLE), path, layout)
