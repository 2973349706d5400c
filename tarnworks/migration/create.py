"""Record table creation and initial load."""

from pyspark.sql import DataFrame

from tarnworks.plans.layout import HOURLY, Layout
from tarnworks.schemas import RECORD_SCHEMA
from tarnworks.tables.table import Table


def store_records(
    records: DataFrame,
    path: str,
    layout: Layout = HOURLY,
    batch_id: str = "initial_load",
) -> Table:
    """Write ``records`` to the record table at ``path`` and return the table.

    The write is idempotent: it is skipped if ``batch_id`` is already committed. The schema and
    ``layout`` are stored with the table, and column bounds with each file.
    """
    table = Table(records.sparkSession, path, RECORD_SCHEMA, layout)
    table.append(records, batch_id)
    return table
