"""Append valid records and route rejected records to a quarantine table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.records import rejection_reason
from tarnworks.loading.selection import make_batch_id
from tarnworks.plans.layout import Layout
from tarnworks.schemas import RECORD_SCHEMA, STRING, build_schema
from tarnworks.session import cached
from tarnworks.tables.distribution import with_source_row_ids
from tarnworks.tables.lake import Lake, append_batches
from tarnworks.tables.table import Table

REJECTED_RECORD_SCHEMA = build_schema(
    build_schema(reason=STRING, table_name=STRING, file_path=STRING), RECORD_SCHEMA
)
QUARANTINE_LAYOUT = Layout(
    sort_by=("table_name", "file_path"), distribution="hash", default_metrics="none"
)


def get_quarantine_table(lake: Lake) -> Table:
    """Return the lake's table of rejected records. Commit receipts make retried appends idempotent."""
    return Table(
        lake.spark, f"{lake.path}/quarantine", REJECTED_RECORD_SCHEMA, QUARANTINE_LAYOUT
    )


def append_or_quarantine(
    lake: Lake,
    records: DataFrame,
    batches: Mapping[str, str],
    batches_with_rejects: Iterable[str],
) -> None:
    """Append like `Lake.append`, quarantining records with a ``reason`` in ``batches_with_rejects``.

    The quarantine is committed first, so a batch's receipt guarantees all its records are stored.
    """
    suffix = F.when(F.col("reason").isNotNull(), "rejected")
    routed_records = records.withColumn(
        "batch_id", F.concat_ws(".", "batch_id", suffix)
    )
    quarantine = get_quarantine_table(lake)
    quarantine_targets = {
        f"{batch_id}.rejected": quarantine for batch_id in sorted(batches_with_rejects)
    }
    append_batches(
        routed_records, quarantine_targets | lake.targets(batches), lake.shared_loads
    )


def append_arrivals(lake: Lake, arrivals: DataFrame, run_id: str) -> None:
    """Append landing rows to their target tables and quarantine those that cannot be loaded."""
    is_registered = F.col("table_name").isin(list(lake.layouts))
    routing_columns = {
        "reason": F.when(is_registered, rejection_reason()).otherwise(
            "unregistered table"
        ),
        "batch_id": F.when(is_registered, make_batch_id(F.lit(run_id))).otherwise(
            run_id
        ),
    }
    with cached(with_source_row_ids(arrivals).withColumns(routing_columns)) as records:
        # Each registered table has its own batch; all unregistered tables share one.
        routes = records.selectExpr(
            "batch_id", "nvl2(reason, NULL, table_name)"
        ).distinct()
        targets = routes.collect()
        batches = {batch_id: name for batch_id, name in targets if name is not None}
        batches_with_rejects = [batch_id for batch_id, name in targets if name is None]
        append_or_quarantine(lake, records, batches, batches_with_rejects)
