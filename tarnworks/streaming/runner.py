"""File streams with exactly-once micro-batch semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarnworks.maintenance.compaction import compact_range
from tarnworks.session import scratch_scope, make_unique_name
from tarnworks.sources.folders import Folder
from tarnworks.tables.table import Table


@dataclass(frozen=True)
class FileStream:
    """A stream that reads new files from ``inbox`` and tracks its progress in ``checkpoint``.

    With a trigger ``interval`` such as '5 minutes', the stream runs until stopped. Without one, it
    processes all available files and terminates, and the next run resumes from the checkpoint.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    file_format: str = "parquet"
    files_per_batch: int = 5000
    interval: str | None = None
    batches_per_compaction: int = 12

    def read(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame of incoming rows with the given ``schema``."""
        reader = self.spark.readStream.format(self.file_format).schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).load(
            self.inbox
        )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
        compacting: Sequence[Table] = (),
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its idempotency key.

        A replayed micro-batch gets the same key. Batch numbers restart at 0 with a new checkpoint,
        so the key also includes an ID unique to the checkpoint.

        Intermediate results are deleted after each micro-batch. Small files in the ``compacting``
        tables are compacted periodically, since scheduled compaction doesn't cover those tables.
        """
        stream_metadata = Folder(self.spark, self.checkpoint).settle(
            "stream.json", {"id": make_unique_name()}
        )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(self.spark):
                write_batch(
                    batch_df, f"stream_{stream_metadata['id']}_{batch_number:08d}"
                )
            if (batch_number + 1) % self.batches_per_compaction == 0:
                for table in compacting:
                    compact_range(table, None, None, rewrite_all=False)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start()
