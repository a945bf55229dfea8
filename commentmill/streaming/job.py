"""Base class for streaming jobs: starts the query and keeps its tables consistent with its checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commentmill.runtime import storage
from commentmill.streaming.tables import BatchTable


class StreamJob(ABC):
    """Applies micro-batches to the ``BatchTable`` attributes of a subclass.

    After a failure, Spark replays the unfinished batch with the same id. The tables skip batches they have
    already written, so every input row takes effect exactly once.
    """

    output_mode = "append"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``apply``."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def start(
        self, source: DataFrame, checkpoint_location: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is the trigger interval, such as ``15 seconds``. If omitted, the query stops once it has caught up.
        """
        spark = source.sparkSession
        if not storage.exists(spark, f"{checkpoint_location}/offsets"):
            for table in vars(self).values():
                if isinstance(table, BatchTable) and table.batch_count():
                    raise ValueError(
                        f"{table.path} was filled under other progress than {checkpoint_location}"
                    )
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=checkpoint_location)

    def catch_up(self, source: DataFrame, checkpoint_location: str) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(source, checkpoint_location).awaitTermination()


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while several tables are written from it. Lost partitions are recomputed."""
    batch.persist()
    try:
        # Materialize the cache first so that concurrent writers don't each compute the batch.
        batch.count()
        yield batch
    finally:
        batch.unpersist()
