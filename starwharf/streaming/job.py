"""Base class for streaming jobs, providing storage, checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwharf.sources.files import SharedPath
from starwharf.sources.scratch import scratch_dir
from starwharf.sources.table import StoredTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory, by default in scratch space.

    On restart, Spark redelivers the unfinished micro-batch with the same batch ID. Each table commits the
    ID with its write and skips IDs it has already applied, so no data is lost or duplicated.
    While running, the job deletes superseded files once they are `keep_versions` versions old.
    """

    keep_versions = 10

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.folder = SharedPath(spark, path or scratch_dir(spark, "stream"))
        self._tables: list[StoredTable] = []

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the stream that feeds `apply`. Jobs with multiple inputs override this to union them."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. The `trigger` arguments are passed to `DataStreamWriter.trigger`."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self._take)
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, caching it because jobs read it several times, then delete superseded files."""
        try:
            self.apply(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()
        for table in self._tables:
            table.free_superseded(self.keep_versions)

    def _table(
        self, name: str, schema: str, order_by: Sequence[str] = ()
    ) -> StoredTable:
        self._tables.append(
            StoredTable(self.folder.spark, (self.folder / name).path, schema, order_by)
        )
        return self._tables[-1]
