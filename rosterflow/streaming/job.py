"""Base classes for streaming jobs that process micro-batches with ``foreachBatch``."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.sinks.checkpoints import Checkpoint
from rosterflow.sinks.commits import COMPACTION_INTERVAL, MergedTable

#: Loads a table's current snapshot. A plain DataFrame would keep using the file listing from when it was created.
TableLoader = Callable[[], DataFrame]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one folder.

    After a crash, Spark replays the unfinished batch with the same rows and batch ID. Tables skip
    batch IDs they have already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = Checkpoint(spark, f"{folder}/checkpoint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations before ``foreachBatch``, where they can prune the source scan."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def has_output(self) -> bool:
        """Return whether any batch has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval`` until stopped. Without an interval, process the backlog and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        return self.checkpoint.start(writer, self.has_output(), interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the backlog and return the result. Raise if a batch fails."""
        self.start(stream_df).awaitTermination()
        return self.read()


class IncrementalMergeJob(StreamJob):
    """A streaming job that merges each batch's partial result into a result table."""

    schema: StructType
    #: Merge keys: only rows that match on these columns are merged.
    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        super().__init__(spark, folder)
        self.result = MergedTable(
            spark, f"{folder}/result", self.schema, self.merge, fold_every, self.keys
        )

    @abstractmethod
    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Combine partial results."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.merge_in(self.merge(batch_df), batch_id)

    def has_output(self) -> bool:
        return self.result.has_batches()

    def read(self) -> DataFrame:
        return self.result.read()
