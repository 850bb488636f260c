"""Streaming checkpoint validation and query startup."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.errors import CheckpointMismatchError
from rosterflow.storage import Location


class Checkpoint:
    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def start(
        self, writer: DataStreamWriter, output_has_batches: bool, interval: str | None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if no interval is given.

        Sinks skip batch IDs they have already committed. A new checkpoint with existing output would
        therefore silently drop messages, and an existing checkpoint with new output would omit all
        previously processed data. Both cases raise ``CheckpointMismatchError``.
        """
        if output_has_batches and not (self.folder / "offsets").holds_data():
            raise CheckpointMismatchError(
                f"the output already holds batches, but {self.folder.path} is new"
            )
        if not output_has_batches and (self.folder / "commits").holds_data():
            raise CheckpointMismatchError(
                f"{self.folder.path} has finished batches, but the output is new"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", self.folder.path)
            .trigger(**trigger)
            .start()
        )

    def query_id(self) -> str:
        """Return the query ID, which is stable across restarts."""
        return json.loads((self.folder / "metadata").read_text())["id"]
