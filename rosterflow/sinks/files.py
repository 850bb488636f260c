"""File tables that a single stream appends to exactly once, using Spark's file sink."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.sinks.checkpoints import Checkpoint
from rosterflow.storage import PARQUET_OPTIONS, Location

# Spark 4.1 includes the Avro format, but its short name is only registered by the spark-avro package.
FORMATS = {
    "parquet": "parquet",
    "csv": "csv",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}

# RFC 4180 quoting. A null is an empty field and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": _CSV_DIALECT, "avro": {}}


@dataclass(frozen=True)
class FileTable:
    """An output folder and its checkpoint, which must always be used together.

    ``path`` may be on any Hadoop file system, including ``s3a://``. The sink records committed files
    in ``_spark_metadata``; Spark readers of ``path`` use that log and never see a partial batch.
    """

    path: str
    checkpoint: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    @classmethod
    def under(cls, base_path: str, **layout) -> "FileTable":
        """Create a table with its output and checkpoint folders under ``base_path``."""
        return cls(f"{base_path}/table", f"{base_path}/checkpoint", **layout)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Append a batch every ``interval``, or process all available data and stop if no interval is given."""
        spark = stream_df.sparkSession
        writer = stream_df.writeStream.format(FORMATS[self.file_format]).outputMode(
            "append"
        )
        writer = writer.options(path=self.path, **_WRITE_OPTIONS[self.file_format])
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        output = Location(spark, self.path)
        output_has_batches = (
            output / "_spark_metadata"
        ).holds_data() or output.holds_data()
        return Checkpoint(spark, self.checkpoint).start(
            writer, output_has_batches, interval
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Append all available data from ``stream_df`` and return the full table. Raises if a batch fails."""
        self.start(stream_df).awaitTermination()
        return self.read(stream_df.sparkSession, stream_df.schema)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table with ``schema``, or infer the schema from the files if none is given.

        A column is null for rows in files written before it was added.
        """
        reader = spark.read.format(FORMATS[self.file_format])
        if self.file_format == "csv":
            # The CSV reader replaces empty fields with nullValue, so use a sentinel that can't collide with the data.
            reader = reader.options(
                **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
            )
        if schema is None:
            return reader.option("mergeSchema", True).load(self.path)
        return reader.schema(schema).load(self.path).select(*schema.names)
