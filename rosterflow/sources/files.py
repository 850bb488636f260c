"""Parquet file sources for jobs that parse JSON."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterflow.storage import Location, escape_glob

BATCH_BYTES_SETTING = "spark.rosterflow.batchBytes"

# Spark's minimum file split is 4 MB. That much compressed JSON takes seconds to parse, so much smaller
# partitions are worth the task overhead.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 384 << 10


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
    skip_vanished: bool = False,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``: existing files first, then new ones.

    A large backlog is split across micro-batches, so only one batch is reprocessed after a failure.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=skip_vanished
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(1 << 40))
        )
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The streaming file source requires a folder or a glob, so pass a single file as a glob.
    folder, slash, name = escape_glob(path).rpartition("/")
    return repartition_small_file(reader.parquet(f"{folder}{slash}{{{name}}}"), path)


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source ``path`` is a single file that would leave most cores idle.

    Folders, which may grow to any size, and files that Spark already splits well are never shuffled.
    """
    file = Location(df.sparkSession, path)
    if not file.is_file():
        return df
    num_splits = math.ceil(file.size() / _MIN_SPLIT_BYTES)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        file.size() // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df
