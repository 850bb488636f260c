"""Hadoop file system utilities and shared scratch storage for intermediate tables."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.errors import FeedError

# Disable dictionary encoding for high-cardinality columns. Parquet would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "record_id request_id msg_offset msg_time msg_value body digest "
    "full_name address email phone username registered_date latitude longitude"
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in _HIGH_CARDINALITY_COLUMNS.split()
}

_scratch_folders: ContextVar[list["OwnFolder"]] = ContextVar("scratch_folders")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder on the Hadoop file system given by its URI scheme: local, HDFS, S3A and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match ``pattern`` below this folder."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def holds_data(self) -> bool:
        """Return whether this folder contains anything other than hidden and metadata entries."""
        return len(self._matches("[!_.]*")) > 0

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path, False).close()

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FeedError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str) -> Sequence:
        glob_location = Location(self.spark, f"{escape_glob(self.path)}/{pattern}")
        return self._files.globStatus(glob_location._path) or ()


class OwnFolder(Location):
    """A new, uniquely named folder. It is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise FeedError("set spark.checkpoint.dir to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="rosterflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    folder = OwnFolder(Location(spark, get_shared_folder(spark)), f"{label}-")
    _scratch_folders.get([]).append(folder)
    return folder.path


def write_new(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and return a DataFrame that reads from it."""
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed once and survive executor loss."""
    return write_new(rows, new_scratch_path(rows.sparkSession, label), partition_by)


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete the folders allocated by :func:`new_scratch_path` and :func:`materialize` inside the block.

    They contain personal data and shouldn't be retained. Results read from them lazily, so write those inside the block.
    """
    created_folders = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def literal_row(spark: SparkSession, schema: StructType, **values) -> DataFrame:
    """Build a single-row DataFrame with ``schema``, without a Python worker. Omitted fields are null."""
    columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return literal_row(spark, schema).limit(0)
