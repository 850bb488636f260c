"""Parquet tables with atomic, numbered commits.

A commit is an ordinary Spark write to a new folder, ``<kind>_no=<n>/write_id=<random>``, followed by an
empty marker file. Readers only load folders with a marker, so they never see a partial commit. No atomic
rename is required, which makes this safe on object stores. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.errors import FeedError
from rosterflow.operators.joins import LookupTable
from rosterflow.schemas import LONG, with_fields
from rosterflow.storage import (
    PARQUET_OPTIONS,
    Location,
    OwnFolder,
    escape_glob,
    empty_dataframe,
)

COMMIT_COL = "commit"
COMPACTION_INTERVAL = 32

#: Validates the written rows before they become visible to readers. Raises to abort the commit.
Check = Callable[[DataFrame], None]

_BEFORE_FIRST_BATCH = -1
_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(rf"(.*_no=(-?\d+)/write_id=\w+)/{_COMMIT_MARKER}")


class CommitLog:
    """A log of numbered commits under one folder. Each table type decides which commits to read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.number_column = f"{kind}_no"
        self.schema = schema
        self.partition_by = partition_by
        self._written_here: dict[int, OwnFolder] = {}

    def folders(self, commit_number: int | str = "*") -> dict[int, str]:
        """Return the folders of completed commits, keyed and ordered by commit number."""
        markers = self.root.glob(
            f"{self.number_column}={commit_number}/write_id=*/{_COMMIT_MARKER}"
        )
        return dict(
            sorted(
                (int(match[2]), match[1])
                for match in map(_COMMIT_FOLDER_PATTERN.fullmatch, markers)
            )
        )

    def next_number(self) -> int:
        """Return the next commit number. Raises ``FeedError`` if the folder contains another table type."""
        if self.root.holds_data() and not self.root.glob(f"{self.number_column}=*"):
            raise FeedError(f"{self.root.path} already holds a table of another kind")
        return max(self.folders(), default=-1) + 1

    def write(
        self, rows: DataFrame, commit_number: int, check: Check | None = None
    ) -> bool:
        """Commit ``rows`` as ``commit_number``. Returns False without writing if that commit already exists."""
        if self.folders(commit_number):
            return False
        attempt_folder = OwnFolder(
            self.root / f"{self.number_column}={commit_number}", "write_id=w"
        )
        try:
            writer = rows.select(*self.schema.names).write.options(**PARQUET_OPTIONS)
            writer.partitionBy(*self.partition_by).parquet(attempt_folder.path)
            if check:
                check(self.load([attempt_folder.path]).drop(COMMIT_COL))
        except Exception:
            attempt_folder.discard()
            raise
        (attempt_folder / _COMMIT_MARKER).touch()
        self._written_here[commit_number] = attempt_folder
        return True

    def load(self, folders: Iterable[str]) -> DataFrame:
        """Read the rows in ``folders``, adding a commit number column."""
        schema = with_fields(self.schema, **{self.number_column: LONG})
        paths = [escape_glob(folder) for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        df = reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)
        return df.select(
            *self.schema.names, F.col(self.number_column).alias(COMMIT_COL)
        )

    def discard_own(self, is_outdated: Callable[[int], bool]) -> None:
        """Delete the commits written by this instance whose number satisfies ``is_outdated``."""
        for commit_number in list(filter(is_outdated, self._written_here)):
            self._written_here.pop(commit_number).discard()


class AppendTable:
    """An append-only table. Appends are idempotent per batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._commits = CommitLog(spark, path, "append", schema, partition_by)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, check: Check | None = None
    ) -> bool:
        return self._commits.write(
            rows, self._commits.next_number() if batch_id is None else batch_id, check
        )

    def has_commits(self) -> bool:
        return bool(self._commits.folders())

    def read(self) -> DataFrame:
        return self._commits.load(self._commits.folders().values()).drop(COMMIT_COL)

    def has_batch(self, batch_id: int) -> bool:
        return bool(self._commits.folders(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing any other commits."""
        folders = (
            folder
            for batch_id in batch_ids
            for folder in self._commits.folders(batch_id).values()
        )
        return self._commits.load(folders).drop(COMMIT_COL)


class SnapshotTable:
    """A table that is fully overwritten by each commit. Readers get the latest version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._commits = CommitLog(spark, path, "snapshot", schema)

    def replace(self, rows: DataFrame, check: Check | None = None) -> DataFrame:
        """Commit ``rows`` as the new snapshot if they pass ``check``, and return the table."""
        self._commits.write(rows, self._commits.next_number(), check)
        return self.read()

    def read(self) -> DataFrame:
        return self._commits.load(list(self._commits.folders().values())[-1:]).drop(
            COMMIT_COL
        )

    def superseded(self) -> list[str]:
        """Return the folders of older snapshots, which can be deleted manually once no reader uses them."""
        return list(self._commits.folders().values())[:-1]


class DailyTable:
    """A date-partitioned table whose partitions are overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        self.date_column = date_column
        self._commits = CommitLog(spark, path, "daily", schema, [date_column])

    def replace_days(self, rows: DataFrame, check: Check | None = None) -> None:
        """Overwrite the date partitions present in ``rows``, leaving all others untouched."""
        self._commits.write(rows, self._commits.next_number(), check)

    def has_commits(self) -> bool:
        return bool(self._commits.folders())

    def read(self) -> DataFrame:
        return self._commits.load(self._current_folders()).drop(COMMIT_COL)

    def superseded(self) -> list[str]:
        """Return the folders of replaced partitions, which can be deleted manually once no reader uses them."""
        return sorted(set(self._day_folders()) - set(self._current_folders()))

    def _day_folders(self) -> list[str]:
        commits = (
            Location(self._commits.spark, folder)
            for folder in self._commits.folders().values()
        )
        return [
            partition
            for commit in commits
            for partition in commit.glob(f"{self.date_column}=*")
        ]

    def _current_folders(self) -> Iterable[str]:
        return {
            folder.rpartition("=")[2]: folder for folder in self._day_folders()
        }.values()


class MergedTable:
    """A merge-on-read table whose write cost scales with the batch size rather than the table size.

    Each batch commits its partial result as a delta (a ``part`` commit), and readers combine the deltas
    with the base (the latest ``fold`` commit) using ``merge``. Every ``fold_every`` batches, the deltas
    are compacted into a new base if they have reached a tenth of the current base's size. This avoids
    rewriting a large base for a few small batches.

    ``merge`` receives rows with their ``commit`` number, and must return the same result whether or not
    some were already merged. If it only combines rows with equal ``keys``, base rows whose keys appear
    in no delta are passed through without being sorted or grouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
        keys: Sequence[str] = (),
    ):
        self._parts = CommitLog(spark, path, "part", schema)
        self._folds = CommitLog(spark, path, "fold", schema)
        self._merge = merge
        self._fold_every = fold_every
        self._keys = keys
        self._bytes: dict[str, int] = {}

    def start_with(self, rows: DataFrame) -> None:
        """Seed the table with its state from before the first batch. A no-op if a base already exists."""
        if not self._folds.folders():
            self._folds.write(rows, _BEFORE_FIRST_BATCH)

    def merge_in(self, delta_df: DataFrame, batch_id: int) -> bool:
        """Commit a batch's result, which must already be merged within the batch. Replaying a batch is a no-op."""
        base_batch_id = max(self._folds.folders(), default=_BEFORE_FIRST_BATCH)
        if batch_id <= base_batch_id:
            return False
        is_new = self._parts.write(delta_df, batch_id)
        if (
            batch_id - base_batch_id
        ) % self._fold_every == 0 and self._is_worth_folding():
            self._folds.write(self.read(), batch_id)
            # Retain the previous base and the deltas after it for in-flight readers.
            self._folds.discard_own(lambda commit_number: commit_number < base_batch_id)
            self._parts.discard_own(
                lambda commit_number: commit_number <= base_batch_id
            )
        return is_new

    def has_batches(self) -> bool:
        """Return whether a stream has written to the table."""
        return any(
            batch_id > _BEFORE_FIRST_BATCH
            for batch_id in (*self._folds.folders(), *self._parts.folders())
        )

    def read(self) -> DataFrame:
        base_paths, delta_paths = self._current_folders()
        delta_df = self._parts.load(delta_paths)
        base_df = self._folds.load(base_paths)
        columns = self._parts.schema.names
        if len(base_paths) + len(delta_paths) <= 1:
            return (base_df if base_paths else delta_df).select(*columns)
        if not (base_paths and self._keys):
            return self._merge(delta_df.unionByName(base_df)).select(*columns)
        key_hash = F.xxhash64(*self._keys).alias("_key")
        delta_keys = LookupTable(delta_df.select(key_hash).distinct(), ["_key"])
        keyed_base_df = base_df.select("*", key_hash)
        merged_df = self._merge(
            delta_df.unionByName(
                delta_keys.join(keyed_base_df, "left_semi").drop("_key")
            )
        )
        return merged_df.select(*columns).union(
            delta_keys.join(keyed_base_df, "left_anti").select(*columns)
        )

    def superseded(self) -> list[str]:
        """Return the folders compacted into a later base, which can be deleted manually once no reader uses them."""
        base_paths, delta_paths = self._current_folders()
        return sorted(
            {*self._folds.folders().values(), *self._parts.folders().values()}
            - {*base_paths, *delta_paths}
        )

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the folder of the latest base, if any, and the folders of the deltas committed after it."""
        base_commits = self._folds.folders()
        base_batch_id = max(base_commits, default=_BEFORE_FIRST_BATCH)
        delta_paths = [
            folder
            for batch_id, folder in self._parts.folders().items()
            if batch_id > base_batch_id
        ]
        return list(base_commits.values())[-1:], delta_paths

    def _is_worth_folding(self) -> bool:
        base_paths, delta_paths = self._current_folders()
        self._bytes = {
            path: self._bytes.get(path) or Location(self._parts.spark, path).size()
            for path in base_paths + delta_paths
        }
        base_bytes, delta_bytes = (
            sum(map(self._bytes.get, paths)) for paths in (base_paths, delta_paths)
        )
        return 10 * delta_bytes >= base_bytes


def make_upsert_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that upserts on ``keys``, keeping the row from the latest commit."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*keys, COMMIT_COL)]
        return df.groupBy(*keys).agg(
            *(F.max_by(name, COMMIT_COL).alias(name) for name in value_columns)
        )

    return merge


def replace_table(rows: DataFrame, path: str, check: Check | None = None) -> DataFrame:
    """Overwrite the :class:`SnapshotTable` at ``path`` with ``rows`` and return the committed snapshot."""
    return SnapshotTable(rows.sparkSession, path, rows.schema).replace(rows, check)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the append, snapshot or daily table at ``path``, falling back to plain Parquet."""
    write_folders = Location(spark, path).glob("*_no=*/write_id=*")
    if not write_folders:
        return spark.read.parquet(path)

    kind = write_folders[0].split("/")[-2].partition("_no=")[0]
    folders_desc = reversed(
        CommitLog(spark, path, kind, StructType()).folders().values()
    )
    latest_data_folder = next(
        (folder for folder in folders_desc if Location(spark, folder).holds_data()),
        None,
    )
    if latest_data_folder is None:
        raise FeedError(f"{path} has no committed files")
    schema = spark.read.parquet(escape_glob(latest_data_folder)).schema
    match kind:
        case "append":
            return AppendTable(spark, path, schema).read()
        case "snapshot":
            return SnapshotTable(spark, path, schema).read()
        case "daily":
            return DailyTable(spark, path, schema, date_column=schema.names[-1]).read()
    raise FeedError(
        f"{path} holds partial results, which only the job that wrote them can merge"
    )
