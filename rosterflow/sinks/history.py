"""An index for looking up a batch's keys in all earlier batches, at a cost that scales with the batch size.

Rows are stored in *sorted runs*, ordered by a numeric sort key (``place``) derived from the lookup key and range
partitioned on it (``section``). A lookup lists only the partitions it needs, and Parquet statistics let it skip
irrelevant row groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.instants import DAY
from rosterflow.functions.numbers import floor_div
from rosterflow.operators.joins import LookupTable
from rosterflow.schemas import LONG, select_fields, with_fields
from rosterflow.sinks.commits import AppendTable, CommitLog
from rosterflow.storage import Location

# Compaction fan-in: the number of batches per level-1 run, and of runs merged into one at the next level.
RUN_LENGTH = 8

_MOST_LISTED_PLACES = 500
_MAX_RANGES = 32
_MAX_LEVELS = 100


@dataclass(frozen=True)
class IndexKey:
    """The lookup column. Timestamps are partitioned by day, and other values into 64 hash ranges."""

    column: str
    is_instant: bool = False

    def place(self) -> Column:
        return (
            F.unix_micros(self.column) if self.is_instant else F.xxhash64(self.column)
        )

    @property
    def section_width(self) -> int:
        return DAY * 1_000_000 if self.is_instant else 1 << 58


class SortedRuns:
    """Numbered sorted runs that share a schema and index key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: IndexKey
    ):
        self.key = key
        self.columns = schema.names
        self.commits = CommitLog(
            spark,
            path,
            "run",
            with_fields(schema, place=LONG, section=LONG),
            ["section"],
        )

    def write(self, rows: DataFrame, number: int) -> None:
        keyed_df = rows.select(*self.columns, self.key.place().alias("place"))
        run_df = keyed_df.withColumn(
            "section", floor_div(F.col("place"), self.key.section_width)
        )
        self.commits.write(
            run_df.hint("rebalance", "place").sortWithinPartitions("section", "place"),
            number,
        )

    def matching(
        self,
        lookup_df: DataFrame,
        run_numbers: Sequence[int],
        unsorted_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return the rows from the given runs and ``unsorted_dfs`` whose sort key matches one in ``lookup_df``."""
        sort_keys_df = lookup_df.select(self.key.place().alias("place")).distinct()
        sort_keys = [
            sort_key
            for (sort_key,) in sort_keys_df.limit(_MOST_LISTED_PLACES + 1).collect()
        ]
        if len(sort_keys) <= _MOST_LISTED_PLACES:
            partitions = {sort_key // self.key.section_width for sort_key in sort_keys}
            key_filter = F.expr(
                f"place IN ({', '.join(f'{sort_key}L' for sort_key in sort_keys) or 'null'})"
            )
            return (
                self._read(run_numbers, partitions, unsorted_dfs)
                .where(key_filter)
                .drop("place")
            )

        partition_col = floor_div(F.col("place"), self.key.section_width)
        key_ranges = (
            sort_keys_df.groupBy(partition_col)
            .agg(F.min("place"), F.max("place"))
            .collect()
        )
        df = self._read(
            run_numbers, {partition for partition, _, _ in key_ranges}, unsorted_dfs
        )
        if len(key_ranges) <= _MAX_RANGES:
            df = df.where(
                " OR ".join(
                    f"place BETWEEN {min_key}L AND {max_key}L"
                    for _, min_key, max_key in key_ranges
                )
            )
        return LookupTable(sort_keys_df, ["place"]).join(df, "left_semi").drop("place")

    def _read(
        self,
        run_numbers: Sequence[int],
        partitions: set[int],
        unsorted_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        partition_glob = f"section={{{','.join(map(str, partitions))}}}"
        runs = (
            Location(self.commits.spark, self.commits.folders(number)[number])
            for number in run_numbers
        )
        stored_df = self.commits.load(
            folder for run in runs for folder in run.glob(partition_glob)
        )
        keyed_dfs = [
            stored_df,
            *(df.withColumn("place", self.key.place()) for df in unsorted_dfs),
        ]
        return reduce(
            DataFrame.union, (df.select(*self.columns, "place") for df in keyed_dfs)
        )


class HistoryIndex:
    """An index over selected columns of an :class:`AppendTable`, used by the stream that appends to it.

    The batches preceding any batch are covered by fewer than ``RUN_LENGTH`` runs per level, given by the digits of
    its batch ID in base ``RUN_LENGTH``, so the table's full commit log is never listed. Runs are written lazily on
    first use. The index is derived entirely from the table and is rebuilt if missing.
    """

    def __init__(
        self, table: AppendTable, path: str, columns: Sequence[str], key: IndexKey
    ):
        self._table = table
        self._runs = SortedRuns(
            table.spark, path, select_fields(table.schema, columns), key
        )

    def matching(self, lookup_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from earlier batches whose key is in ``lookup_df``, plus any hash collisions."""
        if batch_id == 0:
            return self._table.read_batches([]).select(*self._runs.columns)
        run_numbers, start_batch_id = [], 0
        for level in range(batch_id.bit_length(), 0, -1):
            while start_batch_id + RUN_LENGTH**level <= batch_id:
                run_numbers.append(self._run(start_batch_id, level))
                start_batch_id += RUN_LENGTH**level
        return self._runs.matching(
            lookup_df,
            run_numbers,
            [self._table.read_batches(range(start_batch_id, batch_id))],
        )

    def _run(self, first: int, level: int) -> int:
        """Ensure the run of ``RUN_LENGTH ** level`` batches starting at ``first`` exists, and return its number."""
        run_number = first * _MAX_LEVELS + level
        commits = self._runs.commits
        if not commits.folders(run_number):
            batch_ids = range(first, first + RUN_LENGTH**level)
            child_runs = [
                start * _MAX_LEVELS + level - 1
                for start in batch_ids[:: RUN_LENGTH ** (level - 1)]
            ]
            folders = [
                folder
                for child_run in child_runs
                for folder in commits.folders(child_run).values()
            ]
            df = (
                commits.load(folders)
                if len(folders) == len(child_runs)
                else self._table.read_batches(batch_ids)
            )
            self._runs.write(df, run_number)
            commits.discard_own(lambda commit_number: commit_number in child_runs)
        return run_number
