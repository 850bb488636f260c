"""Compact the small files of a landing table into large files partitioned by date."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.errors import CountMismatchError
from rosterflow.functions.constants import nested_literal
from rosterflow.functions.instants import utc_date
from rosterflow.sinks.commits import DailyTable
from rosterflow.storage import Location, discarding_scratch, new_scratch_path, write_new

TARGET_FILE_BYTES = 128 << 20

_SAMPLE_ROWS = 100_000


class Compactor:
    """Compacts the unpartitioned, append-only Parquet directory ``source`` into a daily table at ``target``.

    :meth:`read` serves the source files until a compaction has passed row count validation and been
    committed, and the compacted files afterwards, never both. The source is not modified. Rows appended
    to it later become visible after the next run, which rewrites only the partitions with new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        time_column: str = "landed_at",
        date_column: str = "landed_date",
    ):
        self.spark = spark
        self.source = Location(spark, source)
        self.rows = spark.read.parquet(source).withColumn(
            date_column, utc_date(time_column)
        )
        self.table = DailyTable(spark, target, self.rows.schema, date_column)

    def run(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Rewrite each changed partition as the fewest files of about ``file_bytes`` and return the table."""
        source_counts = self._rows_by_day(self.rows)
        target_counts = (
            self._rows_by_day(self.table.read()) if self.table.has_commits() else {}
        )
        changed_counts = {
            day: count
            for day, count in source_counts.items()
            if count != target_counts.get(day)
        }
        if days_missing_rows := sorted(
            day
            for day, count in changed_counts.items()
            if count < target_counts.get(day, 0)
        ):
            raise CountMismatchError(
                f"{self.source.path} has lost rows of {', '.join(days_missing_rows)} since they were compacted"
            )

        def validate_row_counts(written_df: DataFrame) -> None:
            if self._rows_by_day(written_df) != changed_counts:
                raise CountMismatchError(
                    f"the compaction of {self.source.path} doesn't have the rows that it should"
                )

        if changed_counts:
            bytes_per_row = self._row_bytes(
                sum(source_counts.values()), max(changed_counts.values()), file_bytes
            )
            self.table.replace_days(
                self._dealt_to_files(changed_counts, file_bytes / bytes_per_row),
                check=validate_row_counts,
            )
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read() if self.table.has_commits() else self.rows

    def _day(self) -> Column:
        return F.coalesce(
            F.col(self.table.date_column).cast("string"), F.lit("undated")
        )

    def _rows_by_day(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self._day()).count().collect())

    def _dealt_to_files(
        self, counts_by_day: dict[str, int], rows_per_file: float
    ) -> DataFrame:
        """Return the rows for the given days, repartitioned so that each task writes whole files.

        Files are numbered across all days and assigned to tasks round-robin, so a large day is spread over
        as many tasks as it has files, and no task gets two files for the same day.
        """
        file_counts = [
            math.ceil(count / rows_per_file) for count in counts_by_day.values()
        ]
        first_file_and_count = dict(
            zip(counts_by_day, zip(accumulate(file_counts, initial=0), file_counts))
        )
        file_range = nested_literal(first_file_and_count, "map<string,array<int>>")[
            self._day()
        ]
        file_no = file_range[0] + F.pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"), file_range[1]
        )

        min_files = math.ceil(sum(counts_by_day.values()) / rows_per_file)
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, min_files, *file_counts
        )
        return (
            self.rows.withColumn("_file_no", file_no)
            .dropna(subset="_file_no")
            .repartitionById(num_partitions, "_file_no")
        )

    def _row_bytes(
        self, total_rows: int, max_daily_rows: int, file_bytes: int
    ) -> float:
        """Estimate the bytes per row in a compacted file.

        Small files greatly inflate the estimate, so a sample file is measured if a day could exceed ``file_bytes``.
        """
        upper_bound = self.source.size() / total_rows
        if max_daily_rows * upper_bound <= file_bytes:
            return upper_bound
        with discarding_scratch():
            sample_path = new_scratch_path(self.spark, "compaction-trial")
            sample_df = write_new(
                self.rows.sample(
                    min(1.0, _SAMPLE_ROWS / total_rows), seed=1
                ).repartition(1),
                sample_path,
            )
            return Location(self.spark, sample_path).size() / sample_df.count()
