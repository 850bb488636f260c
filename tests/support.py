"""Test data builders and result comparison helpers. All personal data in these tests is synthetic."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.schemas import ENVELOPE_SCHEMA, LANDED_SCHEMA
from rosterflow.sources.brokers import DEFAULT_TOPIC, FolderBroker

START_TIME = datetime(2025, 5, 1, tzinfo=timezone.utc)

USER = {
    "name": {"title": "Dr", "first": "Zoë", "last": "Example"},
    "gender": "female",
    "dob": {"age": 42},
    "location": {
        "street": {"number": 17, "name": "Mill Lane"},
        "city": "Testville",
        "country": "Nowhere",
        "postcode": 12345,
        "coordinates": {"latitude": "-12.3456", "longitude": "-179.9999"},
    },
    "email": "zoe@example.com",
    "phone": "555-0100",
    "login": {"username": "user1"},
    "registered": {"date": "2010-03-04T05:06:07.891Z"},
    "picture": {"large": "https://example.com/p/1.jpg"},
}

PROFILE = {
    "full_name": "Dr. Zoë Example",
    "gender": "female",
    "age": 42,
    "address": "17, Mill Lane",
    "city": "Testville",
    "email": "zoe@example.com",
    "phone": "555-0100",
    "nation": "Nowhere",
    "username": "user1",
    "registered_date": "2010-03-04T05:06:07.891Z",
    "zip": 173447602773428053556316684567667297915,
    "latitude": -12.3456,
    "longitude": -179.9999,
    "picture": "https://example.com/p/1.jpg",
}

LOSSLESS_PROFILE = PROFILE | {
    "registered_date": datetime(2010, 3, 4, 5, 6, 7, 891000, timezone.utc),
    "zip": str(PROFILE["zip"]),
}


def timestamp_at(**since_start) -> datetime:
    return START_TIME + timedelta(**since_start)


def make_profile_bytes(**changes) -> bytes:
    return json.dumps(PROFILE | changes).encode()


def make_response(
    request_id: int, *results, status: int | None = 200, **changes
) -> dict:
    body = json.dumps({"results": list(results)})
    row = {
        "request_id": request_id,
        "url": "https://api.example",
        "status": status,
        "body": body,
        "received_at": START_TIME,
    }
    return row | changes


def make_message(
    offset: int,
    value: bytes | str | None,
    time: datetime = START_TIME,
    partition: int = 0,
    **changes,
) -> dict:
    return {
        "topic": DEFAULT_TOPIC,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": time,
        "msg_time_type": 0,
    } | changes


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_messages_df(
    spark: SparkSession, values: Iterable[bytes | str | None]
) -> DataFrame:
    return make_df(
        spark,
        (make_message(offset, value) for offset, value in enumerate(values)),
        ENVELOPE_SCHEMA,
    )


def landed_rows(rows: Iterable[Mapping]) -> list[dict]:
    return [
        {"record_id": record_id, "landed_at": START_TIME, **row}
        for record_id, row in enumerate(rows)
    ]


def make_landed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, landed_rows(rows), LANDED_SCHEMA)


def collect_dicts(rows: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return _cast_timestamps_to_utc(
        (rows.orderBy(*order_by) if order_by else rows).toArrow()
    ).to_pylist()


def collect_row_counts(rows: DataFrame) -> Counter:
    return Counter(tuple(row.values()) for row in collect_dicts(rows))


def column(rows: DataFrame, name: str, order_by: str = "msg_offset") -> list:
    return [row[name] for row in collect_dicts(rows, order_by)]


class ParquetSourceDir:
    """A source directory to which Parquet files are added one at a time."""

    def __init__(self, path: Path, schema: StructType):
        path.mkdir(parents=True)
        self.path = str(path)
        self.schema = schema
        self._numbers = count()

    def deliver(self, *rows: Mapping) -> Path:
        """Atomically add a file with a strictly later modification time than the previous files."""
        file_index = next(self._numbers)
        temp_path = Path(self.path) / f".{file_index}"
        pq.write_table(make_arrow_table(rows, self.schema), temp_path)
        os.utime(temp_path, (timestamp_at(seconds=file_index).timestamp(),) * 2)
        return temp_path.rename(temp_path.with_name(f"{file_index:04d}.parquet"))


class Topic(ParquetSourceDir):
    def __init__(self, spark: SparkSession, path: Path):
        super().__init__(path, ENVELOPE_SCHEMA)
        self.spark = spark
        self.broker = FolderBroker(self.path)

    def stream(self) -> DataFrame:
        return self.broker.subscribe(self.spark, [DEFAULT_TOPIC])


def simulate_crash_before_last_commit(checkpoint_dir: Path | str) -> None:
    """Delete the checkpoint's latest commit, as if the job crashed after writing a batch but before committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_task_share(rows: DataFrame) -> float:
    """Measure skew as the fraction of rows output by the largest task of the final stage."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = Counter(
            row["task"]
            for row in collect_dicts(rows.withColumn("task", F.spark_partition_id()))
        )
    return max(rows_per_task.values()) / rows_per_task.total()


def get_input_paths(rows: DataFrame) -> list[Path]:
    return [Path(unquote(urlsplit(file).path)) for file in rows.inputFiles()]


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and floating-point rounding."""
    actual = _cast_timestamps_to_utc(result_df.toArrow())
    expected = _cast_timestamps_to_utc(run_sql(query, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\n\nexpected\n{expected.schema}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"got {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )


def _sort_key(row: dict) -> tuple[str, str]:
    floats = [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]
    return repr(
        [0.0 if isinstance(value, float) else value for value in row.values()]
    ), repr(floats)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
