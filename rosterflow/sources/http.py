"""Fetch a table of URLs in parallel and store the raw responses.

Endpoints may be non-deterministic, so responses are written before any processing
and all downstream steps read the stored copy.
"""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterflow.schemas import BOOLEAN, RESPONSE_SCHEMA, STRING, with_fields
from rosterflow.storage import Location, materialize

#: Takes a request ID, a URL and a timeout in seconds; returns the status and body, or raises.
Endpoint = Callable[[int, str, float], tuple[int, str]]

FETCH_RESPONSE_SCHEMA = with_fields(
    RESPONSE_SCHEMA, timed_out=BOOLEAN, error_text=STRING
)


@dataclass(frozen=True)
class FetchLimits:
    """Request limits. At most ``tasks * calls_per_task`` requests run concurrently across the cluster.

    Responses are written after about ``calls_per_file`` requests per task, which bounds the number of
    requests repeated after an executor is lost or the job is stopped.
    """

    timeout_seconds: float = 10.0
    tasks: int = 8
    calls_per_task: int = 4
    calls_per_file: int = 250_000


def http_get(request_id: int, url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` and return the status and body, even for HTTP errors. The timeout also covers reading the body."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url}")
    deadline = time.monotonic() + timeout
    request = urllib.request.Request(url, headers={"X-Request-Id": str(request_id)})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from error
        raise
    with response:
        body = bytearray()
        while chunk := response.read1(1 << 16):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete reply within {timeout} seconds")
    try:
        return response.status, body.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
    except LookupError:
        return response.status, body.decode("utf-8", errors="replace")


def fetch_and_store(
    requests: DataFrame,
    path: str,
    endpoint: Endpoint = http_get,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Fetch the ``url`` of each ``request_id`` with no response under ``path`` yet, and return all responses.

    A failed request is stored with a null status and doesn't fail the job. A retried task
    repeats its requests, but only one attempt's output is committed.
    """
    spark = requests.sparkSession
    pending_df = requests.select("request_id", "url")
    if Location(spark, path).holds_data():
        pending_df = pending_df.join(
            read_stored_responses(spark, path), "request_id", "left_anti"
        )
    for batch_df in _split_into_batches(
        pending_df, limits.tasks * limits.calls_per_file
    ):
        responses = batch_df.repartition(limits.tasks, "request_id").mapInArrow(
            _make_partition_fetcher(endpoint, limits), FETCH_RESPONSE_SCHEMA
        )
        responses.write.mode("append").parquet(path)
    return read_stored_responses(spark, path)


def read_stored_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_RESPONSE_SCHEMA).parquet(path)


def _split_into_batches(requests: DataFrame, batch_size: int) -> list[DataFrame]:
    """Split the requests into batches of about ``batch_size``, each readable without scanning the others."""
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches <= 1:
        return [requests]
    batched_df = requests.withColumn(
        "wave", F.pmod(F.xxhash64("request_id"), F.lit(num_batches))
    )
    stored_df = materialize(
        batched_df.hint("rebalance", "wave"), "pending-requests", partition_by=["wave"]
    )
    return [
        stored_df.where(F.col("wave") == batch_index).drop("wave")
        for batch_index in range(num_batches)
    ]


def _make_partition_fetcher(
    endpoint: Endpoint, limits: FetchLimits
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function for executors. It references nothing in this package except ``endpoint``."""
    schema = to_arrow_schema(FETCH_RESPONSE_SCHEMA)
    timeout = limits.timeout_seconds
    num_threads = limits.calls_per_task
    responses_per_batch = 1000

    def fetch_one(request_id: int, url: str) -> tuple:
        try:
            status, body = endpoint(request_id, url, timeout)
            error_fields = False, None
        except Exception as error:
            status = body = None
            error_fields = (
                isinstance(error, TimeoutError),
                f"{type(error).__name__}: {error}",
            )
        return request_id, url, status, body, time.time_ns() // 1000, *error_fields

    def fetch_many(requests: list[tuple[int, str]]) -> list[tuple]:
        return [fetch_one(*request) for request in requests]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, responses_per_batch):
                    requests = list(
                        zip(
                            *batch.slice(offset, responses_per_batch)
                            .to_pydict()
                            .values()
                        )
                    )
                    responses_by_thread = pool.map(
                        fetch_many,
                        (requests[i::num_threads] for i in range(num_threads)),
                    )
                    responses = [
                        response
                        for thread_responses in responses_by_thread
                        for response in thread_responses
                    ]
                    yield pa.record_batch(
                        [list(column) for column in zip(*responses)], schema=schema
                    )

    return fetch_partition
