"""Tests for Arrow batch memory usage. All text is synthetic."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterflow.llm.batches import split_batches_by_size, map_batches

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    """Return a new session whose configuration is isolated from other tests."""
    return spark.newSession()


def get_text_lengths_by_batch(spark, n_rows, text_length):
    """Return the text lengths in each batch that a worker receives."""

    def get_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    df = spark.range(n_rows, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), text_length, "x").alias("text")
    )
    return [
        row.lengths
        for row in map_batches(df, get_lengths, "lengths array<long>").collect()
    ]


def test_limits_batch_bytes_for_long_texts(session):
    batches = get_text_lengths_by_batch(session, 300, 100_000)
    assert sum(batches, []) == [100_000] * 300
    assert max(map(sum, batches)) <= (4 << 20) + 100_000


def test_does_not_split_text_exceeding_batch_limit(session):
    assert get_text_lengths_by_batch(session, 2, 5 << 20) == [[5 << 20]] * 2


def test_respects_configured_batch_size(session):
    session.conf.set(MAX_BATCH_BYTES_CONF, "64m")
    assert get_text_lengths_by_batch(session, 100, 100_000) == [[100_000] * 100]


def test_releases_unused_memory_after_each_batch(monkeypatch):
    batch = pa.record_batch({"text": ["ab", "cd"]})
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [
        pool.release_unused.call_count
        for _ in split_batches_by_size([batch, batch], "text", 2)
    ] == [0, 0, 1, 1]
    assert pool.release_unused.call_count == 2
