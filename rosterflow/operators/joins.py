"""Skew-tolerant joins that stay balanced even when a single key accounts for most rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from rosterflow.schemas import BINARY, STRING

BROADCAST_BYTES_SETTING = "spark.rosterflow.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.rosterflow.hotKeyRows"

_SAMPLES_PER_HOT_KEY = 50
# Any key beyond this limit has less than 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096
_STREAM_SALTS = 16
_SALT_COL = "_salt"


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count at which a key is too large for a single task."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, "250000"))


def can_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated size fits the broadcast limit. Nested values are sized as JSON."""
    max_bytes = int(table.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))
    varlen_columns = [
        F.col(f.name) for f in table.schema if f.dataType in (STRING, BINARY)
    ]
    nested_columns = [
        F.to_json(f.name)
        for f in table.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    lengths = [
        F.coalesce(F.octet_length(value), F.lit(0))
        for value in varlen_columns + nested_columns
    ]
    row_bytes = sum(lengths, F.lit(8 * (len(table.columns) + 1)).cast("bigint"))
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


class LookupTable:
    """A table with at most one row per key. Its size is estimated once and reused for every join."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.is_small = can_broadcast(table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small and a salted join otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to spread them across tasks.

    Hot keys, including null, are detected by sampling, and only their rows in ``table`` are replicated.
    Sampling affects load balancing but never the result. Streams cannot be sampled, so all their keys
    get a small, fixed number of salts. The salt comes from the input partition ID, which also splits
    identical rows and is stable across task retries. ``sample`` is an optional, cheaper source of the
    same keys.
    """
    if df.isStreaming:
        salt_count = F.lit(_STREAM_SALTS)
    else:
        salt_count = _estimate_salt_counts(
            df if sample is None else sample, keys, get_hot_key_threshold(df)
        )
    return _join_with_salts(df, table, keys, how, salt_count, F.spark_partition_id())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Perform a salted inner join where both sides have duplicate join keys.

    Output grows quadratically with the rows per key, so the hot key threshold is much lower than in
    :func:`salted_join`. The salt comes from ``row_id`` because a hot key's rows may all be in one partition.
    """
    salt_count = _estimate_salt_counts(
        left, keys, math.isqrt(get_hot_key_threshold(left))
    )
    return _join_with_salts(left, right, keys, "inner", salt_count, F.hash(row_id))


def _join_with_salts(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_count: Column | None,
    salt_source: Column,
) -> DataFrame:
    if salt_count is None:
        return df.join(table, list(keys), how)
    salted = df.withColumn(_SALT_COL, F.pmod(salt_source, salt_count))
    replicated = table.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_key_threshold: int
) -> Column | None:
    """Return the salt count for each row's key, or None if no key is estimated to reach ``hot_key_threshold`` rows."""
    # Cast the keys to their types in ``df`` so that both sides of the join produce the same hash.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    key_counts = (
        df.select(*keys).sample(fraction, seed=1).groupBy(key_hash.alias("key")).count()
    )
    top_keys = (
        key_counts.where(F.col("count") >= fraction * hot_key_threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_key_hashes = [row.key for row in top_keys.collect()]
    if not hot_key_hashes:
        return None
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.when(
        key_hash.isin(hot_key_hashes), min(4 * shuffle_partitions, _MAX_SALTS)
    ).otherwise(1)
