"""A Bloom filter stored as a table so that it can scale beyond a single machine.

Each value sets a few bits in a single 64-bit word (a blocked Bloom filter). Building the filter takes one
aggregation, and a membership test takes one join on the word index.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import LookupTable
from rosterflow.schemas import LONG, make_struct
from rosterflow.sinks.commits import SnapshotTable

_WORD_SCHEMA = make_struct(word_no=LONG, bits=LONG, word_count=LONG)
_BITS_SET_PER_VALUE = 7


class BloomFilter:
    """A Bloom filter persisted at ``path``. It stores only bits, never the original values."""

    def __init__(self, spark: SparkSession, path: str):
        words = SnapshotTable(spark, path, _WORD_SCHEMA).read()
        first_row = words.first()
        self._word_count = first_row.word_count if first_row else 1
        self._words = LookupTable(words.select("word_no", "bits"), ["word_no"])

    @classmethod
    def build(
        cls, df: DataFrame, column: str, path: str, bits_per_value: int = 24
    ) -> "BloomFilter":
        """Build and persist a filter for a column. The default size gives a false positive rate of about 0.1%."""
        distinct_count = df.select(F.approx_count_distinct(column)).first()[0]
        word_count = max(1, math.ceil(distinct_count * bits_per_value / 64))
        words = df.groupBy(_word_index(column, word_count).alias("word_no")).agg(
            F.bit_or(_bit_mask(column)).alias("bits")
        )
        SnapshotTable(df.sparkSession, path, _WORD_SCHEMA).replace(
            words.withColumn("word_count", F.lit(word_count).cast("bigint"))
        )
        return cls(df.sparkSession, path)

    def tag(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column``: true if the value may be in the filter, false if it definitely is not."""
        joined = self._words.join(
            df.withColumn("word_no", _word_index(column, self._word_count))
        )
        mask = _bit_mask(column)
        return joined.select(
            *df.columns,
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_column)
        )


def _word_index(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count))


def _bit_mask(column: str) -> Column:
    """Build the value's bit mask, using 6-bit chunks of a second, independent hash as bit positions."""
    hashed = F.xxhash64(F.lit("mask"), column)
    positions = (
        F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_VALUE)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
