"""Keys, row ids and ordering helpers for documents whose ``doc_id`` may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.joins import salted_join
from rosterflow.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(*parts: Column) -> Column:
    """Return a 128-bit hash of the concatenated parts, which must all be non-null."""
    return F.unhex(
        F.substring(
            F.sha2(F.concat(*(part.cast("binary") for part in parts)), 256), 1, 32
        )
    )


def document_key() -> Column:
    """Hash ``doc_id`` and text together. Duplicate texts with different ids get different keys, avoiding a hot key."""
    return digest(text_or_empty("doc_id"), F.lit(":"), text_or_empty())


def row_key() -> Column:
    """Hash all columns of a document, so that only identical rows share a key."""
    return digest(
        document_key(),
        F.to_json(
            F.struct("*").withField("text", F.isnull("text")),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        ),
    )


def row_id(doc_key: Column, copy_index: Column) -> Column:
    """Build a unique id from a row's :func:`document_key` and its 0-based index among the rows with that key."""
    return digest(doc_key, copy_index.cast("string"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(hash_col: Column, min_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``min_buckets`` equal-width buckets, numbered in hash order."""
    return F.shiftright(hash_col, 64 - max(1, (min_buckets - 1).bit_length()))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    buckets: Sequence[Column],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the group's preceding rows, ordered by ``buckets`` then ``order_cols``.

    Each bucket level subdivides the previous one. A task sorts one innermost bucket at a time, and higher levels see
    only one total per bucket, so groups can be arbitrarily large. ``df`` is read twice.
    """
    bucket_cols = [f"_stretch_{depth}" for depth in range(len(buckets))]
    keys = [*group_cols, *bucket_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols or keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_prefix_sum = F.sum(value).over(running_window) - value
    if not bucket_cols:
        return df.withColumn(output_col, local_prefix_sum)

    input_cols = df.columns
    df = df.withColumns(dict(zip(bucket_cols, buckets, strict=True)))
    bucket_totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    bucket_offsets = with_exclusive_prefix_sum(
        bucket_totals,
        "_carried",
        F.col("_total"),
        group_cols,
        list(map(F.col, bucket_cols[:-1])),
        bucket_cols[-1:],
    )
    joined_df = df.join(
        bucket_offsets.select(*keys, F.col("_carried").alias("_base")), keys
    )
    return joined_df.select(
        *input_cols, (F.col("_base") + local_prefix_sum).alias(output_col)
    )


def assign_row_ids(docs: DataFrame, **columns: Column) -> DataFrame:
    """Return a materialized table with each row's ``columns``, its :func:`row_key` as ``key``, and a unique ``row_id``.

    Rows with the same id and text are numbered in ``copy``, so the ids don't depend on how the input is partitioned.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    keys = [
        row_key().alias("key"),
        document_key().alias("document"),
        F.spark_partition_id().alias("part"),
    ]
    keyed_df = materialize(docs.select(*keys, *aliased_cols), "rows")
    numbered_df = with_exclusive_prefix_sum(
        keyed_df, "copy", F.lit(1), ["document"], [F.struct("key", "part")]
    )
    unique_id = row_id(F.col("document"), F.col("copy"))
    return materialize(
        numbered_df.select("key", "copy", unique_id.alias("row_id"), *columns), "rows"
    )


def join_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each decision to the ``docs`` row whose :func:`row_key` matches its ``key``, added as a ``document`` struct."""
    distinct_docs = docs.select(
        row_key().alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return salted_join(decisions, distinct_docs, ["key"], "inner")
