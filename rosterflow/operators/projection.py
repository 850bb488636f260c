"""Projections that prevent expensive expressions from being evaluated more than once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(
    df: DataFrame, keep: Sequence[str], computed: Sequence[Column]
) -> DataFrame:
    """Select the ``keep`` columns and the aliased ``computed`` expressions, evaluating each once per row.

    Catalyst pushes a downstream filter through a plain projection by inlining the expressions it uses,
    which would reparse a JSON string for every field tested. It doesn't push through a generator,
    and this one yields exactly one row. Filters on the ``keep`` columns are still pushed down to the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def with_columns_once(df: DataFrame, computed: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns using :func:`select_once`. Use this when many expressions follow a decoding step.

    All columns pass through the generator, so Spark's codegen emits a separate Java method for it. Sharing a
    method with the decoding step would exceed the JVM's 8 KB limit for JIT compilation.
    """
    columns = {name: F.col(name) for name in df.columns} | dict(computed)
    return select_once(df, (), [column.alias(name) for name, column in columns.items()])
