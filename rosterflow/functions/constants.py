"""Literal columns built from Python lists and dicts."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Return ``value`` as a single nested-type literal. ``F.lit`` would build an expression for every element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
