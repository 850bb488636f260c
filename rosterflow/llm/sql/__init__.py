"""Independent DuckDB SQL reference queries for some of the plans, written against a view named ``documents``."""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
