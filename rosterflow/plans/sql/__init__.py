"""Independent DuckDB reference queries for the plans, run against views named after the tables.

The tests compare each plan with the SQL file of the same name. ``{{name}}`` in a file expands to the statement in
``name.sql``; files that begin with an underscore are used only as includes.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load the SQL statements in ``sql_dir`` with includes expanded, keyed by file stem."""
    return {
        path.stem: _expand_includes(path) for path in sorted(sql_dir.glob("[!_]*.sql"))
    }


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda include: f"(\n{_expand_includes(_SQL_DIR / f'{include[1]}.sql')})",
        sql,
    )
