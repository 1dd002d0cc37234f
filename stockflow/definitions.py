"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per query. They are written for clarity
rather than performance, and the tests compare every query with its reference SQL. A statement may use
the views in ``shared_views.sql``. These read from ``stock_history`` unless the statement's first line
is ``-- history: <another table or view>``.
"""

import re
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def with_shared_views(statement: str, history_table: str = "stock_history") -> str:
    """Prepend the shared views, defined over ``history_table`` unless a ``-- history:`` header overrides it."""
    views_template = Template(
        (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    )
    header_match = re.match(r"-- history: (\w+)", statement)
    return (
        views_template.substitute(
            history=header_match[1] if header_match else history_table
        )
        + f"SELECT * FROM (\n{statement})"
    )


def load_sql_definitions() -> dict[str, str]:
    """Map each query name to its reference SQL, including the shared views. Tables are referenced by name."""
    sql_paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_views(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
