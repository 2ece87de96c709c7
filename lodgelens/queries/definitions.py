"""Reference definitions of the queries, written as plain DuckDB SQL in ``sql/``.

The statements favour clarity over performance, and the tests validate the Spark queries against
them. A file whose first line is ``-- uses: a, b`` may read the results of ``a.sql`` and ``b.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {
        entry.name[:-4] for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    }


def load_sql_definition(name: str) -> str:
    """Load a definition as one statement over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
