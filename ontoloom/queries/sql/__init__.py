"""Reference SQL (DuckDB) that the tests compare query results against, one file per query.

A statement references the input tables by name, and may reference any other statement the same way. The statements
in ``shared/`` exist only as dependencies of others.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query_sql(name: str) -> str:
    """Build the SQL for a query, including its dependencies as common table expressions."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:from|join) (\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} as (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "with recursive " + ",\n".join(ctes.values()) + f"\nselect * from {name}"
