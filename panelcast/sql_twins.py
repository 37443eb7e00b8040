"""DuckDB SQL equivalents of the jobs, for validating their output on data that fits on one machine.

Each query is in a ``sql`` folder next to the code it mirrors and is named after its result. It reads the input
tables as views, and the queries listed in its ``-- uses:`` line as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_equivalent(name: str) -> bool:
    """Return whether the named job has an equivalent SQL query."""
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Return a self-contained query for the named result, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
