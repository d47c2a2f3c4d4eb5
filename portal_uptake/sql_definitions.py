"""Load the reference SQL that defines each report's output independently of the Spark code.

The queries are DuckDB SQL over the raw tables, and the tests compare the reports against them. They are stored in
a ``sql`` folder next to the report code. A file can declare dependencies on other files in its ``-- uses:``
line and query their results as tables.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query for ``name`` from the SQL files in this package and ``extra_folders``."""
    files = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
