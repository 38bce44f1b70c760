"""Reference SQL that defines each query's result independently of its Spark implementation.

Each package stores its statements in ``sql/NAME.sql``, where NAME is the query's function name.
They run on DuckDB against views of the raw tables and assume the default rules. A ``-- uses: a, b``
line includes other statements as CTEs with those names. The tests compare each query against its
reference statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        if statement_name in sql_by_name:
            return
        paths = list(_PACKAGE_DIR.glob(f"*/sql/{statement_name}.sql"))
        if len(paths) != 1:
            raise LookupError(
                f"Expected one statement named {statement_name}, found {len(paths)}"
            )
        sql = paths[0].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(","):
                load_with_dependencies(dependency.strip())
        sql_by_name[statement_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
