"""Independent DuckDB SQL reference implementations that the tests compare query results against.

``sql/<query>.sql`` defines a query's expected result over the input tables, and ``sql/shared/`` holds CTEs
shared by several queries. The directive ``-- uses: a, b=c`` includes file ``a`` as a CTE,
and file ``c`` under the alias ``b``. The first definition of a name applies to the whole statement.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in (Path(__file__).parent / "sql").rglob("*.sql")}


def get_query_sql(name: str) -> str | None:
    """Return a self-contained SELECT for the query ``name``, or None if it has no reference SQL."""
    if name not in SQL_FILES:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_stem: str) -> None:
        sql = SQL_FILES[file_stem].read_text(encoding="utf-8")
        dependencies = " ".join(re.findall(r"^-- uses: (.*)", sql, re.MULTILINE))
        for dependency_name, dependency_stem in re.findall(
            r"(\w+)=?(\w*)", dependencies
        ):
            if dependency_name not in ctes:
                add_cte(dependency_name, dependency_stem or dependency_name)
        ctes[cte_name] = sql

    add_cte("result", name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
