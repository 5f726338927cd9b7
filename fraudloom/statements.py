"""Load the reference SQL that defines the expected result of each Spark query.

The `.sql` files are written for DuckDB in the UTC time zone, over views named after the source
tables. They favour readability over speed, and the tests compare each Spark query with its
reference SQL. A `-- uses: a, b` line makes `a.sql` and `b.sql` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of all `.sql` files in the package, keyed by file stem."""
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def load_sql_statement(name: str) -> str:
    """Load `<name>.sql` with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
