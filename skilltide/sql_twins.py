"""DuckDB SQL reference implementations for every query with an exact result.

Each reference file is named after its query and lives in the ``sql`` directory of that query's package. It
defines the expected result without regard for scalability, and tests compare the Spark job's output against
it. A line such as ``-- uses: trends_silver_load`` declares dependencies on other files, included as CTEs.
"""

import re
from pathlib import Path

REFERENCE_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_reference_sql(query_name: str) -> str:
    """Build a self-contained SQL statement from a reference query and its dependencies.

    It requires a DuckDB session in UTC with the input tables registered by name.
    """
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = REFERENCE_SQL_FILES[name].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses:(.*)", sql, re.MULTILINE)
        ).split():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[name] = sql

    add_cte(query_name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {query_name}"
    )
