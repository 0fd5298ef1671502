"""Reference DuckDB SQL for the queries. No job runs it; the tests use it to verify Spark's results.

Each `.sql` file is one SELECT over the input tables. A `-- uses: a, b` directive declares dependencies on
other files, whose results it can then reference by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.rglob("sql")))

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(folders: Iterable[Path] = SQL_FOLDERS) -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {file.stem: file for folder in folders for file in folder.glob("*.sql")}


def statement(name: str, folders: Iterable[Path] = SQL_FOLDERS) -> str:
    """Build a self-contained statement from the named file, with its transitive dependencies as CTEs."""
    files = find_sql_files(folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.replace(",", " ").split():
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
