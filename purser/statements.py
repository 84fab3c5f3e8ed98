"""Load the reference .sql files stored alongside the queries.

Each file defines a query's expected result in plain DuckDB SQL, without regard for scale, and the
tests compare the two. Within a file, `$name` expands to the named statement as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _files()


def get_sql_statement(name: str) -> str:
    """Return the SQL with dependencies inlined. It expects views named after the input tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    dependencies = template.get_identifiers()
    return template.substitute(
        {dep: f"(\n{get_sql_statement(dep)})" for dep in dependencies}
    )
