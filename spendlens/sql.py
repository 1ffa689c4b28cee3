"""Reference DuckDB queries that define each job's expected output, written for clarity rather than scale.

The files live in the ``sql`` directories next to the jobs. Each contains one ``SELECT`` over the input
tables, and a ``-- uses: a, b`` line declares other files that it references as tables. The tests
compare each job's output with the query of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in files(__package__).joinpath(package, "sql").iterdir()
    if file.name.endswith(".sql")
}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def load_definitions(name: str) -> dict[str, str]:
    """Return the SQL of the named query and its transitive dependencies, in topological order."""
    sql_text = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions = {}
    if uses_match := re.search(r"^-- uses: (.+)$", sql_text, re.MULTILINE):
        for dependency in uses_match.group(1).split(", "):
            definitions |= load_definitions(dependency)
    return definitions | {name: sql_text}


def statement(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_text})"
        for cte_name, sql_text in load_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
