"""Reference SQL queries for the job outputs, in the DuckDB dialect.

Each ``sql/<name>.sql`` file is located next to its job's code and defines one relation as simply as possible, without
optimizing for scale. Tests compare job outputs against these queries. A query may reference the input tables and any
other file's relation.
"""

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_statement_names() -> list[str]:
    """Return the names of all relations that have a reference query."""
    return list(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained query for the relation ``name``, with its dependencies as common table expressions."""
    definitions: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in definitions:
                add_cte(dependency)
        definitions[relation] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
