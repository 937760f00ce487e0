"""Predefined jobs over a folder of input tables. Each takes ``(spark, data_dir)`` and returns its result.

Jobs that modify served tables write to a new target in scratch space and read their result back from it.
Where a result can be expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference query as an independent check.
"""

import re
from importlib.resources import files


def expected_sql(name: str) -> str:
    """Load the named DuckDB reference query and expand its placeholders."""
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Inline the query named by each ``{{name}}`` as a subquery. ``{{name a=b}}`` also replaces table a with b."""

    def render_subquery(match: re.Match) -> str:
        name, table, replacement = match.groups()
        return (
            "(\n"
            + (
                re.sub(rf"\b{table}\b", replacement, expected_sql(name))
                if table
                else expected_sql(name)
            )
            + ")"
        )

    return re.sub(r"\{\{(\w+)(?: (\w+)=(\w+))?}}", render_subquery, statement)
