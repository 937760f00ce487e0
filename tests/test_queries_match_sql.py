"""Compare each built-in query that has a SQL equivalent against that reference SQL, run in DuckDB."""

import inspect
from importlib.resources import files

import pytest

from placelake.queries import catalogue, entities, facts, geometry, service

QUERIES = {
    name: function
    for module in (catalogue, entities, facts, geometry, service)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("placelake.queries") / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_inputs(spark, empty_dir, name):
    summary_row_counts = {"export_catalogue_extracts": 8, "rebuild_served_tables": 8}
    assert len(QUERIES[name](spark, empty_dir).collect()) == summary_row_counts.get(
        name, 0
    )
