"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from placelake.schemas import INPUTS

SQUARE = "POLYGON((0 0,4 0,4 4,0 4,0 0))"
BOW_TIE = "POLYGON((0 0,4 4,4 0,0 4,0 0))"


def arrow_input(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[table_name]))


def input_frame(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_input(table_name, rows), INPUTS[table_name])


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, using an empty table for any that are omitted."""
    for table_name in INPUTS:
        pq.write_table(
            arrow_input(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def entity(snapshot: str, edition: int, entity_id: int, **overrides) -> dict:
    return {
        "snapshot": snapshot,
        "edition": edition,
        "entity": entity_id,
        "dataset": snapshot,
        **overrides,
    }


def retired(
    snapshot: str,
    edition: int,
    old_entity: str,
    successor: str | None = None,
    **overrides,
) -> dict:
    return {
        "snapshot": snapshot,
        "edition": edition,
        "old_entity": old_entity,
        "entity": successor,
        **overrides,
    }


def specified(*datasets: str) -> list[dict]:
    return [{"dataset": name, "collection": "things"} for name in datasets]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUTS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts, expected_counts = (
        Counter(zip(*(table[name].to_pylist() for name in df.columns)))
        for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def inject_task_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return the same rows, but fail any task that evaluates a row where ``column`` equals ``value``."""
    failing_expr = F.when(
        F.col(column) == value, F.raise_error("planned failure")
    ).otherwise(F.col(column))
    return df.repartition(2).withColumn(column, failing_expr)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )
