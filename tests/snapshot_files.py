"""Helpers that write SQLite and CSV input files for loader tests."""

import sqlite3
from contextlib import closing
from pathlib import Path

from placelake import schemas


def write_sqlite(path: Path, **tables: tuple[list[str], list[dict]]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as connection, connection:
        for name, (columns, rows) in tables.items():
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            values = [[row.get(column) for column in columns] for row in rows]
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})", values
            )
    return str(path)


def write_snapshot(
    path: Path, entity_rows: list[dict], retired_rows: list[dict]
) -> str:
    return write_sqlite(
        path,
        entity=(schemas.ENTITY_COLUMNS, entity_rows),
        old_entity=(schemas.RETIRED_COLUMNS, retired_rows),
    )


def write_catalogue(path: Path, inputs: dict[str, list[dict]]) -> str:
    """Write the catalogue inputs to SQLite, with a junction table for each relationship."""
    registers = {
        name: (
            columns,
            [
                row | {name: row["code"]}
                for row in inputs["cat_register"]
                if row["register_name"] == name
            ],
        )
        for name, columns in schemas.REGISTER_COLUMNS.items()
    }
    themes = [
        row | {"theme": theme}
        for row in inputs["cat_dataset"]
        for theme in row["themes"] or []
    ]
    endpoints = [
        row | {"endpoint": endpoint}
        for row in inputs["cat_resource"]
        for endpoint in row["endpoints"] or []
    ]
    return write_sqlite(
        path,
        **registers,
        dataset=(schemas.RAW_DATASET_COLUMNS, inputs["cat_dataset"]),
        dataset_theme=(["dataset", "theme"], themes),
        source=(["source", "endpoint", "organisation"], inputs["cat_source"]),
        source_pipeline=(
            ["source", "pipeline"],
            [
                row | {"pipeline": row["dataset"]}
                for row in inputs["cat_source_dataset"]
            ],
        ),
        resource=(["resource", *schemas.DATES], inputs["cat_resource"]),
        resource_endpoint=(["resource", "endpoint"], endpoints),
        log=(["endpoint", "entry_date"], inputs["cat_log"]),
        lookup=(schemas.LOOKUP_COLUMNS[1:], inputs["cat_lookup"]),
    )


def write_specification(folder: Path, *datasets: str) -> str:
    (folder / "dataset.csv").write_text(
        "dataset,collection\n" + "".join(f"{name},things\n" for name in datasets)
    )
    return str(folder)
