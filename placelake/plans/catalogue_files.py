"""Export the catalogue as pipe-delimited extracts, and load it from them."""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.operators.catalogue import Catalogue, catalogue_tables
from placelake.operators.decisions import ZERO_BYTES
from placelake.operators.normalise import force_null_non_key
from placelake.plans.catalogue_load import prune_datasets, publish_tables
from placelake.runtime import (
    run_concurrently,
    create_scratch_folder,
    short_lived_scratch,
    union_all,
)
from placelake.schemas import CATALOGUE_TABLES, LOADED_CATALOGUE_TABLES
from placelake.sinks.pipe_csv import extract_path, write_pipe_csv
from placelake.sinks.target import Target
from placelake.sources.pipe_csv import (
    ExtractFile,
    get_extract_state,
    find_extract_files,
    read_extract_files,
)
from placelake.sources.specification import scan_specification
from placelake.sources.sqlite import read_catalogue_snapshot

ALL_EXTRACTS = tuple(CATALOGUE_TABLES)


def export_catalogue_extracts(
    catalogue: Catalogue, folder: str, tables: Sequence[str] = ALL_EXTRACTS
) -> None:
    """Write an ``exported_<table>`` extract for each of ``tables`` (all eight by default)."""
    derived_tables = catalogue_tables(catalogue)
    export_tasks = [
        partial(write_pipe_csv, derived_tables[name], folder, name) for name in tables
    ]
    run_concurrently(catalogue.dataset.sparkSession, export_tasks)


def _find_extract_files(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, list[ExtractFile]]:
    """Return the files of each extract (a folder or a single ``.csv`` file). Raise if any extract is missing."""
    folder = folder.rstrip("/")
    files = find_extract_files(spark, folder)
    patterns = {
        name: re.compile(re.escape(extract_path(folder, name)) + r"(/|\.csv\Z)")
        for name in tables
    }
    files_by_table = {
        name: [file for file in files if pattern.match(file.path)]
        for name, pattern in patterns.items()
    }
    if missing := [name for name in files_by_table if not files_by_table[name]]:
        raise FileNotFoundError(f"{folder} has no extract of {', '.join(missing)}")
    return files_by_table


def describe_catalogue_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each extract back and return its header and its row, null cell and character counts."""

    def profile_extract(name: str, files: list[ExtractFile]) -> DataFrame:
        columns = files[0].columns
        lengths = F.array(*map(F.length, columns)).cast("array<long>")
        metrics = {
            "row_count": F.lit(1),
            "null_cells": len(columns) - F.size(F.array_compact(lengths)),
            "characters": F.aggregate(
                F.array_compact(lengths), F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        }
        return read_extract_files(spark, files, columns).agg(
            F.lit(name).alias("extract_name"),
            F.lit("|".join(columns)).alias("header"),
            *(
                F.coalesce(F.sum(expr), F.lit(0)).alias(metric)
                for metric, expr in metrics.items()
            ),
        )

    return union_all(
        profile_extract(name, files)
        for name, files in _find_extract_files(spark, folder, ALL_EXTRACTS).items()
    )


def load_catalogue_extracts(
    folder: str,
    specification: DataFrame,
    target: Target,
    tables: Sequence[str] = LOADED_CATALOGUE_TABLES,
    allow_empty: bool = False,
    expected: Sequence[str] = ALL_EXTRACTS,
) -> None:
    """Publish the catalogue from extracts, and then prune entities.

    Nothing is modified unless all ``expected`` extracts exist. A header-only extract truncates its table; a zero-byte
    extract leaves it unchanged.
    """
    files_by_table = _find_extract_files(target.spark, folder, expected)

    def read_typed_extract(name: str) -> DataFrame:
        schema = CATALOGUE_TABLES[name]
        df = force_null_non_key(
            read_extract_files(target.spark, files_by_table[name], schema.names), name
        )
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    dfs = {
        name: read_typed_extract(name)
        for name in tables
        if get_extract_state(files_by_table[name]) != ZERO_BYTES
    }
    publish_tables(dfs, target)
    prune_datasets(target.entity, specification, allow_empty)


@short_lived_scratch()
def export_and_load_catalogue(
    catalogue: Catalogue,
    specification: DataFrame,
    target: Target,
    tables: Sequence[str] = LOADED_CATALOGUE_TABLES,
    allow_empty: bool = False,
) -> None:
    """Stage the catalogue as extracts before loading it, so that no table changes unless all can be derived."""
    folder = create_scratch_folder(target.spark, "extracts")
    export_catalogue_extracts(catalogue, folder, tables)
    load_catalogue_extracts(
        folder, specification, target, tables, allow_empty, expected=tables
    )


def load_catalogue_file(
    path: str,
    specification_folder: str,
    target: Target,
    extracts_folder: str,
    tables: Sequence[str] = LOADED_CATALOGUE_TABLES,
    allow_empty: bool = False,
    on_exported: Callable[[str], None] | None = None,
) -> None:
    """Export a SQLite catalogue snapshot to eight extracts, then load the served tables from them.

    Each run exports into a new folder under ``extracts_folder``. ``on_exported`` is called with that folder before
    anything is loaded, for example to archive or validate the extracts.
    """
    specification = scan_specification(target.spark, specification_folder)
    folder = f"{extracts_folder}/run-{uuid.uuid4().hex}"
    export_catalogue_extracts(read_catalogue_snapshot(target.spark, path), folder)
    if on_exported:
        on_exported(folder)
    load_catalogue_extracts(folder, specification, target, tables, allow_empty)
