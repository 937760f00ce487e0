from dataclasses import replace
from pathlib import Path

import pytest

from placelake.operators.catalogue import catalogue_tables
from placelake.plans.catalogue_files import (
    export_catalogue_extracts,
    load_catalogue_extracts,
    load_catalogue_file,
)
from placelake.queries import catalogue as queries
from placelake.schemas import CATALOGUE_TABLES, LOADED_CATALOGUE_TABLES
from placelake.sources.parquet import read_catalogue
from tests.awkward import generate_edge_case_tables
from tests.snapshot_files import write_catalogue, write_specification
from tests.support import input_frame, collect_sorted_rows, specified


@pytest.fixture(scope="module")
def catalogue(spark, awkward_dir):
    return read_catalogue(spark, awkward_dir)


@pytest.fixture(scope="module")
def derived(catalogue):
    return {
        name: collect_sorted_rows(df)
        for name, df in catalogue_tables(catalogue).items()
    }


@pytest.fixture
def specification(spark):
    return input_frame(spark, "spec_dataset", specified("oak"))


def served(target):
    return {
        name: collect_sorted_rows(target.swapped_table(name).read())
        for name in CATALOGUE_TABLES
    }


def test_loads_catalogue_file_via_eight_extracts(spark, target, derived, tmp_path):
    path = write_catalogue(
        tmp_path / "catalogue.sqlite3", generate_edge_case_tables(seed=1)
    )
    export_dirs = []
    target.entity.overwrite(
        spark.createDataFrame([("oak",), ("elm",)], "dataset string")
    )
    load_catalogue_file(
        path,
        write_specification(tmp_path, "oak"),
        target,
        str(tmp_path),
        on_exported=export_dirs.append,
    )
    assert len(list(Path(*export_dirs).glob("exported_*"))) == 8
    assert served(target) == derived | {"lookup": []}
    assert collect_sorted_rows(target.entity.read(), "dataset") == [("oak",)]


def test_catalogue_extracts_round_trip(
    target, catalogue, derived, specification, tmp_path
):
    export_catalogue_extracts(catalogue, str(tmp_path))
    load_catalogue_extracts(
        str(tmp_path), specification, target, tuple(CATALOGUE_TABLES)
    )
    assert served(target) == derived


def test_export_reports_extract_file_statistics(spark, awkward_dir, derived):
    def compute_expected_stats(name: str) -> tuple:
        cells = [value for row in derived[name] for value in row]
        n_chars = sum(len(str(value)) for value in cells if value is not None)
        return (
            name,
            "|".join(CATALOGUE_TABLES[name].names),
            len(derived[name]),
            cells.count(None),
            n_chars,
        )

    assert collect_sorted_rows(
        queries.export_catalogue_extracts(spark, awkward_dir)
    ) == sorted(map(compute_expected_stats, derived))
