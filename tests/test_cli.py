import pytest

from placelake.cli import main
from tests.awkward import generate_edge_case_tables
from tests.snapshot_files import write_catalogue, write_snapshot, write_specification
from tests.support import BOW_TIE, entity, collect_sorted_rows


@pytest.fixture
def run(spark, target):
    return lambda *args: main(["--database", target.database, *args], spark)


def test_load_object_processes_one_arn_per_invocation(run, target, tmp_path):
    def load_object(arn: str) -> int:
        return run(
            "load-object",
            arn,
            "--buckets",
            str(tmp_path),
            "--specification",
            str(tmp_path),
        )

    write_specification(tmp_path, "oak", "elm")
    write_snapshot(
        tmp_path / "store" / "trees" / "oak.sqlite3",
        [entity("oak", 1, 1, geometry=BOW_TIE)],
        [],
    )
    write_catalogue(
        tmp_path / "store" / "catalogue.sqlite3", generate_edge_case_tables(seed=1)
    )
    assert load_object("arn:aws:s3:::store/trees/oak.sqlite3") == 0
    assert load_object("arn:aws:s3:::store/notes.txt") == 0
    assert load_object("arn:aws:s3:::store/absent/oak.sqlite3") == 1
    assert load_object("arn:aws:s3:::store/../store/trees/oak.sqlite3") == 1
    assert load_object("s3://store/trees/oak.sqlite3") == 1
    assert collect_sorted_rows(target.entity.read(), "entity", "area") == [(1, 8)]

    write_specification(tmp_path, "elm")
    assert load_object("arn:aws:s3:::store/catalogue.sqlite3") == 0
    assert collect_sorted_rows(target.entity.read()) == [] and collect_sorted_rows(
        target.swapped_table("dataset").read()
    )


def test_run_backlog_loads_valid_data_and_reports_failures(
    run, target, awkward_dir, capsys
):
    assert run("run-backlog", awkward_dir) == 1
    assert "rejected or failed" in capsys.readouterr().err
    assert collect_sorted_rows(target.entity.read(), "entity")


def test_query_writes_result_table(spark, run, target, awkward_dir):
    assert run("query", "catalogue.extract_lookup", awkward_dir) == 0
    assert spark.table(f"{target.database}.result_extract_lookup").count() == 60
