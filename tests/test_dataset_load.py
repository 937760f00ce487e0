import pytest
from pyspark.sql import functions as F

from placelake.operators.editions import Snapshots
from placelake.plans.snapshot_files import (
    ReadyExtracts,
    load_dataset_extracts,
    load_ready_extracts,
    load_snapshot_files,
)
from placelake.queries import entities as queries
from placelake.queries import expand_sql, expected_sql
from placelake.reports.loads import load_row_counts
from placelake.schemas import INPUTS
from tests.exact_geometry import polygon_wkt
from tests.shapes import jts_reader, staircase
from tests.snapshot_files import write_specification
from tests.support import (
    BOW_TIE,
    assert_matches_sql,
    entity,
    input_frame,
    retired,
    collect_sorted_rows,
    specified,
)

ZONES = "flood-risk-zone"
ZERO_AREA_POLYGON = "POLYGON((0 0,4 0,2 0,0 0))"
SPIKED_POLYGON = "POLYGON((0 0,4 0,4 4,2 4,2 6,2 4,0 4,0 0))"
ENTITIES = [
    entity(ZONES, 1, 1, geometry=BOW_TIE, name=""),
    entity(
        ZONES, 1, 2, geometry=polygon_wkt([staircase(300)]), organisation_entity=" +07"
    ),
    entity(ZONES, 1, 3, geometry=ZERO_AREA_POLYGON),
    entity(ZONES, 1, 4, geometry=SPIKED_POLYGON),
    entity(ZONES, 1, 5, geometry=BOW_TIE, dataset="oak"),
    entity(ZONES, 2, 1, geometry=BOW_TIE),
    entity(ZONES, 2, 6, organisation_entity="n/a", dataset=None),
    entity("oak", 1, 7),
    entity("oak", 2, 8, geometry=""),
    entity("elm", 1, 9),
    entity("entity", 1, 10),
    entity("withdrawn", 1, 11),
]
RETIRED = [
    retired(ZONES, 2, "20"),
    retired("oak", 1, "21", "8"),
    retired("oak", 2, ""),
    retired("elm", 2, "9", ""),
]


def inputs(spark, entity_rows=ENTITIES, retired_rows=RETIRED):
    snapshots = Snapshots(
        input_frame(spark, "snapshot_entity", entity_rows),
        input_frame(spark, "snapshot_old_entity", retired_rows),
    )
    return snapshots, input_frame(
        spark, "spec_dataset", specified(ZONES, "oak", "elm", "entity")
    )


def assert_fully_loaded(target):
    assert collect_sorted_rows(
        target.entity.read(),
        "entity",
        "edition",
        "name",
        "organisation_entity",
        "geometry_type",
        "area",
    ) == [
        (1, 1, None, None, "MULTIPOLYGON", 8),
        (2, 1, None, 7, "POLYGON", 45150),
        (3, 1, None, None, "POLYGON", None),
        (4, 1, None, None, "MULTIPOLYGON", 16),
        (8, 2, None, None, None, None),
    ]
    subdivision_stats_df = (
        target.entity_subdivided.read()
        .groupBy("entity")
        .agg(F.round(F.sum("area"), 6), F.count("*") > 2)
    )
    assert collect_sorted_rows(subdivision_stats_df) == [
        (1, 8, False),
        (2, 45150, True),
        (4, 16, False),
    ]
    assert collect_sorted_rows(
        target.old_entity.read(), "dataset", "old_entity", "entity", "edition"
    ) == [
        ("elm", 9, None, 2),
        ("oak", 21, 8, 1),
    ]


def test_reports_row_counts_for_successive_editions(spark):
    assert collect_sorted_rows(load_row_counts(*inputs(spark))) == [
        ("elm", 1, True, 1, 0, 0, 1, 1, 0, 0),
        ("elm", 2, True, 0, 1, 1, 0, 0, 0, 0),
        (ZONES, 1, True, 5, 0, 0, 4, 4, 1, 1),
        (ZONES, 2, False, 2, 4, 0, 0, 4, 0, 0),
        ("oak", 1, True, 1, 0, 0, 1, 1, 0, 0),
        ("oak", 2, True, 1, 1, 1, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("fixture", ["sample_dir", "awkward_dir"])
def test_served_entities_match_sql_and_jts(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    read_wkt = jts_reader(spark)
    served_df = queries.load_datasets(spark, data_dir)
    assert_matches_sql(
        served_df.drop("geometry", "geometry_type", "area"),
        data_dir,
        expected_sql("served_attributes"),
    )
    for row in served_df.dropna(subset="geometry").collect():
        geometry = read_wkt(row.geometry)
        assert row.geometry_type == geometry.getGeometryType().upper()
        assert row.area == (
            pytest.approx(geometry.getArea(), rel=1e-9, abs=0)
            if geometry.isValid()
            else None
        )
    final_counts_df = (
        queries.load_row_counts(spark, data_dir)
        .groupBy("dataset")
        .agg(F.max_by("rows_after", "edition").alias("n"))
    )
    assert_matches_sql(
        final_counts_df.filter("n > 0"),
        data_dir,
        expand_sql("SELECT dataset, count(*) n FROM {{served_attributes}} GROUP BY 1"),
    )


def test_empty_extract_clears_dataset_only_if_export_succeeded(spark, target, tmp_path):
    header = "old_entity|dataset\n"
    # dataset -> (old_entity extract for the second load, source row count, expected row count after the load)
    cases = {
        "other": (header + "9|other\n", 1, 1),
        "header": (header, 1, 0),
        "emptied": ("", 0, 0),
        "broken": ("", 1, 5),
        "short": (header + "9|short\n", 2, 5),
        "missing": (None, 0, 5),
    }

    def write_and_load_extracts(run_id: str, extracts: dict[str, tuple]) -> None:
        for name, (content, *_) in extracts.items():
            for table, text in {"entity": "entity\n", "old_entity": content}.items():
                partition_dir = (
                    tmp_path
                    / run_id
                    / f"exported_{table}"
                    / f"snapshot={name}"
                    / "edition=1"
                )
                partition_dir.mkdir(parents=True)
                if text is not None:
                    (partition_dir / "part.csv").write_text(text)
        source_counts = {
            (name, 1): {"entity": 0, "old_entity": case[1]}
            for name, case in extracts.items()
        }
        load_dataset_extracts(str(tmp_path / run_id), source_counts, target)

    write_and_load_extracts(
        "first",
        {
            name: (
                header + "".join(f"{entity_id}|{name}\n" for entity_id in range(5)),
                5,
            )
            for name in cases
        },
    )
    write_and_load_extracts("second", cases)
    actual_counts = dict(
        collect_sorted_rows(target.old_entity.read().groupBy("dataset").count())
    )
    assert {name: actual_counts.get(name, 0) for name in cases} == {
        name: case[2] for name, case in cases.items()
    }
