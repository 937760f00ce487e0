"""Check reports against manually calculated results for small inputs."""

import pytest

from placelake.queries import catalogue, entities
from tests.support import entity, retired, collect_sorted_rows, write_inputs


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("by-hand"),
        cat_dataset=table(
            "dataset themes name licence",
            ("oak", ["b", None, "B", "b", ""], "", "open"),
            ("elm", [None, None], " ", ""),
            ("ash", [], "Ash", None),
            ("yew", None, "Yew", None),
        ),
        cat_source=table(
            "source endpoint organisation",
            ("s1", "busy", "north"),
            ("s2", "", "north"),
            ("s3", "quiet", ""),
            ("s4", None, "North"),
            ("s5", "untried", None),
        ),
        cat_source_dataset=table(
            "source dataset",
            *((source, "oak") for source in ("s1", "s1", "s2", "s3", "s4", "s5")),
            ("s3", "ash"),
            ("s5", "elm"),
            ("s1", "uncatalogued"),
            ("unknown", "yew"),
        ),
        cat_resource=table(
            "resource start_date end_date endpoints",
            ("r1", "2023-05-01", "2023-06-01", ["busy", "busy"]),
            ("r2", "2023-05-01", "", ["busy"]),
            ("r3", None, "2021-01-01", ["quiet", None]),
            ("r4", "2024-12-31", None, ["untried"]),
        ),
        cat_log=table(
            "endpoint entry_date",
            *[("busy", "2023-07-01")] * 2,
            ("busy", None),
            ("quiet", "2024-01-02"),
        ),
        snapshot_entity=[
            entity("oak", 1, 1, name="", quality="a"),
            entity("oak", 1, 2),
            entity("oak", 1, 3),
            entity("oak", 2, 1, name=None, quality="a"),
            entity("oak", 2, 2, dataset="elm"),
            entity("oak", 5, 1, name="Oak", quality="b"),
            entity("oak", 5, 2),
        ],
        snapshot_old_entity=[
            retired("oak", 2, " 03"),
            retired("oak", 2, "n/a"),
            retired("oak", 5, "1"),
        ],
    )


def test_catalogue_sorts_themes_and_excludes_datasets_without_themes(spark, data_dir):
    catalogue_df = catalogue.dataset_catalogue(spark, data_dir)
    assert collect_sorted_rows(
        catalogue_df, "dataset", "themes", "name", "licence_id"
    ) == [("elm", None, " ", None), ("oak", "{,B,b,b}", None, "open")]


def test_publisher_count_includes_empty_organisation_and_excludes_null(spark, data_dir):
    assert collect_sorted_rows(catalogue.dataset_publication(spark, data_dir)) == [
        ("ash", 1, 1),
        ("elm", 0, 0),
        ("oak", 3, 2),
        ("uncatalogued", 1, 1),
    ]


def test_collection_breaks_start_date_ties_by_max_resource_and_aggregates_attempts_separately(
    spark, data_dir
):
    assert collect_sorted_rows(catalogue.dataset_collection(spark, data_dir)) == [
        ("ash", "r3", "2021-01-01", None, None, "2024-01-02"),
        ("oak", "r2", None, None, "2023-05-01", "2024-01-02"),
    ]


def test_lineage_counts_all_paths_and_distinct_resources(spark, data_dir):
    assert collect_sorted_rows(catalogue.collection_lineage(spark, data_dir)) == [
        ("ash", "s3", "quiet", "", 1, 1, 1, None, "2024-01-02"),
        ("oak", "s1", "busy", "north", 2, 3, 18, "2023-05-01", "2023-07-01"),
        ("oak", "s3", "quiet", "", 1, 1, 1, None, "2024-01-02"),
    ]


def test_snapshot_changes_treat_empty_strings_as_null(spark, data_dir):
    changes_df = entities.snapshot_changes(spark, data_dir)
    assert collect_sorted_rows(
        changes_df, "edition", "entity", "previous_edition", "change", "changed_columns"
    ) == [
        (2, 2, 1, "removed", None),
        (2, 3, 1, "removed", None),
        (5, 1, 2, "changed", "name,quality"),
        (5, 2, 2, "added", None),
    ]


def test_reappearing_entity_starts_new_version(spark, data_dir):
    history_df = entities.entity_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df,
        "entity",
        "version_no",
        "first_edition",
        "last_edition",
        "is_current",
        "name",
    ) == [
        (1, 1, 1, 2, False, None),
        (1, 2, 5, 5, True, "Oak"),
        (2, 1, 1, 1, False, None),
        (2, 2, 5, 5, True, None),
        (3, 1, 1, 1, False, None),
    ]


def test_retirements_are_audited_per_edition(spark, data_dir):
    findings = collect_sorted_rows(
        entities.retirement_audit(spark, data_dir), "edition", "entity", "finding"
    )
    assert findings == [
        (2, 2, "vanished"),
        (5, 1, "retired_but_present"),
        (5, 3, "unretired"),
    ]
