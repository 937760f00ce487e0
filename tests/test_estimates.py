"""Tests for reports with no exact SQL equivalent: sketches, publisher predictions and geometry quality."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placelake.queries import catalogue, entities, expand_sql, expected_sql, geometry
from placelake.reports.geometry import geometry_quality_by_publisher
from placelake.reports.publishers import suggest_missing_publishers
from placelake.sources.parquet import read_table
from tests.support import (
    BOW_TIE,
    SQUARE,
    entity,
    input_frame,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write inputs with enough distinct endpoints to switch the sketches from exact to estimation mode."""
    names = list(map(str, range(20_000)))
    rng = random.Random(1)
    return write_inputs(
        tmp_path_factory.mktemp("busy"),
        cat_source=[{"source": name, "endpoint": name} for name in names],
        cat_source_dataset=[{"source": name, "dataset": "oak"} for name in names * 2],
        cat_log=[
            {"endpoint": name, "entry_date": f"2024-0{rng.randint(1, 3)}"}
            for name in rng.choices(names, k=50_000)
        ],
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "busy_dir"])
def test_endpoint_estimates_are_within_tolerance_and_attempt_counts_are_exact(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    expected = run_sql(data_dir, expected_sql("exact_endpoint_activity")).to_pylist()
    assert {
        row[:2]: row[2:]
        for row in catalogue.approx_endpoint_activity(spark, data_dir).collect()
    } == {
        (row["dataset"], row["month"]): (
            row["attempts"],
            pytest.approx(row["endpoints"], rel=0.03),
        )
        for row in expected
    }


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_size_percentile_rank_error_is_within_half_a_percent(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    query = r"""
        SELECT dataset, list(len(regexp_extract_all(geometry, '[\d.]\s+[-+.\d]'))) AS sizes
        FROM {{readable_entities}} SEMI JOIN {{current_rows}} USING (snapshot, edition, entity)
        WHERE geometry_readable GROUP BY dataset
    """
    sizes_by_dataset = dict(
        zip(*run_sql(data_dir, expand_sql(query)).to_pydict().values())
    )
    actual = geometry.approx_geometry_sizes(spark, data_dir).collect()
    assert {row.dataset for row in actual} == sizes_by_dataset.keys()
    for row in actual:
        sizes = sizes_by_dataset[row.dataset]
        assert (row.shapes, row.over_limit, row.max_points) == (
            len(sizes),
            sum(size > 256 for size in sizes),
            max(sizes),
        )
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in sizes
            assert sum(size <= value for size in sizes) >= (quantile - 0.005) * len(
                sizes
            )
            assert sum(size < value for size in sizes) <= (quantile + 0.005) * len(
                sizes
            )


def test_reports_geometry_quality_by_publisher(spark):
    wkts = [
        None,
        "",
        "?",
        SQUARE,
        "POINT EMPTY",
        BOW_TIE,
        "POLYGON((0 0,4 0,2 0,0 0))",
        "LINESTRING(0 0,4 4,4 0,0 4)",
    ]
    rows = [
        entity("oak", 2, entity_id, geometry=wkt, organisation_entity="7")
        for entity_id, wkt in enumerate(wkts)
    ]
    rows += [
        entity("oak", 2, 20),
        entity("oak", 2, 21, organisation_entity=""),
        entity("oak", 1, 22),
    ]
    organisations_df = spark.createDataFrame(
        [("b", "7"), ("a", "7"), ("c", "")], "organisation string, entity string"
    )
    assert collect_sorted_rows(
        geometry_quality_by_publisher(
            input_frame(spark, "snapshot_entity", rows), organisations_df
        )
    ) == [
        ("oak", "", None, 2, 2, 0, 0, 0, 0),
        ("oak", "7", "a", 8, 2, 1, 2, 1, 2),
    ]


def test_suggestions_match_or_beat_grid_baseline_without_label_leakage(
    spark, sample_dir
):
    point_rows = run_sql(
        sample_dir, expand_sql("FROM {{current_rows}} WHERE point LIKE 'POINT%(%'")
    ).to_pylist()
    votes_by_cell, held_out = defaultdict(Counter), {}
    for row in filter(lambda row: row["organisation_entity"], point_rows):
        cell = tuple(
            math.floor(10 * float(coord))
            for coord in row["point"].strip("POINT ()").split()
        )
        if row["entity"] % 5:
            votes_by_cell[cell][row["organisation_entity"]] += 1
        else:
            held_out[row["dataset"], row["entity"]] = cell, row["organisation_entity"]
    global_votes = sum(votes_by_cell.values(), Counter())
    held_out_votes = [
        (votes_by_cell[cell] or global_votes, label)
        for cell, label in held_out.values()
    ]
    baseline_correct = sum(
        max(sorted(votes), key=votes.get) == label for votes, label in held_out_votes
    )

    suggestions = collect_sorted_rows(
        entities.suggest_missing_publishers(spark, sample_dir)
    )
    predictions = {
        (dataset, entity_id): suggested
        for dataset, entity_id, split, suggested, _ in suggestions
        if split == "test"
    }
    assert (
        predictions.keys() == held_out.keys()
        and len(suggestions) == len(point_rows) - global_votes.total()
    )
    assert (
        sum(predictions[key] == label for key, (_, label) in held_out.items())
        >= baseline_correct
        > len(held_out) / 2
    )
    assert all(row[3] in global_votes and 0 < row[4] < 1 for row in suggestions)

    masked_label = F.when(
        (F.col("entity") % 5 == 0) & (F.col("organisation_entity") != ""), "hidden"
    )
    masked_df = read_table(spark, sample_dir, "snapshot_entity").withColumn(
        "organisation_entity", F.coalesce(masked_label, "organisation_entity")
    )
    assert collect_sorted_rows(suggest_missing_publishers(masked_df)) == suggestions


def test_suggestions_fall_back_to_progressively_wider_neighbourhoods(spark):
    labelled_points = [
        ("oak", "0.05 0.05", "near"),
        *[("elm", "50 50", "elm")] * 2,
        *[("ash", "-50 -50", "common")] * 3,
    ]
    unlabelled_points = [
        ("elm", "0.06 0.06"),
        ("elm", "0.55 0.55"),
        ("elm", "20 20"),
        ("yew", "1e300 0"),
    ]
    training_rows = [
        entity(dataset, 1, 5 * i + 1, point=f"POINT({xy})", organisation_entity=label)
        for i, (dataset, xy, label) in enumerate(labelled_points)
    ]
    unlabelled_rows = [
        entity(dataset, 1, 100 + i, point=f"POINT({xy})")
        for i, (dataset, xy) in enumerate(unlabelled_points)
    ]

    def collect_suggestions(rows: list[dict]) -> list:
        return [
            row[1]
            for row in collect_sorted_rows(
                suggest_missing_publishers(input_frame(spark, "snapshot_entity", rows)),
                "entity",
                "suggested",
            )
        ]

    assert collect_suggestions(training_rows + unlabelled_rows) == [
        "near",
        "near",
        "elm",
        "common",
    ]
    assert collect_suggestions(unlabelled_rows) == [None] * 4
