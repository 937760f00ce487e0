"""Test the query plans and runtime behaviour that let jobs scale to large, skewed inputs."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from placelake.operators.editions import edition_filter, latest_editions
from placelake.operators.upsert import drop_superseded
from placelake.queries import catalogue, entities, geometry
from placelake.runtime import (
    broadcast_if_small,
    join_skewed,
    run_concurrently,
    create_scratch_folder,
    session_settings,
    get_shared_folder,
    short_lived_scratch,
    materialize,
)
from placelake.sources.files import mounted_path
from placelake.sources.parquet import read_table
from tests.support import executed_plan, collect_sorted_rows


@pytest.fixture
def large_scale(spark):
    """Return a session that simulates large-table planning, with auto-broadcast off and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_join_skewed_splits_hot_key_against_aggregated_lookup(large_scale):
    skewed_df = large_scale.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        large_scale.range(90_000).groupBy(F.expr("id DIV 2").alias("key")).count()
    )
    assert "skew=true" not in executed_plan(skewed_df.join(lookup_df, "key", "left"))
    assert "skew=true" in executed_plan(
        join_skewed(skewed_df, lookup_df, "key", "left")
        .groupBy("key")
        .sum("count", "id")
    )


def test_table_is_broadcast_only_within_row_limit(large_scale):
    df = large_scale.range(100)
    lookup_df = large_scale.range(10)
    assert "BroadcastHashJoin" in executed_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    over_limit_df = df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    assert (
        "Broadcast" not in executed_plan(over_limit_df) and over_limit_df.count() == 10
    )


def test_current_entities_avoids_shuffle(large_scale, sample_dir):
    assert "Exchange hashpartitioning" not in executed_plan(
        entities.current_entities(large_scale, sample_dir)
    )


def test_latest_editions_falls_back_to_semi_join_for_many_snapshots(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "snapshot_entity")
    joined_df = latest_editions(df, max_listed=2)
    assert "LeftSemi" in executed_plan(joined_df) and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(latest_editions(df))


def test_edition_filter_supports_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    df = read_table(spark, sample_dir, "snapshot_entity").filter(
        edition_filter({"oak": 1, "elm": 2, "ash": None})
    )
    plan = executed_plan(df.select("entity"))
    assert "PushedFilters: [Or(And(EqualTo(edition,1),EqualTo(snapshot,oak))" in plan
    assert "ReadSchema: struct<snapshot:string,edition:int,entity:bigint>" in plan


def test_superseded_changes_are_dropped_before_the_shuffle(spark):
    changes_df = spark.range(100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id % 3 AS supplied", "id AS version"
    )
    assert "1, Partial" in executed_plan(drop_superseded(changes_df, ["key"]))


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (catalogue.dataset_overview, 0),
        (geometry.approx_geometry_sizes, 0),
        (geometry.geometry_parts, 0),
        (geometry.repair_collections, 1),
        (geometry.subdivide_geometries, 2),
    ],
)
def test_plan_has_no_extra_python_udfs_or_cartesian_joins(
    spark, awkward_dir, query, python_steps
):
    plan = executed_plan(query(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == python_steps
    assert not any(
        operator in plan
        for operator in ("BatchEvalPython", "CartesianProduct", "NestedLoopJoin")
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        mounted_path(path).startswith(mounted_path(get_shared_folder(spark)))
        for path in files
    )


def test_short_lived_scratch_deletes_only_folders_created_in_its_context(spark):
    folder_before = create_scratch_folder(spark, "earlier")
    scoped_folders = []
    with short_lived_scratch():
        run_concurrently(
            spark,
            [lambda: scoped_folders.append(create_scratch_folder(spark, "inner"))],
        )
    folder_after = create_scratch_folder(spark, "later")
    assert [
        os.path.exists(mounted_path(folder))
        for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, True]


def test_session_settings_do_not_override_user_config(large_scale):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with session_settings(large_scale, {user_set_key: "1", unset_key: "5"}):
        assert (
            large_scale.conf.get(user_set_key),
            large_scale.conf.get(unset_key),
        ) == ("32", "5")
    assert large_scale.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, [partial(int, "x"), lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
