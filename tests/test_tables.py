import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from placelake.operators.upsert import describe_upsert, upsert_by_key
from placelake.runtime import create_local_dataframe
from placelake.schemas import table_schema
from placelake.sinks.tables import KeyedTable
from placelake.sinks.target import Target
from tests.awkward import NAMES
from tests.support import executed_plan, inject_task_failure, collect_sorted_rows

SCHEMA = table_schema(["dataset", "id"], id=LongType())


def make_df(spark, *rows):
    return create_local_dataframe(spark, rows, SCHEMA)


def list_tables(target):
    return sorted(
        row.tableName
        for row in target.spark.sql(f"SHOW TABLES IN {target.database}").collect()
    )


@pytest.fixture
def table(spark, target):
    table = target.dataset_table("things", SCHEMA)
    table.overwrite(
        make_df(spark, ("oak", 1), ("Oak", 2), ("oak ", 3), ("elm", 4), (None, 5))
    )
    return table


def test_replace_overwrites_only_listed_datasets_and_clears_those_without_rows(
    spark, table
):
    for _ in range(2):
        assert (
            table.replace(
                make_df(spark, ("oak", 6), ("oak", 6), ("Oak", 7)),
                ["oak", "elm", "ash"],
            )
            == 2
        )
        assert collect_sorted_rows(table.read()) == [
            (None, 5),
            ("Oak", 2),
            ("oak", 6),
            ("oak", 6),
            ("oak ", 3),
        ]


def test_failed_replace_preserves_existing_rows(spark, table):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            inject_task_failure(make_df(spark, ("oak", 6), ("oak", 7)), "id", 7),
            ["oak", "elm"],
        )
    assert collect_sorted_rows(table.read()) == original_rows


def test_delete_matches_exactly_and_is_idempotent(table):
    for _ in range(2):
        table.delete(["oak", "ash"])
        assert collect_sorted_rows(table.read(), "id") == [(2,), (3,), (4,), (5,)]


def test_supports_arbitrary_dataset_names(spark, target):
    names = [*NAMES, "x" * 999, "__HIVE_DEFAULT_PARTITION__", "0-none", "line\n"]
    table = target.dataset_table("things", SCHEMA)
    table.replace(make_df(spark, *zip(names, range(len(names)))), names)
    table.delete(names[::2])
    assert collect_sorted_rows(table.read(), "dataset") == sorted(
        (name,) for name in names[1::2]
    )


def test_read_by_dataset_prunes_partitions(table):
    assert collect_sorted_rows(table.read(["oak "])) == [("oak ", 3)]
    assert "PartitionFilters: [isnotnull(dataset_partition" in executed_plan(
        table.read(["oak"])
    )


def test_full_refresh_is_atomic_and_leaves_one_backing_table(spark, target):
    table = target.swapped_table("things", SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(make_df(spark, ("oak", 1)), {"batch": 1})
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            inject_task_failure(make_df(spark, ("elm", 2), ("elm", 3)), "id", 3),
            {"batch": 2},
        )
    assert (
        collect_sorted_rows(spark.table(table.name)),
        table.note("batch"),
        len(list_tables(target)),
    ) == ([("oak", 1)], 1, 2)
    table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert (
        collect_sorted_rows(spark.table(table.name)),
        table.note("batch"),
        len(list_tables(target)),
    ) == ([("oak", 2)], None, 2)


def test_full_refresh_preserves_table_schema(spark, target):
    target.swapped_table("things", SCHEMA).replace(make_df(spark))
    table = target.swapped_table("things", table_schema(["other"]))
    table.replace(spark.sql("SELECT 7 AS id"))
    assert (table.read().schema, collect_sorted_rows(table.read())) == (
        SCHEMA,
        [(None, 7)],
    )
    with pytest.raises(ValueError, match="no column named other"):
        table.replace(spark.sql("SELECT 'x' AS other"))


def test_out_of_order_upserts_match_sequential_result(spark, target):
    rng, expected = random.Random(1), {}
    changes = [
        (
            rng.choice("abcdefgh"),
            *rng.choices(["x", "y", None], k=2),
            rng.randint(0, 3),
            n,
        )
        for n in range(60)
    ]
    for key, *values, column_mask, _ in changes:
        row = expected.setdefault(key, [None, None])
        row[:] = [
            new if column_mask >> bit & 1 else old
            for bit, (old, new) in enumerate(zip(row, values))
        ]
    table = KeyedTable(
        spark,
        target.database,
        "pairs",
        table_schema(["key", "a", "b"]),
        ["key"],
        2,
        max_runs=2,
    )
    rng.shuffle(changes)
    for start in (0, 15, 30, 15, 45):
        table.upsert(
            spark.createDataFrame(
                changes[start:][:15],
                "key string, a string, b string, supplied long, version int",
            )
        )
    assert collect_sorted_rows(table.read()) == [
        (key, *expected[key]) for key in sorted(expected)
    ]
    assert len(table.read().inputFiles()) <= 4
    assert "Exchange" not in executed_plan(table.read())


def test_small_batches_do_not_rewrite_base_run_or_invalidate_open_readers(
    spark, target
):
    table = KeyedTable(
        spark, target.database, "things", SCHEMA, ["id"], buckets=2, max_runs=3
    )
    table.put(spark.range(20_000).withColumn("dataset", F.lit("base")))
    base_files = set(table.read().inputFiles())
    assert "Sort" not in executed_plan(table.read())
    for batch_id in range(1, 9):
        table.put(make_df(spark, ("changed", batch_id)), batch_id)
        assert (
            base_files <= set(table.read().inputFiles())
            and len(table.read().inputFiles()) <= 6
        )
        if batch_id == 2:
            pre_compaction_df = table.read()
    assert table.read().filter("dataset = 'changed'").count() == 8
    table.compact()
    assert collect_sorted_rows(table.read().groupBy("dataset").count()) == [
        ("base", 19_992),
        ("changed", 8),
    ]
    assert pre_compaction_df.filter("dataset = 'changed'").count() == 2


def test_compacted_runs_expire_after_grace_period_and_schema_changes_are_rejected(
    spark, target
):
    table = KeyedTable(
        spark,
        target.database,
        "things",
        SCHEMA,
        ["id"],
        buckets=1,
        max_runs=1,
        grace_seconds=0,
    )
    for batch_id in range(2):
        table.put(make_df(spark, (str(batch_id), 1)), batch_id)
    assert collect_sorted_rows(spark.table(f"{table.name}_changes"), "dataset") == [
        ("1",)
    ]
    with pytest.raises(ValueError, match="other columns"):
        target.keyed_table("things", table_schema(["id", "other"]), ["id"]).put(
            spark.sql("SELECT '1' id, '2' other")
        )


def test_failed_upsert_preserves_existing_rows(spark, target):
    table = target.keyed_table("things", SCHEMA, ["dataset"])
    table.put(make_df(spark, ("oak", 1)))
    with pytest.raises(Exception, match="planned failure"):
        table.put(
            inject_task_failure(make_df(spark, ("oak", 2), ("elm", 3)), "id", 3),
            version=1,
        )
    assert collect_sorted_rows(table.read()) == [("oak", 1)]


def test_upsert_overwrites_with_null_and_preserves_omitted_columns(spark):
    current_df = spark.createDataFrame(
        [(1, "a", "b"), (2, "a", "b"), (3, "a", "b")], "id int, x string, y string"
    )
    updates_df = spark.createDataFrame(
        [(1, None, 2), (1, "new", 1), (2, "a", 1), (4, "new", 1)],
        "id int, x string, n int",
    )
    merged_df = upsert_by_key(current_df, updates_df, ["id"], ["n"])
    assert collect_sorted_rows(
        describe_upsert(current_df, updates_df, merged_df, ["id"])
    ) == [
        (1, None, "b", "updated"),
        (2, "a", "b", "unchanged"),
        (3, "a", "b", "untouched"),
        (4, "new", None, "inserted"),
    ]


def test_rejects_unsafe_database_name(spark):
    with pytest.raises(ValueError, match="plain database name"):
        Target(spark, "a b")
