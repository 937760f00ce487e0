import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from placelake.sources.sqlite import count_sqlite_rows, scan_sqlite, snapshot_of
from tests.snapshot_files import write_sqlite
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("oak.sqlite3", ("oak", 1)),
        ("/a/edition=12/b/oak.v2.db", ("oak.v2", 12)),
        ("edition=3/old%20oak", ("old oak", 3)),
    ],
)
def test_parses_dataset_and_edition_from_path(path, expected):
    assert snapshot_of(path) == expected


def test_scan_reads_mixed_types_as_strings_without_modifying_files(spark, tmp_path):
    values = [2**63 - 1, "007", "", None, 1.5, " é\r\n"]
    paths = [
        write_sqlite(
            tmp_path / "oak.db", things=(["a", "b"], [{"b": value} for value in values])
        ),
        write_sqlite(tmp_path / "edition=2" / "elm?#.db", things=(["b"], [{"b": "x"}])),
        write_sqlite(tmp_path / "ash.db", things=(["b"], [])),
    ]
    original_contents = {file: file.read_bytes() for file in tmp_path.rglob("*.*")}
    expected = [
        ("oak", 1, row_id, value if value is None else str(value))
        for row_id, value in enumerate(values, 1)
    ]
    assert collect_sorted_rows(
        scan_sqlite(spark, paths, "things", ["b"], split_bytes=1000)
    ) == [("elm?#", 2, 1, "x"), *expected]
    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*.*")
    } == original_contents


@pytest.mark.parametrize("split_bytes", [1 << 30, 30_000, 700])
def test_split_scan_returns_all_rows_with_sparse_row_ids(spark, tmp_path, split_bytes):
    row_ids = [-(2**63), *range(4000), 2**40, 2**63 - 1]
    path = str(tmp_path / "oak.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("CREATE TABLE things (id INTEGER PRIMARY KEY, text)")
        connection.executemany(
            "INSERT INTO things VALUES (?, 'some text')",
            [(row_id,) for row_id in row_ids],
        )
    scanned_df = scan_sqlite(spark, [path], "things", ["text"], split_bytes=split_bytes)
    assert collect_sorted_rows(scanned_df, "row_id") == [
        (row_id,) for row_id in row_ids
    ]
    assert collect_sorted_rows(
        count_sqlite_rows(spark, [path], "things", split_bytes)
    ) == [("oak", 1, len(row_ids))]
    if split_bytes < 1000:
        assert max(
            collect_sorted_rows(
                scanned_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ) < (len(row_ids) / 4,)


def test_large_files_are_balanced_across_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism
    large_row_count = 500
    paths = [
        write_sqlite(
            tmp_path / f"edition={edition}" / f"tree{n}.db",
            things=(["a"], [{"a": "x" * 200}] * row_count),
        )
        for edition in range(num_partitions)
        for n, row_count in enumerate([large_row_count] + [1] * (num_partitions - 1))
    ]
    partition_counts = (
        scan_sqlite(spark, paths, "things", ["a"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        collect_sorted_rows(partition_counts, "count")
        == [(large_row_count + num_partitions - 1,)] * num_partitions
    )


def test_views_and_tables_without_row_ids_use_full_scan(spark, tmp_path):
    path = str(tmp_path / "oak.db")
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(
            "CREATE TABLE keyed (a PRIMARY KEY) WITHOUT ROWID; INSERT INTO keyed VALUES (1), (2);"
            "CREATE VIEW seen AS SELECT * FROM keyed"
        )
    for table in ("keyed", "seen"):
        scanned_df = scan_sqlite(spark, [path], table, ["a"], split_bytes=2000)
        assert collect_sorted_rows(scanned_df, "row_id", "a") == [
            (None, "1"),
            (None, "2"),
        ]


def test_table_of_unknown_size_is_not_broadcast(spark, tmp_path, capsys):
    path = write_sqlite(tmp_path / "oak.db", things=(["a"], [{"a": 1}]))
    scan_sqlite(spark, [path], "things", ["a"]).join(
        scan_sqlite(spark, [path], "things", ["a"]), "a"
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_scan_raises_on_missing_file_table_or_column(spark, tmp_path):
    path = write_sqlite(tmp_path / "oak.db", things=(["a"], [{"a": 1}]))
    with pytest.raises(FileNotFoundError):
        scan_sqlite(spark, [str(tmp_path / "elm.db")], "things", ["a"])
    with pytest.raises(Exception, match="no such table"):
        scan_sqlite(spark, [path], "others", ["a"]).collect()
    with pytest.raises(Exception, match="no such column"):
        scan_sqlite(spark, [path], "things", ["b"]).collect()
    assert list(tmp_path.iterdir()) == [Path(path)]
