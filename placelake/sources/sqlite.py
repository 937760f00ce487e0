"""Read one table from many SQLite snapshot files, splitting large files by rowid.

SQLite needs random access, so the files must be on a filesystem mounted on every executor. They are
opened read-only and without locks, and must not change during a job.
"""

import heapq
import os
import re
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType

from placelake import schemas
from placelake.functions.text import read_integer
from placelake.operators.catalogue import Catalogue, join_dataset_themes
from placelake.schemas import EDITION_KEY, table_schema
from placelake.sources.files import mounted_path

SPLIT_BYTES = 64 << 20
_FETCH_SIZE = 512
_SPLIT_SCHEMA = table_schema(
    ["path", *EDITION_KEY, "split", "splits"],
    edition=IntegerType(),
    split=IntegerType(),
    splits=IntegerType(),
)


def snapshot_of(path: str) -> tuple[str, int]:
    """Parse the snapshot name (the percent-decoded file stem) and edition (from an ``edition=N`` folder, default 1)."""
    folder, _, name = path.rpartition("/")
    editions = re.findall(r"(?:^|/)edition=(-?[0-9]+)(?=/|$)", folder)
    return unquote(name.rsplit(".", 1)[0]), int(editions[-1]) if editions else 1


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"file:{quote(path)}?mode=ro&immutable=1", uri=True))


def _quote_identifier(name: str) -> str:
    """Quote with backticks, because SQLite treats an unknown double-quoted identifier as a string literal."""
    return "`" + name.replace("`", "``") + "`"


def _row_id_range(
    connection: sqlite3.Connection, table: str, split_index: int, num_splits: int
) -> tuple[int, int]:
    """Return one of ``num_splits`` disjoint rowid ranges covering the table, found by bisecting and skipping gaps."""

    def query_bound(aggregate: str, low: int, high: int) -> int | None:
        query = (
            f"SELECT {aggregate}(_rowid_) FROM {table} WHERE _rowid_ BETWEEN ? AND ?"
        )
        return connection.execute(query, (low, high)).fetchone()[0]

    low, high = -(1 << 63), (1 << 63) - 1
    while num_splits > 1:
        low, high = query_bound("min", low, high), query_bound("max", low, high)
        if low == high:
            return (low, high) if split_index == 0 and low is not None else (1, 0)
        lower_splits = num_splits // 2
        middle = low + (high - low) * lower_splits // num_splits
        if split_index < lower_splits:
            high, num_splits = middle, lower_splits
        else:
            low, split_index, num_splits = (
                middle + 1,
                split_index - lower_splits,
                num_splits - lower_splits,
            )
    return low, high


def _select_split(
    connection: sqlite3.Connection,
    table: str,
    expressions: Sequence[str],
    split_index: int,
    num_splits: int,
) -> sqlite3.Cursor:
    """Query one split. Views and WITHOUT ROWID tables are not splittable, so split 0 reads them with a null rowid."""
    quoted_table = _quote_identifier(table)
    unsplittable_query = "SELECT 1 FROM pragma_table_list(?) WHERE wr OR type = 'view'"
    if connection.execute(unsplittable_query, [table]).fetchone():
        subquery = f"(SELECT NULL AS _rowid_, * FROM {quoted_table})"
        return connection.execute(
            f"SELECT {', '.join(expressions)} FROM {subquery} WHERE ?",
            [split_index == 0],
        )
    query = f"SELECT {', '.join(expressions)} FROM {quoted_table} WHERE _rowid_ BETWEEN ? AND ?"
    return connection.execute(
        query, _row_id_range(connection, quoted_table, split_index, num_splits)
    )


def _assign_splits_by_size(
    splits: Sequence[tuple], sizes: Sequence[int], num_tasks: int
) -> list[list[tuple]]:
    """Assign splits, largest first, to the least-loaded task, so no task exceeds the mean by more than one split."""
    assignments = [[] for _ in range(num_tasks)]
    load_heap = [(0, task) for task in range(num_tasks)]
    for size, split in sorted(zip(sizes, splits), reverse=True):
        load, task = load_heap[0]
        assignments[task].append(split)
        heapq.heapreplace(load_heap, (load + size, task))
    return assignments


def _query_splits(
    spark: SparkSession,
    paths: Iterable[str],
    table: str,
    expressions: Sequence[str],
    schema: StructType,
    split_bytes: int,
    rows_on_error: Callable[[], list[tuple]] | None,
) -> DataFrame:
    """Select ``expressions`` from every split of every file, prepending the file's snapshot and edition."""
    splits, sizes = [], []
    for path in map(mounted_path, paths):
        size = (
            os.path.getsize(path)
            if rows_on_error is None or os.path.exists(path)
            else 0
        )
        num_splits = size // split_bytes + 1
        splits += [
            (path, *snapshot_of(path), split_index, num_splits)
            for split_index in range(num_splits)
        ]
        sizes += [size // num_splits] * num_splits
    arrow_schema = to_arrow_schema(schema)

    def fetch_split(
        path: str, split_index: int, num_splits: int
    ) -> Iterator[list[tuple]]:
        try:
            with _connect(path) as connection:
                cursor = _select_split(
                    connection, table, expressions, split_index, num_splits
                )
                yield from iter(lambda: cursor.fetchmany(_FETCH_SIZE), [])
        except sqlite3.DatabaseError as error:
            if rows_on_error is None:
                raise OSError(
                    f"cannot read table {table} of {path}: {error}"
                ) from error
            yield rows_on_error()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, snapshot, edition, split_index, num_splits in zip(
                *batch.to_pydict().values()
            ):
                for rows in filter(None, fetch_split(path, split_index, num_splits)):
                    yield pa.record_batch(
                        [[snapshot] * len(rows), [edition] * len(rows), *zip(*rows)],
                        arrow_schema,
                    )

    num_tasks = (
        min(
            max(spark.sparkContext.defaultParallelism, sum(sizes) // split_bytes),
            len(splits),
        )
        or 1
    )
    splits_rdd = spark.sparkContext.parallelize(
        _assign_splits_by_size(splits, sizes, num_tasks), num_tasks
    ).flatMap(sorted)
    # Avoid a local relation: Spark would estimate the output size from the tiny split list and broadcast the rows.
    return spark.createDataFrame(splits_rdd, _SPLIT_SCHEMA).mapInArrow(
        read_partition, schema
    )


def scan_sqlite(
    spark: SparkSession,
    paths: Iterable[str],
    table: str,
    columns: Sequence[str],
    *,
    split_bytes: int = SPLIT_BYTES,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the table from all files, returning ``snapshot``, ``edition`` and ``row_id`` plus ``columns`` as strings.

    SQLite columns are dynamically typed, so casting is left to the caller. A missing file, table
    or column is an error unless ``skip_unreadable`` is set; in that case, use :func:`count_sqlite_rows`
    to check which files were read in full.
    """
    expressions = [
        "_rowid_",
        *(f"CAST({_quote_identifier(name)} AS TEXT)" for name in columns),
    ]
    schema = table_schema(
        [*EDITION_KEY, "row_id", *columns], edition=IntegerType(), row_id=LongType()
    )
    return _query_splits(
        spark,
        paths,
        table,
        expressions,
        schema,
        split_bytes,
        list if skip_unreadable else None,
    )


def count_sqlite_rows(
    spark: SparkSession,
    paths: Iterable[str],
    table: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Count the table's rows per file, returning ``snapshot``, ``edition`` and ``rows`` (null if unreadable)."""
    schema = table_schema(
        [*EDITION_KEY, "rows"], edition=IntegerType(), rows=LongType()
    )
    counts_df = _query_splits(
        spark, paths, table, ["count(*)"], schema, split_bytes, lambda: [(None,)]
    )
    return counts_df.groupBy(EDITION_KEY).agg(
        F.when(F.count("rows") == F.count("*"), F.sum("rows")).alias("rows")
    )


def read_catalogue_snapshot(spark: SparkSession, path: str) -> Catalogue:
    """Read the catalogue from its SQLite file, renaming each source's ``pipeline`` to ``dataset``."""

    def read_table(name: str, *columns: str) -> DataFrame:
        return scan_sqlite(spark, [path], name, columns).select(*columns)

    resource_df = read_table("resource", "resource", *schemas.DATES)
    lookup_df = scan_sqlite(spark, [path], "lookup", schemas.LOOKUP_COLUMNS[1:])
    return Catalogue(
        dataset=join_dataset_themes(
            read_table("dataset", *schemas.RAW_DATASET_COLUMNS),
            read_table("dataset_theme", "dataset", "theme"),
        ),
        registers={
            name: read_table(name, *columns)
            for name, columns in schemas.REGISTER_COLUMNS.items()
        },
        source=read_table("source", "source", "endpoint", "organisation"),
        source_dataset=read_table("source_pipeline", "source", "pipeline").toDF(
            "source", "dataset"
        ),
        resource=resource_df,
        resource_endpoint=read_table("resource_endpoint", "resource", "endpoint").join(
            resource_df, "resource"
        ),
        log=read_table("log", "endpoint", "entry_date"),
        lookup=lookup_df.withColumn("entity", read_integer("entity")),
    )
