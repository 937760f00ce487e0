"""Export SQLite dataset snapshots to pipe-delimited extracts, and load the extracts into the served tables."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from placelake import schemas
from placelake.operators.decisions import (
    COMPLETE,
    check_editions,
    decide_loads,
    last_effective_loads,
    with_edition_counts,
)
from placelake.operators.editions import Snapshots
from placelake.operators.extracts import extract_entity, extract_old_entity
from placelake.operators.specification import loadable_snapshots
from placelake.plans.dataset_load import apply_loads, publish_load_report
from placelake.runtime import (
    create_local_dataframe,
    run_concurrently,
    short_lived_scratch,
    union_all,
)
from placelake.schemas import COMPLEX_DATASETS, EDITION_KEY
from placelake.sinks.pipe_csv import (
    parse_edition_from_path,
    extract_path,
    write_edition_extracts,
    write_empty_extract,
)
from placelake.sinks.target import Target
from placelake.sources.pipe_csv import (
    PART_BYTES,
    ExtractFile,
    get_extract_state,
    find_extract_files,
    read_edition_files,
    split_large_files,
)
from placelake.sources.specification import scan_specification
from placelake.sources.sqlite import count_sqlite_rows, scan_sqlite, snapshot_of

EditionKey = tuple[str, int]
# For each snapshot and edition, the number of rows in each source table; None if it cannot be read.
SourceCounts = Mapping[EditionKey, Mapping[str, int | None]]
# Extract files, keyed by table and then by edition.
ExtractFiles = Mapping[str, Mapping[EditionKey, list[ExtractFile]]]

_EXPORTS = {
    "entity": (schemas.ENTITY_COLUMNS, extract_entity),
    "old_entity": (schemas.RETIRED_COLUMNS, extract_old_entity),
}
_EXTRACT_COLUMNS = {
    "entity": schemas.ENTITY.names,
    "old_entity": schemas.OLD_ENTITY.names,
}
_MANIFEST = schemas.table_schema(
    [
        *EDITION_KEY,
        "entity_extract",
        "entity_expected",
        "old_entity_extract",
        "old_entity_expected",
    ],
    edition=IntegerType(),
    entity_expected=LongType(),
    old_entity_expected=LongType(),
)


class ReadyExtracts(NamedTuple):
    """A folder with one dataset's ``exported_entity.csv`` and ``exported_old_entity.csv``, and their sources' sizes."""

    dataset: str
    folder: str
    entity_rows: int
    old_entity_rows: int
    edition: int = 1


def count_snapshot_rows(spark: SparkSession, paths: Collection[str]) -> SourceCounts:
    counts = defaultdict(dict)
    counts_df = union_all(
        count_sqlite_rows(spark, paths, table).withColumn("table", F.lit(table))
        for table in _EXPORTS
    )
    for snapshot, edition, row_count, table in counts_df.collect():
        counts[snapshot, edition][table] = row_count
    return dict(counts)


def read_snapshot_files(
    spark: SparkSession, paths: Collection[str], skip_unreadable: bool = False
) -> Snapshots:
    """Read SQLite snapshots and convert their rows to the extract format."""
    return Snapshots._make(
        to_extract(
            scan_sqlite(spark, paths, table, columns, skip_unreadable=skip_unreadable)
        )
        for table, (columns, to_extract) in _EXPORTS.items()
    )


def export_snapshot_files(
    spark: SparkSession, paths: Collection[str], folder: str
) -> SourceCounts:
    """Write both extracts of every SQLite snapshot into a new folder, skipping unreadable tables."""
    counts = count_snapshot_rows(spark, paths)
    snapshots = read_snapshot_files(spark, paths, skip_unreadable=True)

    def export_table(table: str, df: DataFrame) -> None:
        root = write_edition_extracts(df, folder, table)
        for key in counts:
            if counts[key][table] == 0:
                write_empty_extract(root, *key, _EXTRACT_COLUMNS[table])

    run_concurrently(
        spark, [partial(export_table, *table) for table in snapshots._asdict().items()]
    )
    return counts


def _validate_extracts(
    spark: SparkSession, files: ExtractFiles, source_counts: SourceCounts
) -> DataFrame:
    """Validate the extracts and return each edition's load decision. An invalid file affects only its own edition."""
    valid_files = {
        table: {
            edition: parts
            for edition, parts in files[table].items()
            if all(file.fits(columns) for file in parts)
        }
        for table, columns in _EXTRACT_COLUMNS.items()
    }
    dfs = (
        read_edition_files(
            spark, valid_files[table], _EXTRACT_COLUMNS[table], for_checking=True
        )
        for table in valid_files
    )
    manifest = [
        (
            *edition,
            *(
                value
                for table in valid_files
                for value in (
                    get_extract_state(valid_files[table].get(edition, [])),
                    row_counts[table],
                )
            ),
        )
        for edition, row_counts in source_counts.items()
    ]
    requests = with_edition_counts(
        create_local_dataframe(spark, manifest, _MANIFEST),
        check_editions(Snapshots._make(dfs)),
    )
    for table in valid_files:
        state, actual_count, expected_count = (
            F.col(f"{table}_{suffix}") for suffix in ("extract", "rows", "expected")
        )
        state = F.when(actual_count > 0, COMPLETE).otherwise(state)
        validated_state = F.when(
            (state != COMPLETE) | (actual_count > 0) & (actual_count >= expected_count),
            state,
        )
        requests = requests.withColumns(
            {f"{table}_extract": validated_state, f"{table}_rows": expected_count}
        )
    return decide_loads(requests.drop("entity_expected", "old_entity_expected"))


@short_lived_scratch()
def _load_extracts(
    files: ExtractFiles,
    source_counts: SourceCounts,
    target: Target,
    complex_datasets: Collection[str],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    files = {
        table: {
            edition: split_large_files(target.spark, parts, part_bytes)
            for edition, parts in files[table].items()
        }
        for table in files
    }
    report = publish_load_report(
        _validate_extracts(target.spark, files, source_counts), target
    )
    loads = last_effective_loads(report, ["edition"])
    files_to_load = {table: {} for table in files}
    for table, *edition in loads.select("table_name", *EDITION_KEY).dropna().collect():
        files_to_load[table][tuple(edition)] = files[table][tuple(edition)]
    dfs = (
        read_edition_files(target.spark, files_to_load[table], columns)
        for table, columns in _EXTRACT_COLUMNS.items()
    )
    apply_loads(loads, Snapshots._make(dfs), target, complex_datasets, from_files=True)
    return report


def load_dataset_extracts(
    folder: str,
    source_counts: SourceCounts,
    target: Target,
    complex_datasets: Collection[str] = COMPLEX_DATASETS,
) -> DataFrame:
    """Load the output of :func:`export_snapshot_files` for the editions in ``source_counts``; return the load report.

    The counts distinguish an empty dataset from a failed export. An extract is treated as missing if its header does
    not match the schema, or if it is non-empty but has fewer rows than its source. A malformed row is treated as
    having an unparseable id. A failed snapshot does not block the others.
    """
    files = {
        table: {edition: [] for edition in source_counts} for table in _EXTRACT_COLUMNS
    }
    for table, files_by_edition in files.items():
        for file in find_extract_files(target.spark, extract_path(folder, table)):
            files_by_edition.get(parse_edition_from_path(file.path), []).append(file)
    return _load_extracts(files, source_counts, target, complex_datasets)


def load_ready_extracts(
    extracts: Iterable[ReadyExtracts],
    specification: DataFrame,
    target: Target,
    complex_datasets: Collection[str] = COMPLEX_DATASETS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Load externally produced CSV files using the same rules as :func:`load_dataset_extracts`.

    Datasets that the specification does not allow are skipped. Large files are split into parts of about
    ``part_bytes``, which are validated and loaded in parallel.
    """
    loadable_names = {
        row.snapshot for row in loadable_snapshots(specification).collect()
    }
    loadable_extracts = {
        (pair.dataset, pair.edition): pair
        for pair in extracts
        if pair.dataset in loadable_names
    }
    paths = {
        (table, edition): f"{extract_path(pair.folder.rstrip('/'), table)}.csv"
        for table in _EXTRACT_COLUMNS
        for edition, pair in loadable_extracts.items()
    }
    files_by_path = {
        file.path: file for file in find_extract_files(target.spark, *paths.values())
    }
    files = {table: {} for table in _EXTRACT_COLUMNS}
    for (table, edition), path in paths.items():
        files[table][edition] = [files_by_path[path]] if path in files_by_path else []
    counts = {
        key: {"entity": pair.entity_rows, "old_entity": pair.old_entity_rows}
        for key, pair in loadable_extracts.items()
    }
    return _load_extracts(files, counts, target, complex_datasets, part_bytes)


def load_snapshot_files(
    paths: Iterable[str],
    specification_folder: str,
    target: Target,
    extracts_folder: str,
    complex_datasets: Collection[str] = COMPLEX_DATASETS,
) -> DataFrame:
    """Export and load the SQLite snapshots whose names the specification allows; return the load report.

    Each run exports into a new folder under ``extracts_folder``, so that it never loads another run's extract.
    """
    specification = scan_specification(target.spark, specification_folder)
    loadable_names = {
        row.snapshot for row in loadable_snapshots(specification).collect()
    }
    loadable_paths = sorted(
        {path for path in paths if snapshot_of(path)[0] in loadable_names}
    )
    if len(set(map(snapshot_of, loadable_paths))) < len(loadable_paths):
        raise ValueError("two files stand for the same edition of a snapshot")
    folder = f"{extracts_folder}/run-{uuid.uuid4().hex}"
    source_counts = export_snapshot_files(target.spark, loadable_paths, folder)
    return load_dataset_extracts(folder, source_counts, target, complex_datasets)
