"""Read pipe-delimited extracts, resolving columns from each file's header.

An extract is a file or a folder of files. Fields may contain newlines, so each file is read by a single task.
The writer therefore keeps files small, and large external files are split into parts before reading.
"""

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from placelake.operators.decisions import COMPLETE, HEADER_ONLY, ZERO_BYTES
from placelake.operators.normalise import align_columns_by_name, force_null_non_key
from placelake.runtime import (
    broadcast_if_small,
    create_local_dataframe,
    session_settings,
    union_all,
)
from placelake.schemas import EDITION_KEY, table_schema
from placelake.sources.csv_parts import split_csv_files
from placelake.sources.files import (
    strip_scheme_and_authority,
    escape_glob,
    list_data_files,
    open_filesystem,
)

DIALECT = {"sep": "|", "header": True, "escape": '"'}
PART_BYTES = 32 << 20
_MIN_PARTS = 4
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst", ".snappy", ".deflate")
_CORRUPT_RECORD_COLUMN = "_malformed_row"


class ExtractFile(NamedTuple):
    path: str
    header_line: str
    has_rows: bool
    size: int = 0

    @property
    def columns(self) -> list[str]:
        try:
            return next(csv.reader([self.header_line], delimiter=DIALECT["sep"]))
        except csv.Error:
            return [self.header_line]

    def fits(self, columns: Sequence[str]) -> bool:
        """Return whether the file is empty or its header is a non-empty subset of ``columns`` without duplicates."""
        return not self.header_line or 0 < len(self.columns) == len(
            set(self.columns).intersection(columns)
        )

    @property
    def lossless_options(self) -> dict[str, str]:
        """CSV reader options for this file. The defaults for the last three lose line endings, NULs and ``''``."""
        return {
            "multiLine": "true",
            "mode": "FAILFAST",
            "lineSep": "\r\n" if self.header_line.endswith("\r\n") else "\n",
            "charToEscapeQuoteEscaping": '"',
            "nullValue": uuid.uuid4().hex,
        }


def inspect_extract_file(path: str) -> ExtractFile:
    """Read a file's header and check for data rows, stopping at the first byte that is not a line ending."""
    filesystem, fs_path = open_filesystem(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path)) as stream:
        header = stream.readline().decode("utf-8-sig", "replace")
        has_rows = any(block.strip(b"\r\n") for block in iter(stream.read1, b""))
    return ExtractFile(path, header, has_rows, filesystem.get_file_info(fs_path).size)


def find_extract_files(spark: SparkSession, *paths: str) -> list[ExtractFile]:
    """List the files under ``paths`` and read their headers in parallel, without loading the data rows."""

    @F.arrow_udf("path string, header_line string, has_rows boolean, size long")
    def inspect_files(file_paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                inspect_extract_file(file_path)._asdict()
                for file_path in file_paths.to_pylist()
            ]
        )

    paths_df = create_local_dataframe(
        spark,
        [(file_path,) for path in paths for file_path in list_data_files(path)],
        table_schema(["path"]),
    )
    return [
        ExtractFile(*file_info)
        for (file_info,) in paths_df.select(inspect_files("path")).collect()
    ]


def split_large_files(
    spark: SparkSession, files: Collection[ExtractFile], part_bytes: int = PART_BYTES
) -> list[ExtractFile]:
    """Split large files into parts small enough for one task. Parts go to scratch space; the originals are untouched.

    Compressed files are not splittable and are returned as they are.
    """
    file_sizes = {
        file.path: file.size
        for file in files
        if file.has_rows
        and file.size > _MIN_PARTS * part_bytes
        and not file.path.endswith(_COMPRESSED_SUFFIXES)
    }
    parts_by_file = split_csv_files(spark, file_sizes, part_bytes) if file_sizes else {}
    part_files = [
        ExtractFile(part_path, file.header_line, True)
        for file in files
        for part_path in parts_by_file.get(file.path, ())
    ]
    return [file for file in files if file.path not in parts_by_file] + part_files


def get_extract_state(files: Sequence[ExtractFile]) -> str | None:
    """Return the extract's state: ``complete``, ``header_only``, ``zero_bytes``, or None if it has no files."""
    if any(file.has_rows for file in files):
        return COMPLETE
    if any(file.header_line for file in files):
        return HEADER_ONLY
    return ZERO_BYTES if files else None


def _scan_by_header(
    spark: SparkSession,
    files: Iterable[ExtractFile],
    extra_columns: Sequence[str],
    **options: str,
) -> list[DataFrame]:
    """Return one DataFrame per distinct header, with that header's columns followed by ``extra_columns``."""
    files_by_header = defaultdict(list)
    for file in files:
        if file.header_line:
            files_by_header[file.header_line].append(file)

    def scan_group(group: list[ExtractFile]) -> DataFrame:
        reader_options = (
            DIALECT
            | group[0].lossless_options
            | {"unescapedQuoteHandling": "RAISE_ERROR"}
            | options
        )
        reader = spark.read.schema(
            table_schema([*group[0].columns, *extra_columns], edition=IntegerType())
        ).options(**reader_options)
        return reader.csv([escape_glob(file.path) for file in group])

    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return list(map(scan_group, files_by_header.values()))


def read_extract_files(
    spark: SparkSession,
    files: Iterable[ExtractFile],
    columns: Sequence[str],
    editions_root: str | None = None,
) -> DataFrame:
    """Read ``columns`` as strings. A quoted empty field becomes ``''``; an unquoted or missing one becomes null.

    An unknown column or a row with the wrong number of fields is an error. For files partitioned as
    ``snapshot=NAME/edition=N`` under ``editions_root``, the two partition columns are prepended.
    """
    partition_columns, options = (
        (EDITION_KEY, {"basePath": editions_root}) if editions_root else ([], {})
    )
    files = files if editions_root else split_large_files(spark, list(files))
    if not (scans := _scan_by_header(spark, files, partition_columns, **options)):
        return create_local_dataframe(
            spark,
            [],
            table_schema([*partition_columns, *columns], edition=IntegerType()),
        )
    df = union_all(
        align_columns_by_name(scan, table_schema(columns), partition_columns)
        for scan in scans
    )
    return df.fillna("", ["snapshot"]) if editions_root else df


def read_edition_files(
    spark: SparkSession,
    files: Mapping[tuple[str, int], Iterable[ExtractFile]],
    columns: Sequence[str],
    for_checking: bool = False,
) -> DataFrame:
    """Read files like :func:`read_extract_files`, taking snapshot and edition from the mapping keys, not the paths.

    With ``for_checking``, parsing is permissive: malformed rows are returned as nulls, and a corrupt file is read only
    up to the point of failure. The result is then suitable only for row counts.
    """
    file_editions = [
        (strip_scheme_and_authority(file.path), *edition)
        for edition, group in files.items()
        for file in group
    ]
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "ignoreCorruptFiles": "true",
    }
    extra_columns, options = (
        ([_CORRUPT_RECORD_COLUMN], permissive_options) if for_checking else ([], {})
    )
    if not (
        scans := _scan_by_header(
            spark,
            {file for group in files.values() for file in group},
            extra_columns,
            **options,
        )
    ):
        return create_local_dataframe(
            spark, [], table_schema([*EDITION_KEY, *columns], edition=IntegerType())
        )
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    df = union_all(
        align_columns_by_name(
            scan.withColumn("path", path),
            table_schema(columns),
            ["path", *extra_columns],
        )
        for scan in scans
    )
    if for_checking:
        df = df.withColumns(
            {
                name: F.when(F.isnull(_CORRUPT_RECORD_COLUMN), F.col(name))
                for name in columns
            }
        )
    file_editions = create_local_dataframe(
        spark,
        file_editions,
        table_schema(["path", *EDITION_KEY], edition=IntegerType()),
    )
    return df.join(broadcast_if_small(file_editions), "path").select(
        *EDITION_KEY, *columns
    )


def scan_pipe_csv(
    spark: SparkSession, path: str, columns: Sequence[str], by_edition: bool = False
) -> DataFrame:
    """Read the extract at ``path`` or, with ``by_edition``, the extracts of all editions under it."""
    files = find_extract_files(spark, path)
    if not files and not by_edition:
        raise FileNotFoundError(f"no extract at {path}")
    return read_extract_files(spark, files, columns, path if by_edition else None)


def load_pipe_csv(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str],
    by_edition: bool = False,
) -> DataFrame:
    """Read extracts for ``table``, converting empty fields to null except for quoted ones in key columns."""
    return force_null_non_key(
        scan_pipe_csv(spark, path, columns, by_edition), table, EDITION_KEY
    )
