"""Write pipe-delimited extracts: UTF-8 with a header, quotes doubled, ``''`` quoted and null unquoted."""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter

from placelake.runtime import parallel_small_file_writes
from placelake.schemas import EDITION_KEY
from placelake.sources.files import open_filesystem
from placelake.sources.pipe_csv import DIALECT

_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _writer(df: DataFrame) -> DataFrameWriter:
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
    }
    return df.write.mode("overwrite").options(**DIALECT, **whitespace_options)


def extract_path(folder: str, table: str) -> str:
    return f"{folder}/exported_{table}"


def write_pipe_csv(df: DataFrame, folder: str, table: str) -> str:
    """Write the table's extract to ``folder``, overwriting any existing extract, and return its path."""
    _writer(df).csv(extract_path(folder, table))
    return extract_path(folder, table)


def write_edition_extracts(df: DataFrame, folder: str, table: str) -> str:
    """Write extracts partitioned by snapshot and edition, and return their root path.

    Dynamic partition overwrite replaces only the ``snapshot=NAME/edition=N`` partitions present
    in ``df``. A large edition is written by multiple tasks.
    """
    with parallel_small_file_writes(df.sparkSession):
        writer = _writer(df.hint("rebalance", *EDITION_KEY)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(EDITION_KEY).csv(extract_path(folder, table))
    return extract_path(folder, table)


def parse_edition_from_path(path: str) -> tuple[str, int]:
    """Parse the snapshot and edition from the path of a file written by :func:`write_edition_extracts`."""
    snapshot, edition = re.search(
        r"/snapshot=([^/]+)/edition=(-?[0-9]+)/[^/]+\Z", path
    ).groups()
    return "" if snapshot == _DEFAULT_PARTITION else unquote(snapshot), int(edition)


def write_empty_extract(
    root: str, snapshot: str, edition: int, columns: Sequence[str]
) -> None:
    """Write a header-only extract for an empty edition, since Spark writes no files for it."""
    filesystem, folder = open_filesystem(
        f"{root}/snapshot={quote(snapshot, '') or _DEFAULT_PARTITION}/edition={edition}"
    )
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/header.csv") as stream:
        stream.write(f"{DIALECT['sep'].join(columns)}\n".encode())
