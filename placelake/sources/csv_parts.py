"""Split large pipe-delimited files on row boundaries so that they can be read in parallel.

Whether a newline ends a row or is inside a quoted field depends on all preceding text. Tasks therefore scan each block
of whole lines under both assumptions, and the driver chains the two small results per block to resolve the quote state.
"""

import io
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import SparkSession

from placelake.runtime import create_scratch_folder
from placelake.sources.files import open_filesystem

_TO_CLOSING_QUOTE = rb'[^"]*+(?:""[^"]*+)*+"'
# A quote opens a quoted field only at the start of the field. Anywhere else it is a literal character.
_QUOTE = rb'(?<=[^|\n])"|"' + _TO_CLOSING_QUOTE
_REST_OF_FIELD = re.compile(_TO_CLOSING_QUOTE)
_CLOSED_FIELDS = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE)
_REST_OF_ROW = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTE)


class _BlockScanResult(NamedTuple):
    """The byte offset of the first row that starts in a block, and whether the block ends inside a quoted field."""

    row_start: int | None
    ends_quoted: bool


def _open(path: str) -> io.BufferedReader:
    filesystem, fs_path = open_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path))


def _scan_block(
    path: str, start: int, end: int
) -> tuple[_BlockScanResult, _BlockScanResult]:
    """Scan the lines that begin in ``(start, end]`` for both initial states: outside and inside a quoted field."""
    with _open(path) as file:
        file.seek(start)
        start += len(file.readline())
        data = file.read(end - start) + file.readline() if start <= end else b""

    def ends_in_quotes(offset: int) -> bool:
        return _CLOSED_FIELDS.match(data, offset).end() < len(data)

    unquoted_result = _BlockScanResult(start, ends_in_quotes(0))
    if not (field_match := _REST_OF_FIELD.match(data)):
        return unquoted_result, _BlockScanResult(None, True)
    row_match = _REST_OF_ROW.match(data, field_match.end())
    return unquoted_result, _BlockScanResult(
        start + row_match.end() if row_match else None,
        ends_in_quotes(field_match.end()),
    )


def _iter_row_offsets(
    scan_results: Sequence[tuple[_BlockScanResult, _BlockScanResult]],
) -> Iterator[int]:
    in_quotes = False
    for unquoted_result, quoted_result in scan_results:
        row_start, in_quotes = quoted_result if in_quotes else unquoted_result
        if row_start is not None:
            yield row_start


def _copy_part(path: str, start: int, end: int, folder: str) -> str:
    """Copy the header and a byte range to a new part file and return its path.

    Each task attempt writes a unique file, and only the successful attempt's path is passed to the reader.
    """
    filesystem, fs_path = open_filesystem(
        part_path := f"{folder}/{uuid.uuid4().hex}.csv"
    )
    with _open(path) as source_file, filesystem.open_output_stream(
        fs_path
    ) as part_file:
        part_file.write(source_file.readline())
        source_file.seek(start)
        part_file.write(source_file.read(end - start))
    return part_path


def split_csv_files(
    spark: SparkSession, file_sizes: Mapping[str, int], part_bytes: int
) -> dict[str, list[str]]:
    """Split files into scratch parts of about ``part_bytes``, each with the header. Return part paths by file."""
    sc = spark.sparkContext
    folder = create_scratch_folder(spark, "extract-parts")
    blocks = [
        (path, offset, offset + part_bytes)
        for path, size in file_sizes.items()
        for offset in range(0, size, part_bytes)
    ]
    scans = (
        sc.parallelize(blocks, len(blocks))
        .map(lambda block: (block[0], _scan_block(*block)))
        .collect()
    )
    ranges = [
        (path, start, end)
        for path, file_scans in groupby(scans, itemgetter(0))
        for start, end in pairwise(
            sorted(
                {*_iter_row_offsets([scan for _, scan in file_scans]), file_sizes[path]}
            )
        )
    ]
    parts_rdd = sc.parallelize(ranges, len(ranges) or 1).map(
        lambda byte_range: (byte_range[0], _copy_part(*byte_range, folder))
    )
    parts_by_file = {path: [] for path in file_sizes}
    for path, part_path in parts_rdd.collect():
        parts_by_file[path].append(part_path)
    return parts_by_file
