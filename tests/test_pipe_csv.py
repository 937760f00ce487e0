import csv
import random
from pathlib import Path

import pytest

from placelake.runtime import create_local_dataframe
from placelake.schemas import table_schema
from placelake.sinks.pipe_csv import write_edition_extracts, write_pipe_csv
from placelake.sources.pipe_csv import (
    get_extract_state,
    find_extract_files,
    load_pipe_csv,
    scan_pipe_csv,
)
from placelake.sources.specification import scan_specification
from tests.support import collect_sorted_rows


def write_file(directory: Path, content: str, filename: str = "extract.csv") -> str:
    (directory / filename).write_bytes(content.encode())
    return str(directory / filename)


def test_arbitrary_strings_round_trip_as_standard_csv(spark, tmp_path):
    rng = random.Random(1)
    alphabet = '""|\n\r\\ a#\0\té,﻿'
    values = [
        None,
        "NULL",
        "\\N",
        "x" * 300_000,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(3000)),
    ]
    df = create_local_dataframe(
        spark,
        zip(values, map(str, range(len(values))), reversed(values)),
        table_schema("abc"),
    )
    path = write_pipe_csv(df, str(tmp_path), "things")
    assert collect_sorted_rows(
        scan_pipe_csv(spark, path, "abc")
    ) == collect_sorted_rows(df)

    csv.field_size_limit(10**6)
    csv_rows = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += [
                tuple(record.values())
                for record in csv.DictReader(csv_file, delimiter="|")
            ]
    assert sorted(csv_rows) == collect_sorted_rows(df.fillna(""))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_header_and_line_endings_are_detected_per_file(spark, tmp_path, end):
    write_file(
        tmp_path, f'text|licence{end}"a\r\n\nb"|""{end}""|{end}last|x', "one.csv"
    )
    write_file(tmp_path, '﻿"licence"\ny\n', "two.csv")
    write_file(tmp_path, "", "three.csv")
    assert collect_sorted_rows(
        load_pipe_csv(spark, str(tmp_path), "licence", ["licence", "text", "end_date"])
    ) == [
        (None, None, None),
        ("", "a\r\n\nb", None),
        ("x", "last", None),
        ("y", None, None),
    ]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("a|c\n1|2\n", "no column named c"),
        ("a|b\n1\n", "MALFORMED"),
        ("a|b\n1|2|3\n", "MALFORMED"),
    ],
)
def test_scan_rejects_unknown_columns_and_malformed_rows(
    spark, tmp_path, content, message
):
    with pytest.raises(Exception, match=message):
        scan_pipe_csv(spark, write_file(tmp_path, content), "ab").select("a").collect()


@pytest.mark.parametrize(
    ("content", "state"),
    [
        ("", "zero_bytes"),
        ("a|b", "header_only"),
        ("a|b\r\n", "header_only"),
        ("a|b\n|", "complete"),
    ],
)
def test_extract_state_distinguishes_zero_byte_header_only_and_complete_files(
    spark, tmp_path, content, state
):
    assert (
        get_extract_state(
            find_extract_files(spark, "file:" + write_file(tmp_path, content))
        )
        == state
    )


def test_missing_extract_has_no_state_and_raises_on_scan(spark, tmp_path):
    assert (
        get_extract_state(find_extract_files(spark, str(tmp_path / "absent"))) is None
    )
    with pytest.raises(FileNotFoundError):
        scan_pipe_csv(spark, str(tmp_path / "absent"), "ab")


def test_rerun_overwrites_only_matching_edition_partitions(spark, tmp_path):
    def write_and_read_back(*rows):
        df = spark.createDataFrame(rows, "snapshot string, edition int, a string")
        output_dir = write_edition_extracts(df, str(tmp_path), "things")
        return collect_sorted_rows(
            scan_pipe_csv(spark, output_dir, "a", by_edition=True)
        )

    write_and_read_back(("elm", 1, "old"), ("oak", 1, "old"))
    assert write_and_read_back(("oak", 1, "new")) == [
        ("elm", 1, "old"),
        ("oak", 1, "new"),
    ]
    assert write_and_read_back(("oak", 2, "new")) == [
        ("elm", 1, "old"),
        ("oak", 1, "new"),
        ("oak", 2, "new"),
    ]


def test_scan_specification_resolves_columns_by_name(spark, tmp_path):
    write_file(
        tmp_path,
        'text,collection,dataset\r\n"a ""b"",\r\nc","tall\r\ntrees",oak\r\n,,elm\r\n, ,ash\r\n',
        "dataset.csv",
    )
    assert collect_sorted_rows(scan_specification(spark, str(tmp_path))) == [
        ("ash", " "),
        ("elm", None),
        ("oak", "tall\r\ntrees"),
    ]


def test_scan_specification_raises_on_missing_file_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_specification(spark, str(tmp_path))
    write_file(tmp_path, "dataset\noak\n", "dataset.csv")
    with pytest.raises(ValueError, match="lacks collection"):
        scan_specification(spark, str(tmp_path))
