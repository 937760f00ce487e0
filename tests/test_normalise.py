from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from placelake.functions.text import read_day, read_integer, utc_day
from placelake.operators.normalise import (
    blank_to_null,
    conform_to_schema,
    force_null_non_key,
)
from placelake.schemas import table_schema
from tests.awkward import INVALID_IDS, VALID_IDS
from tests.support import SQUARE, collect_sorted_rows


def applied(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_read_integer_parses_only_plain_64_bit_integers(spark):
    expected = {text: int(text) for text in VALID_IDS} | dict.fromkeys(INVALID_IDS)
    assert applied(spark, read_integer, expected) == expected


def test_read_day_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2022",
        "2022-1-05",
        "2023-02-29",
        "0000-01-01",
        " 2022-01-05",
        "05/01/2022",
        "",
    ]
    expected = {"2024-02-29T01:02Z": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert applied(spark, read_day, expected) == expected


def test_utc_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 5, UTC),),
        (datetime(2024, 6, 30, 23, 59, tzinfo=UTC),),
    ]
    assert collect_sorted_rows(
        session.createDataFrame(timestamps, "at timestamp").select(utc_day("at"))
    ) == [(ts.date(),) for (ts,) in timestamps]


def test_empty_strings_become_null_without_trimming(spark):
    df = spark.createDataFrame(
        [("", "", " ", 0)], "licence string, text string, space string, number int"
    )
    assert collect_sorted_rows(blank_to_null(df, df.columns)) == [(None, None, " ", 0)]
    assert collect_sorted_rows(force_null_non_key(df, "licence")) == [
        ("", None, " ", 0)
    ]


def test_conform_to_schema_resolves_by_name_and_reports_invalid_columns(spark):
    column_types = {
        "id": LongType(),
        "small": IntegerType(),
        "day": DateType(),
        "absent": DoubleType(),
    }
    schema = table_schema(["id", "small", "day", "outline", "absent"], **column_types)
    raw_rows = [
        (SQUARE, "2022-01-05", " 7", "1"),
        ("", "", "", "2"),
        (" ", "2022", "3000000000", "3"),
        (None, None, None, ""),
    ]
    df = spark.createDataFrame(
        raw_rows, "outline string, day string, small string, id string"
    )
    assert collect_sorted_rows(
        conform_to_schema(df, schema, required=["id"], geometry=["outline"])
    ) == [
        (None, None, None, None, None, "id"),
        (1, 7, date(2022, 1, 5), SQUARE, None, None),
        (2, None, None, None, None, None),
        (3, None, None, " ", None, "day,outline,small"),
    ]


def test_conform_to_schema_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="no column named id"):
        conform_to_schema(spark.range(1), table_schema(["name"]))
