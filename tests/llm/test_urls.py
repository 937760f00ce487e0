import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelake.llm import queries
from placelake.llm.urls import ALLOW, BLOCK, Rule, Vocabulary, classify_urls
from tests.llm.corpus import sql_rows
from tests.support import collect_sorted_rows

# These URLs are synthetic test data.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("a.example.net/de/", "", "", None, ALLOW),
    (
        "http://A.Example.NET/en/X?q=/#/",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/de/", "example.net:80", "/de/", None, ALLOW),
    ("http://É.planet/", "É.planet", "/", None, ALLOW),
    (
        "x?y=ftp://example.com/de/://z",
        "example.com",
        "/de/://z",
        "example.com/de/",
        BLOCK,
    ),
    ("http://casino.example.org/fr/", "casino.example.org", "/fr/", "org/fr/", ALLOW),
    ("http://CASINO24.example.org/", "casino24.example.org", "/", None, BLOCK),
    ("http://example.org/%63asino", "example.org", "/%63asino", None, BLOCK),
    (
        "http://essex.example.org/alphabet/specialist",
        "essex.example.org",
        "/alphabet/specialist",
        None,
        ALLOW,
    ),
    ("http://example.org/poker/poker", "example.org", "/poker/poker", None, ALLOW),
    ("http://example.org/poker?x=bets", "example.org", "/poker", None, BLOCK),
    ("http://cheap-pills.example.org/", "cheap-pills.example.org", "/", None, BLOCK),
    ("http://example.org/cheap/free", "example.org", "/cheap/free", None, ALLOW),
    (f"http://example.org/#{'x' * 300_000}-link_farm", "example.org", "/", None, BLOCK),
]


def pages(urls: list[str | None]) -> pa.Table:
    return pa.table(
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        }
    )


def test_applies_url_rules_before_keyword_matching(spark):
    table = pages([case[0] for case in CASES])
    classified_df = classify_urls(spark.createDataFrame(table), queries.URL_RULES)
    assert [row[1:6] for row in collect_sorted_rows(classified_df)] == CASES
    assert collect_sorted_rows(classified_df.drop("url")) == sql_rows(
        queries.URL_VERDICTS_SQL, pages=table
    )


def test_rule_precedence_and_validation(spark):
    rules = [
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "a.org"),
        Rule(ALLOW, "b.org"),
        Rule(BLOCK, "B.org"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(pages(["x://a.org/ab", "x://b.org/"])),
        rules,
        Vocabulary((), {}),
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("a.org/", ALLOW),
        ("b.org/", BLOCK),
    ]
    with pytest.raises(ValueError):
        classify_urls(classified_df, [Rule("maybe", "org")])


def test_single_soft_term_does_not_block_regardless_of_weight(spark):
    classified_df = classify_urls(
        spark.createDataFrame(pages(["x://elm/elm", "x://elm/oak"])),
        (),
        Vocabulary((), {"elm": 5.0, "Oak": 0.5}),
    )
    assert collect_sorted_rows(
        classified_df, "verdict", "soft_hits", "soft_weight"
    ) == [(ALLOW, 1, 5.0), (BLOCK, 2, 5.5)]


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    duplicates_df = spark.createDataFrame(
        [(None, "x://a.net/")] * 2, "page_id long, url string"
    )
    classified_df = classify_urls(
        duplicates_df.withColumns(
            {name: F.lit(0) for name in ("Host", "rule", "hits", "row")}
        ),
        queries.URL_RULES,
    )
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "rule", "hits", "row")
        == [(None, "a.net", "net/", 0, 0)] * 2
    )
    assert classify_urls(spark.createDataFrame(pages([]))).collect() == []


def test_sample_matches_sql(spark, sample_dir):
    expected = sql_rows(
        queries.URL_VERDICTS_SQL, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert collect_sorted_rows(queries.url_verdicts(spark, sample_dir)) == expected
