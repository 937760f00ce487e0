import io
import json
from datetime import UTC, datetime
from itertools import count
from urllib.error import HTTPError

import pytest
from placelake.sources import live_pages
from placelake.sources.live_pages import PagedService
from placelake.sources.parquet import read_table
from tests.support import collect_sorted_rows


def make_page(
    url: str,
    dataset: str,
    rows: list[dict],
    next_url: str | None = None,
    **extra_fields,
) -> dict:
    body = json.dumps({"rows": rows, "next_url": next_url, **extra_fields})
    return {
        "url": url,
        "dataset": dataset,
        "fetched_at": datetime(2024, 1, 1, tzinfo=UTC),
        "body": body,
    }


def values(target):
    return collect_sorted_rows(target.fact.read(), "fact", "field", "value")


@pytest.fixture
def catalogued(spark, target):
    datasets = [("elm", "trees"), ("oak", "trees"), ("uncollected", None)]
    target.swapped_table("dataset").replace(
        spark.createDataFrame(datasets, "dataset string, collection string")
    )
    return target


@pytest.fixture
def service(tmp_path):
    """Create a file-backed service with one oak page and five elm pages, where page 5 links back to page 2."""
    for page in range(1, 6):
        rows = [
            {"fact": f"own {page}"},
            {"fact": "last", "value": page},
            {"fact": "shared", "value": "elm"},
        ]
        (tmp_path / f"elm{page}").write_text(
            make_page("", "", rows, f"elm{page + 1 if page < 5 else 2}")["body"]
        )
    (tmp_path / "oak1").write_text(
        make_page("", "", [{"fact": "shared", "value": "oak"}], "")["body"]
    )
    return PagedService(
        tmp_path.as_uri() + "/{dataset}1",
        connections=2,
        pages_per_step=3,
        attempts=2,
        backoff_seconds=0,
    )


def test_http_errors_and_error_bodies_are_retried(monkeypatch):
    responses = iter(
        [
            HTTPError("", 503, "busy", {}, None),
            TimeoutError(),
            b'{"error": "busy"}',
            b"\xff",
            b'{"rows": []}',
        ]
        * 2
    )

    def fake_urlopen(url, timeout):
        if isinstance(response := next(responses), Exception):
            raise response
        return io.BytesIO(response)

    monkeypatch.setattr(live_pages, "urlopen", fake_urlopen)
    assert PagedService("", attempts=5, backoff_seconds=0).get(
        "https://facts.example/"
    ) == ('{"rows": []}', {"rows": []}, None)
    assert PagedService("", attempts=3, backoff_seconds=0).get(
        "https://facts.example/"
    ) == (None, None, "error")
