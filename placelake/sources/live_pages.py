"""Fetch pages from a live paginated JSON API on the executors."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched, count
from urllib.parse import urljoin, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from placelake.functions.json_pages import next_url, parse_page, reports_error
from placelake.runtime import (
    create_scratch_folder,
    short_lived_scratch,
    materialize_and_count,
)
from placelake.schemas import table_schema
from placelake.sources.paged_json import decode_pages

# Pagination failure reasons: a failed request, a body that is not a JSON object, an error payload, or an external link.
FAILURES = LOST, UNREADABLE, ERROR, FOREIGN = "lost", "unreadable", "error", "foreign"
_PAGE_BATCH_SIZE = 32
_FETCHED_PAGE_SCHEMA = table_schema(
    ["dataset", "start_url", "page_no", "url", "body", "failure"], page_no=IntegerType()
)


def _resolve_same_host_url(url: str, link: str) -> str | None:
    """Resolve ``link`` against ``url``. Return None if it is invalid or has a different scheme or host."""
    try:
        resolved_url = urljoin(url, link)
        return resolved_url if urlsplit(resolved_url)[:2] == urlsplit(url)[:2] else None
    except ValueError:
        return None


@dataclass(frozen=True)
class PagedService:
    """An API client with a first-page URL template (containing ``{dataset}``) and concurrency and retry settings."""

    url_template: str
    connections: int = 8
    pages_per_step: int = 100
    attempts: int = 4
    timeout_seconds: float = 60
    backoff_seconds: float = 1

    def first_pages(self, datasets_df: DataFrame) -> DataFrame:
        encoded_name = F.replace(F.url_encode("dataset"), F.lit("+"), F.lit("%20"))
        return datasets_df.withColumn(
            "start_url",
            F.replace(F.lit(self.url_template), F.lit("{dataset}"), encoded_name),
        )

    def request(self, url: str) -> bytes:
        """Send a single request, without retries. Override this to sign requests or use a proxy."""
        with urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read()

    def get(self, url: str) -> tuple[str | None, dict | None, str | None]:
        """Fetch and parse a page, retrying with exponential backoff.

        Returns ``(body, page, None)``, or ``(None, None, failure)`` with the last attempt's :data:`FAILURES` value.
        """
        failure = LOST
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                body = self.request(url).decode()
            except UnicodeDecodeError:
                body = None
            except (OSError, HTTPException, ValueError):
                failure = LOST
                continue
            page = parse_page(body)
            if page is not None and not reports_error(page):
                return body, page, None
            failure = UNREADABLE if page is None else ERROR
        return None, None, failure

    def _follow(
        self, dataset: str, start_url: str, page_no: int, url: str, link: str | None
    ) -> Iterator[tuple]:
        visited_urls = set()
        while (
            link
            and (url := _resolve_same_host_url(url, link)) not in visited_urls
            and len(visited_urls) < self.pages_per_step
        ):
            body, page, failure = self.get(url) if url else (None, None, FOREIGN)
            yield dataset, start_url, page_no + len(
                visited_urls
            ), url or link, body, failure
            visited_urls.add(url)
            link = next_url(page)

    def fetch(self, cursors: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch up to ``pages_per_step`` pages per cursor. A failed page has a null body and stops that cursor."""
        schema = to_arrow_schema(_FETCHED_PAGE_SCHEMA)
        pages = (
            page
            for batch in cursors
            for cursor in batch.to_pylist()
            for page in self._follow(**cursor)
        )
        for page_batch in batched(pages, _PAGE_BATCH_SIZE):
            yield pa.record_batch(list(zip(*page_batch)), schema)


def fetch_pages(
    service: PagedService,
    first_pages_df: DataFrame,
    fields: Sequence[str],
    process_batch: Callable[[DataFrame], None],
) -> DataFrame:
    """Paginate from each start URL until it reaches the last page, a cycle or a failure.

    Each step passes up to ``pages_per_step`` decoded pages per start URL to ``process_batch``. The batch is
    materialised first, so retries never call the service again, and its links are appended to those of earlier steps.
    Returns the visited pages, like :func:`placelake.sources.paged_json.visit_pages`.
    """
    spark = first_pages_df.sparkSession
    folder = create_scratch_folder(first_pages_df.sparkSession, "visited")
    start_urls_df = first_pages_df.select("dataset", "start_url").distinct()
    cursors_df = start_urls_df.selectExpr(
        "*", "1 AS page_no", "start_url AS url", "start_url AS link"
    )
    visited_df = cursors_df.limit(0)
    for step in count(1):
        has_more_pages = (F.col("page_no") == step * service.pages_per_step) & F.col(
            "next_url"
        ).isNotNull()
        fetched_df = cursors_df.repartition(service.connections).mapInArrow(
            service.fetch, _FETCHED_PAGE_SCHEMA
        )
        new_pages_df = decode_pages(fetched_df, fields).join(
            visited_df, ["dataset", "start_url", "url"], "left_anti"
        )
        with short_lived_scratch():
            pages_df, pending_count = materialize_and_count(
                new_pages_df, "fetched", has_more_pages
            )
            process_batch(pages_df)
            pages_df.drop("records").write.parquet(f"{folder}/step={step}")
        reader = spark.read.schema(pages_df.drop("records").schema)
        visited_df = reader.parquet(folder)
        if not pending_count:
            stop_reason = F.when(F.isnull("next_url"), "end").otherwise("cycle")
            return visited_df.withColumn("ending", F.coalesce("failure", stop_reason))
        last_pages_df = reader.parquet(f"{folder}/step={step}").where(has_more_pages)
        cursors_df = last_pages_df.selectExpr(
            "dataset", "start_url", "page_no + 1 AS page_no", "url", "next_url AS link"
        )
