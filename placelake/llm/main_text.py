"""Extract a page's main text as its highest-scoring token span (Pasternack and Roth, "Extracting article text from
the web with maximum subsequence segmentation", 2009).

Words have positive scores and tags negative ones. A word scores -log(1 - p) and a tag log(p), where p is the
probability, learned from labelled pages, that a token of that kind and zone is in the content region. One linear scan
then finds the best contiguous region. The model has 28 weights, and extraction requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.llm import html_tokens as page
from placelake.llm.frames import bounded_sample, valid_text
from placelake.runtime import limit_batch_bytes

Weights = Mapping[tuple[str, str], float]

# Prior probability that a token in each zone is content. _PRIOR_TOKENS is the prior's strength as a pseudo-count.
_PRIOR = {
    page.CORE: 0.97,
    page.INNER: 0.8,
    page.INSET: 0.6,
    page.DEEP: 0.3,
    page.REST: 0.05,
    page.LINKS: 0.05,
    page.FURNITURE: 0.005,
}
_LOOSE_HEADLINE_PRIOR = 0.9
_PRIOR_TOKENS = 200
_LINE_BREAK = re.compile(r"</?br\b", re.IGNORECASE)
# Truncate numeric character references to avoid Python's int conversion limit. Eight digits already exceed Unicode.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def weights_from_counts(counts: Mapping[tuple[str, str], tuple[int, int]]) -> Weights:
    """Compute the weight of each ``(zone, kind)`` from its content and total token counts, smoothed by the prior."""
    weights = {}
    for zone in page.ZONES:
        for kind in page.KINDS:
            prior = (
                _LOOSE_HEADLINE_PRIOR
                if (zone, kind) == (page.REST, page.HEADLINE_WORDS)
                else _PRIOR[zone]
            )
            content, total = counts.get((zone, kind), (0, 0))
            probability = (content + prior * _PRIOR_TOKENS) / (total + _PRIOR_TOKENS)
            weights[zone, kind] = (
                math.log(probability)
                if kind in (page.BLOCK_TAG, page.INLINE_TAG)
                else -math.log1p(-probability)
            )
    return weights


def label_by_article_element(pages: DataFrame) -> DataFrame:
    """Filter to pages with exactly one ``article`` element and add its code point offsets as ``content_start`` and
    ``content_end``."""
    # Prepend a space so that the first part is never empty, since split would drop it.
    parts = F.split(
        F.concat(F.lit(" "), valid_text("html")), r"(?i)(?=</?article[\s>])", 4
    )
    start = F.length(F.get(parts, 0)) - 1
    labelled_pages = pages.withColumns(
        {"content_start": start, "content_end": start + F.length(F.get(parts, 1))}
    )
    return labelled_pages.filter(
        (F.size(parts) == 3) & F.get(parts, 2).startswith("</")
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit weights on ``(html, content_start, content_end)`` rows, falling back to the priors if there are none."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, total = Counter(), Counter()
        for batch in batches:
            for html, start, end in zip(*batch.to_pydict().values()):
                for token in page.tokenize(html):
                    total[token.element.zone, token.kind] += token.count
                    content[token.element.zone, token.kind] += token.count * (
                        start <= token.start < end
                    )
        if total:
            yield pa.RecordBatch.from_pylist(
                [
                    {"zone": z, "kind": k, "content": content[z, k], "total": n}
                    for (z, k), n in total.items()
                ]
            )

    limit_batch_bytes(labelled_pages.sparkSession)
    valid_pages = labelled_pages.select(
        valid_text("html").alias("html"), "content_start", "content_end"
    ).dropna()
    partition_counts = valid_pages.mapInArrow(
        count_tokens, "zone string, kind string, content long, total long"
    )
    counts = partition_counts.groupBy("zone", "kind").sum()
    return weights_from_counts(
        {
            (zone, kind): (content, total)
            for zone, kind, content, total in counts.collect()
        }
    )


def fit_weights_on_sample(pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Deterministically sample up to ``max_pages`` ``(page_id, html)`` rows and fit weights on those with exactly one
    ``article`` element."""
    return fit_weights(
        label_by_article_element(
            bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
        )
    )


def max_score_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum subarray as a slice (Kadane's algorithm), or an empty slice if no score is positive.

    Ties are broken by earliest end, then by shortest length.
    """
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def main_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring region, excluding any boilerplate nested inside it."""
    tokens, blocks = page.tokenize(html), [[]]
    for token in tokens[
        max_score_region(
            weights[token.element.zone, token.kind] * token.count for token in tokens
        )
    ]:
        if token.kind == page.BLOCK_TAG:
            blocks.append([])
        elif token.kind == page.INLINE_TAG:
            blocks[-1].append(" " if _LINE_BREAK.match(html, token.start) else "")
        elif not token.element.is_furniture:
            blocks[-1].append(
                unescape(_LONG_NUMBER.sub(r"&#\1", html[token.start : token.end]))
            )
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    separated by a blank line. If regions tie, the first is used. Null, empty or boilerplate-only pages yield an empty
    string. There is no limit on page length or nesting depth. All rows are preserved, including duplicates.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in html_batch.to_pylist()], pa.string()
        )

    limit_batch_bytes(pages.sparkSession)
    return pages.withColumn("text", extract(valid_text("html")))
