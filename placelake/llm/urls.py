"""Allow or block URLs by host and path rules, falling back to keyword matching. Requires no shuffle."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelake.llm.frames import pack, unpack, valid_text

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = re.compile(r"[\W_]+")

# Terms for which a single match flags an adult, gambling, drug, piracy or spam site.
STRICT_TERMS = (
    "adult x",
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "link farm",
    "porn",
    "porno",
    "spam farm",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Weighted terms that are harmless alone. Two suggestive terms, or one plus a marketing term, reach the threshold.
SOFT_TERMS = dict.fromkeys(
    (
        "ads",
        "adult",
        "bet",
        "bets",
        "betting",
        "escort",
        "jackpot",
        "nude",
        "payday",
        "pills",
        "poker",
        "replica",
        "sex",
        "slots",
        "spam",
        "torrent",
        "webcam",
    ),
    0.75,
) | dict.fromkeys(
    ("bonus", "cheap", "click", "free", "hot", "loans", "track", "win"), 0.25
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _normalise_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.casefold()).strip()


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: one strict term, or two or more distinct soft terms whose weights reach the threshold."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton with ``(term, weight)`` values. Strict terms have a weight of None."""
        automaton = ahocorasick.Automaton()
        for term, weight in [*self.soft.items(), *dict.fromkeys(self.strict).items()]:
            automaton.add_word(_normalise_text(term), (_normalise_text(term), weight))
        automaton.make_automaton()
        return automaton


VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def _count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int, float]:
    """Return distinct strict and soft term counts and the total soft weight, ignoring matches adjacent to a letter."""
    text = f" {_normalise_text(unquote(url))} "
    matched_terms = {
        term: weight
        for end, (term, weight) in (automaton.iter(text) if len(automaton) else ())
        if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
    }
    soft_weights = [weight for weight in matched_terms.values() if weight is not None]
    return len(matched_terms) - len(soft_weights), len(soft_weights), sum(soft_weights)


def term_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a ``(strict_hits, soft_hits, soft_weight)`` struct, ignoring case, percent-encoding and punctuation."""

    def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = vocabulary.automaton()
        result_type = pa.struct(
            {
                "strict_hits": pa.int32(),
                "soft_hits": pa.int32(),
                "soft_weight": pa.float64(),
            }
        )
        for urls in batches:
            yield pa.array(
                [_count_terms(automaton, url) for url in urls.to_pylist()], result_type
            )

    return F.arrow_udf(
        count_hits, "strict_hits int, soft_hits int, soft_weight double"
    )(url)


def _longest_matching_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    candidates = []
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        reverse=True,
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} must either {ALLOW} or {BLOCK}")
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule_host + rule.path).alias("name"),
                    F.lit(rule.verdict).alias("verdict"),
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule] = (), vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Classify each ``url``, adding its ``host``, ``path``, matched ``rule`` (or null), ``verdict`` and term counts.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased.
    The longest matching rule applies; ties prefer the longer host, then block rules. If no rule matches, the full URL
    is scored against the vocabulary, regardless of length. A URL that is null or has no ``://`` gets an empty host and
    path, and a null or empty URL is allowed. All rows are returned, including duplicates, and the output columns
    overwrite existing columns with the same names.
    """
    url = valid_text("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    parsed = pack(
        pages,
        host=host,
        path=F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
        hits=term_hits(url, vocabulary),
    )
    hits, rule = F.col("hits"), F.col("rule")
    meets_soft_threshold = (hits["soft_hits"] > 1) & (
        hits["soft_weight"] >= vocabulary.threshold
    )
    keyword_verdict = F.when(
        (hits["strict_hits"] > 0) | meets_soft_threshold, BLOCK
    ).otherwise(ALLOW)
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], keyword_verdict),
    }
    with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    return unpack(
        with_rule,
        results
        | {name: hits[name] for name in ("strict_hits", "soft_hits", "soft_weight")},
    )
