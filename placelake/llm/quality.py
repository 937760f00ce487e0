"""Quality filters with adaptive thresholds per language and source, using only Spark SQL functions.

A fixed threshold tuned for prose rejects markup-heavy sources entirely, and one tuned for English rejects German.
Instead, each ratio gets a quantile sketch per language and source, and a document fails if it falls far outside its
group's quartiles (Tukey's outer fences). These thresholds therefore drop nothing from a group without outliers.

Document text is scanned once. Only the counts, sketches and thresholds are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelake.llm import quantiles
from placelake.llm.frames import WORD, document_key, pack, text_or_empty, unpack
from placelake.runtime import join_skewed, materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SYMBOL = "[#*$%&|<>]"
_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A quality rule: a SQL ratio over the columns of :func:`measure_documents`, and which tails to reject.

    ``min_spread`` is a lower bound on the interquartile range. Without it, a group in which most documents have no
    symbols would reject any document that has one.
    """

    name: str
    ratio: str
    min_spread: float
    too_low: bool = False
    too_high: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.6, too_low=True, too_high=True),
    Rule("symbols", "n_symbols / n_words", 0.03, too_high=True),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.125, too_high=True),
    # Herdan's C, which unlike the type-token ratio is largely independent of text length.
    Rule("word_variety", "ln(n_distinct_words) / ln(n_words)", 0.06, too_low=True),
)


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the number of ``words`` covered by an 8-gram that repeats within the document."""
    words, hashes, ngrams, starts = map(F.col, ("words", "hashes", "windows", "starts"))
    # Distinct hashes imply distinct n-grams, so only build n-gram strings for documents with a duplicate hash.
    docs = docs.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    for offset in (1, 2, 4):
        count = F.greatest(F.size(hashes) - offset, F.lit(0))
        slices = F.slice(hashes, 1, count), F.slice(hashes, 1 + offset, count)
        docs = docs.withColumn(
            "hashes", F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))
        )

    def build_ngram(_: Column, pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(words[pos + i] for i in range(_WINDOW))).alias("words"),
            pos.alias("at"),
        )

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["words"] == F.get(ngrams, i - 1)["words"]) | (
            ngram["words"] == F.get(ngrams, i + 1)["words"]
        )

    has_duplicate_hash = F.size(F.array_distinct(hashes)) < F.size(hashes)
    newly_covered = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW))
    )
    return (
        docs.withColumn(
            "windows",
            F.when(has_duplicate_hash, F.sort_array(F.transform(hashes, build_ngram))),
        )
        .withColumn("starts", F.sort_array(F.filter(ngrams, is_duplicate)["at"]))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(newly_covered, F.lit(0), lambda a, b: a + b), F.lit(0)
            ),
        )
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Count words, characters, symbols, duplicate lines and repeated words over each document's full text.

    ``base_failed`` flags documents that are too short or too repetitive regardless of group. Null text has zero words.
    """
    text = text_or_empty()
    tokenized = docs.select(
        document_key("lang", "source").alias("key"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    metrics = _with_repeated_words(tokenized).select(
        "key", *(n.cast("long").alias(name) for name, n in counts.items())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_ratios(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the base rules."""
    ratios = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), F.expr(rule.ratio).alias("value"))
            for rule in rules
        )
    )
    values = metrics.filter(~F.col("base_failed")).select(
        "key.lang", "key.source", F.inline(ratios)
    )
    return quantiles.sketch(values, ["lang", "source", "rule"])


def adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``rule``; null means unbounded.

    Thresholds lie ``iqr_factor`` times the interquartile range beyond the quartiles. A source with fewer than
    ``min_documents`` in a language falls back to the quartiles of that language's merged sketches.
    """
    probabilities = {"lower": 0.25, "upper": 0.75}
    join_key = F.struct("lang", "rule").alias("language_rule")
    quartiles = F.struct(*probabilities)
    by_source = quantiles.quantiles(sketches, ["lang", "source", "rule"], probabilities)
    by_language = quantiles.quantiles(
        quantiles.merge(sketches, ["lang", "rule"]), ["lang", "rule"], probabilities
    )
    joined = join_skewed(
        by_source.select("*", join_key),
        by_language.select(join_key, quartiles.alias("pooled")),
        "language_rule",
    )
    group_quartiles = F.when(F.col("n") >= min_documents, quartiles).otherwise(
        F.col("pooled")
    )

    def get_setting(name: str) -> Column:
        by_rule = F.create_map(
            *(
                F.lit(item)
                for rule in rules
                for item in (rule.name, getattr(rule, name))
            )
        )
        return by_rule[F.col("rule")]

    margin = iqr_factor * F.greatest(
        group_quartiles["upper"] - group_quartiles["lower"], get_setting("min_spread")
    )
    low = F.when(get_setting("too_low"), group_quartiles["lower"] - margin)
    high = F.when(get_setting("too_high"), group_quartiles["upper"] + margin)
    return joined.select("lang", "source", "rule", low.alias("low"), high.alias("high"))


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], iqr_factor: float, min_documents: int
) -> DataFrame:
    metrics = materialize(measure_documents(docs), "measures")
    thresholds = adaptive_thresholds(
        sketch_ratios(metrics, rules), rules, iqr_factor, min_documents
    )
    by_group = thresholds.groupBy(F.struct("lang", "source").alias("group")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("rule", F.struct("low", "high")))
        ).alias("thresholds")
    )
    joined = join_skewed(
        metrics.withColumn("group", F.struct("key.lang", "key.source")),
        by_group,
        "group",
        "left",
    )

    def label_violation(rule: Rule) -> Column:
        ratio = F.when(~F.col("base_failed"), F.expr(rule.ratio))
        bounds = F.col("thresholds")[rule.name]
        return F.when((ratio < bounds["low"]) | (ratio > bounds["high"]), rule.name)

    evaluated = joined.withColumn(
        "broken_rules", F.concat_ws(",", *map(label_violation, rules))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.col("broken_rules") == "")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Evaluate each ``(doc_id, text, lang, source)`` row, returning its counts, ``base_failed``, ``kept`` and the
    comma-separated ``broken_rules``.

    Null or empty text has zero counts and fails the base rules. A null language or source forms its own group.
    Values equal to a threshold pass. Duplicate rows are each counted and returned, a null ``doc_id`` is preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    evaluated = _apply_quality_rules(docs, rules, iqr_factor, min_documents)
    return evaluated.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns and duplicates."""
    rejected = (
        _apply_quality_rules(docs, rules, iqr_factor, min_documents)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    keyed = pack(docs, key=document_key("lang", "source"))
    return unpack(
        join_skewed(keyed, materialize(rejected, "rejected"), "key", "left_anti")
    )
