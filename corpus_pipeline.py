"""Convert raw documents to token ids: filter, drop near duplicates, remove repeated passages, mix, and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return :data:`DOCUMENT_COLUMNS`. Every stage drops other columns, accepts text of any length, treats null text as
empty, treats other nulls as ordinary values, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import mixing, quality, queries, repeats, simhash
from placelake.llm.frames import shuffle_cleanup
from placelake.runtime import create_scratch_folder, short_lived_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base rules or the thresholds for their language and source.

    Empty texts are dropped. A value equal to a threshold passes, and duplicate rows are kept or dropped together.
    """
    return quality.filter_quality_documents(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking SimHash fingerprints of 3-word shingles within Hamming distance 3.

    The smallest id is kept, exactly once even if its row is duplicated. All texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 51 words on character boundaries, and recompute ``n_chars``.

    All occurrences are removed, so duplicate rows of that length lose all their text. Documents that lose all their
    text are dropped, and documents with nothing removed are unchanged.
    """
    deduped = repeats.remove_repeats(
        docs.select(DOCUMENT_COLUMNS),
        min_bytes=400,
        min_words=51,
        whole_characters=True,
    )
    has_repeats = F.size("removed_spans") > 0
    text = F.col("kept_bytes").cast("string")
    updates = {"text": text, "n_chars": F.length(text).cast("long")}
    updated = deduped.withColumns(
        {
            name: F.when(has_repeats, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return updated.filter(~has_repeats | (text != "")).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the recipe's weights by word count. A document appears once per source epoch that samples it.

    Duplicate rows are sampled together, and a source without any words contributes no rows.
    """
    return mixing.mix_sources(
        queries.with_domain(docs.select(DOCUMENT_COLUMNS)), queries.RECIPE
    ).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip digests. Keeps duplicates; empty text has no ids."""
    return queries.round_trip_digests(docs.select("doc_id", "text"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each result is written to shared scratch space and read back, and the stage's intermediate tables are then freed.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with short_lived_scratch(), shuffle_cleanup(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
