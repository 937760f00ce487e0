"""Jobs that run the corpus operators with production settings.

Each job takes ``(spark, data_dir)``, where ``data_dir`` is a directory of Parquet tables. Large outputs, such as
retained bytes and token ids, are summarized by size and digest.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import (
    bpe,
    main_text,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    urls,
)
from placelake.llm.encoders import tokenizer_file
from placelake.llm.frames import repartition_small_file, text_or_empty
from placelake.runtime import create_scratch_folder
from placelake.sources.files import escape_glob

TOKENIZER = "byte_bpe_50k.json"
MERGE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 20
PASSAGE_WORDS = 51
URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
# Unlisted sources default to the "web" domain.
CURATED_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16"),
    "encyclopedia": ("src17", "src18", "src19"),
}
RECIPE = mixing.Recipe(
    weights={("web",): 45, ("news",): 20, ("books",): 15, ("encyclopedia",): 20}
    | {
        (mixing.ANY, "en"): 50,
        (mixing.ANY, "de"): 17,
        (mixing.ANY, "fr"): 17,
        (mixing.ANY, "es"): 16,
    },
    max_epochs=2,
    seed=42,
)

QUALITY_VERDICTS_SQL = (files(__package__) / "sql" / "quality_verdicts.sql").read_text(
    encoding="utf-8"
)
URL_VERDICTS_SQL = (
    (files(__package__) / "sql" / "url_verdicts.sql")
    .read_text(encoding="utf-8")
    .format(
        strict=list(urls.STRICT_TERMS),
        soft=[
            {"term": term, "weight": weight} for term, weight in urls.SOFT_TERMS.items()
        ],
    )
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_small_file(
        spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from ``source``."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return docs.withColumn("domain", F.coalesce(*cases, F.lit("web")))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text. The decoded digest matches the original text's if the round trip is lossless."""
    return bpe.round_trip(docs, tokenizer_file(MERGE_RANKS)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 400-byte substrings that occur more than once in the corpus.

    A duplicate passage of over 50 words may be shorter than 400 bytes and therefore be retained. The last two columns
    cover all duplicate passages of over 50 words, removed or not: their total bytes and their number of maximal spans.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    passage_bytes = F.aggregate(
        "word_run_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeats.remove_repeats(
        docs, min_words=PASSAGE_WORDS, keep_word_runs=True
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        F.size("word_run_spans").cast("long").alias("n_passages"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixture with a token budget equal to the corpus size, with one row per sampled document and epoch."""
    mixed = mixing.mix_sources(
        with_domain(read_corpus_table(spark, data_dir, "documents")), RECIPE
    )
    return mixed.select(
        "doc_id", *RECIPE.levels, "n_tokens", "epoch", "position", "leaf_budget"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_weights_on_sample(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to shared scratch storage, then read it back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(TOKENIZER), END_OF_DOCUMENT
    )
    stored_docs = token_files.read_token_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the rule or term counts that determined the result."""
    return urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return round_trip_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )
