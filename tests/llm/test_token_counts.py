import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelake.llm import encoders, queries
from placelake.llm.encoders import LibraryEncoder, tokenizer_file
from placelake.llm.token_counts import count_tokens_chunked, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    generate_edge_case_text,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import collect_sorted_rows

PATH = tokenizer_file(queries.TOKENIZER)
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = LibraryEncoder(PATH)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=70
).map("".join)


def library_ids(text: str | None, tokenizer: Tokenizer = LIBRARY) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 60), st.integers(1, 40))
def test_chunking_preserves_token_count(text, chunk_size, overlap):
    assert count_tokens_chunked(ENCODER, text, chunk_size, overlap).n_tokens == len(
        library_ids(text)
    )


def test_token_count_matches_reference_across_chunk_sizes():
    for chunk_size in range(1, 200):
        text = generate_edge_case_text(chunk_size, 500)
        assert count_tokens_chunked(
            ENCODER, text, chunk_size, 17 + chunk_size % 9
        ).n_tokens == len(library_ids(text))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_preserves_token_ids(texts):
    assert ENCODER.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(library_ids, texts)
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "_CACHE_BYTES", 2000)
    for seed in range(200):
        text = generate_edge_case_text(seed, 300)
        assert ENCODER.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_chunk_overlap_widens_only_when_needed():
    assert count_tokens_chunked(ENCODER, generate_text(1, 2000), 1000, 64)[1:] == (
        len(generate_text(1, 2000)) // 1000 + 1,
        0,
    )
    long_word_text = f"{generate_text(1, 100)} {'ab' * 3000} {generate_text(2, 100)}"
    result = count_tokens_chunked(ENCODER, long_word_text, 1000, 64)
    assert (
        result.n_tokens == len(library_ids(long_word_text)) and result.n_widenings > 0
    )


@pytest.mark.parametrize(
    "name, is_chunked", [(queries.TOKENIZER, True), ("word_bpe_49k.json", False)]
)
def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(
    spark, name, is_chunked
):
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        "same",
        "same",
        generate_edge_case_text(1, 40_000),
        " " * 70_000,
    ]
    docs_df = documents(spark, texts).withColumns(
        {
            column: F.lit(None).cast("long")
            for column in ("doc_id", "n_tokens", "counts")
        }
    )
    rows = count_tokens(docs_df, tokenizer_file(name)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert [row.n_tokens for row in rows] == [
        len(library_ids(text, tokenizer)) for text in texts
    ]
    assert [row.n_chunks > 1 for row in rows] == [False] * 5 + [is_chunked] * 2
    assert count_tokens(documents(spark, []), tokenizer_file(name)).collect() == []


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), len(library_ids(doc["text"])))
        for doc in sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        queries.document_token_counts(spark, sample_dir)
    ) == sorted((*row, row[2] > 512) for row in expected)
