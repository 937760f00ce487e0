import base64
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelake.llm import queries
from placelake.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    decode_documents,
    encode_documents,
)
from placelake.llm.encoders import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    generate_edge_case_text,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import collect_sorted_rows

PATH = tokenizer_file(queries.MERGE_RANKS)
CODEC = BytePairCodec(PATH)


def build_reference_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


REFERENCE_ENCODING = build_reference_encoding(CODEC)


def assert_matches_tiktoken(
    texts: list[str],
    codec: BytePairCodec = CODEC,
    reference: tiktoken.Encoding = REFERENCE_ENCODING,
) -> None:
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def write_ranks(path, tokens: list[bytes]) -> str:
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def test_rank_queue_yields_lowest_rank_with_leftmost_tiebreak():
    rng = random.Random(0)
    ranks = [
        -1,
        0,
        63,
        64,
        4095,
        4096,
        262_144,
        299_999,
        *rng.sample(range(300_000), 50),
    ]
    rank_by_position = rng.choices(ranks, k=1000)
    queue = RankQueue(np.array(rank_by_position), 300_000)
    for rank, position in queue.drain():
        assert (rank, position) == min(
            (queued_rank, i)
            for i, queued_rank in enumerate(rank_by_position)
            if queued_rank >= 0
        )
        rank_by_position[position] = -1
        for updated_position in rng.sample(range(1000), rng.choice([0, 0, 2])):
            rank_by_position[updated_position] = rng.choice(ranks)
            queue.update(updated_position, rank_by_position[updated_position])
    assert set(rank_by_position) == {-1}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=50
        ).map("".join),
        max_size=4,
    )
)
def test_arbitrary_text_matches_tiktoken(texts):
    assert_matches_tiktoken(texts)


def test_pre_tokenization_matches_tiktoken_across_unicode_scripts():
    characters = [
        chr(code) for code in range(0, 0x40000, 5) if not 0xD800 <= code < 0xE000
    ]
    assert_matches_tiktoken(["".join(f"{character}'s" for character in characters)])


def test_very_long_pre_tokens():
    assert_matches_tiktoken(
        [
            generate_text(1, 20_000).replace(" ", ""),
            "a" * 60_001,
            " " * 50_000 + "x",
            "=" * 33_333,
            "世界" * 9000,
        ]
    )


@pytest.mark.parametrize("seed", range(8))
def test_arbitrary_merge_ranks_match_tiktoken(tmp_path, seed):
    # In this synthetic vocabulary, a merge can create a lower-rank pair and some tokens may be unreachable by merging.
    rng = random.Random(seed)
    merges = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40))
    )
    codec = BytePairCodec(
        write_ranks(tmp_path / "ranks", [bytes([byte]) for byte in range(256)] + merges)
    )
    assert_matches_tiktoken(
        ["".join(rng.choices("ab", k=length % 50)) for length in range(300)],
        codec,
        build_reference_encoding(codec),
    )


def test_rejects_invalid_vocabulary_and_token_ids(tmp_path):
    with pytest.raises(ValueError):
        BytePairCodec(write_ranks(tmp_path / "ranks", [b"a"]))
    for invalid_id in (-1, CODEC.size, None):
        with pytest.raises((IndexError, ValueError)):
            CODEC.decode(pa.array([[0, invalid_id]]))


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        generate_edge_case_text(1, 30_000),
    ]
    docs = documents(spark, texts).withColumns(
        {name: F.lit(None).cast("long") for name in ("doc_id", "token_ids", "decoded")}
    )
    actual = decode_documents(encode_documents(docs, PATH), PATH).collect()
    assert [(row.token_ids, row.decoded) for row in actual] == [
        (REFERENCE_ENCODING.encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]
    assert (
        decode_documents(spark.createDataFrame([(None,)], "token_ids array<int>"), PATH)
        .first()
        .decoded
        == b""
    )
    assert queries.round_trip_digests(documents(spark, [])).collect() == []


def test_sample_matches_tiktoken(spark, sample_dir):
    expected = []
    for doc in sample_rows(sample_dir, "documents"):
        ids = np.array(REFERENCE_ENCODING.encode_ordinary(doc["text"]), "<u4")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(ids).hexdigest(),
                sha256(doc["text"].encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        expected
    )
