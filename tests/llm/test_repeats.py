import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelake.llm import queries
from placelake.llm.anchors import find_segments
from placelake.llm.batches import lengths_to_offsets
from placelake.llm.repeats import remove_repeats
from placelake.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import documents, generate_text, sample_rows
from tests.support import collect_sorted_rows


def remove_repeats_reference(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                removal_mask[i : i + window] = b"\x01" * window
        results.append(
            (
                [match.span() for match in re.finditer(b"\x01+", removal_mask)],
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def count_repeated_passages_reference(
    texts: list[str], ngram_size: int
) -> list[tuple[int, int]]:
    """Return, for each text, the number of bytes covered by repeated word n-grams and the number of merged spans."""
    encoded = [text.encode() for text in texts]
    hashes_by_doc = [
        [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in map(bytes.split, encoded)
    ]
    ngram_counts = Counter(
        ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes
    )
    results = []
    for data, hashes in zip(encoded, hashes_by_doc):
        coverage_mask = bytearray(len(data))
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for ngram_hash, (start, _), (_, end) in zip(
            hashes, word_spans, word_spans[ngram_size - 1 :]
        ):
            if ngram_counts[ngram_hash] > 1:
                coverage_mask[start:end] = b"\x01" * (end - start)
        results.append((sum(coverage_mask), len(re.findall(b"\x01+", coverage_mask))))
    return results


def remove_repeats_spark(
    spark, texts: list[str | None], window: int, **options
) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = sorted(remove_repeats(documents(spark, texts), window, **options).collect())
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]


def sort_groups(groups: list[list[bytes]], **options) -> tuple[list[bytes], list[int]]:
    strings = [string for group in groups for string in group]
    offsets = lengths_to_offsets(list(map(len, strings)))
    is_first = np.array([n == 0 for group in groups for n in range(len(group))])
    order, lcp = sort_suffixes(
        np.frombuffer(b"".join(strings) + b"!", np.uint8),
        offsets[:-1],
        offsets[1:],
        is_first,
        **options,
    )
    return [strings[n] for n in order], lcp.tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes),
            min_size=1,
            max_size=23,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_array_and_common_prefixes(groups):
    sorted_groups = list(map(sorted, groups))
    expected_lcp = [
        len(commonprefix(group[n - 1 : n + 1])) if n else -1
        for group in sorted_groups
        for n in range(len(group))
    ]
    assert sort_groups(groups) == (sum(sorted_groups, []), expected_lcp)


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_groups([[b"bax", b"abx"]], bases=[1])
    assert sort_groups([[b"bax", b"abx"]], bases=[1, 1009]) == (
        [b"abx", b"bax"],
        [-1, 0],
    )


@pytest.mark.parametrize(
    "window, max_group", [(1, 2000), (2, 2), (13, 2000), (13, 2), (20, 3)]
)
def test_random_texts_match_brute_force(spark, window, max_group):
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "é", "abababab", "aaaaaaa"],
                [9, 9, 2, 1, 1],
                k=rng.randrange(90),
            )
        )
        for _ in range(80)
    ]
    texts += [None, "", "xyz"]
    assert remove_repeats_spark(
        spark, texts, window, max_group=max_group
    ) == remove_repeats_reference(texts, window)


@pytest.mark.parametrize("max_group", [2000, 5])
def test_handles_threshold_length_passages_long_texts_and_frequent_repeats(
    spark, max_group
):
    passage = generate_text(0, 200).replace("é", "e")
    other = generate_text(1, 200).replace("é", "e")
    texts = [
        f"1{other[:399]}2",
        f"3{other[:399]}4",
        f"5{other[500:900]}6",
        f"7{other[500:900]}8",
        other[500:700],
        other[700:900],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "\x00" * 900,
        f"{generate_text(2, 50)}{'-=' * 70_000}{generate_text(3, 50)}",
    ]
    texts += [
        f"{generate_text(4, 10_300)}{passage}{generate_text(5, 20_000)}{generate_text(4, 300)}"
    ]
    texts += [
        f"{generate_text(n, n % 40)} {passage[n % 7 : 380 + 3 * n]} {generate_text(n + 500, 30)}"
        for n in range(10, 70)
    ] + [generate_text(6, 150)] * 12
    assert remove_repeats_spark(
        spark, texts, 400, max_group=max_group
    ) == remove_repeats_reference(texts, 400)


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"=" * 1_000_000, np.uint8)
    assert (
        sum(
            len(segments["row"])
            for segments in find_segments(data, np.array([0, len(data)]), 400)
        )
        < 50
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The characters before the repeat share their last UTF-8 byte, and those after it share their first.
    texts = ["aé-shared-éb", "cĩ-shared-èd"]
    assert [kept_bytes for _, kept_bytes in remove_repeats_spark(spark, texts, 8)] == [
        b"a\xc3\xa9b",
        b"c\xc4\xa8d",
    ]
    assert [
        kept_bytes
        for _, kept_bytes in remove_repeats_spark(
            spark, texts, 8, whole_characters=True
        )
    ] == [b"ab", b"cd"]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        {"doc_id": doc_id, "text": generate_text(seed, 90)}
        for doc_id, seed in [(None, 1), (None, 2), (5, 1), (6, 3), (6, 3), (6, 4)]
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("key", "spans", "row", "KEPT_BYTES")}
    )
    result_df = remove_repeats(docs).select(
        "doc_id", F.col("kept_bytes").cast("string"), "spans"
    )
    expected = [
        (None, ""),
        (None, generate_text(2, 90)),
        (5, ""),
        (6, ""),
        (6, ""),
        (6, generate_text(4, 90)),
    ]
    assert collect_sorted_rows(result_df) == [(*row, "spans") for row in expected]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, remove_repeats_reference([doc["text"] for doc in docs], 400)
        )
    ]
    expected = [
        row + passage_stats
        for row, passage_stats in zip(
            expected,
            count_repeated_passages_reference([doc["text"] for doc in docs], 51),
        )
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample_dir)) == sorted(
        expected
    )


def test_repeated_passage_over_fifty_short_words_is_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit, long_passage = (
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in zip("abc", (51, 50, 120))
    )
    texts = [
        f"{marker} {passage}\n{marker}"
        for passage in (over_limit, at_limit)
        for marker in ("é", "two")
    ] + [long_passage, long_passage, None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.repeated_bytes(spark, str(tmp_path)).collect())
    expected = (
        [(0, len(over_limit), 1)] * 2
        + [(0, 0, 0)] * 2
        + [(len(long_passage), len(long_passage), 1)] * 2
        + [(0, 0, 0)]
    )
    assert [
        (row.n_removed, row.n_passage_bytes, row.n_passages) for row in rows
    ] == expected
    assert [row.kept_sha256 for row in rows] == [
        sha256(text.encode()).hexdigest() for text in texts[:4] + [""] * 3
    ]


def test_removes_both_repeated_word_ngrams_and_repeated_bytes(spark):
    rng, window, ngram_size = random.Random(5), 60, 6
    passages = [generate_text(n, rng.randint(3, 14)).split() for n in range(12)] + [
        ["la"] * 9,
        ["a", "\xa0b"] * 5,
    ]
    texts = [None, "", " \n", " ".join(passages[0]), "x" * 70]
    for n in range(60):
        words = [
            word
            for _ in range(3)
            for word in [f"own{n}"] * rng.randint(0, 1) + rng.choice(passages)
        ]
        texts.append(
            rng.choice([" ", " ", "\n", " \t\x0b"]).join(words)
            + rng.choice(["", "\r\n"])
        )
    encoded = [(text or "").encode() for text in texts]
    word_matches = [list(re.finditer(rb"\S+", data)) for data in encoded]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in word_matches
    ]
    ngram_counts = Counter(
        tuple(word[0] for word in words) for ngrams in ngrams_by_doc for words in ngrams
    )
    expected = []
    for data, ngrams, (spans, _) in zip(
        encoded, ngrams_by_doc, remove_repeats_reference(texts, window)
    ):
        spans += [
            (words[0].start(), words[-1].end())
            for words in ngrams
            if ngram_counts[tuple(word[0] for word in words)] > 1
        ]
        removal_mask = bytes(
            any(start <= i < end for start, end in spans) for i in range(len(data))
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append(
            (
                [match.span() for match in re.finditer(b"\x01+", removal_mask)],
                kept_bytes,
            )
        )
    assert expected != remove_repeats_reference(texts, window)
    assert (
        remove_repeats_spark(spark, texts, window, min_words=ngram_size, max_group=12)
        == expected
    )
