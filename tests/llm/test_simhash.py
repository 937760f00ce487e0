import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from placelake.llm import queries, simhash
from placelake.runtime import session_settings
from tests.llm.corpus import (
    generate_edge_case_text,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import executed_plan, collect_sorted_rows


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(fingerprints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    return list(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    1,
                )
            )
        )
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def generate_near_duplicate_fingerprints(count: int, bits: int) -> np.ndarray:
    rng = random.Random(bits)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(count):
        flip_mask = sum(
            1 << 63 - bit * (64 // bits)
            for bit in rng.sample(range(bits), rng.randint(1, 5))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "ÉA b",
        "a b c",
        "a B\x0bc d",
        "a a a a a",
        generate_text(1, 30_000),
        "x" * 70_000 + " y",
        " " * 70_000 + "z",
    ]
    texts += [generate_edge_case_text(seed, 60) for seed in range(30)]
    result_df = documents(spark, texts).select(
        "doc_id", simhash.simhash(F.coalesce("text", F.lit("")))
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result_df)] == list(
        map(fingerprint_by_hand, texts)
    )


@pytest.mark.parametrize("bits, distance", [(64, 0), (64, 3), (12, 3), (64, 6)])
def test_trie_self_join_emits_each_near_pair_once_per_trie(bits, distance):
    fingerprints = generate_near_duplicate_fingerprints(2500, bits)
    duplicated = np.tile(fingerprints, 2)
    is_root = np.tile(np.arange(len(fingerprints)) == 0, 2)
    actual_pairs = [
        pair
        for a, b in simhash.trie_self_join(duplicated, is_root, distance)
        for pair in zip(a, b)
    ]
    assert sorted(actual_pairs) == [
        (a + offset, b + offset)
        for offset in (0, len(fingerprints))
        for a, b in near_pairs(fingerprints, distance)
    ]


@pytest.mark.parametrize("bits, max_leaves", [(64, 2048), (64, 40), (12, 100)])
def test_splitting_subtries_preserves_connected_components(spark, bits, max_leaves):
    fingerprints = generate_near_duplicate_fingerprints(600, bits)
    signed = fingerprints.view(np.int64).tolist()
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame([(value,) for value in signed], "fingerprint long"),
        3,
        max_leaves,
    )
    all_pairs = [(signed[a], signed[b]) for a, b in near_pairs(fingerprints, 3)]
    assert connected_components(signed, edges_df.collect()) == connected_components(
        signed, all_pairs
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (9, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (None, text),
        (None, other_text),
        (3, None),
        (2, " "),
        (2, generate_text(3, 50)),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("key", "fingerprint", "copy")}
    )
    groups = collect_sorted_rows(
        simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 4),
        (2, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (4, 4),
        (9, 4),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[4],
        rows[6],
        rows[7],
        rows[1],
    ]
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_deduplication_breaks_id_and_text_ties_using_remaining_columns(spark):
    rows = [
        {"doc_id": 1, "text": generate_text(1, 30), "source": source}
        for source in ("blog", "news", "wiki")
    ]
    for input_rows in (rows, rows[::-1]):
        docs_df = (
            documents(spark, input_rows)
            .coalesce(1)
            .withColumn("tags.seen", F.create_map("lang", "source"))
        )
        assert collect_sorted_rows(
            simhash.drop_near_duplicates(docs_df), "doc_id", "source"
        ) == [(1, "blog")]


def test_deduplication_shuffles_text_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            simhash.drop_near_duplicates(documents(spark, ["a", "b", "b"]))
        )
    assert "SortMergeJoin [key" in plan and "hashpartitioning(cast" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint_by_hand(doc["text"])
        for doc in sample_rows(sample_dir, "documents")
    }
    doc_ids = list(fingerprints)
    component_ids = connected_components(
        doc_ids,
        [
            (doc_ids[a], doc_ids[b])
            for a, b in near_pairs(np.array(list(fingerprints.values()), np.uint64), 3)
        ],
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in doc_ids
    )
