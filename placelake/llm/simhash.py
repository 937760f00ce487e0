"""Group near-duplicate documents by SimHash, linking fingerprints with a self-join of binary tries.

Fingerprints are deduplicated first, so exact duplicates add no cost. Two fingerprints within Hamming distance d match
on at least one of any d + 1 disjoint bit sets. Partitioning on each set in turn therefore splits the trie into subtries
that can be joined independently without losing an edge; oversized subtries are split again. Each task keeps only a
spanning forest of the edges it finds, and joins then merge the forests.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placelake.llm.batches import run_start_indices, run_starts, rebatch_by_group
from placelake.llm.frames import (
    document_key,
    pack,
    shuffle_cleanup,
    text_or_empty,
    unpack,
)
from placelake.operators.graph import connected_components
from placelake.runtime import (
    join_skewed,
    limit_batch_bytes,
    materialize,
    materialize_and_count,
    union_all,
)

_BITS = 64
_SEED = 42
_MAX_PAIRS_PER_CHUNK = 1 << 16
# Matches a block of text ending at a word boundary. Long texts are hashed one block at a time.
_BLOCK = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words, bit_counts, n_shingles = [], np.zeros(_BITS, np.int64), 0
    for block in _BLOCK.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + block[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if not n_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle; a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (_fingerprint(text, shingle_words) for text in texts.to_pylist())
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def trie_self_join(
    leaves: np.ndarray, is_root: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of all leaves in the same trie within Hamming distance ``max_distance``.

    ``leaves`` holds the sorted, distinct fingerprints of several tries, and ``is_root`` marks the first of each. A node
    is identified by its first leaf. Node pairs are traversed level by level and pruned once they exceed the distance.
    """
    bits, right_child, is_node = [], [], is_root
    for shift in map(np.uint64, reversed(range(_BITS))):
        bits.append((leaves >> shift).astype(np.uint8) & 1)
        branches = run_starts(bits[-1]) & ~is_node
        right_child.append(np.zeros(len(leaves), np.int32))
        right_child[-1][run_start_indices(is_node)[branches]] = np.flatnonzero(branches)
        is_node = is_node | branches

    def add_right_children(
        depth: int, nodes: np.ndarray, other: np.ndarray, dists: np.ndarray
    ) -> list[np.ndarray]:
        children = right_child[depth][nodes]
        splits = np.flatnonzero(children)
        return [
            np.concatenate([old, new[splits]])
            for old, new in ((nodes, children), (other, other), (dists, dists))
        ]

    # The first chunk also implicitly pairs every node with itself, which produces the pair of its two children.
    stack = [
        (0, True, np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.uint8))
    ]
    while stack:
        depth, include_self_pairs, a, b, dists = stack.pop()
        while depth < _BITS and (include_self_pairs or len(a)):
            while len(a) > _MAX_PAIRS_PER_CHUNK:
                half = len(a) // 2
                stack.append((depth, False, a[half:], b[half:], dists[half:]))
                a, b, dists = a[:half], b[:half], dists[:half]
            a, b, dists = add_right_children(depth, a, b, dists)
            b, a, dists = add_right_children(depth, b, a, dists)
            if include_self_pairs:
                splits = np.flatnonzero(right_child[depth])
                a = np.concatenate([a, splits])
                b = np.concatenate([b, right_child[depth][splits]])
                dists = np.concatenate([dists, np.zeros(len(splits), np.uint8)])
            dists += bits[depth][a] ^ bits[depth][b]
            in_range = np.flatnonzero(dists <= max_distance)
            depth, a, b, dists = depth + 1, a[in_range], b[in_range], dists[in_range]
        yield a, b


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair in place, in a union-find forest with full path compression."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _extend_mask(mask: int, n_parts: int) -> list[int]:
    """Return ``n_parts`` signed masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(_BITS - 1)), -1 << _BITS - 1)
        if not mask & bit
    ]
    return [mask | sum(unset_bits[part::n_parts]) for part in range(n_parts)]


def _partition_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Yield ``(fingerprint, mask, path)`` rows such that near-duplicates share a small ``(mask, path)`` bucket."""
    skewed, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while True:
        entries = (
            f"{m}L, array({', '.join(f'{n}L' for n in _extend_mask(m, max_distance + 1))})"
            for m in masks
        )
        leaves = skewed.withColumn(
            "mask", F.explode(F.expr(f"map({', '.join(entries)})[mask]"))
        )
        leaves = leaves.withColumn(
            "path", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = leaves.groupBy("mask", "path").count()
        hot_keys, n_hot_keys = materialize_and_count(
            sizes.filter(F.col("count") > max_leaves), "subtries", F.lit(True)
        )
        if not n_hot_keys:
            yield leaves
            return
        yield join_skewed(leaves, hot_keys, ["mask", "path"], "left_anti")
        skewed = materialize(
            join_skewed(leaves, hot_keys, ["mask", "path"], "left_semi"), "crowded"
        )
        masks = hot_keys.agg(F.collect_set("mask")).first()[0]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_leaves: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance < max_leaves.bit_length():
        raise ValueError(
            "max_leaves must be at least 2 ** max_distance, or subtries cannot always be cut"
        )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tries in rebatch_by_group(batches, "mask", "path"):
            leaves = tries["fingerprint"].to_numpy()
            root = np.arange(len(tries))
            is_root = run_starts(tries["mask"].to_numpy(), tries["path"].to_numpy())
            for a, b in trie_self_join(leaves.view(np.uint64), is_root, max_distance):
                _union_sets(root, a, b)
            is_linked = leaves[root] != leaves
            yield pa.record_batch(
                {"a": leaves[is_linked], "b": leaves[root[is_linked]]}
            )

    leaves = union_all(_partition_fingerprints(fingerprints, max_distance, max_leaves))
    tries = leaves.repartition("mask", "path").sortWithinPartitions(
        "mask", "path", "fingerprint"
    )
    return tries.mapInArrow(build_spanning_forest, "a long, b long")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``component`` and each component's ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    limit_batch_bytes(docs.sparkSession)
    with shuffle_cleanup(docs.sparkSession):
        rows = docs.select(
            document_key().alias("key"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
        rows = materialize(rows, "fingerprints")
        nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
        distinct = materialize(
            rows.groupBy("fingerprint").agg(F.min(nulls_last).alias("leader")),
            "distinct",
        )
        linked = connected_components(link_fingerprints(distinct, max_distance)).toDF(
            "fingerprint", "component"
        )
    components = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return (
        rows,
        components.drop("leader"),
        components.groupBy("component").agg(F.min("leader").alias("leader")),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each ``(doc_id, text)`` row. The component id is the smallest
    ``doc_id`` in the row's connected component, with edges between fingerprints at most ``max_distance`` bits apart.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Tied bits resolve to 0. Duplicate
    rows are all returned. ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns
    are ignored, and empty input produces empty output.
    """
    rows, components, leaders = _cluster_documents(docs, shingle_words, max_distance)
    clustered = join_skewed(
        rows, join_skewed(components, leaders, "component"), "fingerprint"
    )
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, from each of the :func:`near_duplicate_groups`.

    Ties are broken by the smallest text hash, then by the smallest JSON encoding of the other columns, so the result
    is deterministic regardless of row order or retries.
    """
    _, _, leaders = _cluster_documents(docs, shingle_words, max_distance)
    keys = leaders.select("leader.key")
    # Match the join key's type exactly so the join can reuse the window's shuffle.
    keyed = pack(docs, key=document_key().cast(keys.schema["key"].dataType))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    # Spark also applies this rank limit before the shuffle, so heavily duplicated rows do not skew a single task.
    row_num = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return unpack(
        keyed.withColumn("copy", row_num).filter("copy = 1").join(keys, "key")
    )
