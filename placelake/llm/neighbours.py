"""Approximate nearest neighbour search by inner product over balanced posting lists (Chen et al., "SPANN", 2021).

Only the centroids, which are fitted on a bounded sample, are held in memory and broadcast. The posting lists are
stored in a DataFrame. Each query selects the lists to probe from the centroid graph and is cogrouped with their
postings. Identical vectors are deduplicated and share their postings.

Lists with consecutive ids are close in vector space, and short lists are grouped into a *pack* for shuffling. A vector
or query is shuffled once per pack in which it has lists, and is compared only within those lists. Packs with many
postings or queries are split into cells of bounded size, all of which are searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.llm.batches import (
    run_start_indices,
    list_array,
    list_offsets,
    run_starts,
    share,
)
from placelake.llm.centroids import CentroidGraph
from placelake.llm.frames import bounded_sample, shuffle_cleanup
from placelake.runtime import join_skewed, limit_batch_bytes, materialize

_HITS_SCHEMA = "query_id long, hits array<struct<stand_in: long, score: double>>"
_PACKS_TYPE = "array<array<int>>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 8
_MAX_SAMPLE_COMPONENTS = 1 << 23
_CALIBRATION_QUERIES = 256
_CELL_ROWS = 1 << 14
_CELL_COMPONENTS = 1 << 22
_MAX_QUERIES_PER_CHUNK = 128


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index over deduplicated vectors.

    ``members`` maps each ``vec_id`` to its canonical id (``stand_in``), the smallest id with an identical vector.
    ``distinct`` holds the canonical vectors. ``postings`` has one row per canonical vector and assigned ``pack``
    (a group of ``pack_width`` lists), with the vector's ``lists`` in that pack.
    """

    members: DataFrame
    distinct: DataFrame
    postings: DataFrame
    graph: Broadcast
    pack_width: int


class _Hits(NamedTuple):
    query_id: np.ndarray
    stand_in: np.ndarray
    score: np.ndarray

    def take(self, rows: np.ndarray) -> "_Hits":
        return self._make(column[rows] for column in self)

    def best(self, k: int) -> "_Hits":
        """Return the top ``k`` distinct hits per query, by descending score."""
        hits = self.take(np.lexsort((self.stand_in, -self.score, self.query_id)))
        hits = hits.take(run_starts(hits.query_id, hits.stand_in))
        return hits.take(
            np.arange(len(hits.score)) - run_start_indices(run_starts(hits.query_id))
            < k
        )

    def by_query(self) -> pa.RecordBatch:
        starts = np.flatnonzero(run_starts(self.query_id))
        pairs = pa.StructArray.from_arrays(
            [self.stand_in, self.score], ["stand_in", "score"]
        )
        return pa.record_batch(
            {
                "query_id": self.query_id[starts],
                "hits": list_array(pairs, np.append(starts, len(pairs))),
            }
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding them to ``dimension``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _lists_by_pack(
    rows: np.ndarray, list_ids: np.ndarray, pack_width: int
) -> pa.ListArray:
    """Group (row index, list id) pairs into one array of list ids per row and pack. Every row must have a pair."""
    order = np.lexsort((list_ids, rows))
    rows = rows[order]
    list_ids = list_ids[order].astype(np.int32)
    pack_starts = np.flatnonzero(run_starts(rows, list_ids // pack_width))
    packs = list_array(list_ids, np.append(pack_starts, len(list_ids)))
    return list_array(
        packs, np.append(np.flatnonzero(run_starts(rows[pack_starts])), len(packs))
    )


def _explode_by_pack(vectors: DataFrame, pack_width: int) -> DataFrame:
    replicated = vectors.select("vec_id", "vector", F.explode("packs").alias("lists"))
    return replicated.withColumn("pack", F.floor(F.col("lists")[0] / pack_width))


def _rows_by_list(lists: pa.ListArray) -> dict[int, np.ndarray]:
    list_ids = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))
    unique_ids, counts = np.unique(list_ids, return_counts=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(rows[np.argsort(list_ids, kind="stable")], np.cumsum(counts)),
        )
    )


def _shortlist_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    list_rows: list[tuple[np.ndarray, np.ndarray]],
    k: int,
    max_norm: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) row indices that may be in a query's top ``k``, allowing for rounding error.

    ``list_rows`` holds the query and candidate row indices of each posting list. ``max_norm`` is an upper bound on
    the candidates' norms.
    """
    tolerance = 1e-12 * np.linalg.norm(queries, axis=1) * max_norm
    thresholds = np.full(len(queries), -np.inf)
    shortlist = []
    for query_rows, candidate_rows in list_rows:
        approx_scores = queries[query_rows] @ candidates[candidate_rows].T
        if len(candidate_rows) >= k:
            kth_scores = np.partition(approx_scores, -k, axis=1)[:, -k]
            thresholds[query_rows] = np.maximum(
                thresholds[query_rows], kth_scores - tolerance[query_rows]
            )
        rows, columns = np.nonzero(approx_scores >= thresholds[query_rows, None])
        shortlist.append(
            (query_rows[rows], candidate_rows[columns], approx_scores[rows, columns])
        )
    rows, columns, approx_scores = map(np.concatenate, zip(*shortlist))
    meets_threshold = approx_scores >= thresholds[rows]
    return rows[meets_threshold], columns[meets_threshold]


def _score_candidates(
    queries: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits among the candidates that share at least one of its ``lists``.

    Candidates are shortlisted by matrix multiplication, then rescored with a fixed summation order so that the scores
    do not depend on partitioning or batching.
    """
    candidate_matrix = _to_matrix(candidates["vector"], dimension)
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_rows = _rows_by_list(candidates["lists"].combine_chunks())
    max_norm = np.linalg.norm(candidate_matrix, axis=1).max()
    for batch in queries.to_batches(_MAX_QUERIES_PER_CHUNK):
        query_rows = _rows_by_list(batch["lists"])
        if list_rows := [
            (query_rows[i], candidate_rows[i])
            for i in query_rows.keys() & candidate_rows.keys()
        ]:
            query_matrix = _to_matrix(batch["vector"], dimension)
            rows, columns = _shortlist_candidates(
                query_matrix, candidate_matrix, list_rows, k, max_norm
            )
            scores = np.zeros(len(rows))
            for query_components, candidate_components in zip(
                query_matrix.T, candidate_matrix.T
            ):
                scores += query_components[rows] * candidate_components[columns]
            yield _Hits(
                batch["vec_id"].to_numpy()[rows], candidate_ids[columns], scores
            ).best(k).by_query()


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Filter and deduplicate ``(vec_id, embedding)`` rows, returning ``(vec_id, vector)``.

    See :func:`nearest_neighbours` for the validity rules.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def build_index(
    vectors: DataFrame,
    list_size: int = 128,
    replicas: int = 8,
    closure: float = 1.15,
    max_sample: int = 65_536,
    pack_postings: int = _CELL_ROWS,
) -> PostingIndex | None:
    """Build an index over the output of :func:`filter_valid_vectors`, or return ``None`` if it is empty.

    Centroids are fitted on a sample of at most ``max_sample`` vectors and 2**23 components. There is one centroid per
    ``list_size`` vectors, capped at an eighth of the sample size. See :meth:`CentroidGraph.assign` for ``replicas``
    and ``closure``. Packs are sized to hold ``pack_postings`` postings at full replication, with at least one list
    each. Pack size does not affect the results.
    """
    if min(list_size, replicas, closure, max_sample) < 1:
        raise ValueError(
            "list_size, replicas, closure and max_sample must be at least 1"
        )
    vectors = materialize(vectors, "vectors")
    distinct = materialize(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "distinct"
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    n_vectors, dimension, max_norm = distinct.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if not n_vectors:
        return None
    sample = bounded_sample(
        distinct, "vec_id", max(min(max_sample, _MAX_SAMPLE_COMPONENTS // dimension), 1)
    ).toArrow()
    n_lists = min(
        math.ceil(n_vectors / list_size), math.ceil(len(sample) / _SAMPLE_ROWS_PER_LIST)
    )
    graph = share(
        vectors.sparkSession,
        CentroidGraph(_to_matrix(sample["vector"], dimension), max_norm, n_lists),
    )
    pack_width = max(pack_postings * n_lists // (n_vectors * replicas), 1)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, list_ids = graph.value.assign(
                _to_matrix(batch["vector"], dimension), replicas, closure
            )
            yield batch.append_column(
                "packs", _lists_by_pack(rows, list_ids, pack_width)
            )

    # Store each vector once with its list assignments, and replicate it on read.
    assigned = materialize(
        distinct.mapInArrow(
            assign_lists, f"{distinct.schema.toDDL()}, packs {_PACKS_TYPE}"
        ),
        "postings",
    )
    members = join_skewed(
        vectors, distinct.withColumnRenamed("vec_id", "stand_in"), "vector"
    ).drop("vector")
    return PostingIndex(
        materialize(members, "members"),
        distinct,
        _explode_by_pack(assigned, pack_width),
        graph,
        pack_width,
    )


def _rank(index: PostingIndex, partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge the top k + 1 canonical hits from each index partition into each query's top k, excluding self-matches."""

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = _Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            new_hits = (
                batch["query_id"].take(batch["hits"].value_parent_indices()),
                *batch["hits"].flatten().flatten(),
            )
            hits = _Hits(*map(np.append, pending, new_hits)).best(k + 1)
            is_last_query = hits.query_id == hits.query_id[-1]
            pending = hits.take(is_last_query)
            yield hits.take(~is_last_query).by_query()
        yield pending.by_query()

    merged = (
        partial_hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_hits, _HITS_SCHEMA)
    )
    # Ties are broken by smaller id, so only the first k + 1 duplicates of a vector can be in the top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("stand_in").orderBy("vec_id")
    )
    top_members = index.members.withColumn("place", duplicate_rank).filter(
        F.col("place") <= k + 1
    )
    hits = merged.select("query_id", F.inline("hits"))
    candidates = join_skewed(hits, top_members, "stand_in").filter("vec_id != query_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "stand_in"
    ).filter(F.col("rank") <= k)


def exact_neighbours(index: PostingIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of ``(vec_id, vector)`` queries with a single brute-force scan."""
    dimension = index.graph.value.dimension

    def with_single_list(vectors: pa.Table) -> pa.Table:
        return vectors.append_column(
            "lists", pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_candidates(
                with_single_list(queries),
                with_single_list(pa.table(batch)),
                dimension,
                k + 1,
            )

    return _rank(index, index.distinct.mapInArrow(scan, _HITS_SCHEMA), k)


def calibrate_ratio(
    index: PostingIndex, queries: DataFrame, k: int, recall: float
) -> float:
    """Return the smallest distance ratio that achieves the target ``recall`` on a sample of up to 256 queries."""
    sample = bounded_sample(queries, "vec_id", _CALIBRATION_QUERIES).toArrow()
    graph = index.graph.value
    assignments = index.postings.select(
        F.col("vec_id").alias("stand_in"), F.explode("lists").alias("list_id")
    )
    neighbour_lists = exact_neighbours(index, sample, k).join(assignments, "stand_in")
    ground_truth = neighbour_lists.groupBy("query_id", "rank").agg(
        F.collect_list("list_id")
    )
    query_vectors = zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["vector"], graph.dimension)
    )
    distances = {query: graph.distances(vector) for query, vector in query_vectors}
    ratios = [
        distances[query][list_ids].min() / distances[query].min()
        for query, _, list_ids in ground_truth.collect()
    ]
    return float(np.quantile(ratios or [1.0], recall, method="higher")) + 1e-9


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    ratio: float,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """Find each query's top ``k`` neighbours in the posting lists selected by the distance ``ratio``.

    ``queries`` is the output of :func:`filter_valid_vectors`. Each cell pairs up to roughly ``cell_rows`` of a pack's
    postings with up to as many of its queries. The limit is lowered if either side would exceed 2**22 components.
    """
    graph = index.graph
    dimension = index.graph.value.dimension
    pack_width = index.pack_width
    cell_rows = min(cell_rows, math.ceil(_CELL_COMPONENTS / dimension))

    @F.arrow_udf(_PACKS_TYPE)
    def select_lists(vectors: pa.Array) -> pa.Array:
        selected = [
            graph.value.select(query, ratio, k + 1)
            for query in _to_matrix(vectors, dimension)
        ]
        rows = np.repeat(np.arange(len(selected)), list(map(len, selected)))
        return _lists_by_pack(rows, np.concatenate(selected), pack_width)

    def score_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        hits = (
            list(_score_candidates(cell_queries, candidates, dimension, k + 1))
            if len(cell_queries) and len(candidates)
            else []
        )
        return pa.Table.from_batches(hits) if hits else pa.table({})

    def count_splits(df: DataFrame, size: Column, output_col: str) -> DataFrame:
        return df.groupBy("pack").agg(F.ceil(size / cell_rows).alias(output_col))

    def assign_cells(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        return join_skewed(df, split_counts, "pack").select(
            "pack",
            shard.alias("shard"),
            block.alias("block"),
            "vec_id",
            "vector",
            "lists",
        )

    def hash_to_split(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count_col))

    def explode_splits(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    probes = _explode_by_pack(
        materialize(queries.withColumn("packs", select_lists("vector")), "probes"),
        pack_width,
    )
    shards = count_splits(index.postings, F.sum(F.size("lists")), "shards")
    blocks = count_splits(probes, F.count("*"), "blocks")
    split_counts = materialize(shards.join(blocks, "pack"), "cells")
    cell_keys = "pack", "shard", "block"
    query_cells = assign_cells(
        probes, explode_splits("shards"), hash_to_split("blocks")
    ).groupBy(*cell_keys)
    posting_cells = assign_cells(
        index.postings, hash_to_split("shards"), explode_splits("blocks")
    ).groupBy(*cell_keys)
    return _rank(
        index,
        query_cells.cogroup(posting_cells).applyInArrow(score_cell, _HITS_SCHEMA),
        k,
    ).drop("stand_in")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs must have ``(vec_id, embedding)``; other columns are ignored. The number of lists probed is calibrated
    against brute-force search to reach the target ``recall``. Scores are exact doubles, ties are broken by smaller id,
    and self-matches are excluded.

    A row is dropped if its id is null, or its vector is null, empty, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. The
    result is empty if there are no queries or no other rows to match.
    """
    spark = embeddings.sparkSession
    limit_batch_bytes(spark)
    with shuffle_cleanup(spark):
        if not (index := build_index(filter_valid_vectors(embeddings))):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        queries = materialize(filter_valid_vectors(queries), "queries")
        return search(index, queries, k, calibrate_ratio(index, queries, k, recall))
