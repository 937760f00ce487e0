import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelake.llm import neighbours, queries
from placelake.llm.centroids import CentroidGraph, balanced_clusters
from tests.llm.corpus import sample_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    vectors_f64 = vectors.astype(np.float32).astype(float)
    for query_id in range(0, len(vectors_f64), query_stride):
        scores = np.cumsum(vectors_f64 * vectors_f64[query_id], axis=1)[:, -1]
        nearest = [
            row
            for row in np.argsort(-scores, kind="stable").tolist()
            if row != query_id
        ][:k]
        results += [
            (query_id, rank, row, scores[row]) for rank, row in enumerate(nearest, 1)
        ]
    return results


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def generate_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )


def test_clusters_are_balanced_with_many_duplicate_points():
    points = np.concatenate([generate_clustered_vectors(2000), np.ones((1000, 16))])
    assert {len(cluster) for cluster in balanced_clusters(points, 37)} <= {81, 82}


def test_graph_selection_approximates_full_scan():
    points = generate_clustered_vectors(8000)
    graph = CentroidGraph(points, np.linalg.norm(points, axis=1).max(), 1000)
    num_matches = 0
    for query in points[:200]:
        distances = graph.distances(query)
        num_matches += set(graph.select(query, 1.2)) == set(
            np.flatnonzero(distances <= 1.2 * distances.min())
        )
    assert num_matches >= 190
    sizes = np.bincount(graph.assign(points, replicas=1, closure=1)[1], minlength=1000)
    assert (
        min(
            sizes[graph.select(query, 1.0, min_vectors=21)].sum()
            for query in points[:200]
        )
        >= 21
    )


def test_only_boundary_vectors_are_replicated():
    graph = CentroidGraph(np.array([[1.0, 0.0]] * 8 + [[0.0, 1.0]] * 8), 1.0, 2)
    rows, _ = graph.assign(
        np.array([[1.0, 0.0], [0.7, 0.69], [0.1, 0.99]]), replicas=8, closure=1.15
    )
    assert rows.tolist() == [0, 1, 1, 2]


def test_exhaustive_search_in_small_cells_is_exact_with_ties_and_duplicates(spark):
    vectors = np.random.default_rng(1).integers(
        1, 4, size=(300, 4)
    ) * np.random.default_rng(2).choice([-1, 1], size=(300, 1))
    vectors[::3] = vectors[0]
    valid_df = neighbours.filter_valid_vectors(
        spark.createDataFrame(list(enumerate(vectors.astype(float).tolist())), SCHEMA)
    )
    index = neighbours.build_index(valid_df, list_size=20)
    assert index.members.count() == 300
    assert collect_sorted_rows(
        neighbours.search(
            index, valid_df.filter("vec_id % 10 = 0"), 5, math.inf, cell_rows=9
        )
    ) == brute_force_knn(vectors, 10, 5)


def test_recall_with_varying_norms_when_most_lists_are_pruned(spark):
    vectors = generate_clustered_vectors(6000) * np.random.default_rng(3).lognormal(
        0, 0.3, size=(6000, 1)
    )
    valid_df = neighbours.filter_valid_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    index = neighbours.build_index(valid_df, list_size=64, max_sample=3000)
    query_df = valid_df.filter("vec_id % 10 = 0")
    ratio = neighbours.calibrate_ratio(index, query_df, 20, 0.97)
    assert (
        recall(
            collect_sorted_rows(neighbours.search(index, query_df, 20, ratio)),
            brute_force_knn(vectors, 10, 20),
        )
        > 0.93
    )
    graph = index.graph.value
    assert (
        np.mean([len(graph.select(query, ratio)) for query in vectors[::10]])
        < len(graph.centroids) / 3
    )


def test_packing_reduces_replication_and_scans_only_selected_lists(spark):
    vectors = np.random.default_rng(4).normal(size=(800, 12))
    valid_df = neighbours.filter_valid_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    unpacked, packed = (
        neighbours.build_index(valid_df, list_size=20, pack_postings=size)
        for size in (1, 1600)
    )
    assert (unpacked.pack_width, packed.pack_width) == (1, 10)
    assert packed.postings.count() < unpacked.postings.count()
    query_df = valid_df.filter("vec_id % 2 = 0")
    actual = collect_sorted_rows(neighbours.search(packed, query_df, 5, 1.1))
    assert actual == collect_sorted_rows(neighbours.search(unpacked, query_df, 5, 1.1))
    assert len(actual) == 2000 and recall(actual, brute_force_knn(vectors, 2, 5)) < 1


def test_handles_invalid_rows_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0, 5.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("vector", "score", "rank")}
    )
    assert collect_sorted_rows(neighbours.nearest_neighbours(df, df)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -3.0),
        (3, 2, 2, -3.0),
    ]


@pytest.mark.parametrize("rows, asked", [(0, 0), (1, 1), (2, 0)])
def test_returns_empty_result_without_queries_or_candidates(spark, rows, asked):
    df = spark.createDataFrame([(n, [1.0 + n]) for n in range(rows)], SCHEMA)
    result_df = neighbours.nearest_neighbours(df, df.limit(asked))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_sample_recall(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    ground_truth = brute_force_knn(np.array([row["embedding"] for row in rows]), 20, 20)
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.95
