import random

import pytest

from placelake.operators.graph import (
    connected_components,
    find_chain_ends,
    walk_chains,
    walk_colocated_chains,
)
from tests.support import collect_sorted_rows


def generate_successor_graph(seed: int) -> dict[int, int | None]:
    """Generate a random successor map with merging paths, cycles and dangling edges.

    The graph also includes a long chain, and a second long chain that leads into a long cycle.
    """
    rng = random.Random(seed)
    successors = {
        node: rng.choice([None, node, *rng.choices(range(90), k=12)])
        for node in range(80)
    }
    successors |= {node: node + 1 for node in [*range(1000, 1140), *range(2000, 2070)]}
    return successors | {2070: 2033}


def path_from(start: int, successors: dict) -> list[int]:
    path = [start]
    while successors.get(path[-1]) not in (None, *path):
        path.append(successors[path[-1]])
    return path


def test_walk_chains_matches_sequential_traversal(spark):
    successors = generate_successor_graph(1)
    start_nodes = [*range(0, 80, 3), 1000, 1015, 1016, 2000, 2050]
    paths_df = walk_chains(
        spark.createDataFrame([(start,) for start in start_nodes], "node long"),
        spark.createDataFrame(successors.items(), "node long, next long"),
    )
    expected = sorted(
        (start, node, step)
        for start in start_nodes
        for step, node in enumerate(path_from(start, successors))
    )
    assert collect_sorted_rows(paths_df, "start", "node", "step") == expected


@pytest.mark.parametrize("locality", ["node DIV 1000", "node DIV 50"])
def test_colocated_walk_handles_chains_within_and_across_partitions(spark, locality):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    successors = generate_successor_graph(1)
    nodes_df = session.createDataFrame(successors.items(), "node long, next long")
    paths_df = walk_colocated_chains(
        nodes_df.selectExpr("*", "node % 5 = 0 AS is_start", f"{locality} AS locality")
    )
    paths = [
        [node for node in path_from(start, successors) if node in successors]
        for start in successors
        if start % 5 == 0
    ]
    expected = sorted(
        (path[0], node, step) for path in paths for step, node in enumerate(path)
    )
    assert collect_sorted_rows(paths_df, "start", "node", "step") == expected


@pytest.mark.parametrize(
    "links",
    [
        generate_successor_graph(2),
        *({n: n + 1 for n in range(length)} for length in (5, 6, 26)),
    ],
)
def test_chain_ends_match_sequential_traversal(spark, links):
    paths = [path_from(node, links) for node in sorted(links)]
    expected = [
        (p[0], p[-1], len(p) - 1) if links.get(p[-1]) is None else (p[0], None, None)
        for p in paths
    ]
    assert (
        collect_sorted_rows(
            find_chain_ends(
                spark.createDataFrame(links.items(), "node long, next long")
            )
        )
        == expected
    )


def test_connected_components_match_set_union_reference(spark):
    edges = [
        *generate_successor_graph(3).items(),
        *((5000, leaf) for leaf in range(5001, 5300)),
        (1, 2),
        (2, 1),
    ]
    expected = []
    for edge in map(set, edges):
        if len(edge - {None}) == 2:
            expected = [group for group in expected if not group & edge] + [
                edge.union(*(g for g in expected if g & edge))
            ]
    actual = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
