"""Join-based graph traversal, with an iteration count that is logarithmic in the path length.

Each iteration is materialized to shared scratch storage, which truncates lineage and limits recomputation after
executor loss to one iteration.
"""

from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.runtime import join_skewed, materialize, materialize_and_count

# Factor by which the traversal distance grows in each iteration.
_REACH = 5
_MAX_VISITS_PER_BATCH = 50_000


def walk_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``start``, with the zero-based ``step`` of its first visit.

    ``start_nodes`` has a ``node`` column, and ``edges`` has at most one ``next`` per ``node``. Chains may
    merge or contain cycles. Uses pointer jumping: the state holds the visits before step ``stride`` and a
    pointer ``stride`` steps ahead of each node. Each iteration advances both row types by several jumps.
    """
    is_visit, stride = F.col("is_visit"), 1
    visits = start_nodes.selectExpr(
        "true AS is_visit", "node AS start", "node", "0L AS step"
    )
    state = visits.union(edges.selectExpr("false", "node", "next", "1L"))
    while True:
        jumps = state.filter(~is_visit).selectExpr("start AS at", "node AS next")
        paths = state.selectExpr("*", "node AS at", "array(node) AS trail")
        for _ in range(_REACH - 1):
            # Rows at a terminal node keep it as their join key, since null keys would skew into one partition.
            paths = paths.join(jumps, "at", "left").selectExpr(
                "is_visit",
                "start",
                "step",
                "coalesce(next, at) AS at",
                "concat(trail, array(next)) AS trail",
            )
        next_state = (
            paths.select(
                is_visit, "start", "step", F.posexplode("trail").alias("jumps", "node")
            )
            .filter(
                F.col("node").isNotNull() & (is_visit | (F.col("jumps") == _REACH - 1))
            )
            .groupBy(is_visit, "start", "node")
            .agg(
                F.min(F.col("step") + F.col("jumps").cast("long") * stride).alias(
                    "step"
                )
            )
        )
        stride *= _REACH
        state, active_count = materialize_and_count(
            next_state, "visits", is_visit & (F.col("step") == stride - 1)
        )
        if not active_count:
            return state.filter(is_visit).drop("is_visit")


def _walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Traverse from each start node within a partition. ``exit`` is the next node if it is outside the partition."""
    if not (batches := list(batches)):
        return
    nodes = pa.concat_batches(batches)
    next_indices = pc.index_in(nodes["next"], nodes["node"])
    exits = pc.if_else(next_indices.is_null(), nodes["next"], None)
    successors = next_indices.to_pylist()

    def iter_visits() -> Iterator[tuple[int, int, int]]:
        for start in pc.indices_nonzero(nodes["is_start"]).to_pylist():
            visited, current = set(), start
            while current is not None and current not in visited:
                yield start, current, len(visited)
                visited.add(current)
                current = successors[current]

    for visit_batch in batched(iter_visits(), _MAX_VISITS_PER_BATCH):
        start, current, step = map(pa.array, zip(*visit_batch))
        columns = [
            nodes["node"].take(start),
            nodes["node"].take(current),
            step,
            exits.take(current),
        ]
        yield pa.record_batch(columns, ["start", "node", "step", "exit"])


def walk_colocated_chains(nodes: DataFrame) -> DataFrame:
    """Traverse ``(node, next, is_start, locality)`` rows like :func:`walk_chains`, for mostly colocated chains.

    A single shuffle partitions nodes by locality so chains can be traversed locally. Adaptive query execution
    splits oversized partitions. Only chains that cross partitions fall back to iterative joins.
    """
    dtype = nodes.schema["node"].dataType.simpleString()
    colocated = nodes.hint("rebalance", "locality").select("node", "next", "is_start")
    local_visits = materialize(
        colocated.mapInArrow(
            _walk_partition, f"start {dtype}, node {dtype}, step long, exit {dtype}"
        ),
        "walked",
    )
    node_ids = nodes.select(F.col("node").alias("exit")).hint("merge")
    unresolved = (
        local_visits.dropna(subset="exit").join(node_ids, "exit").select("start")
    )
    visits = local_visits.drop("exit")
    if unresolved.isEmpty():
        return visits
    edges = nodes.join(node_ids, F.col("next") == F.col("exit")).select("node", "next")
    return visits.join(unresolved, "start", "left_anti").union(
        walk_chains(unresolved.toDF("node"), edges)
    )


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` in ``edges``, returning the terminal node ``end`` and the number of ``hops``.

    A node whose ``next`` is null is its own end. Both columns are null if the chain enters a cycle.
    """
    jumps = edges.dropna(subset="next").selectExpr("node AS end", "false AS done")
    first_hops = edges.selectExpr(
        "node", "coalesce(next, node) AS end", "IF(next IS NULL, 0L, 1L) AS hops"
    )
    paths = materialize(
        join_skewed(first_hops, jumps, "end", "left").fillna({"done": True}), "walks"
    )
    stride = 1
    while True:
        jumps = paths.selectExpr(
            "node AS end",
            "end AS onward_end",
            "hops AS onward_hops",
            "done AS onward_done",
        )
        active = paths.filter(~F.col("done"))
        for _ in range(_REACH - 1):
            active = active.join(jumps, "end", "left").selectExpr(
                "node",
                "coalesce(onward_end, end) AS end",
                "hops + coalesce(onward_hops, 0) AS hops",
                "coalesce(onward_done, true) AS done",
            )
        stride *= _REACH
        # Any longer finite path has a suffix of exactly `stride` hops. If none exists, the remaining paths are cyclic.
        ends_at_stride = F.col("done") & (F.col("hops") == stride)
        paths, frontier_count = materialize_and_count(
            paths.filter("done").unionByName(active), "walks", ends_at_stride
        )
        if not frontier_count:
            break
    return paths.select(
        "node",
        *(F.when(F.col("done"), F.col(name)).alias(name) for name in ("end", "hops")),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    joined = join_skewed(df, labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component``, labelled by a member node.

    Uses randomised contraction: each iteration merges every node into its lowest-ranked neighbour under a new
    pseudo-random order, shrinking any graph by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Self-loops and edges with a null endpoint are ignored.
    """
    contractions = []
    for seed in count():
        pairs = edges.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b"), F.greatest("a", "b")
        )
        edges, edge_count = materialize_and_count(
            pairs.toDF("a", "b").distinct(), "edges", F.lit(True)
        )
        if contractions and not edge_count:
            break
        rank = {
            column: F.xxhash64(F.lit(seed), column) for column in ("a", "b", "leader")
        }
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(rank["a"] < rank["b"], F.col("a"))
            .otherwise(F.col("b"))
            .alias("leader"),
        )
        labels = candidates.groupBy("node").agg(
            F.min_by("leader", rank["leader"]).alias("component")
        )
        labels = materialize(_relabel(labels, "component", labels), "leaders")
        contractions.append(labels)
        edges = _relabel(_relabel(edges, "a", labels), "b", labels)
    components = contractions.pop()
    while contractions:
        components = _relabel(contractions.pop(), "component", components)
    return materialize(components, "components")
