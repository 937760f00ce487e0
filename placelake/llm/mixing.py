"""Mix sources to target weights under a token budget, using only Spark SQL functions.

The budget is allocated top-down through a hierarchy, by default domain, language, source. Each node splits its budget
among its children by weight. If a child lacks the capacity for its share, the shortfall is redistributed to its
siblings first, and only the remainder goes to the parent's siblings. Each leaf then samples its documents in seeded
epochs until its budget is met.

Document text is never shuffled as long as the plan (one row per leaf) is small enough for Spark to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.llm.frames import WORD, pack, text_or_empty, unpack
from placelake.runtime import join_skewed, materialize

ANY = "*"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` maps a node's path, such as ``("web", "de")``, to its weight relative to its siblings. :data:`ANY` is
    a wildcard, and the matching path with the fewest wildcards takes precedence. Weights default to 1; a weight of 0
    excludes the subtree. ``total_tokens`` defaults to the corpus size. Each leaf is read at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            number >= 0
            for number in (
                *self.weights.values(),
                self.max_epochs,
                self.total_tokens or 0,
            )
        ):
            raise ValueError("weights, epochs and the budget must not be negative")
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "a weighted path needs one value for each level down to its node"
            )

    def leaf(self) -> Column:
        return F.array(*(F.col(level).cast("string") for level in self.levels))

    def weight(self, depth: int) -> Column:
        """Return the weight of the ``leaf``'s ancestor at the given depth."""
        cases = []
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: path.count(ANY),
        ):
            conditions = (
                F.col("leaf")[i].eqNullSafe(value)
                for i, value in enumerate(path)
                if value != ANY
            )
            cases.append(
                F.when(
                    reduce(lambda a, b: a & b, conditions, F.lit(True)),
                    float(self.weights[path]),
                )
            )
        return F.coalesce(*cases, F.lit(1.0))

    def position(self, epoch_col: str) -> Column:
        """Return a document's sort key within an epoch: a non-negative hash of the seed, epoch and ``doc_id``."""
        return F.shiftrightunsigned(
            F.xxhash64(
                F.lit(self.seed).cast("long"), F.col(epoch_col).cast("long"), "doc_id"
            ),
            1,
        )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` by ``weight`` into whole tokens, capping each ``node`` at its ``capacity``."""
    capacity, weight, budget, exhausted = map(
        F.col, ("capacity", "weight", "parent_budget", "exhausted")
    )
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(capacity / weight, "node")
    # Water-filling: a node is exhausted if the budget can fill it and all earlier siblings to capacity, and still give
    # all later siblings as many tokens per unit of weight as this node.
    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        running_window
    )
    required_budget = (
        F.sum(capacity).over(running_window) + capacity / weight * remaining_weight
    )
    nodes = nodes.withColumn("exhausted", required_budget <= budget)
    nodes = nodes.withColumn(
        "open_weight", F.sum(F.when(~exhausted, weight)).over(running_window)
    )
    # Round running totals rather than individual allocations so that the allocations sum exactly.
    remaining = budget - F.sum(F.when(exhausted, capacity).otherwise(0)).over(
        sibling_window
    )
    nodes = nodes.withColumn(
        "given",
        F.round(
            remaining
            * (F.col("open_weight") / F.max("open_weight").over(sibling_window))
        ),
    )
    allocation = F.col("given") - F.coalesce(
        F.lag("given").over(running_window), F.lit(0)
    )
    return nodes.select(
        "node",
        F.when(exhausted, capacity)
        .otherwise(F.least(allocation.cast("long"), capacity))
        .alias("budget"),
    )


def allocate_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the ``documents``, ``tokens`` and ``budget`` of each leaf with positive weight and capacity.

    ``doc_sizes`` has one ``(leaf, n_tokens)`` row per document. The budgets sum to the recipe's total, or to the
    total capacity under ``max_epochs`` if that is smaller.
    """
    depths = range(1, len(recipe.levels) + 1)
    leaves = doc_sizes.groupBy("leaf").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    leaves = leaves.withColumn("weights", F.array(*map(recipe.weight, depths)))
    capacity = F.when(
        F.array_min("weights") > 0, F.floor(F.col("tokens") * recipe.max_epochs)
    )
    leaves = materialize(leaves.withColumn("capacity", capacity), "leaves")
    total = (
        recipe.total_tokens
        if recipe.total_tokens is not None
        else leaves.agg(F.sum("tokens")).first()[0] or 0
    )
    eligible = leaves.filter(F.col("capacity") > 0)
    budgets = None
    for depth in depths:
        nodes = eligible.groupBy(
            F.slice("leaf", 1, depth).alias("node"),
            F.col("weights")[depth - 1].alias("weight"),
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).withColumn(
            "parent", F.slice("node", 1, depth - 1)
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(total).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return eligible.select("leaf", "documents", "tokens").join(
        budgets.toDF("leaf", "budget"), "leaf"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """For each leaf, find the ``order_col`` value at which the cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    offset = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("n_tokens")
    return totals.withColumn("wanted", F.col("wanted") - offset).filter(
        F.col("wanted").between(1, F.col("n_tokens"))
    )


def plan_mixture(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Extend :func:`allocate_budgets` with each leaf's ``whole_epochs`` and its partial epoch's ``last_position``.

    ``doc_sizes`` has ``(leaf, doc_id, n_tokens)``. To avoid sorting a whole leaf, its n documents are aggregated into
    sqrt(n) position ranges. Only the range containing the budget cutoff is sorted, so a task processes about sqrt(n)
    rows per leaf.
    """
    budgets = allocate_budgets(doc_sizes, recipe).selectExpr(
        "*", "budget div tokens AS whole_epochs"
    )
    budgets = materialize(budgets, "budgets")
    partial_epochs = budgets.selectExpr(
        "leaf",
        "whole_epochs",
        "budget % tokens AS wanted",
        "ceil(sqrt(documents)) AS ranges",
    )
    bucketed = (
        join_skewed(doc_sizes, partial_epochs.filter("wanted > 0"), "leaf")
        .withColumn("position", recipe.position("whole_epochs"))
        .withColumn(
            "range", F.shiftright(F.shiftright("position", 31) * F.col("ranges"), 32)
        )
    )
    cutoff_ranges = _find_budget_cutoff(bucketed, "range").drop("n_tokens")
    cutoffs = _find_budget_cutoff(
        join_skewed(bucketed.drop("wanted"), cutoff_ranges, ["leaf", "range"]),
        "position",
    )
    last_positions = cutoffs.selectExpr(
        "leaf", "IF(2 * wanted >= n_tokens, position, position - 1) AS last_position"
    )
    return materialize(budgets.join(last_positions, "leaf", "left"), "mixture")


def mix_sources(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Sample documents according to the recipe, returning each row once per ``epoch`` (0-based) that selects it.

    Adds ``epoch``, ``n_tokens``, ``position`` (within the epoch) and ``leaf_budget``, overwriting existing columns
    with those names. ``docs`` must have ``doc_id`` and the recipe's level columns. ``token_count`` defaults to the
    word count of ``text``. Documents are never split, so each leaf takes the prefix of documents whose token total is
    closest to its budget, preferring the longer one on a tie.

    Null is treated as a regular value at every level. A null text or a null or negative count means zero tokens; such
    rows are sampled by position like any other, but a leaf with no tokens produces no rows. Rows in a leaf with the
    same ``doc_id``, including null, are counted individually and selected together. Empty input gives an empty result.
    """
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD))
        if token_count is None
        else token_count
    )
    packed = pack(
        docs,
        leaf=recipe.leaf(),
        doc_id=F.col("doc_id"),
        n_tokens=F.greatest(token_count.cast("long"), F.lit(0)),
    )
    plan = plan_mixture(materialize(packed.drop("row"), "sizes"), recipe)
    in_partial_epoch = recipe.position("whole_epochs") <= F.col("last_position")
    n_epochs = F.col("whole_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    sampled = join_skewed(packed, plan, "leaf").filter(n_epochs > 0)
    exploded = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
    )
    output_cols = {
        "n_tokens": F.col("n_tokens"),
        "epoch": F.col("epoch"),
        "position": recipe.position("epoch"),
    }
    return unpack(exploded, output_cols | {"leaf_budget": F.col("budget")})
