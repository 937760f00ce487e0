"""Spatial join of rows whose bounding boxes intersect, as an equi-join on the cells of a multi-level grid.

No single cell size suits both small and large geometries: small cells replicate large boxes without
bound, and large cells approach a cross join in dense areas. So along each axis a box is assigned a base
level at which it spans at most 3 cells, and a pair is joined at the coarser of its two levels. Levels are chosen
per axis, so a tall, thin box lies in a narrow column. Cells that are still dense on both sides are salted.
"""

from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelake.runtime import (
    join_skewed,
    run_concurrently,
    materialize_and_count,
    union_all,
)

_LEVEL_RATIO = 4
_AXES = ("x", "y")
_PAIRS_PER_KEY = 1_000_000
CELL_KEY = [
    f"{part}_{axis}" for axis in _AXES for part in ("level", "hosted_by_left", "cell")
]

Levels = tuple[int, int]


def box(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
    return F.struct(
        x_min.alias("x_min"),
        y_min.alias("y_min"),
        x_max.alias("x_max"),
        y_max.alias("y_max"),
    )


def _finest_levels(bounds: Column) -> Column:
    """Return, per axis, the finest level whose cells are at least half the box's size and have 64-bit indices."""

    def level_for_axis(axis: str) -> Column:
        low = bounds[f"{axis}_min"]
        high = bounds[f"{axis}_max"]
        min_cell_size = (
            F.greatest(F.abs(bounds.x_min), F.abs(bounds.y_min), F.lit(1e-200)) * 1e-15
        )
        return (
            F.ceil(
                F.log(
                    float(_LEVEL_RATIO), F.greatest(high / 2 - low / 2, min_cell_size)
                )
            )
            .cast("int")
            .alias(axis)
        )

    return F.struct(*map(level_for_axis, _AXES))


def _cell_index(coordinate: Column, axis: str) -> Column:
    # Dividing twice keeps the coarsest level's cell size from overflowing.
    return F.floor(
        coordinate
        / _LEVEL_RATIO
        / F.pow(F.lit(_LEVEL_RATIO), F.col(f"level_{axis}") - 1)
    )


def _choose_grid_levels(df: DataFrame, bounds: Column) -> dict[Levels, Levels]:
    """Map each pair of finest (x, y) levels in ``df`` to the base levels assigned to its boxes.

    The other side is replicated per base pair, so rare pairs merge into coarser ones as long as the mean cell area per
    box at most doubles. The number of pairs is bounded, as a level is an exponent of a double; a few dozen in practice.
    """
    counts = {
        tuple(levels): count
        for levels, count in df.groupBy(_finest_levels(bounds)).count().collect()
    }
    base_levels, cost, budget = (
        dict(zip(counts, counts)),
        dict(counts),
        sum(counts.values()),
    )
    while candidate_merges := [
        (cost[fine] * (_LEVEL_RATIO ** (sum(coarse) - sum(fine)) - 1), fine, coarse)
        for fine, coarse in permutations(cost, 2)
        if fine[0] <= coarse[0] and fine[1] <= coarse[1]
    ]:
        added_cost, fine, coarse = min(candidate_merges)
        if (budget := budget - added_cost) < 0:
            break
        cost[coarse] += cost.pop(fine) + added_cost
        base_levels = {
            levels: coarse if base == fine else base
            for levels, base in base_levels.items()
        }
    return base_levels


def _explode_to_cells(
    df: DataFrame,
    bounds: Column,
    base_levels: dict[Levels, Levels],
    other_levels: set[Levels],
    is_left: bool,
) -> DataFrame:
    """Replicate each row to its cells in every grid where it can match a box from the other side."""

    def build_grids_sql(base: Levels) -> str:
        pairs = (
            zip(base, other) if is_left else zip(other, base) for other in other_levels
        )
        distinct = {
            ", ".join(f"{max(left, right)}, {left > right}" for left, right in pair)
            for pair in pairs
        }
        return f"array({', '.join(f'({grid})' for grid in sorted(distinct))})"

    grid_schema = ", ".join(
        f"level_{axis}: int, hosted_by_left_{axis}: boolean" for axis in _AXES
    )
    entries = ", ".join(
        f"{levels}, {build_grids_sql(base)}" for levels, base in base_levels.items()
    )
    grids_by_levels = F.expr(f"map({entries})").cast(
        f"map<struct<x: int, y: int>, array<struct<{grid_schema}>>>"
    )
    exploded = df.select("*", F.inline(grids_by_levels[_finest_levels(bounds)]))
    for axis in _AXES:
        first = _cell_index(bounds[f"{axis}_min"], axis)
        last = _cell_index(bounds[f"{axis}_max"], axis)
        exploded = exploded.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first, last))
        )
    return exploded


def place_in_cells(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides to their grid cells, adding the join key columns :data:`CELL_KEY`."""
    a, b = F.col(left_box), F.col(right_box)
    tasks = [
        partial(_choose_grid_levels, left, a),
        partial(_choose_grid_levels, right, b),
    ]
    left_levels, right_levels = run_concurrently(left.sparkSession, tasks)
    return (
        _explode_to_cells(
            left, a, left_levels, set(right_levels.values()), is_left=True
        ),
        _explode_to_cells(
            right, b, right_levels, set(left_levels.values()), is_left=False
        ),
    )


def _join_cells(left: DataFrame, right: DataFrame, pairs_per_key: int) -> DataFrame:
    """Join on the cell key, salting cells with many output pairs because AQE only detects skew in a join's input."""
    combined = union_all(
        side.select(*CELL_KEY, F.lit(side is left).alias("is_left"))
        for side in (left, right)
    )
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    salts = combined.groupBy(CELL_KEY).agg(
        F.least(F.ceil(n_left / pairs_per_key * n_right), n_left).alias("salts")
    )
    dense, n_dense = materialize_and_count(
        salts.filter("salts > 1"), "dense-cells", F.lit(True)
    )
    if not n_dense:
        return left.join(right, CELL_KEY)
    n_salts = F.coalesce("salts", F.lit(1))
    salted = join_skewed(left, dense, CELL_KEY, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*left.columns), n_salts)
    )
    replicated = join_skewed(right, dense, CELL_KEY, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*CELL_KEY, "salt"])
        .drop("salt")
    )


def join_boxes(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    pairs_per_key: int = _PAIRS_PER_KEY,
) -> DataFrame:
    """Return each row pair whose :func:`box` columns touch or overlap, exactly once. Reads both inputs three times."""
    a, b = F.col(left_box), F.col(right_box)
    pairs = _join_cells(
        *place_in_cells(left, left_box, right, right_box), pairs_per_key
    )
    for axis in _AXES:
        low = F.greatest(a[f"{axis}_min"], b[f"{axis}_min"])
        high = F.least(a[f"{axis}_max"], b[f"{axis}_max"])
        # Two boxes may share several cells; deduplicate by keeping the cell with their intersection's minimum corner.
        pairs = pairs.filter(
            (low <= high) & (_cell_index(low, axis) == F.col(f"cell_{axis}"))
        )
    return pairs.drop(*CELL_KEY)
