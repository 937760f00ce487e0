"""Upsert records by key, with support for partial updates.

A *change* is a record with a ``version`` and a ``supplied`` bitmask of the value columns it sets. It overwrites
those columns, even with null, and leaves the others unchanged. Each column takes its highest-version value, so
the result is independent of ordering, batching and replays.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.runtime import union_all

ALL_SUPPLIED = -1
_MAX_COLUMNS = 63


def supplied_mask(columns: Sequence[str], is_absent: Mapping[str, Column]) -> Column:
    """Build the bitmask of supplied ``columns``, clearing each bit whose ``is_absent`` condition is true."""
    absent_bits = (
        condition.cast("long") * (1 << columns.index(name))
        for name, condition in is_absent.items()
    )
    return F.lit(ALL_SUPPLIED).cast("long") - sum(absent_bits)


def drop_superseded(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate changes, keeping the latest version per key and ``supplied`` mask.

    Spark applies the rank limit in each task before the shuffle, which limits skew from hot keys.
    """
    window = Window.partitionBy(*keys, "supplied").orderBy(F.desc("version"))
    return (
        changes.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def running_state_sql(
    relation: str, keys: Sequence[str], columns: Sequence[str]
) -> str:
    """Build a query that forward-fills unsupplied columns from earlier changes, so the ``is_last`` row holds each
    key's final values. ``relation`` must already be deduplicated by :func:`drop_superseded`.
    """
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(
            f"an upserted table may have at most {_MAX_COLUMNS} columns besides its key"
        )
    keys_sql = ", ".join(f"`{name}`" for name in keys)
    window_spec = f"PARTITION BY {keys_sql} ORDER BY version"
    value_exprs = [
        f"last(IF(getbit(supplied, {bit}) = 1, array(`{name}`), NULL), true) "
        f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)[0] AS `{name}`"
        for bit, name in enumerate(columns)
    ]
    is_last = f"lead(supplied) OVER ({window_spec}) IS NULL AS is_last"
    return f"SELECT {', '.join([keys_sql, *value_exprs, 'supplied', 'version', is_last])} FROM {relation}"


def running_state(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return changes.sparkSession.sql(
        running_state_sql("{changes}", keys, columns), changes=changes
    )


def merge_changes(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the result of applying all changes to an empty table."""
    return combine_changes(changes, keys, columns).drop("supplied")


def combine_changes(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compact each key's changes into one equivalent change with the final values and combined ``supplied`` mask."""
    state = running_state(drop_superseded(changes, keys), keys, columns)
    combined = state.withColumn(
        "supplied", F.bit_or("supplied").over(Window.partitionBy(*keys))
    )
    return combined.filter("is_last").select(*keys, *columns, "supplied")


def upsert_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current`` in ``order_by`` order. Columns missing from ``updates`` keep their values."""
    columns = [name for name in current.columns if name not in keys]
    unioned = union_all(
        [
            current.withColumn("is_update", F.lit(False)),
            updates.withColumn("is_update", F.lit(True)),
        ]
    )
    mask = supplied_mask(
        columns,
        {name: F.col("is_update") for name in set(columns) - set(updates.columns)},
    )
    changes = unioned.withColumns(
        {"supplied": mask, "version": F.struct("is_update", *order_by)}
    )
    return merge_changes(changes, keys, columns)


def describe_upsert(
    before: DataFrame, batch: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the batch's ``action`` per key to ``after``: ``inserted``, ``updated``, ``unchanged`` or ``untouched``."""
    keys = list(keys)
    values = F.struct(*(name for name in after.columns if name not in keys))
    previous = before.select(*keys, values.alias("earlier"))
    batch_keys = batch.select(*keys, F.lit(True).alias("touched")).distinct()
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("touched").isNull(), "untouched")
        .when(values.eqNullSafe(F.col("earlier")), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(previous, keys, "left")
        .join(batch_keys, keys, "left")
        .select(*after.columns, action.alias("action"))
    )
