"""Reports on a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions.text import read_integer
from placelake.operators.editions import Snapshots, current_rows
from placelake.operators.specification import valid_datasets
from placelake.reports.identity import current_retirements
from placelake.runtime import broadcast_if_small, join_skewed, union_all


def latest_entity_facts(facts: DataFrame) -> DataFrame:
    """Return the latest value for each entity and field, with counts of facts and distinct values."""
    group_keys = ["entity", "field"]
    value_stats = (
        facts.dropna(subset=group_keys)
        .groupBy(*group_keys, "value")
        .agg(
            F.count("*").alias("facts"),
            F.max(F.struct("entry_date", "fact")).alias("latest"),
        )
    )
    latest_fact = F.max(F.struct("latest.*", "value"))
    return value_stats.groupBy(group_keys).agg(
        *(latest_fact[name].alias(name) for name in ("fact", "value", "entry_date")),
        F.sum("facts").alias("facts"),
        F.count("value").alias("distinct_values"),
    )


def orphan_facts(
    facts: DataFrame, snapshots: Snapshots, specification: DataFrame
) -> DataFrame:
    """Find facts whose entity is not served, with the reason: ``no_id``, ``withdrawn``, ``retired`` or ``unknown``."""
    current = current_rows(snapshots.entity).join(
        broadcast_if_small(valid_datasets(specification)), "dataset", "left"
    )
    flag_dfs = [
        current.select("entity", F.col("collection").isNotNull().alias("served")),
        current_retirements(snapshots.old_entity).selectExpr(
            "old_entity AS entity", "true AS retired"
        ),
    ]
    states = (
        union_all(flag_dfs)
        .groupBy("entity")
        .agg(*(F.bool_or(name).alias(name) for name in ("served", "retired")))
    )
    reason = (
        F.when(F.col("entity").isNull(), "no_id")
        .when(F.col("served").isNotNull(), "withdrawn")
        .when(F.col("retired"), "retired")
        .otherwise("unknown")
    )
    joined = join_skewed(
        facts.select("fact", read_integer("entity").alias("entity")),
        states,
        "entity",
        "left",
    )
    return joined.filter(~F.col("served").eqNullSafe(True)).select(
        "fact", "entity", reason.alias("reason")
    )
