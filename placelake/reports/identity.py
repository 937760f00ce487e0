"""Entity ID checks: ownership conflicts, lookup reconciliation and redirect resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelake.functions.text import has_text, read_integer
from placelake.operators.editions import Snapshots, current_rows, latest_editions
from placelake.operators.graph import connected_components, find_chain_ends
from placelake.runtime import broadcast_if_small, join_skewed

# The status of a retired ID that redirects to a successor.
MOVED = "301"
_PUBLISHER_KEY = ["prefix", "reference"]


def current_retirements(retired: DataFrame) -> DataFrame:
    """Return parseable ``old_entity`` IDs in each snapshot's latest edition, with their ``successor`` if redirected."""
    successor = F.when(F.col("status") == MOVED, read_integer("entity"))
    ids = latest_editions(retired).select(
        read_integer("old_entity").alias("old_entity"), successor.alias("successor")
    )
    return ids.dropna(subset="old_entity")


def _valid_lookup_keys(lookup: DataFrame) -> DataFrame:
    is_valid = has_text("prefix") & has_text("reference") & F.col("entity").isNotNull()
    return lookup.filter(is_valid).select(*_PUBLISHER_KEY, "entity")


def entity_id_conflicts(entities: DataFrame, datasets: DataFrame) -> DataFrame:
    """Find current entities whose ID is shared with another dataset or is outside their dataset's catalogued range."""
    bounds = datasets.select(
        "dataset", read_integer("entity_minimum"), read_integer("entity_maximum")
    )
    out_of_range = ~F.col("entity").between(F.col("lowest"), F.col("highest"))
    id_ranges = broadcast_if_small(bounds.toDF("dataset", "lowest", "highest"))
    entities_with_ranges = current_rows(entities).join(id_ranges, "dataset", "left")
    flagged = entities_with_ranges.select(
        "dataset",
        "entity",
        # An ID has at most one current row per dataset, which bounds the window partition size.
        F.count("*").over(Window.partitionBy("entity")).alias("datasets_sharing"),
        F.coalesce(out_of_range, F.lit(False)).alias("out_of_range"),
    )
    return flagged.filter(F.col("out_of_range") | (F.col("datasets_sharing") > 1))


def lookup_reconciliation(entities: DataFrame, lookup: DataFrame) -> DataFrame:
    """Check whether each current entity's prefix and reference resolve to its own ID in the lookup table."""
    ids = _valid_lookup_keys(lookup).distinct()
    # Spark applies the rank limit in every task before the shuffle, so a key with many IDs does not cause skew.
    rank = F.row_number().over(Window.partitionBy(_PUBLISHER_KEY).orderBy("entity"))
    second_ids = (
        ids.withColumn("rank", rank)
        .filter("rank = 2")
        .selectExpr(*_PUBLISHER_KEY, "entity AS second")
    )
    key_stats = ids.groupBy(_PUBLISHER_KEY).agg(
        F.count("*").alias("candidates"), F.min("entity").alias("smallest")
    )
    key_candidates = key_stats.join(second_ids, _PUBLISHER_KEY, "left")

    matches_smallest_id = F.col("smallest") == F.col("entity")
    status = (
        F.when(~has_text("prefix") | ~has_text("reference"), "no_key")
        .when(F.col("candidates").isNull(), "unlisted")
        .when(F.col("candidates") > 1, "ambiguous")
        .when(matches_smallest_id, "agrees")
        .otherwise("differs")
    )
    return join_skewed(
        current_rows(entities), key_candidates, _PUBLISHER_KEY, "left"
    ).select(
        "dataset",
        "entity",
        status.alias("status"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(matches_smallest_id, F.col("second"))
        .otherwise(F.col("smallest"))
        .alias("other_entity"),
    )


def resolve_redirects(snapshots: Snapshots) -> DataFrame:
    """Resolve each retired ID to its final target, with outcome ``live``, ``gone``, ``unknown`` or ``cycle``."""
    retirements = current_retirements(snapshots.old_entity)
    edges = retirements.groupBy(F.col("old_entity").alias("node")).agg(
        F.min("successor").alias("next")
    )
    live_ids = current_rows(snapshots.entity).select(
        F.col("entity").alias("end"), F.lit(False).alias("is_retired")
    )
    all_ids = live_ids.union(retirements.select("old_entity", F.lit(True)))
    states = all_ids.groupBy("end").agg(F.bool_or("is_retired").alias("gone"))
    outcome = (
        F.when(F.col("end").isNull(), "cycle")
        .when(F.col("gone"), "gone")
        .when(~F.col("gone"), "live")
    )
    return join_skewed(find_chain_ends(edges), states, "end", "left").select(
        F.col("node").alias("old_entity"),
        F.col("end").alias("final_entity"),
        F.col("hops").cast("int"),
        outcome.otherwise("unknown").alias("outcome"),
    )


def entity_identity_groups(retired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Group IDs linked by redirects or a shared publisher key, returning each ID's group and the group size.

    IDs that share a key are linked only to the smallest of them, so each key adds at most one edge per row.
    """
    ids = _valid_lookup_keys(lookup)
    id_ranges = ids.groupBy(_PUBLISHER_KEY).agg(
        F.min("entity").alias("smallest"), F.max("entity").alias("largest")
    )
    shared_key_ids = join_skewed(
        ids, id_ranges.filter(F.col("smallest") < F.col("largest")), _PUBLISHER_KEY
    )
    edges = shared_key_ids.select("entity", "smallest").union(
        current_retirements(retired)
    )
    members = connected_components(edges.toDF("a", "b"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(members, groups, "component").select(
        F.col("node").alias("entity"), "group_id", "group_size"
    )
