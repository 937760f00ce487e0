"""Reports on how a dataset's entities change between consecutive editions.

Windows are partitioned by dataset and entity, so each partition has at most one row per edition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from placelake.functions.text import fingerprint, matching_condition_names, read_integer
from placelake.operators.editions import Snapshots, edition_sequence, filter_own_dataset
from placelake.operators.normalise import blank_to_null
from placelake.schemas import EDITION_KEY, ENTITY_ATTRIBUTES


def _own_rows_with_edition_sequence(entities: DataFrame) -> DataFrame:
    return blank_to_null(filter_own_dataset(entities), ENTITY_ATTRIBUTES).join(
        edition_sequence(entities), EDITION_KEY
    )


def _entity_edition_window() -> WindowSpec:
    return Window.partitionBy("dataset", "entity").orderBy("edition")


def _was_in_previous_edition() -> Column:
    return F.coalesce(
        F.lag("edition").over(_entity_edition_window()) == F.col("previous_edition"),
        F.lit(False),
    )


def snapshot_changes(entities: DataFrame) -> DataFrame:
    """Return the entities added, removed or changed in each edition, with the names of the changed attributes."""
    current, previous = F.col("now"), F.col("before")
    compared = (
        _own_rows_with_edition_sequence(entities)
        .withColumn(
            "now",
            F.struct(*(fingerprint(name).alias(name) for name in ENTITY_ATTRIBUTES)),
        )
        .withColumns(
            {
                "continues": _was_in_previous_edition(),
                "before": F.lag(current).over(_entity_edition_window()),
                "next_seen": F.lead("edition").over(_entity_edition_window()),
            }
        )
    )
    diff = matching_condition_names(
        {name: ~current[name].eqNullSafe(previous[name]) for name in ENTITY_ATTRIBUTES}
    )
    changed_columns = F.when(F.col("continues"), diff)

    def build_change_record(
        edition: str, previous_edition: str, change_type: Column, columns: Column
    ) -> Column:
        return F.struct(
            F.col(edition).alias("edition"),
            F.col("entity"),
            F.col(previous_edition).alias("previous_edition"),
            change_type.alias("change"),
            columns.alias("changed_columns"),
        )

    added_or_changed = F.when(~F.col("continues"), "added").when(
        changed_columns.isNotNull(), "changed"
    )
    removed = F.when(~F.col("next_seen").eqNullSafe(F.col("next_edition")), "removed")
    changes = F.array(
        build_change_record(
            "edition", "previous_edition", added_or_changed, changed_columns
        ),
        build_change_record(
            "next_edition", "edition", removed, F.lit(None).cast("string")
        ),
    )
    return compared.select("dataset", F.inline(changes)).dropna(
        subset=["change", "previous_edition"]
    )


def entity_history(entities: DataFrame) -> DataFrame:
    """Build each entity's SCD Type 2 history, with one version per run of consecutive editions without changes."""
    attributes = F.struct(*ENTITY_ATTRIBUTES)
    cumulative_window = _entity_edition_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    unchanged = _was_in_previous_edition() & attributes.eqNullSafe(
        F.lag(attributes).over(_entity_edition_window())
    )
    starts_version = F.col("starts_version")
    versions = _own_rows_with_edition_sequence(entities).withColumn(
        "starts_version", ~unchanged
    )
    numbered_versions = versions.select(
        "dataset",
        "entity",
        F.count_if(starts_version)
        .over(cumulative_window)
        .cast("int")
        .alias("version_no"),
        F.max(F.when(starts_version, F.col("edition")))
        .over(cumulative_window)
        .alias("first_edition"),
        F.col("edition").alias("last_edition"),
        F.col("next_edition").isNull().alias("is_current"),
        *ENTITY_ATTRIBUTES,
        F.lead(starts_version, default=True)
        .over(_entity_edition_window())
        .alias("ends_version"),
    )
    return numbered_versions.filter("ends_version").drop("ends_version")


def retirement_audit(snapshots: Snapshots) -> DataFrame:
    """Find IDs that are retired but still present, were removed without being retired, or are no longer retired."""
    present = filter_own_dataset(snapshots.entity).select(
        *EDITION_KEY, "entity", F.lit("present").alias("state")
    )
    retired = snapshots.old_entity.select(
        *EDITION_KEY, read_integer("old_entity"), F.lit("retired")
    )
    states = (
        present.union(retired).dropna().join(edition_sequence(*snapshots), EDITION_KEY)
    )
    # Each row is both the current state for its own edition and the previous state for the next one.
    exploded = states.withColumn(
        "judged", F.explode(F.array("edition", "next_edition"))
    ).dropna(subset="judged")

    def has_state(state: str, edition_column: str) -> Column:
        return F.bool_or(
            (F.col("state") == state)
            & F.col(edition_column).eqNullSafe(F.col("judged"))
        )

    is_present = has_state("present", "edition")
    is_retired = has_state("retired", "edition")
    was_present = has_state("present", "next_edition")
    was_retired = has_state("retired", "next_edition")
    findings = F.array(
        F.when(is_present & is_retired, "retired_but_present"),
        F.when(was_present & ~is_present & ~is_retired, "vanished"),
        F.when(was_retired & ~is_retired, "unretired"),
    )
    return (
        exploded.groupBy("snapshot", "judged", "entity")
        .agg(findings.alias("findings"))
        .select("snapshot", "judged", "entity", F.explode("findings"))
        .toDF("dataset", "edition", "entity", "finding")
        .dropna(subset="finding")
    )
