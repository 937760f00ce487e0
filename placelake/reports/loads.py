"""Dry-run reports on the rows that a load would accept, drop and repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.functions.text import fingerprint, null_if_blank
from placelake.geometry.repair import COLLECTION, MULTIPOLYGON, repair_geometry
from placelake.operators.decisions import check_editions
from placelake.operators.editions import (
    Snapshots,
    matches_snapshot_dataset,
    current_rows,
    filter_own_dataset,
)
from placelake.operators.extracts import conform_entities
from placelake.operators.specification import filter_loadable_snapshots
from placelake.runtime import broadcast_if_small, ensure_parallelism, materialize
from placelake.schemas import COMBINED_SNAPSHOT, EDITION_KEY, ENTITY_COLUMNS


def conformance_report(entities: DataFrame) -> DataFrame:
    """Report each entity row's unparseable columns and whether the row and its whole edition would be accepted."""
    columns = [*EDITION_KEY, "entity", "organisation_entity", "bad_columns"]
    conformed = materialize(conform_entities(entities).select(columns), "conformed")
    is_accepted = F.col("bad_columns").isNull()
    rejected = (
        conformed.filter(~is_accepted)
        .select(*EDITION_KEY, F.lit(False).alias("edition_accepted"))
        .distinct()
    )
    flagged = conformed.withColumn("accepted", is_accepted).join(
        broadcast_if_small(rejected), EDITION_KEY, "left"
    )
    return flagged.fillna({"edition_accepted": True})


def load_row_counts(snapshots: Snapshots, specification: DataFrame) -> DataFrame:
    """Count rows read, deleted, inserted and repaired if loadable editions were applied in order to an empty table."""
    loadable = filter_loadable_snapshots(snapshots, specification)
    repair_types = {
        "repaired_multipolygons": MULTIPOLYGON,
        "repaired_collections": COLLECTION,
    }
    repair_counts = (
        repair_geometry(ensure_parallelism(filter_own_dataset(loadable.entity)))
        .groupBy(EDITION_KEY)
        .agg(
            *(
                F.count_if(F.col("repair") == repair_type).alias(name)
                for name, repair_type in repair_types.items()
            )
        )
    )
    is_loaded = F.col("bad_entity_rows") == 0

    def get_served_row_count(offset: int) -> Column:
        window = (
            Window.partitionBy("snapshot")
            .orderBy("edition")
            .rowsBetween(Window.unboundedPreceding, offset)
        )
        return F.last(F.when(is_loaded, F.col("own_rows")), ignorenulls=True).over(
            window
        )

    counts = {
        "source_rows": F.col("entity_rows"),
        "rows_before": get_served_row_count(-1),
        "deleted": F.when(is_loaded, get_served_row_count(-1)),
        "inserted": F.when(is_loaded, F.col("own_rows")),
        "rows_after": get_served_row_count(0),
        **{name: F.when(is_loaded, F.col(name)) for name in repair_types},
    }
    editions = check_editions(loadable).join(repair_counts, EDITION_KEY, "left")
    return editions.select(
        F.col("snapshot").alias("dataset"),
        "edition",
        is_loaded.alias("loaded"),
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()),
    )


def dropped_foreign_rows(entities: DataFrame, specification: DataFrame) -> DataFrame:
    """Report rows dropped for not matching their snapshot's dataset, and whether their declared dataset has them."""
    mismatched = entities.filter(
        (F.col("snapshot") != COMBINED_SNAPSHOT) & ~matches_snapshot_dataset()
    )
    specified = specification.select(
        F.col("dataset").alias("claimed"), F.lit(True).alias("specified")
    )
    current_ids = current_rows(entities).select(
        F.col("dataset").alias("claimed"), "entity", F.lit(True).alias("held")
    )
    reason = (
        F.when(F.col("claimed").isNull(), "missing")
        .when(F.col("specified"), "other_dataset")
        .otherwise("unknown")
    )
    return (
        mismatched.withColumn("claimed", null_if_blank("dataset"))
        .join(broadcast_if_small(specified), "claimed", "left")
        .join(current_ids, ["claimed", "entity"], "left")
        .select(
            *EDITION_KEY,
            "entity",
            "claimed",
            reason.alias("reason"),
            F.isnotnull("held").alias("held_elsewhere"),
        )
    )


def column_completeness(entities: DataFrame) -> DataFrame:
    """Profile each string column per edition: null, empty, space-only, filled and distinct counts, and max length."""

    def profile_value(name: str) -> Column:
        value = F.col(name)
        category = (
            F.when(value.isNull(), "nulls")
            .when(value == "", "empties")
            .when(F.ltrim(value) == "", "spaces")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            category.otherwise("filled").alias("kind"),
            F.coalesce(F.length(value), F.lit(0)).alias("length"),
            fingerprint(value).alias("value"),
        )

    def count_rows(category: str) -> Column:
        return F.sum(
            F.when(F.col("kind") == category, F.col("count")).otherwise(0)
        ).alias(category)

    unpivoted = entities.select(
        *EDITION_KEY, F.inline(F.array(*map(profile_value, ENTITY_COLUMNS[1:])))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    return value_counts.groupBy(*EDITION_KEY, "column_name").agg(
        *map(count_rows, ["nulls", "empties", "spaces", "filled"]),
        F.count_if(F.col("kind") == "filled").alias("distinct_values"),
        F.max("length").cast("long").alias("max_length"),
    )
