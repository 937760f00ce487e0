"""Catalogue reports: dataset overview, endpoint freshness, referential integrity and specification drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelake.functions.text import has_text, null_if_blank, read_day
from placelake.operators.catalogue import (
    Catalogue,
    dataset_catalogue,
    dataset_collection,
    dataset_endpoints,
    dataset_publication,
)
from placelake.operators.editions import matches_snapshot_dataset, current_rows
from placelake.runtime import union_all
from placelake.schemas import COMBINED_SNAPSHOT, EDITION_KEY

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def dataset_overview(catalogue: Catalogue, entities: DataFrame) -> DataFrame:
    """Summarise each served dataset's size, publishers, freshness, typology and licence."""
    typologies = catalogue.registers["typology"].select(
        "typology", null_if_blank("name").alias("typology_name")
    )
    licences = catalogue.registers["licence"].select(
        F.col("licence").alias("licence_id"),
        null_if_blank("text").alias("licence_text"),
    )
    publication = dataset_publication(catalogue).withColumnRenamed(
        "dataset_publication", "dataset"
    )
    collection = dataset_collection(catalogue).withColumn(
        "dataset", F.coalesce("dataset_collection", F.lit(""))
    )
    count_exprs = {
        "entities": F.count("*"),
        "with_geometry": F.count_if("has_geometry"),
        "supplying_organisations": F.count_distinct(
            null_if_blank("organisation_entity")
        ),
    }
    entity_counts = (
        current_rows(entities)
        .withColumn("has_geometry", has_text("geometry"))
        .groupBy("dataset")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    publisher_columns = ["expected_publisher_count", "publisher_count"]
    metadata_columns = [
        "dataset",
        "name",
        "collection",
        "themes",
        "typology_name",
        "licence_text",
    ]
    return (
        dataset_catalogue(catalogue.dataset)
        .join(typologies, "typology", "left")
        .join(licences, "licence_id", "left")
        .join(publication, "dataset", "left")
        .join(collection, "dataset", "left")
        .join(entity_counts, "dataset", "left")
        .select(
            *metadata_columns,
            *publisher_columns,
            "last_updated",
            "last_collection_attempt",
            *count_exprs
        )
        .fillna(0, [*publisher_columns, *count_exprs])
    )


def stale_endpoints(catalogue: Catalogue) -> DataFrame:
    """Report the days since each endpoint's last attempt and last new resource, as of the latest log date."""
    # Deduplicate first, so even the busiest endpoint's window partition has at most one row per day.
    days = (
        catalogue.log.select("endpoint", read_day("entry_date").alias("day"))
        .distinct()
        .dropna(subset="day")
    )
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("endpoint").orderBy("day"))
    )
    attempts = (
        days.withColumn("gap", gap)
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("attempt_days"),
            F.max("day").alias("last_attempt"),
            F.max("gap").alias("longest_gap"),
        )
    )
    as_of_date = catalogue.log.agg(F.max(read_day("entry_date"))).scalar()
    latest_resource_date = F.max(read_day("start_date")).alias("last_new_resource")
    resources = catalogue.resource_endpoint.groupBy("endpoint").agg(
        latest_resource_date
    )
    endpoints = (
        catalogue.source.filter(has_text("endpoint"))
        .groupBy("endpoint")
        .agg(F.count("*").alias("sources"))
    )
    return (
        endpoints.join(attempts, "endpoint", "left")
        .join(resources, "endpoint", "left")
        .select(
            "endpoint",
            "sources",
            F.coalesce("attempt_days", F.lit(0)).alias("attempt_days"),
            "last_attempt",
            "last_new_resource",
            F.datediff(as_of_date, "last_attempt").alias("days_since_attempt"),
            F.datediff(as_of_date, "last_new_resource").alias("days_since_new"),
            "longest_gap",
        )
    )


def broken_catalogue_links(catalogue: Catalogue) -> DataFrame:
    """Find foreign key values with no match in the catalogue, which its joins would silently drop."""
    organisations = catalogue.registers["organisation"]
    # Maps each key to its parent table and the child tables that reference it.
    foreign_keys = {
        "source": (
            catalogue.source,
            {"cat_source_dataset.source": catalogue.source_dataset},
        ),
        "dataset": (
            catalogue.dataset,
            {"cat_source_dataset.dataset": catalogue.source_dataset},
        ),
        "organisation": (
            organisations,
            {
                "cat_source.organisation": catalogue.source,
                "cat_lookup.organisation": catalogue.lookup,
            },
        ),
        "endpoint": (
            catalogue.source,
            {
                "cat_resource.endpoints": catalogue.resource_endpoint,
                "cat_log.endpoint": catalogue.log,
                "cat_lookup.endpoint": catalogue.lookup,
            },
        ),
        "resource": (catalogue.resource, {"cat_lookup.resource": catalogue.lookup}),
    }

    def find_unmatched_keys(
        key: str, parent: DataFrame, children: dict[str, DataFrame]
    ) -> DataFrame:
        references = union_all(
            df.select(F.lit(link).alias("link"), key) for link, df in children.items()
        )
        counts = (
            references.filter(has_text(key))
            .groupBy("link", key)
            .agg(F.count("*").alias("occurrences"))
        )
        unmatched = counts.join(parent.select(key).distinct(), key, "left_anti")
        return unmatched.select("link", F.col(key).alias("value"), "occurrences")

    return union_all(
        find_unmatched_keys(key, *tables) for key, tables in foreign_keys.items()
    )


def specification_drift(
    specification: DataFrame, datasets: DataFrame, entities: DataFrame
) -> DataFrame:
    """List all known datasets, flagging collection mismatches and those that would load only entities or only facts."""
    specified = specification.select(
        "dataset", null_if_blank("collection").alias("spec_collection")
    )
    catalogued = datasets.select(
        "dataset", null_if_blank("collection").alias("catalogue_collection"), "themes"
    )
    entity_counts = (
        entities.groupBy(EDITION_KEY)
        .agg(F.count_if(matches_snapshot_dataset()).alias("rows"))
        .groupBy(F.col("snapshot").alias("dataset"))
        .agg(F.max_by("rows", "edition").alias("entities"))
    )
    loads_entities = F.col("spec_collection").isNotNull() & (
        F.col("dataset") != COMBINED_SNAPSHOT
    )
    is_listed = F.col("themes").isNotNull() & (F.size("themes") > 0)
    syncs_facts = is_listed & F.col("catalogue_collection").isNotNull()
    collection_mismatch = F.coalesce(
        F.col("spec_collection") != F.col("catalogue_collection"), F.lit(False)
    )
    all_datasets = specified.join(catalogued, "dataset", "full").join(
        entity_counts, "dataset", "full"
    )
    return all_datasets.select(
        "dataset",
        "spec_collection",
        "catalogue_collection",
        loads_entities.alias("loads_entities"),
        is_listed.alias("listed"),
        syncs_facts.alias("syncs_facts"),
        ((loads_entities != syncs_facts) | collection_mismatch).alias("drift"),
        F.coalesce("entities", F.lit(0)).alias("entities"),
    )


def approx_endpoint_activity(catalogue: Catalogue) -> DataFrame:
    """Count attempts exactly and estimate distinct endpoints per dataset, by month and in total (month ``all``)."""
    dated_log = catalogue.log.filter(
        has_text("endpoint") & F.col("entry_date").rlike(r"\A[0-9]{4}-[0-9]{2}")
    )
    attempts = dated_log.groupBy(
        "endpoint", F.substring("entry_date", 1, 7).alias("month")
    ).count()
    monthly = (
        attempts.join(
            dataset_endpoints(catalogue).filter(has_text("dataset")), "endpoint"
        )
        .groupBy("dataset", "month")
        .agg(
            F.sum("count").alias("attempts"),
            F.hll_sketch_agg("endpoint", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("dataset", "month")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("endpoints"),
        )
    )
