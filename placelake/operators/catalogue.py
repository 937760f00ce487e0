"""Derive the catalogue serving tables from the catalogue snapshot.

Joins use the raw key values: empty strings match each other, and nulls never match. Empty strings
are converted to null only after joining.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake import schemas
from placelake.functions.text import has_text, null_if_blank
from placelake.operators.extracts import extract_lookup, extract_register
from placelake.operators.normalise import blank_to_null, force_null_non_key
from placelake.runtime import join_skewed


@dataclass(frozen=True)
class Catalogue:
    """The raw tables of a catalogue snapshot.

    ``dataset`` includes a ``themes`` array. ``resource_endpoint`` has one row per link, with
    the resource's dates. ``registers`` holds organisation, typology, attribution and licence.
    """

    dataset: DataFrame
    registers: Mapping[str, DataFrame]
    source: DataFrame
    source_dataset: DataFrame
    resource: DataFrame
    resource_endpoint: DataFrame
    log: DataFrame
    lookup: DataFrame


def join_dataset_themes(dataset: DataFrame, dataset_theme: DataFrame) -> DataFrame:
    """Add each dataset's linked themes as a ``themes`` array, keeping null elements; null if it has no links."""
    themes_by_dataset = dataset_theme.groupBy("dataset").agg(
        F.collect_list(F.struct("theme"))["theme"].alias("themes")
    )
    return dataset.join(themes_by_dataset, "dataset", "left")


def dataset_catalogue(dataset: DataFrame) -> DataFrame:
    """Build the dataset serving table, excluding datasets with no theme links."""
    themes = F.array_sort(F.array_compact("themes"))
    themes_text = F.when(
        F.size(themes) > 0, F.concat(F.lit("{"), F.array_join(themes, ","), F.lit("}"))
    )
    served_datasets = (
        dataset.filter(F.size("themes") > 0)
        .withColumn("themes", themes_text)
        .withColumnsRenamed({"attribution": "attribution_id", "licence": "licence_id"})
    )
    return force_null_non_key(
        served_datasets.select(schemas.DATASET_COLUMNS), "dataset"
    )


def collected_datasets(served_datasets: DataFrame) -> DataFrame:
    """Return the served datasets that belong to a collection and therefore have their facts synced."""
    return served_datasets.filter(F.col("collection").isNotNull()).select(
        "collection", "dataset"
    )


def datasets_by_collection(datasets: DataFrame) -> DataFrame:
    """Return the dataset count and sorted dataset names for each collection."""
    return datasets.groupBy("collection").agg(
        F.count("*").alias("dataset_count"),
        F.array_join(F.array_sort(F.collect_list("dataset")), ",").alias("datasets"),
    )


def source_links(catalogue: Catalogue) -> DataFrame:
    """Return one row per dataset and known source, with the source's attributes and a ``links`` row count."""
    link_counts = catalogue.source_dataset.groupBy("dataset", "source").agg(
        F.count("*").alias("links")
    )
    return link_counts.join(catalogue.source, "source").select(
        "dataset", "source", "endpoint", "organisation", "links"
    )


def dataset_endpoints(catalogue: Catalogue) -> DataFrame:
    """Return the distinct (dataset, endpoint) pairs linked by a source."""
    return source_links(catalogue).select("dataset", "endpoint").distinct()


def filter_known_datasets(df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Keep rows whose dataset is in the catalogue snapshot, whether or not it has themes."""
    return df.join(catalogue.dataset.select("dataset"), "dataset", "left_semi")


def expected_publishers(catalogue: Catalogue) -> DataFrame:
    """Count ``sources`` per dataset and organisation, setting ``publishes`` if any of them has an endpoint."""
    return (
        source_links(catalogue)
        .groupBy("dataset", "organisation")
        .agg(
            F.count("*").alias("sources"),
            F.bool_or(has_text("endpoint")).alias("publishes"),
        )
    )


def dataset_publication(catalogue: Catalogue) -> DataFrame:
    """Count the expected and actual publishing organisations for each dataset."""
    per_dataset = expected_publishers(catalogue).groupBy(
        F.col("dataset").alias("dataset_publication")
    )
    return per_dataset.agg(
        F.count("organisation").alias("expected_publisher_count"),
        F.count(F.when(F.col("publishes"), F.col("organisation"))).alias(
            "publisher_count"
        ),
    )


def endpoint_attempts(log: DataFrame) -> DataFrame:
    """Return the number of ``attempts`` and the ``last_attempt`` date for each endpoint."""
    return log.groupBy("endpoint").agg(
        F.count("*").alias("attempts"), F.max("entry_date").alias("last_attempt")
    )


def _collected_sources(catalogue: Catalogue) -> DataFrame:
    """Return sources of known datasets whose endpoint has both resources and attempts, with counts of each.

    Resources and attempts are pre-aggregated to one row per endpoint to avoid a many-to-many join,
    where the fan-out from the busiest endpoint alone would far exceed the input size.
    """
    resource_stats = catalogue.resource_endpoint.groupBy("endpoint").agg(
        F.count_distinct("resource").alias("resources"),
        F.count("*").alias("resource_links"),
        F.max(F.struct("start_date", "resource", "end_date", "entry_date")).alias(
            "newest"
        ),
    )
    endpoint_stats = resource_stats.join(endpoint_attempts(catalogue.log), "endpoint")
    return join_skewed(
        filter_known_datasets(source_links(catalogue), catalogue),
        endpoint_stats,
        "endpoint",
    )


def collection_lineage(catalogue: Catalogue) -> DataFrame:
    """Trace each dataset through its sources to the collected resources and collection attempts."""
    return _collected_sources(catalogue).select(
        "dataset",
        "source",
        "endpoint",
        "organisation",
        "resources",
        "attempts",
        (F.col("links") * F.col("resource_links") * F.col("attempts")).alias("paths"),
        null_if_blank("newest.start_date").alias("last_updated"),
        null_if_blank("last_attempt").alias("last_attempt"),
    )


def dataset_collection(catalogue: Catalogue) -> DataFrame:
    """Return each dataset's latest resource and latest collection attempt, computed independently."""
    latest = (
        _collected_sources(catalogue)
        .groupBy("dataset")
        .agg(
            F.max("newest").alias("newest"), F.max("last_attempt").alias("last_attempt")
        )
        .select(
            "dataset",
            "newest.resource",
            "newest.end_date",
            "newest.entry_date",
            "newest.start_date",
            "last_attempt",
        )
    )
    return blank_to_null(
        latest.toDF(*schemas.COLLECTION_COLUMNS), schemas.COLLECTION_COLUMNS
    )


def catalogue_tables(catalogue: Catalogue) -> dict[str, DataFrame]:
    """Return all eight derived catalogue tables, keyed by table name."""
    return {
        "dataset": dataset_catalogue(catalogue.dataset),
        "dataset_collection": dataset_collection(catalogue),
        "dataset_publication": dataset_publication(catalogue),
        **{
            name: extract_register(register, name)
            for name, register in catalogue.registers.items()
        },
        "lookup": extract_lookup(catalogue.lookup),
    }
