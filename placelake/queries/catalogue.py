"""Jobs that derive the catalogue tables and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.operators import catalogue, extracts
from placelake.plans import catalogue_files
from placelake.reports import catalogue as reports
from placelake.reports import publishers
from placelake.runtime import create_scratch_folder, union_all
from placelake.sources.parquet import read_catalogue, read_registers, read_table


def _extract_register(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return extracts.extract_register(read_registers(spark, data_dir)[name], name)


def dataset_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes and theme list of each dataset that has a theme."""
    return catalogue.dataset_catalogue(read_table(spark, data_dir, "cat_dataset"))


def dataset_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest resource and collection attempt for each catalogued dataset."""
    return catalogue.dataset_collection(read_catalogue(spark, data_dir))


def dataset_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual publisher counts for each dataset."""
    return catalogue.dataset_publication(read_catalogue(spark, data_dir))


def extract_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served organisation table."""
    return _extract_register(spark, data_dir, "organisation")


def extract_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served typology table."""
    return _extract_register(spark, data_dir, "typology")


def extract_attribution_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the served attribution and licence tables."""
    return union_all(
        _extract_register(spark, data_dir, name)
        .withColumnRenamed(name, "code")
        .select(F.lit(name).alias("register_name"), "*")
        for name in ("attribution", "licence")
    )


def extract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from publisher keys to entity ids, keyed by source row number."""
    return extracts.extract_lookup(read_table(spark, data_dir, "cat_lookup"))


def datasets_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served datasets of each collection, which define the scope of a fact sync."""
    return catalogue.datasets_by_collection(
        catalogue.collected_datasets(dataset_catalogue(spark, data_dir))
    )


def catalogued_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources of each catalogued dataset, with their endpoints and organisations."""
    tables = read_catalogue(spark, data_dir)
    return catalogue.filter_known_datasets(catalogue.source_links(tables), tables)


def collection_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's collected sources with their resources and collection attempts."""
    return catalogue.collection_lineage(read_catalogue(spark, data_dir))


def export_catalogue_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight catalogue extracts and return summary statistics for each."""
    folder = create_scratch_folder(spark, "extracts")
    catalogue_files.export_catalogue_extracts(read_catalogue(spark, data_dir), folder)
    return catalogue_files.describe_catalogue_extracts(spark, folder)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each served dataset's size, publishers, freshness, typology and licence."""
    return reports.dataset_overview(
        read_catalogue(spark, data_dir), read_table(spark, data_dir, "snapshot_entity")
    )


def missing_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisations that are expected to publish a dataset but have no endpoint for it."""
    return publishers.missing_publishers(read_catalogue(spark, data_dir))


def stale_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each endpoint's last collection attempt and last new resource."""
    return reports.stale_endpoints(read_catalogue(spark, data_dir))


def broken_catalogue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references between catalogue tables."""
    return reports.broken_catalogue_links(read_catalogue(spark, data_dir))


def specification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that are inconsistent between the specification and the catalogue."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("spec_dataset", "cat_dataset", "snapshot_entity")
    )
    return reports.specification_drift(*tables)


def approx_endpoint_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts and approximate distinct endpoint counts per dataset, monthly and overall."""
    return reports.approx_endpoint_activity(read_catalogue(spark, data_dir))
