"""Jobs that read, sync and audit the stored fact pages."""

from pyspark.sql import DataFrame, SparkSession

from placelake.operators.facts import fact_records
from placelake.operators.upsert import describe_upsert
from placelake.plans import fact_sync
from placelake.queries.catalogue import dataset_catalogue
from placelake.reports import facts as reports
from placelake.runtime import create_scratch_folder, materialize
from placelake.schemas import FACT_COLUMNS
from placelake.sinks.target import Target
from placelake.sources import paged_json
from placelake.sources.parquet import read_snapshots, read_table, stream_table
from placelake.streaming import facts as streams


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_page")


def _get_synced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_sync.synced_facts(
        _read_pages(spark, data_dir), dataset_catalogue(spark, data_dir)
    )


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records reachable by following the pagination links."""
    return paged_json.scan_paged_json(_read_pages(spark, data_dir))


def fact_sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows received against the declared total at each page, and why each pagination chain ended."""
    visited_pages = paged_json.visit_pages(
        paged_json.store_decoded(_read_pages(spark, data_dir))
    )
    return paged_json.paging_progress(visited_pages).drop("url")


def falsy_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all pages, including unreachable ones, with falsy values converted to null."""
    return fact_records(paged_json.distinct_bodies(_read_pages(spark, data_dir))).drop(
        "supplied"
    )


def sync_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset table, sync the facts of its collected datasets and return the served fact table."""
    target = Target.scratch(spark)
    target.swapped_table("dataset").replace(dataset_catalogue(spark, data_dir))
    fact_sync.sync_facts(_read_pages(spark, data_dir), target)
    return target.fact.read()


def resync_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the facts including ``resource``, resync from the updated pages, and report each fact's upsert outcome."""
    initial_target = Target.scratch(spark)
    columns = [*FACT_COLUMNS, "resource"]
    initial_target.swapped_table("dataset").replace(dataset_catalogue(spark, data_dir))
    fact_sync.sync_facts(_read_pages(spark, data_dir), initial_target, columns)
    before_df = materialize(initial_target.fact_table(columns).read(), "before")
    resync_target = Target(spark, initial_target.database)
    fact_sync.sync_facts(
        read_table(spark, data_dir, "fact_page_later"), resync_target, columns
    )
    outcomes_df = describe_upsert(
        before_df,
        fact_sync.last_synced_keys(resync_target),
        resync_target.fact_table(columns).read(),
        ["fact"],
    )
    return outcomes_df.join(
        before_df.selectExpr("fact", "value AS previous_value"), "fact", "left"
    )


def stream_fact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages into a fact table and return it."""
    target = Target.scratch(spark)
    checkpoint = create_scratch_folder(spark, "stream")
    streams.stream_fact_upserts(
        stream_table(spark, data_dir, "fact_page"), target, checkpoint
    ).awaitTermination()
    return streams.fetched_fact_table(target).read()


def latest_entity_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each entity and field from the synced facts."""
    return reports.latest_entity_facts(_get_synced_facts(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synced facts that have no matching served entity."""
    specification = read_table(spark, data_dir, "spec_dataset")
    return reports.orphan_facts(
        _get_synced_facts(spark, data_dir),
        read_snapshots(spark, data_dir),
        specification,
    )
