"""Jobs that process put events, run the related streaming queries and rebuild all served tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.operators import arrivals
from placelake.operators.editions import Snapshots
from placelake.plans import arrivals as plans
from placelake.plans import rebuild
from placelake.plans.stores import Store
from placelake.runtime import create_scratch_folder, union_all
from placelake.sinks.target import Target
from placelake.sources.parquet import (
    read_catalogue,
    read_snapshots,
    read_table,
    stream_table,
)
from placelake.streaming import arrivals as arrival_streams
from placelake.streaming import collection as collection_streams


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_event")


def _read_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spec_dataset")


def parse_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's object ARN into bucket, key, file name and source."""
    events = _read_events(spark, data_dir).select("event_id", "object_arn").distinct()
    return arrivals.parse_arrivals(events).drop("object_arn")


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to a load type and flag the latest event for each source."""
    events = (
        _read_events(spark, data_dir)
        .select("event_id", "event_time", "object_arn")
        .distinct()
    )
    return arrivals.mark_latest(
        arrivals.route_arrivals(events, _read_specification(spark, data_dir))
    ).drop("object_arn")


def guard_empty_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each dataset event's extracts replace, clear or keep the served rows, or fail the load."""
    snapshots = read_snapshots(spark, data_dir)
    return plans.classify_extracts(
        _read_events(spark, data_dir), snapshots, _read_specification(spark, data_dir)
    )


def run_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event backlog and return each event's outcome."""
    store = Store.from_folder(spark, data_dir)
    report = plans.run_arrivals(
        _read_events(spark, data_dir), store, Target.scratch(spark)
    )
    return report.outcomes.select(
        "event_id", "source", "route", "outcome", "rows_loaded"
    )


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events into the served tables and return the stored ids with their source editions."""
    target = Target.scratch(spark)
    checkpoint = create_scratch_folder(spark, "stream")
    events = stream_table(spark, data_dir, "arrival_event")
    store_factory = partial(Store.from_folder, spark, data_dir)
    arrival_streams.stream_arrivals(
        events, store_factory, target, checkpoint
    ).awaitTermination()
    served_tables = {
        name: target.dataset_table(name).read() for name in Snapshots._fields
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            "dataset",
            F.col(name).alias("id"),
            "edition",
        )
        for name, df in served_tables.items()
    )


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and count deliveries, distinct events and sources by day and route."""
    target = Target.scratch(spark)
    checkpoint = create_scratch_folder(spark, "stream")
    events = stream_table(spark, data_dir, "arrival_event")
    specification = _read_specification(spark, data_dir)
    arrival_streams.stream_arrival_counts(
        events, specification, target, checkpoint
    ).awaitTermination()
    return arrival_streams.arrival_counts(target)


def stream_collection_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full collection log and return each dataset's collection attempts."""
    target = Target.scratch(spark)
    checkpoint = create_scratch_folder(spark, "stream")
    collection_log = stream_table(spark, data_dir, "cat_log")
    catalogue = read_catalogue(spark, data_dir)
    collection_streams.stream_collection_attempts(
        collection_log, catalogue, target, checkpoint
    ).awaitTermination()
    return collection_streams.attempts_table(target).read()


def rebuild_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all served tables from scratch and return their row counts."""
    target = Target.scratch(spark)
    store = Store.from_folder(spark, data_dir)
    rebuild.rebuild_served_tables(
        store, read_table(spark, data_dir, "fact_page"), target
    )
    return rebuild.count_served_rows(target)
