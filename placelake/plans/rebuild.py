"""Rebuild all served tables and report their row counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.plans.catalogue_load import load_catalogue
from placelake.plans.dataset_load import load_datasets
from placelake.plans.fact_sync import sync_facts
from placelake.plans.stores import Store
from placelake.runtime import run_concurrently, union_all
from placelake.schemas import LOADED_CATALOGUE_TABLES
from placelake.sinks.target import Target


def rebuild_served_tables(store: Store, pages: DataFrame, target: Target) -> None:
    """Publish the catalogue, then load every dataset and sync the facts. Rerun to complete an interrupted rebuild.

    The dataset load and the fact sync write to different tables, so they run concurrently.
    """
    load_catalogue(store.catalogue, store.specification, target)
    dataset_load_task = partial(
        load_datasets,
        store.snapshots,
        store.specification,
        target,
        store.complex_datasets,
    )
    run_concurrently(
        target.spark, [dataset_load_task, partial(sync_facts, pages, target)]
    )


def count_served_rows(target: Target) -> DataFrame:
    """Count the rows of each table, grouped by dataset for tables that are overwritten per dataset.

    For subdivided geometry, count distinct entities instead of rows.
    """
    dataset_tables = {
        "entity": target.entity.read(),
        "old_entity": target.old_entity.read(),
        "entity_subdivided": target.entity_subdivided.read()
        .select("dataset", "entity")
        .distinct(),
    }
    global_tables = {
        name: target.swapped_table(name).read() for name in LOADED_CATALOGUE_TABLES
    }
    global_tables["fact"] = target.fact.read()
    item_count = F.count("*").alias("item_count")
    counts = {
        name: df.groupBy("dataset").agg(item_count)
        for name, df in dataset_tables.items()
    }
    counts |= {
        name: df.agg(F.lit("").alias("dataset"), item_count)
        for name, df in global_tables.items()
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items()
    )
