"""Incrementally aggregate collection attempts per dataset from the log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from placelake.functions.text import null_if_blank
from placelake.operators.catalogue import (
    Catalogue,
    dataset_endpoints,
    endpoint_attempts,
    filter_known_datasets,
)
from placelake.runtime import materialize
from placelake.schemas import table_schema
from placelake.sinks.tables import SwappedTable
from placelake.sinks.target import Target
from placelake.streaming.batches import start_micro_batch_query

_ATTEMPTS_SCHEMA = table_schema(
    ["dataset", "attempts", "last_collection_attempt"], attempts=LongType()
)


def attempts_table(target: Target) -> SwappedTable:
    return target.swapped_table("collection_attempt", _ATTEMPTS_SCHEMA)


def stream_collection_attempts(
    log: DataFrame,
    catalogue: Catalogue,
    target: Target,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch to the running totals in ``collection_attempt``, which has one row per dataset.

    Each batch is aggregated by endpoint before the join to the dataset-endpoint mapping. The batch ID
    is committed with the totals to detect replays, so the checkpoint and the table must be kept or
    reset together.
    """
    endpoint_mapping = filter_known_datasets(dataset_endpoints(catalogue), catalogue)
    collected_endpoints = catalogue.resource_endpoint.select("endpoint").distinct()
    endpoint_mapping = materialize(
        endpoint_mapping.join(collected_endpoints, "endpoint"), "endpoints"
    )
    table = attempts_table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.note("batch_id"):
            return
        increments = (
            endpoint_attempts(batch_df)
            .join(endpoint_mapping, "endpoint")
            .select("dataset", "attempts", "last_attempt")
        )
        by_dataset = increments.union(table.read()).groupBy("dataset")
        totals = by_dataset.agg(F.sum("attempts"), null_if_blank(F.max("last_attempt")))
        table.replace(totals.toDF(*_ATTEMPTS_SCHEMA.names), {"batch_id": batch_id})

    return start_micro_batch_query(log, process_batch, checkpoint, every)
