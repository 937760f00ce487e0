"""Load snapshots as their put events arrive, and monitor those events."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, TimestampType

from placelake.functions.text import utc_day
from placelake.operators.arrivals import route_arrivals
from placelake.plans.arrivals import run_arrivals
from placelake.plans.stores import FileStore, Store
from placelake.schemas import table_schema
from placelake.sinks.tables import KeyedTable
from placelake.sinks.target import Target
from placelake.streaming.batches import start_micro_batch_query

_FAILURE_SCHEMA = table_schema(
    ["event_id", "event_time", "object_arn", "source", "outcome"],
    event_id=LongType(),
    event_time=TimestampType(),
)
_COUNTS_KEY = ["day", "route", "source"]
_COUNTS_SCHEMA = table_schema(
    [*_COUNTS_KEY, "deliveries", "events"],
    day=DateType(),
    deliveries=LongType(),
    events=LongType(),
)


def failure_table(target: Target) -> KeyedTable:
    return target.keyed_table("arrival_failure", _FAILURE_SCHEMA, ["event_id"])


def _counts_table(target: Target) -> KeyedTable:
    return target.keyed_table("arrival_tally", _COUNTS_SCHEMA, _COUNTS_KEY)


def stream_arrivals(
    events: DataFrame,
    open_store: Callable[[], Store | FileStore],
    target: Target,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update the serving tables, and record rejected and failed events in ``arrival_failure``.

    The store is reopened for each micro-batch to pick up snapshots and specifications added since
    the query started. There is no watermark: a late, duplicate or replayed event of any age is
    superseded by the last event applied to its dataset.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        failure_table(target).put(
            run_arrivals(batch_df, open_store(), target).failures, batch_id
        )

    return start_micro_batch_query(events, process_batch, checkpoint, every)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to avoid hot-key skew, as streaming deduplication has no map-side combine."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def stream_arrival_counts(
    events: DataFrame,
    specification: DataFrame,
    target: Target,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact counts of deliveries and distinct events per day, route and source in ``arrival_tally``.

    Duplicates can arrive months late, so event IDs are retained in the state store indefinitely.
    """
    events_with_day = route_arrivals(events, specification).withColumn(
        "day", utc_day("event_time")
    )
    routed = events_with_day.select("event_id", *_COUNTS_KEY)
    deliveries = routed.withColumn("is_event", F.lit(False))
    locally_deduplicated = routed.mapInArrow(
        _deduplicate_locally, routed.schema.toNullable()
    )
    distinct_events = locally_deduplicated.dropDuplicates(["event_id"]).withColumn(
        "is_event", F.lit(True)
    )
    totals = (
        deliveries.unionByName(distinct_events)
        .groupBy(_COUNTS_KEY)
        .agg(
            F.count_if(~F.col("is_event")).alias("deliveries"),
            F.count_if("is_event").alias("events"),
        )
    )
    return start_micro_batch_query(totals, _counts_table(target).put, checkpoint, every)


def arrival_counts(target: Target) -> DataFrame:
    """Return monitoring counts of deliveries, distinct events and distinct sources per day and route."""
    totals = [F.sum(name).alias(name) for name in ("deliveries", "events")]
    return (
        _counts_table(target)
        .read()
        .groupBy("day", "route")
        .agg(*totals, F.count("source").alias("sources"))
    )
