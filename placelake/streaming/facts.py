"""Upsert facts from a stream of fetched pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from placelake.operators.facts import fact_changes, fact_records, rejected_records
from placelake.plans.fact_sync import rejected_table
from placelake.runtime import run_concurrently, materialize
from placelake.schemas import FACT_COLUMNS, table_schema
from placelake.sinks.tables import KeyedTable
from placelake.sinks.target import Target
from placelake.streaming.batches import start_micro_batch_query

_FETCHED_FACT_SCHEMA = table_schema(
    [*FACT_COLUMNS, "last_fetched_at"], last_fetched_at=TimestampType()
)


def fetched_fact_table(target: Target) -> KeyedTable:
    """Return the table of facts ranked by fetch time. Synced facts rank by pagination order, so are stored separately."""
    return target.keyed_table("fetched_fact", _FETCHED_FACT_SCHEMA, ["fact"])


def upsert_fetched_records(records: DataFrame, target: Target) -> None:
    """Upsert :func:`fact_records` ordered by fetch time, URL and position, so a late page never overwrites a newer value."""
    timestamped_records = records.withColumn("last_fetched_at", F.col("fetched_at"))
    fetched_fact_table(target).upsert(
        fact_changes(timestamped_records, "fetched_at", "url", "row_no")
    )


def stream_fact_upserts(
    pages: DataFrame, target: Target, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of pages, quarantining unparseable pages and records without a key in ``fact_rejected``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records = materialize(
            fact_records(
                batch_df.select("url", "fetched_at", "body"), keep_unreadable=True
            ),
            "records",
        )
        write_rejected = partial(rejected_table(target).put, rejected_records(records))
        run_concurrently(
            target.spark,
            [partial(upsert_fetched_records, records, target), write_rejected],
        )

    return start_micro_batch_query(pages, process_batch, checkpoint, every)
