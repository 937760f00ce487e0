"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placelake.runtime import (
    get_stable_partition_count,
    session_settings,
    short_lived_scratch,
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_micro_batch_query(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

    A micro-batch may be replayed after a restart, so ``batch_handler`` must be idempotent. Unless the
    session overrides the provider, state is stored in RocksDB so it is not limited by executor memory.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            batch_handler(batch_df, batch_id)

    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            get_stable_partition_count(stream.sparkSession)
        ),
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, settings):
        return writer.option("checkpointLocation", checkpoint).start()
