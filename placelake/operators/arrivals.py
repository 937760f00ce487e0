"""Parse and route S3 put events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.operators.specification import loadable_snapshots
from placelake.schemas import CATALOGUE_SOURCE

# Required prefix of a valid object ARN. Bucket names with dots or underscores are rejected.
_ARN_PREFIX = r"\Aarn:aws:s3:::([0-9A-Za-z-]*)/"


def parse_arrivals(events: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the ``bucket``, ``object_key``, ``file_name`` and ``source`` of a valid ``object_arn``.

    The source is the file name without its last extension.
    """
    arn = F.col("object_arn")
    is_valid = arn.isNotNull() & arn.rlike(_ARN_PREFIX)
    return (
        events.withColumn("is_valid", is_valid)
        .withColumn(
            "bucket", F.when(F.col("is_valid"), F.regexp_extract(arn, _ARN_PREFIX, 1))
        )
        .withColumn(
            "object_key",
            F.when(F.col("is_valid"), F.substr(arn, F.instr(arn, "/") + 1)),
        )
        .withColumn("file_name", F.substring_index("object_key", "/", -1))
        .withColumn("source", F.regexp_replace("file_name", r"\.[^.]*+\z", ""))
    )


def route_arrivals(
    events: DataFrame,
    specification: DataFrame,
    catalogue_source: str = CATALOGUE_SOURCE,
) -> DataFrame:
    """Add each event's ``source`` and ``route`` (rejected, catalogue, dataset or skip). Supports streaming input."""
    loadable = loadable_snapshots(specification)
    route = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col("source") == catalogue_source, "catalogue")
        .when(F.col("snapshot").isNotNull(), "dataset")
        .otherwise("skip")
    )
    joined = parse_arrivals(events).join(
        loadable, F.col("source") == F.col("snapshot"), "left"
    )
    return joined.select(*events.columns, "source", route.alias("route"))


def mark_latest(routed_events: DataFrame) -> DataFrame:
    """Add ``is_latest`` to deduplicated routed events, flagging the latest event per source.

    Uses an aggregation and a join on event id instead of a window, which would send all events for
    a skewed source to a single task.
    """
    latest_events = (
        routed_events.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.max(F.struct("event_time", "event_id"))["event_id"].alias("event_id"))
        .select("event_id", F.lit(True).alias("is_latest"))
    )
    return routed_events.join(latest_events, "event_id", "left").fillna(
        {"is_latest": False}
    )
