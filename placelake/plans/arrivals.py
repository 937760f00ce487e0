"""Loader entry points for S3 put events: a single object ARN or a backlog of events."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

from placelake.operators.arrivals import parse_arrivals, route_arrivals
from placelake.operators.decisions import (
    EDITION_COUNTS,
    check_editions,
    decide_loads,
    guard_empty_extract,
    last_effective_loads,
    with_edition_counts,
)
from placelake.operators.editions import Snapshots
from placelake.plans.catalogue_load import (
    load_catalogue,
    prune_datasets,
    refresh_tables,
)
from placelake.plans.dataset_load import LoadError, apply_loads, raise_on_failure
from placelake.plans.snapshot_files import load_snapshot_files
from placelake.plans.stores import FileStore, Store
from placelake.runtime import (
    create_local_dataframe,
    run_concurrently,
    create_scratch_folder,
    short_lived_scratch,
    materialize,
    materialize_and_count,
)
from placelake.schemas import CATALOGUE_SOURCE, EDITION_KEY, table_schema
from placelake.sinks.tables import SwappedTable
from placelake.sinks.target import Target
from placelake.sources.specification import scan_specification
from placelake.sources.sqlite import read_catalogue_snapshot

logger = logging.getLogger(__name__)

_EVENT_ORDER_SCHEMA = table_schema(
    ["event_time", "event_id"], event_time=TimestampType(), event_id=LongType()
)
_APPLIED_KEY = ["table_name", "snapshot"]
_APPLIED_SCHEMA = table_schema(
    [*_APPLIED_KEY, "position", "edition"],
    position=_EVENT_ORDER_SCHEMA,
    edition=IntegerType(),
)
_CHECKED_SCHEMA = table_schema(
    [*EDITION_KEY, *EDITION_COUNTS],
    edition=IntegerType(),
    **dict.fromkeys(EDITION_COUNTS, LongType()),
)


@dataclass(frozen=True)
class ArrivalReport:
    """``outcomes`` has one row per distinct event, with its ``source``, ``route``, ``outcome`` and ``rows_loaded``."""

    outcomes: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome").isin("rejected", "failed"))

    def raise_on_failure(self) -> None:
        if failure_count := self.failures.count():
            raise LoadError(f"{failure_count} events were rejected or failed")


def _as_requests(routed_events: DataFrame) -> DataFrame:
    return routed_events.withColumn(
        "snapshot", F.when(F.col("route") == "dataset", F.col("source"))
    )


def classify_extracts(
    events: DataFrame, snapshots: Snapshots, specification: DataFrame
) -> DataFrame:
    """Determine the load action per dataset event and table, based only on the state of that table's extract."""
    requests = _as_requests(route_arrivals(events, specification)).filter(
        F.col("route") == "dataset"
    )
    row_counts = check_editions(snapshots).select(
        *EDITION_KEY, *(f"{table}_rows" for table in Snapshots._fields)
    )
    table_actions = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.col("source"),
            F.col(f"{table}_rows").alias("source_rows"),
            guard_empty_extract(
                F.col(f"{table}_extract"), F.col(f"{table}_rows")
            ).alias("action"),
        )
        for table in Snapshots._fields
    ]
    requests_with_counts = with_edition_counts(
        requests.drop("object_arn").distinct(), row_counts
    )
    return requests_with_counts.select("event_id", F.inline(F.array(table_actions)))


def applied_table(target: Target) -> SwappedTable:
    """Return the state table holding the last applied event ``position`` for each dataset table and the catalogue."""
    return target.swapped_table("applied_arrival", _APPLIED_SCHEMA)


def _checked_editions(
    requests: DataFrame, store: Store | FileStore, target: Target
) -> DataFrame:
    """Validate requested editions missing from ``checked_edition`` and return the updated table. Editions are
    immutable, so each is validated only once, regardless of how many put events refer to it.
    """
    table = target.swapped_table("checked_edition", _CHECKED_SCHEMA)
    editions = requests.select(EDITION_KEY).dropna().distinct()
    unchecked, count = materialize_and_count(
        editions.join(table.read(), EDITION_KEY, "left_anti"), "editions", F.lit(True)
    )
    if count:
        table.replace(table.read().unionByName(store.check(unchecked)))
    return table.read()


def _get_pending_loads(decisions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest effective load for each dataset table and the catalogue, if newer than the last applied."""
    is_catalogue = F.col("route") == "catalogue"
    refreshes = decisions.filter(is_catalogue).groupBy(
        F.col("route").alias("table_name"), F.col("source").alias("snapshot")
    )
    loads = last_effective_loads(
        decisions.filter(F.col("route") == "dataset"), _EVENT_ORDER_SCHEMA.names
    ).unionByName(
        refreshes.agg(F.max(F.struct(*_EVENT_ORDER_SCHEMA.names)).alias("position")),
        allowMissingColumns=True,
    )
    joined = loads.join(
        applied.select(*_APPLIED_KEY, F.col("position").alias("applied")),
        _APPLIED_KEY,
        "left",
    )
    return joined.filter(
        F.col("applied").isNull() | (F.col("position") > F.col("applied"))
    ).drop("applied")


def _apply_pending_loads(
    decisions: DataFrame, store: Store | FileStore, target: Target
) -> bool:
    """Run pending loads and record the successful ones in ``applied_arrival``. Return whether the catalogue failed."""
    applied = applied_table(target)
    is_catalogue = F.col("table_name") == "catalogue"
    errors = []
    pending, refresh_count = materialize_and_count(
        _get_pending_loads(decisions, applied.read()), "loads", is_catalogue
    )

    def load_datasets() -> None:
        loads = pending.filter(~is_catalogue)
        apply_loads(
            loads,
            store.read(loads),
            target,
            store.complex_datasets,
            isinstance(store, FileStore),
        )

    def run_catalogue_step(step: Callable[[], None]) -> None:
        try:
            if refresh_count and not errors:
                step()
        except Exception as error:
            logger.error("the catalogue load failed, and its events with it: %s", error)
            errors.append(error)

    run_concurrently(
        target.spark,
        [
            load_datasets,
            partial(
                run_catalogue_step, lambda: refresh_tables(store.catalogue, target)
            ),
        ],
    )
    run_catalogue_step(partial(prune_datasets, target.entity, store.specification))
    completed = pending.filter(~is_catalogue) if errors else pending
    applied.replace(
        applied.read().join(completed, _APPLIED_KEY, "left_anti").unionByName(completed)
    )
    return bool(errors)


def run_arrivals(
    events: DataFrame, store: Store | FileStore, target: Target
) -> ArrivalReport:
    """Apply events to the target as if processed sequentially by time and then id, and report each outcome.

    Only the latest effective load for each dataset and the catalogue is written, and only if a previous run has not
    applied a newer event. Backlogs may therefore overlap, be replayed or arrive out of order. If the catalogue load
    fails, its events are reported as failed and pruning is skipped, but the datasets are still loaded.
    """
    requests = _as_requests(
        route_arrivals(events, store.specification, store.catalogue_source)
    )
    checked_editions = _checked_editions(requests, store, target)
    decisions = materialize(
        decide_loads(store.describe(requests.distinct(), checked_editions)), "arrivals"
    )
    catalogue_failed = _apply_pending_loads(decisions, store, target)

    action = F.when(F.col("route") == "dataset", F.col("entity_action"))
    outcome = (
        F.when(action == "replace", "replaced")
        .when(action == "clear", "cleared")
        .when(action == "keep", "kept")
        .when(
            (action == "fail")
            | (F.col("route") == "catalogue") & F.lit(catalogue_failed),
            "failed",
        )
        .otherwise(F.col("route"))
    )
    rows_loaded = F.when(action == "replace", F.col("own_rows")).when(
        action == "clear", 0
    )
    columns = [
        *events.columns,
        "source",
        "route",
        outcome.alias("outcome"),
        rows_loaded.alias("rows_loaded"),
    ]
    return ArrivalReport(decisions.select(columns))


@short_lived_scratch()
def load_object(
    object_arn: str,
    buckets_folder: str,
    specification_folder: str,
    target: Target,
    catalogue_source: str = CATALOGUE_SOURCE,
) -> str:
    """Load the SQLite snapshot for an object ARN from ``<buckets_folder>/<bucket>/<key>`` and return its route.

    Unknown sources are skipped. A malformed ARN or a failed load raises :class:`LoadError`.
    """
    spark = target.spark
    specification = scan_specification(spark, specification_folder)
    event = create_local_dataframe(spark, [(object_arn,)], table_schema(["object_arn"]))
    arrival = parse_arrivals(
        route_arrivals(event, specification, catalogue_source)
    ).first()
    if arrival.route == "rejected" or ".." in arrival.object_key.split("/"):
        raise LoadError(f"{object_arn!r} is not a valid object identifier")
    path = f"{buckets_folder}/{arrival.bucket}/{arrival.object_key}"
    if arrival.route == "catalogue":
        load_catalogue(read_catalogue_snapshot(spark, path), specification, target)
    elif arrival.route == "dataset":
        raise_on_failure(
            load_snapshot_files(
                [path],
                specification_folder,
                target,
                create_scratch_folder(spark, "extracts"),
            )
        )
    logger.info("%s: %s", object_arn, arrival.route)
    return arrival.route
