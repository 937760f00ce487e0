"""Determine which datasets can be served according to the external specification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions.text import has_text
from placelake.operators.editions import Snapshots
from placelake.runtime import broadcast_if_small
from placelake.schemas import COMBINED_SNAPSHOT


def valid_datasets(specification: DataFrame) -> DataFrame:
    """Return datasets that belong to a collection. All others are considered withdrawn."""
    return specification.filter(has_text("collection")).select("dataset", "collection")


def loadable_snapshots(specification: DataFrame) -> DataFrame:
    """Return the distinct ``snapshot`` names eligible for a dataset load, with a broadcast hint if small."""
    datasets = valid_datasets(specification).filter(
        F.col("dataset") != COMBINED_SNAPSHOT
    )
    return broadcast_if_small(
        datasets.select(F.col("dataset").alias("snapshot")).distinct()
    )


def filter_loadable_snapshots(
    snapshots: Snapshots, specification: DataFrame
) -> Snapshots:
    """Keep only the snapshots that the specification allows to be loaded."""
    loadable = loadable_snapshots(specification)
    return Snapshots(
        *(table.join(loadable, "snapshot", "left_semi") for table in snapshots)
    )


def stale_entities(entities: DataFrame, specification: DataFrame) -> DataFrame:
    """Return rows whose dataset is withdrawn or unknown. Rows with a null dataset are not considered stale."""
    datasets = broadcast_if_small(valid_datasets(specification).select("dataset"))
    return entities.filter(F.col("dataset").isNotNull()).join(
        datasets, "dataset", "left_anti"
    )
