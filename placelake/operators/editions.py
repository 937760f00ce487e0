"""Filter rows by snapshot and edition. Each edition is a full copy of its snapshot; higher editions are newer."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.functions.text import is_one_of
from placelake.runtime import broadcast_if_small, union_all
from placelake.schemas import EDITION_KEY


class Snapshots(NamedTuple):
    """The two dataset tables, each unioned across snapshots, with ``snapshot`` and ``edition`` columns."""

    entity: DataFrame
    old_entity: DataFrame


def matches_snapshot_dataset() -> Column:
    return F.col("dataset").eqNullSafe(F.col("snapshot"))


def filter_own_dataset(entities: DataFrame) -> DataFrame:
    """Keep rows whose ``dataset`` matches their ``snapshot``, so a snapshot cannot write to another dataset."""
    return entities.filter(matches_snapshot_dataset())


def latest_editions(df: DataFrame, max_listed: int = 1000) -> DataFrame:
    """Keep each snapshot's latest edition using predicate pushdown, or a semi join above ``max_listed`` snapshots."""
    max_editions = df.groupBy("snapshot").agg(F.max("edition").alias("edition"))
    edition_rows = max_editions.limit(max_listed + 1).collect()
    if len(edition_rows) > max_listed:
        return df.join(broadcast_if_small(max_editions), EDITION_KEY, "left_semi")
    return df.filter(edition_filter(dict(edition_rows)))


def current_rows(entities: DataFrame) -> DataFrame:
    """Return the rows in each snapshot's latest edition that belong to that snapshot's dataset."""
    return filter_own_dataset(latest_editions(entities))


def edition_sequence(*tables: DataFrame) -> DataFrame:
    """Return the distinct snapshot editions across ``tables``, with ``previous_edition`` and ``next_edition``."""
    editions = union_all(table.select(EDITION_KEY) for table in tables).distinct()
    window = Window.partitionBy("snapshot").orderBy("edition")
    return broadcast_if_small(
        editions.withColumns(
            {
                "previous_edition": F.lag("edition").over(window),
                "next_edition": F.lead("edition").over(window),
            }
        )
    )


def edition_filter(edition_by_snapshot: Mapping[str, int | None]) -> Column:
    """Build a predicate for one edition per snapshot that can be pushed down to the Parquet scan."""
    snapshots = defaultdict(list)
    for snapshot, edition in edition_by_snapshot.items():
        if edition is not None:
            snapshots[edition].append(snapshot)
    return _any_of(
        [
            (F.col("edition") == key) & is_one_of("snapshot", names)
            for key, names in snapshots.items()
        ]
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
