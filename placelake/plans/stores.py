"""Storage backends for the snapshots referenced by put events: consolidated tables or SQLite files."""

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from placelake.operators.catalogue import Catalogue
from placelake.operators.decisions import COMPLETE, check_editions, with_edition_counts
from placelake.operators.editions import Snapshots
from placelake.plans.snapshot_files import count_snapshot_rows, read_snapshot_files
from placelake.runtime import broadcast_if_small, create_local_dataframe
from placelake.schemas import (
    CATALOGUE_SOURCE,
    COMPLEX_DATASETS,
    EDITION_KEY,
    table_schema,
)
from placelake.sources.parquet import read_catalogue, read_snapshots, read_table
from placelake.sources.sqlite import read_catalogue_snapshot

_FILE_SIZES = table_schema(
    [*EDITION_KEY, "stored_rows"], edition=IntegerType(), stored_rows=LongType()
)


@dataclass(frozen=True)
class Store:
    """Consolidated snapshot tables and their load configuration. Each event carries the status of its two exports."""

    snapshots: Snapshots
    catalogue: Catalogue
    specification: DataFrame
    catalogue_source: str = CATALOGUE_SOURCE
    complex_datasets: Collection[str] = COMPLEX_DATASETS

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Store":
        """Create a store from a folder of Parquet input tables."""
        specification = read_table(spark, folder, "spec_dataset")
        return cls(
            read_snapshots(spark, folder), read_catalogue(spark, folder), specification
        )

    def read(self, editions: DataFrame) -> Snapshots:
        """Return the unfiltered snapshot tables, which include the rows of the requested editions."""
        return self.snapshots

    def check(self, editions: DataFrame) -> DataFrame:
        """Run :func:`check_editions` on the requested editions that exist in the store."""
        keys_df = broadcast_if_small(editions)
        return check_editions(
            Snapshots(
                *(
                    table.join(keys_df, EDITION_KEY, "left_semi")
                    for table in self.snapshots
                )
            )
        )

    def describe(self, requests: DataFrame, check_results: DataFrame) -> DataFrame:
        """Enrich the requests with the columns required by :func:`decide_loads`."""
        return with_edition_counts(requests, check_results)


@dataclass(frozen=True)
class FileStore:
    """A mounted folder with one ``edition=N/NAME.sqlite3`` file per dataset edition (``NAME`` is percent-encoded) and
    the catalogue file at the root. An event fails if its file is missing or unreadable.
    """

    folder: str
    specification: DataFrame
    catalogue_source: str = CATALOGUE_SOURCE
    complex_datasets: Collection[str] = COMPLEX_DATASETS

    @property
    def catalogue(self) -> Catalogue:
        return read_catalogue_snapshot(
            self.specification.sparkSession,
            f"{self.folder}/{self.catalogue_source}.sqlite3",
        )

    def _paths(self, editions: DataFrame) -> list[str]:
        edition_keys = editions.select(EDITION_KEY).dropna().distinct().collect()
        return [
            f"{self.folder}/edition={edition}/{quote(snapshot, '')}.sqlite3"
            for snapshot, edition in edition_keys
        ]

    def read(self, editions: DataFrame) -> Snapshots:
        return read_snapshot_files(editions.sparkSession, self._paths(editions))

    def check(self, editions: DataFrame) -> DataFrame:
        """Return :func:`check_editions` results for the requested editions whose files are fully readable."""
        spark = editions.sparkSession
        paths = self._paths(editions)
        source_counts = count_snapshot_rows(spark, paths)
        totals = [
            (*key, sum(counts.values()))
            for key, counts in source_counts.items()
            if None not in counts.values()
        ]
        check_results = check_editions(
            read_snapshot_files(spark, paths, skip_unreadable=True)
        )
        counts_df = with_edition_counts(
            create_local_dataframe(spark, totals, _FILE_SIZES), check_results
        )
        return counts_df.filter("entity_rows + old_entity_rows = stored_rows").drop(
            "stored_rows"
        )

    def describe(self, requests: DataFrame, check_results: DataFrame) -> DataFrame:
        enriched_df = with_edition_counts(
            requests, check_results.withColumn("files", F.lit(1))
        )
        return enriched_df.withColumns(
            {
                f"{name}_extract": F.when(F.col("files") > 0, COMPLETE)
                for name in Snapshots._fields
            }
        )
