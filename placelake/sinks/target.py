"""The serving tables of one service, stored as a database in the Spark catalog."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from placelake import schemas
from placelake.runtime import get_stable_partition_count, create_scratch_folder
from placelake.sinks.tables import DatasetTable, KeyedTable, SwappedTable


class Target:
    """The database that jobs write to. Tables are created on first write.

    ``buckets`` is the number of hash buckets for upserted tables; aim for 1-2 GB per bucket.
    An existing table keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.database = database.lower()
        self.buckets = buckets or get_stable_partition_count(spark)
        location_clause = (
            " LOCATION '{}'".format(re.sub(r"['\\]", r"\\\g<0>", location))
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}")
        self.entity = self.dataset_table("entity")
        self.old_entity = self.dataset_table("old_entity")
        self.entity_subdivided = self.dataset_table("entity_subdivided")
        self.fact = self.fact_table()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Target":
        """Create an empty target in scratch space for trial runs."""
        return cls(
            spark,
            f"trial_{uuid.uuid4().hex[:16]}",
            create_scratch_folder(spark, "target"),
        )

    def dataset_table(
        self, name: str, schema: StructType | None = None
    ) -> DatasetTable:
        return DatasetTable(
            self.spark, self.database, name, schema or schemas.DATASET_TABLES[name]
        )

    def swapped_table(
        self, name: str, schema: StructType | None = None
    ) -> SwappedTable:
        return SwappedTable(
            self.spark, self.database, name, schema or schemas.CATALOGUE_TABLES[name]
        )

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.database, name, schema, key, self.buckets)

    def fact_table(self, columns: Sequence[str] = schemas.FACT_COLUMNS) -> KeyedTable:
        return self.keyed_table("fact", schemas.table_schema(columns), ["fact"])
