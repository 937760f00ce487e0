"""Three write strategies for serving tables, backed by managed Parquet tables in the Spark catalog.

All changes go through catalog statements, so Spark manages the files. Each table supports only one writer at a time.
"""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelake.functions.text import is_one_of
from placelake.operators.normalise import align_columns_by_name
from placelake.operators.upsert import (
    ALL_SUPPLIED,
    drop_superseded,
    running_state,
    running_state_sql,
)
from placelake.runtime import create_local_dataframe, parallel_small_file_writes

_SAFE_NAME_PATTERN = "[a-z][a-z0-9-]{0,99}"
_NULL_DATASET_PARTITION = "0-none"
_COMPACTION_RATIO = 0.25


class _CatalogTable:
    def __init__(
        self, spark: SparkSession, database: str, table: str, schema: StructType
    ):
        self.spark = spark
        self.database = database
        self.table = table
        self.schema = schema
        self.name = f"{database}.{table}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.spark.table(self.name)
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def _definition(self) -> str:
        return self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _format_table_properties(properties: Mapping[str, int]) -> str:
    return (
        "TBLPROPERTIES ("
        + ", ".join(
            f"'note.{key}' = '{int(value)}'" for key, value in properties.items()
        )
        + ")"
    )


def _partition_value(dataset: str) -> str:
    return (
        dataset
        if re.fullmatch(_SAFE_NAME_PATTERN, dataset)
        else "0-" + hashlib.sha256(dataset.encode()).hexdigest()
    )


def _partition_column() -> Column:
    name = F.col("dataset")
    hashed = F.concat(F.lit("0-"), F.sha2(name, 256))
    return (
        F.when(name.isNull(), _NULL_DATASET_PARTITION)
        .when(name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), name)
        .otherwise(hashed)
    )


class DatasetTable(_CatalogTable):
    """A table that uses dynamic partition overwrite to replace a dataset without reading or rewriting the others.

    The partition column, ``dataset_partition``, holds the dataset name, or its hash if the name is
    unsafe as a directory name, for example because of uppercase letters or a trailing space.
    """

    def _partitions(self) -> set[str]:
        if not self.exists():
            return set()
        return {
            spec.partition("=")[2]
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def holds_datasets(self) -> bool:
        return bool(self._partitions() - {_NULL_DATASET_PARTITION})

    def _drop(self, partitions: set[str]) -> None:
        if partitions:
            specs = ", ".join(
                f"PARTITION (dataset_partition = '{value}')"
                for value in sorted(partitions)
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def read(self, datasets: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given datasets."""
        df = super().read()
        if datasets is not None and self.exists():
            df = df.filter(
                is_one_of("dataset_partition", map(_partition_value, datasets))
            )
        return df.drop("dataset_partition")

    def overwrite(self, df: DataFrame, clustered: bool = False) -> tuple[set[str], int]:
        """Overwrite the datasets present in ``df`` and return the written partitions and row count.

        Nothing is committed unless every task succeeds. Large datasets are written by multiple tasks. Unless already
        ``clustered`` by dataset, rows are shuffled by it so that each task does not write a file for every dataset.
        """
        # Set partitionOverwriteMode on the table because insertInto ignores it as a writer option.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}, dataset_partition STRING) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (dataset_partition)"
        )
        write_metrics = Observation()
        aligned_df = align_columns_by_name(df, self.schema).withColumn(
            "dataset_partition", _partition_column()
        )
        observed_df = (
            aligned_df
            if clustered
            else aligned_df.hint("rebalance", "dataset_partition")
        ).observe(
            write_metrics,
            F.collect_set("dataset_partition").alias("partitions"),
            F.count("*").alias("rows"),
        )
        with parallel_small_file_writes(df.sparkSession):
            observed_df.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)
        return set(write_metrics.get["partitions"]), write_metrics.get["rows"]

    def replace(
        self, df: DataFrame, datasets: Collection[str], clustered: bool = False
    ) -> int:
        """Replace ``datasets`` with their rows in ``df``, dropping those with none. Return the inserted row count."""
        if not datasets:
            return 0
        written_partitions, row_count = self.overwrite(
            df.filter(is_one_of("dataset", datasets)), clustered or len(datasets) == 1
        )
        self._drop(set(map(_partition_value, datasets)) - written_partitions)
        return row_count

    def delete(self, datasets: Collection[str]) -> None:
        """Delete the given datasets if they exist."""
        self._drop(self._partitions() & set(map(_partition_value, datasets)))

    def retain(self, datasets: Collection[str]) -> None:
        """Delete all datasets except the given ones. Rows with a null dataset are kept."""
        self._drop(
            self._partitions()
            - {*map(_partition_value, datasets), _NULL_DATASET_PARTITION}
        )


class SwappedTable(_CatalogTable):
    """A full-refresh table, exposed as a view that is swapped to a new backing table once that is fully written."""

    def __init__(
        self, spark: SparkSession, database: str, table: str, schema: StructType
    ):
        super().__init__(spark, database, table, schema)
        self._copy_prefix = f"{table}__copy_"

    def _current_copy(self) -> str:
        return f"{self.database}.{re.search(self._copy_prefix + '[0-9a-f]+', self._definition())[0]}"

    def note(self, key: str) -> int | None:
        """Return the integer property ``note.<key>`` of the current backing table, or None if it is not set."""
        if not self.exists():
            return None
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._current_copy()}").collect()
        )
        return int(properties[f"note.{key}"]) if f"note.{key}" in properties else None

    def annotate(self, properties: Mapping[str, int]) -> None:
        """Set ``note.<key>`` properties on the current backing table."""
        self.spark.sql(
            f"ALTER TABLE {self._current_copy()} SET {_format_table_properties(properties)}"
        )

    def replace(
        self, df: DataFrame, properties: Mapping[str, int] | None = None
    ) -> None:
        """Atomically replace the table's contents with ``df``, which may be derived from the table itself.

        A failed write leaves the table unchanged. An existing table keeps its schema.
        """
        exists = self.exists()
        schema = self.read().schema if exists else self.schema
        new_table = f"{self.database}.{self._copy_prefix}{uuid.uuid4().hex[:16]}"
        self.spark.sql(
            f"CREATE TABLE {new_table} ({schema.toDDL()}) USING parquet {_format_table_properties(properties) if properties else ''}"
        )
        try:
            align_columns_by_name(df, schema).write.insertInto(new_table)
        except Exception:
            self.spark.sql(f"DROP TABLE {new_table}")
            raise
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {self.name} AS SELECT * FROM {new_table}"
        )
        for backing_table in self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{self._copy_prefix}*'"
        ).collect():
            if not new_table.endswith(backing_table.tableName):
                self.spark.sql(f"DROP TABLE {self.database}.{backing_table.tableName}")

    def append(self, df: DataFrame) -> None:
        """Append rows to the current backing table, creating it if needed."""
        if self.exists():
            backing_table = self._current_copy()
            align_columns_by_name(df, self.schema).write.insertInto(backing_table)
            self.spark.catalog.refreshTable(backing_table)
        else:
            self.replace(df)


@dataclass
class _RunManifest:
    """The row count of each ``live`` run, oldest first, and the compaction timestamp of each ``retired`` run."""

    buckets: int
    live: dict[str, int] = field(default_factory=dict)
    retired: dict[str, float] = field(default_factory=dict)

    def worth_merging(self) -> list[str]:
        """Select runs to compact: the newest two, then older ones until one is much larger than the total so far."""
        remaining, selected = list(self.live), []
        while remaining and (
            len(selected) < 2
            or sum(map(self.live.get, selected))
            >= _COMPACTION_RATIO * self.live[remaining[-1]]
        ):
            selected.append(remaining.pop())
        return selected


class KeyedTable(_CatalogTable):
    """A merge-on-read table that is upserted by key, with write cost proportional to batch size, not table size.

    Each batch (see :mod:`placelake.operators.upsert`) is written as a *run*, a partition of ``<table>_changes``. The
    table is a view of each key's latest state across the live runs, and altering that view commits the write. Runs are
    bucketed by key, so reads need no shuffle, and a single run is a plain scan. Once ``max_runs`` is exceeded, small
    runs are compacted together; a large run is included only when they reach a quarter of its row count. Compacted
    runs are retained for ``grace_seconds`` so that in-flight queries can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int,
        max_runs: int = 16,
        grace_seconds: float = 3600,
    ):
        super().__init__(spark, database, table, schema)
        self.key = list(key)
        self._buckets = buckets
        self._max_runs = max_runs
        self._grace_seconds = grace_seconds
        self._log = f"{self.name}_changes"
        self._values = [name for name in schema.names if name not in key]

    def _runs(self) -> _RunManifest:
        if not self.exists():
            return _RunManifest(self._buckets)
        return _RunManifest(
            **json.loads(re.search(r"/\* (.*) \*/", self._definition())[1])
        )

    def _changes_sql(self, run_ids: Collection[str]) -> str:
        return f"(SELECT * FROM {self._log} WHERE run IN ({', '.join(map(repr, run_ids or ['none']))}))"

    def changes(self) -> DataFrame:
        """Return the change records in the live runs, which include the latest change for every key."""
        return self.spark.sql(self._changes_sql(self._runs().live))

    def _write_run(self, changes_df: DataFrame, manifest: _RunManifest) -> None:
        run_id = f"r{uuid.uuid4().hex[:16]}"
        write_metrics = Observation()
        bucketed_df = drop_superseded(changes_df, self.key).repartition(
            manifest.buckets, *self.key
        )
        run_df = running_state(bucketed_df, self.key, self._values).withColumn(
            "run", F.lit(run_id)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log} ({run_df.schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY (run) CLUSTERED BY ({_quote_identifiers(self.key)}) INTO {manifest.buckets} BUCKETS"
        )
        if self.spark.table(self._log).columns != run_df.columns:
            raise ValueError(
                f"{self.name} was made with other columns than {', '.join(self.schema.names)}"
            )
        run_df.observe(write_metrics, F.count("*").alias("rows")).write.insertInto(
            self._log
        )
        self.spark.catalog.refreshTable(self._log)
        if write_metrics.get["rows"]:
            manifest.live[run_id] = write_metrics.get["rows"]

    def _publish(self, manifest: _RunManifest) -> None:
        changes_sql = self._changes_sql(manifest.live)
        state_sql = (
            changes_sql
            if len(manifest.live) < 2
            else f"({running_state_sql(changes_sql, self.key, self._values)})"
        )
        query = f"SELECT {_quote_identifiers(self.key + self._values)} /* {json.dumps(asdict(manifest))} */ FROM {state_sql} WHERE is_last"
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.name} AS {query}"
        )

    def _merge(self, manifest: _RunManifest, run_ids: list[str]) -> None:
        self._write_run(self.spark.sql(self._changes_sql(run_ids)), manifest)
        now = time.time()
        retired = manifest.retired | dict.fromkeys(run_ids, now)
        manifest.live = {
            run_id: row_count
            for run_id, row_count in manifest.live.items()
            if run_id not in run_ids
        }
        manifest.retired = {
            run_id: retired_at
            for run_id, retired_at in retired.items()
            if now - retired_at < self._grace_seconds
        }
        self._publish(manifest)
        if expired_specs := ", ".join(
            f"PARTITION (run = '{run_id}')"
            for run_id in retired.keys() - manifest.retired
        ):
            self.spark.sql(f"ALTER TABLE {self._log} DROP IF EXISTS {expired_specs}")

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert a batch of changes. The operation is atomic and idempotent."""
        manifest = self._runs()
        self._write_run(
            changes_df.select(*self.schema.names, "supplied", "version"), manifest
        )
        self._publish(manifest)
        if len(manifest.live) > self._max_runs:
            self._merge(manifest, manifest.worth_merging())

    def compact(self) -> None:
        """Compact all runs into one to optimise the table for a read-heavy workload."""
        if len((manifest := self._runs()).live) > 1:
            self._merge(manifest, list(manifest.live))

    def put(self, df: DataFrame, version: int = 0) -> None:
        """Upsert full rows, keeping the highest version for each key."""
        metadata_columns = {
            "supplied": F.lit(ALL_SUPPLIED).cast("long"),
            "version": F.lit(version).cast("long"),
        }
        self.upsert(df.withColumns(metadata_columns))
