"""Execution helpers shared by all jobs: scratch space, size-checked broadcasts and skew-safe joins."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 << 20
_MAX_PARTITIONS = 1 << 24
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_stable_partition_count(spark: SparkSession) -> int:
    """Return a partition count for layouts that outlive the job, such as buckets and streaming state.

    A cluster may have few cores during startup, so on a cluster the count is at least the number of shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named scratch folder under the shared folder.

    It is deleted when the enclosing :func:`short_lived_scratch` block exits, or on application exit if there is none.
    """
    folder = f"{get_shared_folder(spark)}/placelake-{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    if stack := _cleanup_stack.get():
        stack.callback(filesystem.delete, path, True)
    else:
        filesystem.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created within the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_in_buckets(
    df: DataFrame, label: str, key: str, buckets: int
) -> list[DataFrame]:
    """Like :func:`materialize`, but hash-partition by ``key`` into ``buckets`` independently readable DataFrames."""
    folder = create_scratch_folder(df.sparkSession, label)
    bucketed = df.withColumn("step", hash_bucket(key, buckets))
    bucketed.write.mode("append").partitionBy("step").parquet(folder)
    materialized = df.sparkSession.read.schema(bucketed.schema).parquet(folder)
    return [
        materialized.where(F.col("step") == bucket).drop("step")
        for bucket in range(buckets)
    ]


def hash_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def materialize_and_count(
    df: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``condition`` during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return materialized, observation.get["rows"]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame of job metadata, such as a file list.

    The data is sent as Arrow, so it has a known size and needs no Python workers.
    """
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if it is within the size limits; otherwise fall back to a shuffle join.

    Spark estimates an aggregate's size from its input, so without this, joining to a few hundred
    editions would shuffle the whole entity table.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > BROADCAST_MAX_BYTES:
        return _reset_output_partitioning(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition across tasks only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A lookup that was just
    aggregated on the join key would silently disable this optimization, so both conditions are enforced here.
    """
    return _reset_output_partitioning(
        df.join(_reset_output_partitioning(lookup), on, how)
    )


def _reset_output_partitioning(df: DataFrame) -> DataFrame:
    """Make the planner treat the partitioning as unknown. Coalescing to a higher partition count moves no data."""
    return df.coalesce(_MAX_PARTITIONS)


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before CPU-heavy work. Large scans are left unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < 2 * cores else scan


def is_clustered(scan: DataFrame, column: str) -> bool:
    """Check whether a scan's partitions are clustered by ``column``, as they are when the input is sorted by it."""
    pairs = scan.select(
        F.spark_partition_id().alias("task"), F.col(column).alias("value")
    ).distinct()
    n_pairs, n_tasks, n_values = pairs.agg(
        F.count("*"), F.count_distinct("task"), F.count_distinct("value")
    ).first()
    return n_pairs <= 2 * (n_tasks + n_values)


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, preventing predicate pushdown from duplicating its expression."""
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, without overriding any that the user has set."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the user has configured a size.

    The setting is kept for the whole session because Spark reads it at execution time, not when the query is defined.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def parallel_small_file_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep a small partitioned write parallel across all cores, since file creation costs more than the data volume."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and wait for all. Return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
