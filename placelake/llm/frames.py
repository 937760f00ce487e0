"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.runtime import session_settings

WORD = r"[^\x20\x09-\x0D]+"
_SMALL_FILE_BYTES_PER_CORE = 3 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def valid_text(column: str = "text") -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key(*extra_cols: str) -> Column:
    """Build a join key that includes a text hash, so it identifies the text even if ``doc_id`` is null or reused."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty()).alias("digest"), *extra_cols
    )


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in temp_cols.items())
    )


def unpack(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`pack` and append the ``results`` columns, replacing any input columns of the same name."""
    results = results or {}
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        *(col.alias(name) for name, col in results.items())
    )


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` reads one file too small for Spark to split. Otherwise return it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < cores * _SMALL_FILE_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small and len(df.inputFiles()) == 1 else df


def bounded_sample(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of at most ``max_rows`` rows, shuffling only about twice that many."""
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), id_column), 1)
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return df.filter(id_hash / 2.0**63 <= fraction).orderBy(id_hash).limit(max_rows)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write. Downstream steps read the written output instead."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
