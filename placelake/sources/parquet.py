"""Read the raw inputs from a folder containing one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake import schemas
from placelake.operators.catalogue import Catalogue
from placelake.operators.editions import Snapshots
from placelake.sources.files import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read the table as a stream, passing ``options`` such as ``maxFilesPerTrigger`` to the file source."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    pattern = f"{escape_glob(folder)}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(schemas.INPUTS[name])
        .options(**options)
        .parquet(pattern)
    )


def read_snapshots(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(
        read_table(spark, folder, "snapshot_entity"),
        read_table(spark, folder, "snapshot_old_entity"),
    )


def read_registers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Split ``cat_register`` into the four small registers, renaming each key column to its register's name."""
    registers_df = read_table(spark, folder, "cat_register")
    return {
        name: registers_df.filter(F.col("register_name") == name).withColumnRenamed(
            "code", name
        )
        for name in schemas.REGISTER_COLUMNS
    }


def read_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    names = ("dataset", "source", "source_dataset", "resource", "log", "lookup")
    tables = {name: read_table(spark, folder, f"cat_{name}") for name in names}
    resource_endpoint_df = tables["resource"].select(
        "resource", *schemas.DATES, F.explode("endpoints").alias("endpoint")
    )
    return Catalogue(
        **tables,
        resource_endpoint=resource_endpoint_df,
        registers=read_registers(spark, folder),
    )
