"""Project source tables into extracts and conform the extracts to typed schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake import schemas
from placelake.operators.normalise import conform_to_schema, force_null_non_key
from placelake.schemas import EDITION_KEY

_LINEAGE_COLUMNS = [*EDITION_KEY, "dataset"]


def filter_exportable(df: DataFrame) -> DataFrame:
    """Exclude the combined snapshot of all datasets, which is neither exported nor loaded."""
    return df.filter(F.col("snapshot") != schemas.COMBINED_SNAPSHOT)


def extract_entity(entities: DataFrame) -> DataFrame:
    """Select the edition key and the 15 entity columns, converting empty non-key strings to null."""
    return force_null_non_key(
        entities.select(*EDITION_KEY, *schemas.ENTITY_COLUMNS), "entity", EDITION_KEY
    )


def extract_old_entity(retired: DataFrame) -> DataFrame:
    """Select retired ids, setting ``dataset`` to the snapshot name. Both id columns are left unchanged."""
    with_dataset = retired.select(
        *EDITION_KEY, *schemas.RETIRED_COLUMNS, F.col("snapshot").alias("dataset")
    )
    return force_null_non_key(with_dataset, "old_entity", [*EDITION_KEY, "entity"])


def extract_register(register: DataFrame, table_name: str) -> DataFrame:
    """Extract the organisation, typology, attribution or licence table, converting empty non-key strings to null."""
    return force_null_non_key(
        register.select(schemas.REGISTER_COLUMNS[table_name]), table_name
    )


def extract_lookup(lookup: DataFrame) -> DataFrame:
    """Extract the mapping from publisher keys to entity ids. ``id`` is the source row number, so it is stable."""
    return force_null_non_key(
        lookup.withColumnRenamed("row_id", "id").select(schemas.LOOKUP_COLUMNS), "id"
    )


def conform_entities(entities: DataFrame) -> DataFrame:
    """Conform entities to their schema, keeping snapshot and edition and adding ``bad_columns``."""
    return conform_to_schema(
        entities,
        schemas.ENTITY,
        keep=_LINEAGE_COLUMNS,
        required=["entity"],
        geometry=["geometry"],
    )


def conform_retired(retired: DataFrame) -> DataFrame:
    """Return typed retired ids with snapshot, edition and ``bad_columns``. Adds ``dataset`` if the column is absent."""
    with_dataset = (
        retired
        if "dataset" in retired.columns
        else retired.withColumn("dataset", F.col("snapshot"))
    )
    return conform_to_schema(
        with_dataset, schemas.OLD_ENTITY, keep=_LINEAGE_COLUMNS, required=["old_entity"]
    )
