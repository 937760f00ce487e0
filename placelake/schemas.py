"""Schemas of the raw inputs and the served tables. Columns are strings unless a type is specified."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source names with special handling: the catalogue snapshot, the snapshot that combines all
# datasets and is never loaded, and the datasets whose geometries are complex enough to subdivide.
CATALOGUE_SOURCE = "catalogue"
COMBINED_SNAPSHOT = "entity"
FLOOD_ZONES = "flood-risk-zone"
COMPLEX_DATASETS = (FLOOD_ZONES,)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()
_TEXT_LIST = ArrayType(StringType())


def table_schema(columns: Iterable[str], /, **types: DataType) -> StructType:
    """Build a schema whose columns are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


# Column lists of the extracts, in file order.
DATES = ["entry_date", "start_date", "end_date"]
ENTITY_COLUMNS = """entity name entry_date start_date end_date dataset json organisation_entity prefix
    reference typology geojson geometry point quality""".split()
RETIRED_COLUMNS = (
    "entity old_entity entry_date start_date end_date status notes".split()
)
DATASET_COLUMNS = """dataset name entry_date start_date end_date collection description key_field
    paint_options plural prefix text typology wikidata wikipedia themes attribution_id licence_id
    consideration github_discussion entity_minimum entity_maximum phase realm replacement_dataset""".split()
COLLECTION_COLUMNS = (
    """dataset_collection resource resource_end_date resource_entry_date last_updated
    last_collection_attempt""".split()
)
PUBLICATION_COLUMNS = [
    "dataset_publication",
    "expected_publisher_count",
    "publisher_count",
]
LOOKUP_COLUMNS = """id entity prefix reference entry_date start_date end_date endpoint organisation resource
    entry_number""".split()
REGISTER_COLUMNS = {
    "organisation": """organisation name combined_authority entry_date start_date end_date entity
        local_authority_type official_name region statistical_geography website""".split(),
    "typology": "typology name description entry_date start_date end_date plural text wikidata wikipedia".split(),
    "attribution": ["attribution", "text", *DATES],
    "licence": ["licence", "text", *DATES],
}

EDITION_KEY = ["snapshot", "edition"]
ENTITY_ATTRIBUTES = [
    name for name in ENTITY_COLUMNS if name not in ("entity", "dataset")
]
RAW_DATASET_COLUMNS = [
    name.removesuffix("_id") for name in DATASET_COLUMNS if name != "themes"
]
FACT_VALUES = ["entity", "field", "value", "reference_entity", "priority", *DATES]
FACT_COLUMNS = ["fact", *FACT_VALUES]

_REGISTER_ATTRIBUTES = dict.fromkeys(
    name for columns in REGISTER_COLUMNS.values() for name in columns[1:]
)

INPUTS = {
    "snapshot_entity": table_schema(
        [*EDITION_KEY, *ENTITY_COLUMNS], edition=_INT, entity=_LONG
    ),
    "snapshot_old_entity": table_schema([*EDITION_KEY, *RETIRED_COLUMNS], edition=_INT),
    "arrival_event": table_schema(
        [
            "event_id",
            "event_time",
            "object_arn",
            "edition",
            "entity_extract",
            "old_entity_extract",
        ],
        event_id=_LONG,
        event_time=_TIME,
        edition=_INT,
    ),
    "fact_page": table_schema(
        ["url", "dataset", "fetched_at", "body"], fetched_at=_TIME
    ),
    "fact_page_later": table_schema(
        ["url", "dataset", "fetched_at", "body"], fetched_at=_TIME
    ),
    "spec_dataset": table_schema(["dataset", "collection"]),
    "cat_dataset": table_schema([*RAW_DATASET_COLUMNS, "themes"], themes=_TEXT_LIST),
    "cat_register": table_schema(["register_name", "code", *_REGISTER_ATTRIBUTES]),
    "cat_source": table_schema(["source", "endpoint", "organisation"]),
    "cat_source_dataset": table_schema(["source", "dataset"]),
    "cat_resource": table_schema(
        ["resource", *DATES, "endpoints"], endpoints=_TEXT_LIST
    ),
    "cat_log": table_schema(["endpoint", "entry_date"]),
    "cat_lookup": table_schema(
        ["row_id", *LOOKUP_COLUMNS[1:]], row_id=_LONG, entity=_LONG
    ),
}

# Target schemas that extract rows must conform to.
ENTITY = table_schema(ENTITY_COLUMNS, entity=_LONG, organisation_entity=_LONG)
OLD_ENTITY = table_schema([*RETIRED_COLUMNS, "dataset"], entity=_LONG, old_entity=_LONG)

# Served tables that are overwritten one dataset at a time.
DATASET_TABLES = {
    "entity": table_schema(
        ["dataset", "entity", "edition", *ENTITY_ATTRIBUTES, "geometry_type", "area"],
        entity=_LONG,
        edition=_INT,
        organisation_entity=_LONG,
        area=_DOUBLE,
    ),
    "old_entity": table_schema(
        ["dataset", "old_entity", "entity", "edition", *DATES, "status", "notes"],
        old_entity=_LONG,
        entity=_LONG,
        edition=_INT,
    ),
    "entity_subdivided": table_schema(
        ["entity", "dataset", "geometry_subdivided", "points", "area"],
        entity=_LONG,
        points=_LONG,
        area=_DOUBLE,
    ),
}

# Served tables that are fully overwritten. ``lookup`` is always exported but only loaded on request.
CATALOGUE_TABLES = {
    "dataset": table_schema(DATASET_COLUMNS),
    "dataset_collection": table_schema(COLLECTION_COLUMNS),
    "dataset_publication": table_schema(
        PUBLICATION_COLUMNS, expected_publisher_count=_LONG, publisher_count=_LONG
    ),
    **{name: table_schema(columns) for name, columns in REGISTER_COLUMNS.items()},
    "lookup": table_schema(LOOKUP_COLUMNS, id=_LONG, entity=_LONG),
}
LOADED_CATALOGUE_TABLES = tuple(name for name in CATALOGUE_TABLES if name != "lookup")
