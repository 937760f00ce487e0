"""Turn loosely typed source rows into rows of a target schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructType

from placelake.functions import wkt
from placelake.functions.text import matching_condition_names, read_day, read_integer


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the empty string into null in those of the listed columns that hold text."""
    schema = df.schema
    text_columns = [
        name for name in columns if isinstance(schema[name].dataType, StringType)
    ]
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, '')") for name in text_columns}
    )


def force_null_non_key(
    df: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Turn the empty string into null everywhere but in ``keep`` and the key, the column named after the table."""
    return blank_to_null(
        df, [name for name in df.columns if name not in (table, *keep)]
    )


def align_columns_by_name(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Arrange columns as ``keep`` and then the schema's. Missing ones become null; unknown ones are refused."""
    present = df.columns
    if unknown := sorted(set(present) - {*schema.names, *keep}):
        raise ValueError(f"the target has no column named {', '.join(unknown)}")
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in present
    }
    return df.withColumns(missing).selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*keep, *schema.names]))
    )


def _strict_cast(value: Column, source: DataType, target: DataType) -> Column:
    """The value in the target type, or null. Stricter than a cast, which reads ``2022`` as a date."""
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        return read_integer(value).try_cast(target)
    if isinstance(source, StringType) and isinstance(target, DateType):
        return F.when(F.length(value) == 10, read_day(value))
    return value.try_cast(target)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    *,
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
    geometry: Sequence[str] = (),
) -> DataFrame:
    """Bind columns by name, convert them to the schema's types and name the values that would fail a load.

    The added ``bad_columns`` lists a row's unreadable columns and is null for a good row. Null and
    the empty string are acceptable except in ``required`` columns. Columns listed in ``geometry``
    stay text but must be readable WKT. Columns in ``keep`` pass through untouched.
    """
    bound = blank_to_null(
        align_columns_by_name(df, schema, keep), set(schema.names) - set(keep)
    )
    values, is_bad = {}, {}
    for field in schema:
        name = field.name
        source = bound.schema[field.name].dataType
        if name in geometry:
            is_bad[name] = F.isnotnull(name) & ~wkt.is_parseable(F.col(name))
        elif source != field.dataType:
            values[name] = _strict_cast(F.col(name), source, field.dataType)
            is_bad[name] = F.isnotnull(name) & values[name].isNull()
        if name in required:
            is_bad[name] = F.isnull(name) | is_bad.get(name, False)
    return bound.withColumns(
        {**values, "bad_columns": matching_condition_names(is_bad)}
    )
