"""Column expressions for loosely typed text. None of them trims whitespace, so a single space counts as a value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def has_text(value: Column | str) -> Column:
    """Return true unless the value is null or the empty string. The result is never null."""
    text = as_column(value)
    return text.isNotNull() & (text != "")


def null_if_blank(value: Column | str) -> Column:
    text = as_column(value)
    return F.when(text != "", text)


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Like ``isin``, for many strings. Parsed in one JVM call, whereas ``isin`` makes several per value."""
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in values)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def read_integer(value: Column | str) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, allowing surrounding spaces; otherwise null."""
    text = as_column(value)
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("long"))


def read_day(value: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date, returning null if it is missing or invalid."""
    prefix = F.substring(as_column(value), 1, 10)
    return F.when(
        prefix.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), prefix.try_cast("date")
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp)) / 86_400).cast("int")
    )


def fingerprint(value: Column | str) -> Column:
    """Return a compact key for equality checks: short strings unchanged, long ones as the SHA-256 of the full string.

    This keeps megabytes of WKT and JSON out of shuffles that only compare them.
    """
    text = as_column(value)
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the conditions that are true, or null if there are none."""
    names = [F.when(conditions[name], F.lit(name)) for name in sorted(conditions)]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
