"""Read two-dimensional WKT with built-in expressions.

Parsed geometry is plain nested arrays. A *path* (a point, a line or a ring) is ``[x0, y0, x1, y1, ...]``,
a *part* is a list of paths with a polygon's shell first, and a *shape* is a list of parts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHAPE_TYPE = "array<array<array<double>>>"

_ANY_NUMBER = r"[+-]?+(?:\d+(?:\.\d*)?+|\.\d+)(?:[eE][+-]?+\d+)?+"
_FINITE_NUMBER = r"-?+\d{1,300}+(?:\.\d+)?+"
_NUMBER_TEXT = r"[-+.0-9][^\s,()]*"
_PATH_TEXT = r"[-+.0-9][^()]*"
_PART_TEXT = r"(?!\s)(?:[^,()]++|\((?:[^()]++|\([^)]*\))*+\))++"
_TO_JSON = {", ": ",", " ": ",", "(": "[", ")": "]"}


def _build_wkt_pattern(number: str, closed_as_written: bool) -> str:
    """The pattern of a whole WKT text. Possessive groups keep matching linear and off the stack.

    With ``closed_as_written``, a ring must end in the very text that it starts with.
    """
    pair = rf"{number}\s+{number}"
    empty = r"\b(?i:EMPTY)"

    def listed(item: str) -> str:
        return rf"\((?:\s*(?:{item})\s*(?:,(?!\s*\))|(?=\))))++\)"

    def polygon(group: str) -> str:
        last = rf"\k<{group}>" if closed_as_written else pair
        return listed(
            rf"\(\s*(?<{group}>{pair})\s*,(?:\s*{pair}\s*,){{2,}}+\s*{last}\s*\)"
        )

    point = rf"\(\s*{pair}\s*\)"
    line = rf"\((?:\s*{pair}\s*,)++\s*{pair}\s*\)"
    bodies = {
        "POINT": point,
        "LINESTRING": line,
        "POLYGON": polygon("single"),
        "MULTIPOINT": listed(f"{point}|{pair}|{empty}"),
        "MULTILINESTRING": listed(f"{line}|{empty}"),
        "MULTIPOLYGON": listed(f"{polygon('multi')}|{empty}"),
    }
    forms = "|".join(
        rf"(?i:{name})\s*(?:{body}|{empty})" for name, body in bodies.items()
    )
    return rf"\A\s*(?:{forms})\s*\z"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def coordinates(text: Column) -> Column:
    """All numbers of a WKT fragment, each as the nearest double."""
    return _extract_matches(text, _NUMBER_TEXT).try_cast("array<double>")


def _all_finite(numbers: Column) -> Column:
    return F.forall(numbers, lambda number: F.abs(number) < float("inf"))


def geometry_keyword(text: Column) -> Column:
    """The upper-case word that a WKT text starts with."""
    return F.upper(F.regexp_extract(F.substring_index(text, "(", 1), "[A-Za-z]+", 0))


def is_parseable(text: Column) -> Column:
    """Whether text is WKT of a point, line, polygon or their multi forms, with finite numbers and closed rings.

    Topology is not judged here: a twisted polygon is readable.
    """

    def is_closed(ring: Column) -> Column:
        return coordinates(F.substring_index(ring, ",", 1)) == coordinates(
            F.substring_index(ring, ",", -1)
        )

    rings_closed = ~geometry_keyword(text).endswith("POLYGON") | F.forall(
        _extract_matches(text, _PATH_TEXT), is_closed
    )
    # The first pattern settles nearly every text in one pass; only unusual spellings have their numbers parsed.
    return (
        F.when(
            text.rlike(_build_wkt_pattern(_FINITE_NUMBER, closed_as_written=True)), True
        )
        .when(
            text.rlike(_build_wkt_pattern(_ANY_NUMBER, closed_as_written=False)),
            _all_finite(coordinates(text)) & rings_closed,
        )
        .otherwise(False)
    )


def parse_geometry_type(text: Column) -> Column:
    """The geometry type of readable WKT; null for any other text."""
    return F.when(is_parseable(text), geometry_keyword(text))


def dimension(geometry_type: Column) -> Column:
    """0 for points, 1 for lines and 2 for polygons."""
    return (
        F.when(geometry_type.endswith("POLYGON"), 2)
        .when(geometry_type.endswith("LINESTRING"), 1)
        .otherwise(0)
    )


def single_type(geometry_type: Column) -> Column:
    return F.replace(geometry_type, F.lit("MULTI"))


def multi_type(geometry_type: Column) -> Column:
    return F.concat(F.lit("MULTI"), single_type(geometry_type))


def count_points(text: Column) -> Column:
    """The coordinate pairs of readable WKT as written, counted without parsing the numbers."""

    def occurrences(whole: Column, word: str) -> Column:
        return (
            F.octet_length(text) - F.octet_length(F.replace(whole, F.lit(word)))
        ) / len(word)

    return (occurrences(text, ",") + 1 - occurrences(F.upper(text), "EMPTY")).cast(
        "long"
    )


def extract_parts(text: Column, geometry_type: Column) -> Column:
    """The text of each single part of readable WKT, empty parts included; null if the type is null."""
    opening = F.instr(text, "(")
    is_multi = geometry_type.startswith("MULTI")
    return (
        F.when(geometry_type.isNotNull() & (opening == 0), F.array())
        .when(is_multi, _extract_matches(F.substr(text, opening + 1), _PART_TEXT))
        .when(~is_multi, F.array(F.substr(text, opening)))
    )


def parse_shape(text: Column, geometry_type: Column) -> Column:
    """The coordinates of readable WKT; null if the type is null.

    A polygon in the usual spelling is JSON but for its punctuation, and the JSON reader is twice as
    fast as patterns. Whatever it refuses, and ``-0``, whose sign it would drop, goes the general way.
    """
    as_json = F.substr(text, F.instr(text, "("))
    for punctuation, replacement in _TO_JSON.items():
        as_json = F.replace(as_json, F.lit(punctuation), F.lit(replacement))
    opening, closing = (
        F.when(geometry_type == "POLYGON", bracket).otherwise("") for bracket in "[]"
    )
    suits = geometry_type.endswith("POLYGON") & ~F.replace(text, F.lit("-0.")).contains(
        "-0"
    )
    quickly = F.when(
        suits, F.from_json(F.concat(opening, as_json, closing), SHAPE_TYPE)
    )
    parts = extract_parts(text, geometry_type)
    generally = F.transform(
        parts, lambda part: F.transform(_extract_matches(part, _PATH_TEXT), coordinates)
    )
    return F.coalesce(quickly, generally)


def parse_point(text: Column) -> Column:
    """``[x, y]`` of a readable, non-empty WKT point; null for any other text."""
    is_point = text.rlike(
        rf"\A\s*(?i:POINT)\s*\(\s*{_ANY_NUMBER}\s+{_ANY_NUMBER}\s*\)\s*\z"
    )
    return F.when(is_point, F.get(F.filter(F.array(coordinates(text)), _all_finite), 0))


def parenthesise(text: Column) -> Column:
    return F.concat(F.lit("("), text, F.lit(")"))
