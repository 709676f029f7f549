"""Validate and parse raw ``x,y`` lines. The only delimiter is the ASCII comma, with no quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, struct, substring_index, when

# Audit defect codes, in evaluation order.
NO_COMMA = 1
LEADING_COMMA = 2
TRAILING_COMMA = 3

# A decimal number padded with spaces or tabs. Possessive quantifiers ensure linear-time matching.
_NUMBER_PATTERN = (
    r"[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+"
)
_TWO_NUMBERS_PATTERN = rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}(?:,|\z)"

# Matches if the first field and a later one are non-empty, or if any field after the second is.
_COMPLETE_LINE_PATTERN = r"\A(?:[^,]++|,[^,]*+),++[^,]"


def is_complete(line: Column) -> Column:
    """Check whether the line has enough fields for a point, without validating their values.

    Ignoring trailing commas, the line must have more than two fields, or exactly two with a
    non-empty first field.
    """
    return line.rlike(_COMPLETE_LINE_PATTERN)


def is_pair(line: Column) -> Column:
    """Check whether the line consists of exactly two non-empty fields."""
    return line.rlike(r"\A[^,]++,[^,]++\z")


def coordinates(line: Column) -> Column:
    """Parse the first two fields as ``struct<x, y>``, or null unless both are decimal numbers.

    Values too large for a double overflow to infinity.
    """
    x = substring_index(line, ",", 1)
    y = substring_index(substring_index(line, ",", 2), ",", -1)
    point = struct(x.try_cast("double").alias("x"), y.try_cast("double").alias("y"))
    return when(line.rlike(_TWO_NUMBERS_PATTERN), point)


def defect_case(line: Column) -> Column:
    """Return the untrimmed line's first matching defect code, or null. Numbers are not checked."""
    return (
        when(~line.contains(","), NO_COMMA)
        .when(line.startswith(","), LEADING_COMMA)
        .when(line.endswith(","), TRAILING_COMMA)
    )


def format_point(x: Column | str, y: Column | str) -> Column:
    """Format a point as ``(x,y)``, with enough precision for the doubles to round-trip."""
    return format_string("(%s,%s)", x, y)
