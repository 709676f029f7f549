"""Parse raw lines into typed points and report on malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    raise_error,
    when,
)

from strayfinder.functions.lines import coordinates, defect_case, is_complete, is_pair
from strayfinder.functions.numeric import all_finite
from strayfinder.model import AXES

# Values of the `kind` column.
POINT = "point"
INCOMPLETE = "incomplete"
UNPARSABLE = "unparsable"


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Keep structurally complete lines, without validating their numeric values."""
    return lines.filter(is_complete(col("raw_line")))


def classify_lines(
    lines: DataFrame, strict: bool = False, fail: bool = False
) -> DataFrame:
    """Add ``kind``, ``x`` and ``y`` to each line. The coordinates are valid only for points.

    A line is a point if its first two fields are finite numbers and, in ``strict`` mode, it has no
    extra fields. Structurally invalid lines are incomplete. All other lines are unparsable; with
    ``fail``, the first unparsable line fails the job.
    """
    line = col("raw_line")
    is_well_formed = is_pair(line) if strict else is_complete(line)
    point = when(is_well_formed, coordinates(line)) if strict else coordinates(line)
    unparsable = (
        raise_error(concat(lit("unparsable line: "), line)) if fail else UNPARSABLE
    )
    kind = (
        when(all_finite(AXES), POINT)
        .when(~is_well_formed, INCOMPLETE)
        .otherwise(unparsable)
    )
    # The generator blocks predicate pushdown, so downstream filters never parse a line again.
    return lines.select("*", inline(array(point))).withColumn("kind", kind)


def is_point() -> Column:
    """Return a predicate that matches lines classified as points."""
    return col("kind") == POINT


def parse_points(lines: DataFrame, fail: bool = False) -> DataFrame:
    """Parse ``raw_line`` into ``x`` and ``y``, ignoring extra fields and dropping invalid lines."""
    return classify_lines(lines, fail=fail).filter(is_point()).drop("raw_line", "kind")


def parse_points_strict(lines: DataFrame, fail: bool = False) -> DataFrame:
    """Like :func:`parse_points`, but accept only lines with exactly two fields."""
    return (
        classify_lines(lines, strict=True, fail=fail)
        .filter(is_point())
        .drop("raw_line", "kind")
    )


def classify_malformed_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines with a missing, leading or trailing comma, and add their ``defect_case``."""
    audited = lines.withColumn("defect_case", defect_case(col("raw_line")))
    return audited.dropna(subset="defect_case")


def count_lines(lines: DataFrame) -> DataFrame:
    """Return one row with the total count ``n_lines``, including malformed and blank lines."""
    return lines.agg(count("*").alias("n_lines"))


def compare_line_rules(lines: DataFrame) -> DataFrame:
    """Count lines grouped by lenient parse result, strict parse result and ``defect_case``."""
    line = col("raw_line")
    return (
        classify_lines(lines)
        .groupBy(
            col("kind").alias("verdict"),
            (is_point() & is_pair(line)).alias("is_strict"),
            coalesce(defect_case(line), lit(0)).alias("defect_case"),
        )
        .agg(count("*").alias("n_lines"))
    )
