"""Extract coordinates from JSON properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_number(json_col: Column, key: str) -> Column:
    """Extract the numeric value of a top-level JSON key.

    Returns null if the JSON is malformed, the key is missing, or the value is not a number.
    Numeric strings and booleans do not count as numbers.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an
    # array ending in a sentinel, which the parser reaches only if the input is exactly one value.
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    schema = ArrayType(StructType().add(key, "double").add("_end", "long"))
    parsed = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    # Multiply instead of branching so Spark can reuse one parse for both references.
    return get(parsed, 0)[key] * when(get(parsed, 1)["_end"] == sentinel, 1.0)
