"""Strict JSON parsing.

``from_json`` coerces numbers to strings and ignores trailing content. The feeds need stricter
validation, so their schemas declare each leaf as ``variant``, and the extractors below return null
on a type mismatch. None of them raise on malformed input.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from rungwise.functions.clock import from_epoch_second
from rungwise.functions.columns import ColumnOrName, as_column

# Epoch seconds from the start of year 2 to the end of year 9999.
VALID_EPOCH_SECONDS_RANGE = (-62_104_060_800, 253_402_300_799)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of rejecting the document.

    Spark only exposes this as a session config, so it stays in effect after the call.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse text into a ``schema`` struct; return null unless it is exactly one JSON object."""
    # The envelope exposes trailing content: it fails to parse, adds items or displaces "closed".
    wrapped = concat(lit('[{"items":['), as_column(text), lit('],"closed":true}]'))
    envelopes = try_variant_get(
        try_parse_json(wrapped),
        "$",
        f"array<struct<items:array<{schema}>,closed:boolean>>",
    )
    valid_envelopes = F.filter(
        envelopes, lambda e: e["closed"] & (size(e["items"]) == 1)
    )
    return get(get(valid_envelopes, 0)["items"], 0)


def _cast_variant(value: Column, json_type: str, spark_type: str) -> Column:
    return when(schema_of_variant(value) == json_type, value.try_cast(spark_type))


def json_text(value: Column) -> Column:
    """Extract a JSON string."""
    return _cast_variant(value, "STRING", "string")


def json_integer(value: Column) -> Column:
    """Extract a JSON integer as a bigint."""
    return _cast_variant(value, "BIGINT", "long")


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _cast_variant(value, "BOOLEAN", "boolean")


def json_number(value: Column) -> Column:
    """Extract a JSON integer or a string of ASCII digits as an int; return null on overflow."""
    digits = regexp_extract(json_text(value), r"\A[0-9]+\z", 0)
    return coalesce(json_integer(value).try_cast("int"), digits.try_cast("int"))


def json_time(value: Column) -> Column:
    """Convert a JSON integer of epoch seconds to a UTC timestamp."""
    seconds = json_integer(value)
    return from_epoch_second(when(seconds.between(*VALID_EPOCH_SECONDS_RANGE), seconds))
