"""Typed accessors for loosely typed JSON stored in Spark variant columns.

Accessors return null if a path traverses a non-object or a value has an unexpected type, so one malformed field
never invalidates the rest of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_END_MARKER = "end of document"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark rejects such documents by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse all of ``text`` as a single JSON value. Return null if it is malformed."""
    # Spark ignores content after the first value, so append a sentinel to verify that the entire input was parsed.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))

    def unwrap_if_valid(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == _END_MARKER
        is_single_value = try_variant_get(pair, "$[2]", "variant").isNull()
        return when(
            has_sentinel & is_single_value, try_variant_get(pair, "$[0]", "variant")
        )

    return transform(array(wrapped), unwrap_if_valid)[0]


def get_variant(document: Column | str, path: str) -> Column:
    return try_variant_get(document, f"$.{path}", "variant")


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = create_map(*[lit(item) for pair in type_names.items() for item in pair])
    return when(
        value.isNotNull(), coalesce(try_element_at(type_map, spark_type), lit("number"))
    )


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_non_string(value: Column) -> Column:
    """Return true if the value is present and is neither null nor a string."""
    return coalesce(~schema_of_variant(value).isin("STRING", "VOID"), lit(False))


def get_string(document: Column | str, path: str) -> Column:
    value = get_variant(document, path)
    return when(is_string(value), value.cast("string"))


def get_amount(document: Column | str, path: str) -> Column:
    """Extract the number or plain decimal string at ``path`` as a double."""
    value = get_variant(document, path)
    decimal_text = regexp_extract(value.cast("string"), r"\A[+-]?\d+(?:\.\d+)?\z", 0)
    return when(is_string(value), decimal_text.try_cast("double")).when(
        schema_of_variant(value) != "BOOLEAN", value.try_cast("double")
    )
