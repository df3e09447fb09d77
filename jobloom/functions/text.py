"""String helpers for whitespace, case normalization and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
)

# Match one Unicode whitespace character, including non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"

LIST_SEPARATOR = "; "


def collapse_spaces(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    # Skip single ASCII spaces: replacing each one would cost more than the entire scan.
    return trim(regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_missing(text: Column | str) -> Column:
    """Return true if the string is null or empty."""
    return empty_if_null(text) == ""


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, e.g. ``IN_OFFICE`` becomes ``In_Office``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it and removing non-alphanumeric characters."""
    return regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "")


def list_pieces(text: Column | str) -> Column:
    """Split a ``;``-delimited string into trimmed items, including empty ones."""
    return split(trim_spaces(text), f"{SPACE}*+;{SPACE}*+")


def first_piece(text: Column | str) -> Column:
    """Return the trimmed first item of a ``;``-delimited string, or null if that item is empty."""
    return null_if_empty(trim_spaces(substring_index(text, ";", 1)))


def piece_count(text: Column | str) -> Column:
    """Count the items in a ``;``-delimited string, including empty ones. Return 0 for null or empty input."""
    return coalesce(array_size(split(null_if_empty(text), ";")), lit(0))


def distinct_names(names: Column | str) -> Column:
    """Deduplicate an array, preserving order and dropping nulls and empty strings. Return [] for a null array."""
    return array_except(empty_array_if_null(names), array(lit(""), lit(None)))


def empty_array_if_null(values: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(values, array().cast("array<string>"))
