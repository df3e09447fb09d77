"""Time-based train/test split and feature helpers shared by the predictive models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Labelled jobs posted on or after this date are held out, so models are evaluated on future data, as in production.
HOLDOUT_START = date(2026, 1, 1)


@dataclass(frozen=True)
class Predictions:
    """Per-job predictions and a single-row ``evaluation`` comparing the model with a baseline on the holdout set."""

    jobs: DataFrame
    evaluation: DataFrame


def assign_split(is_labelled: Column, holdout_start: date) -> Column:
    is_holdout = is_labelled & (col("posting_date") >= holdout_start)
    return when(is_holdout, TEST).when(is_labelled, TRAIN).otherwise(UNLABELLED)


def is_in_split(split: str) -> Column:
    return col("role") == split


def words(text: Column | str) -> Column:
    """Tokenize the full text into distinct lowercase words. Null input gives an empty array."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    )


def feature_name(prefix: str, value: Column) -> Column:
    """Return the indicator feature name ``prefix=value``, or null if the value is null."""
    return concat(lit(f"{prefix}="), value.cast("string"))


def features_from_columns(*columns: str) -> Column:
    """Return an array with one indicator feature per non-null column."""
    return array_compact(array(*[feature_name(name, col(name)) for name in columns]))


def features_from_array(prefix: str, values: Column | str) -> Column:
    """Return one indicator feature per array element. Null input gives an empty array."""
    return coalesce(
        transform(values, lambda value: feature_name(prefix, value)), array()
    )
