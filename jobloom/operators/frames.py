"""Helpers for building DataFrame query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    inline_outer,
    lit,
    struct,
)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a projected expression into every pushed filter. Spark cannot push a filter through
    a generator, so the columns are produced by a generator that yields exactly one row.
    """
    columns_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline_outer(array(columns_struct)))


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, for use in another DataFrame's expressions."""
    return df.agg(agg_expr).scalar()


def row_count(df: DataFrame) -> Column:
    return scalar_aggregate(df, F.count("*"))


def zero_if_null(count: Column | str) -> Column:
    return coalesce(count, lit(0))


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a schema of the form ``"name: type, ..."``."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_by(df: DataFrame, *keys: Column | str, name: str = "postings") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))
