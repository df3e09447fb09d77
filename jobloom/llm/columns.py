"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

# In Java regexes, whitespace means the space character and tab through carriage return.
WORD = r"\S+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit("")).alias(name)


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan, in O(n log n) rather than O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda x, i: when(i >= stride, x + sums[i - stride]).otherwise(x)
        )

    def scan(values: Column) -> Column:
        last_level = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), values, add_shifted)

    return let(numbers, scan)


def pack_rows(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``working_cols`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the rows packed by ``pack_rows``, adding ``results`` or replacing columns with the same names."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_cols
            | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )
