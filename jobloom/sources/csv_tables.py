"""Read and write UTF-8 CSV tables with headers. Values with embedded quotes and line breaks round-trip exactly."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.session import run_concurrently
from jobloom.sources.files import join_path

# Escape quotes by doubling them and preserve whitespace. Without charToEscapeQuoteEscaping, NUL characters are dropped.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size that suits a single task.
RECORDS_PER_FILE = 500_000

# Spark reads a quoted empty string as null unless nullValue is set to a sentinel that never occurs in the data.
_SENTINEL_CHAR = chr(0xFFFF)


def csv_location(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.csv")


def write_csv(table: DataFrame, location: str) -> None:
    table.write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(location)


def write_csv_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the tables concurrently, each to a new ``NAME.csv`` folder of part files."""
    run_concurrently(
        spark,
        {
            name: partial(write_csv, table, csv_location(folder, name))
            for name, table in tables.items()
        },
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    keep_empty: bool = False,
) -> DataFrame:
    """Read ``NAME.csv``, a single file or a folder of part files, with or without a byte order mark.

    Empty strings are read as null, as in most CSV tools. Set ``keep_empty`` to distinguish ``""`` from a missing value.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.option("nullValue", _SENTINEL_CHAR if keep_empty else "").csv(
        csv_location(folder, name)
    )
