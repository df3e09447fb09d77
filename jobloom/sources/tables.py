"""Read and write Parquet tables in a folder, each stored as ``NAME.parquet`` (a file or a folder of part files)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.session import run_concurrently
from jobloom.sources import schemas
from jobloom.sources.files import FileStore, join_path

# Files below the minimum are not worth a shuffle. Files above the per-core size have enough row groups for all cores.
MIN_REPARTITION_BYTES = 128 * 1024
BYTES_PER_CORE = 128 * 1024 * 1024


def table_location(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_location(folder, name)
    )


def read_tables(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    """Read a known table from all ``folders`` that contain it into one DataFrame."""
    locations = [
        table_location(folder, name)
        for folder in folders
        if has_table(spark, folder, name)
    ]
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(*locations)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return FileStore(spark, folder).exists(table_location(folder, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table, repartitioning if needed to parallelize expensive text parsing."""
    return repartition_single_file(
        read_table(spark, folder, name), table_location(folder, name)
    )


def repartition_single_file(table: DataFrame, location: str) -> DataFrame:
    """Repartition ``table`` across all cores if its source ``location`` is a single file within the size thresholds.

    A single file may contain only one row group, which would be parsed by a single task. A folder of part files is
    already read in parallel and is not shuffled.
    """
    size = FileStore(table.sparkSession, location).file_size(location)
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores)
        if size and MIN_REPARTITION_BYTES <= size < cores * BYTES_PER_CORE
        else table
    )


def write_table(folder: str, name: str, table: DataFrame) -> DataFrame:
    """Write a new table to ``folder`` and return a DataFrame that reads it back."""
    location = table_location(folder, name)
    table.write.parquet(location)
    return table.sparkSession.read.schema(table.schema).parquet(location)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write new tables to ``folder`` concurrently and return DataFrames that read them back."""
    return run_concurrently(
        spark,
        {
            name: partial(write_table, folder, name, table)
            for name, table in tables.items()
        },
    )
