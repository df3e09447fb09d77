"""Read and write named JSON array files. Executors write one array per file, with one element per line."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    lead,
    lit,
    pmod,
    raise_error,
    replace,
    rtrim,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from jobloom.session import run_concurrently
from jobloom.sources.files import FileStore, join_path

MIN_PARTS = 8
ELEMENTS_PER_PART = 250_000


def part_name(prefix: str, key: Column | str, num_elements: int) -> Column:
    """Assign each element to a part file by hashing ``key``, for parallel writes: ``PREFIX00000.json``, ..."""
    num_parts = max(MIN_PARTS, math.ceil(num_elements / ELEMENTS_PER_PART))
    return format_string(f"{prefix}%05d.json", pmod(xxhash64(key), lit(num_parts)))


def first_part_name(prefix: str) -> str:
    return f"{prefix}00000.json"


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def write_json_arrays(elements: DataFrame, folder: str) -> None:
    """Write the ``json`` values as one array per ``file``, ordered by ``position``."""
    file_window = Window.partitionBy("file").orderBy("position")
    row_number = F.row_number().over(file_window)
    prefix = when(row_number == 1, "[\n  ").otherwise("  ")
    suffix = when(lead("position").over(file_window).isNull(), "\n]").otherwise(",")
    lines = elements.select(
        "file",
        row_number.alias("position"),
        concat(prefix, "json", suffix).alias("line"),
    )
    write_text_files(lines, folder)


def write_empty_array(spark: SparkSession, location: str) -> None:
    FileStore(spark, location).write_text(location, "[]\n")


def write_text_files(lines: DataFrame, folder: str, line_separator: str = "\n") -> None:
    """Write each ``line`` to its ``file`` in ``position`` order. All rows of a file must be in the same partition.

    Spark generates its own part file names, so the files are written to a staging folder and then renamed.
    """
    is_valid_name = col("file").rlike(r"\A[^/\\:._][^/\\:]*\z")
    name = when(is_valid_name, col("file")).otherwise(
        raise_error(concat(lit("not a file name: "), "file"))
    )
    store = FileStore(lines.sparkSession, folder)
    staging = join_path(folder, f"_staging-{uuid.uuid4().hex}")
    sorted_lines = (
        lines.withColumn("file", name)
        .sortWithinPartitions("file", "position")
        .select("file", "line")
    )

    def rename_part_file(partition: str) -> None:
        (part,) = store.names(join_path(staging, partition))
        store.rename(
            join_path(staging, partition, part),
            join_path(folder, unquote(partition.removeprefix("file="))),
        )

    try:
        writer = sorted_lines.write.partitionBy("file").options(
            maxRecordsPerFile=0, compression="none"
        )
        writer.text(staging, lineSep=line_separator)
        partitions = [
            entry for entry in store.names(staging) if entry.startswith("file=")
        ]
        run_concurrently(
            lines.sparkSession,
            {
                partition: partial(rename_part_file, partition)
                for partition in partitions
            },
        )
    finally:
        store.remove_own_folder(staging)


def read_text_chunks(
    spark: SparkSession, folders: Sequence[str], patterns: Sequence[str], delimiter: str
) -> DataFrame:
    """Read matching files as delimited chunks (``path, split, file_size, text``), in file order within each split."""
    globs = [join_path(folder, pattern) for folder in folders for pattern in patterns]
    matching_globs = [glob for glob in globs if FileStore(spark, glob).any_match(glob)]
    chunks = spark.read.text(matching_globs, lineSep=delimiter)
    with_metadata = chunks.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_size",
        "value",
    )
    return with_metadata.toDF("path", "split", "file_size", "text")


def read_written_arrays(
    spark: SparkSession, folder: str, patterns: Sequence[str], element_type: DataType
) -> DataFrame:
    """Read ``path, element`` rows from files written by :func:`write_json_arrays`, failing on malformed lines."""
    lines = read_text_chunks(spark, [folder], patterns, "\n").filter(
        ~col("text").isin("[", "]", "[]")
    )
    element = from_json(rtrim("text", lit(",")), element_type, {"mode": "FAILFAST"})
    return lines.select("path", element.alias("element"))


def file_name(path: Column | str) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))
