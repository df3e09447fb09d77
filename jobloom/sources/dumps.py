"""Read and write scraper dumps: ``jobs_*.json`` files, each containing a JSON array of 18-field records."""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import StructField, StructType, VariantType

from jobloom.functions.json_values import json_type
from jobloom.operators.frames import with_columns_once
from jobloom.sources.files import FileStore
from jobloom.sources.json_arrays import read_elements, require_well_formed
from jobloom.sources.json_files import to_json_object, file_name, write_json_arrays
from jobloom.sources.schemas import POSTING_RECORD_SCHEMA
from jobloom.sources.scratch import Scratch

DUMP_PATTERN = "jobs_*.json"
AMOUNT_FIELDS = ("salary_min", "salary_max")
DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"

_RAW_RECORD_SCHEMA = StructType(
    [
        StructField(f.name, VariantType()) if f.name in AMOUNT_FIELDS else f
        for f in POSTING_RECORD_SCHEMA
    ]
)


def write_dumps(records: DataFrame, folder: str) -> None:
    """Write ``records`` to one file per ``dump_file``, ordered by ``dump_pos``."""
    elements = records.select(
        col("dump_file").alias("file"),
        col("dump_pos").alias("position"),
        to_json_object(*POSTING_RECORD_SCHEMA.names).alias("json"),
    )
    write_json_arrays(elements, folder)


def list_dump_names(spark: SparkSession, folder: str) -> list[str]:
    return fnmatch.filter(FileStore(spark, folder).names(folder), DUMP_PATTERN)


def read_dumps(
    spark: SparkSession,
    folders: Sequence[str],
    scratch: Scratch,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read all dumps in ``folders``, or only ``file_names``, adding ``dump_file`` and a contiguous ``dump_pos``.

    Raises ``ValueError`` if a file is not a single complete array of records.
    """
    patterns = (
        [DUMP_PATTERN]
        if file_names is None
        else [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", name) for name in file_names]
    )
    records = parse_records(
        require_well_formed(read_elements(spark, folders, patterns, scratch))
    )
    return records.select(*POSTING_RECORD_SCHEMA.names, "dump_file", "dump_pos")


def parse_records(elements: DataFrame) -> DataFrame:
    """Parse dump elements into records, keeping each raw amount in a ``given_NAME`` variant column.

    An amount may be a number or a numeric string. Any other type mismatch affects only that field, not the record.
    """
    record = col("record")
    fields = {
        name: _parse_amount(record[name]) if name in AMOUNT_FIELDS else record[name]
        for name in POSTING_RECORD_SCHEMA.names
    }
    return with_columns_once(
        elements, record=from_json("json", _RAW_RECORD_SCHEMA)
    ).select(
        *[value.alias(name) for name, value in fields.items()],
        file_name("path").alias("dump_file"),
        col("place").alias("dump_pos"),
        *[record[name].alias(f"given_{name}") for name in AMOUNT_FIELDS],
    )


def _parse_amount(raw_amount: Column) -> Column:
    text = when(
        json_type(raw_amount).isin("number", "string"), raw_amount.cast("string")
    )
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)
