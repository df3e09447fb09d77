"""Validate incoming dumps before cleaning, so a corrupt file neither fails a run nor gets ingested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, to_json, when

from jobloom.functions.json_values import json_type
from jobloom.operators.frames import count_by, union_with_label
from jobloom.operators.joins import lookup_join
from jobloom.sources.dumps import (
    AMOUNT_FIELDS,
    DUMP_PATTERN,
    list_dump_names,
    parse_records,
)
from jobloom.sources.files import join_path
from jobloom.sources.json_arrays import read_elements
from jobloom.sources.json_files import file_name
from jobloom.sources.schemas import TABLE_SCHEMAS
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import table_location, write_table, write_tables
from jobloom.sources.versions import Version, VersionedFolder

REJECTED = "refused"


def screen_dumps(spark: SparkSession, dumps_folder: str, output: str) -> Version:
    """Validate a folder of ``jobs_*.json`` dumps and publish the results to ``output``, the cleaning job's input.

    ``raw_postings`` contains every record from well-formed files with its ``outcome``, ``refused_files`` lists the
    rejected files with a ``reason``, and ``unreadable_amounts`` has the raw JSON of each amount coerced to null.
    """
    with Scratch(spark) as scratch, VersionedFolder(spark, output).publish() as version:
        elements = read_elements(spark, [dumps_folder], [DUMP_PATTERN], scratch)
        errors_by_file = elements.filter(col("damage").isNotNull()).groupBy(
            file_name("path").alias("dump_file")
        )
        reasons = errors_by_file.agg(max_by("damage", "place").alias("reason")).union(
            _find_empty_files(spark, dumps_folder)
        )
        rejected_files = write_table(version.folder, "refused_files", reasons)
        records = lookup_join(
            parse_records(elements), rejected_files, "dump_file", "left"
        ).filter(col("reason").isNull())

        outcome = (
            when(
                _is_unparseable(AMOUNT_FIELDS[0]) | _is_unparseable(AMOUNT_FIELDS[1]),
                "unreadable_amount",
            )
            .when(
                (_raw_json_type(AMOUNT_FIELDS[0]) == "string")
                | (_raw_json_type(AMOUNT_FIELDS[1]) == "string"),
                "converted",
            )
            .otherwise("ok")
        )
        unparseable_by_field = {
            field: records.filter(_is_unparseable(field)).select(
                "dump_file",
                "dump_pos",
                "job_url",
                to_json(f"given_{field}").alias("original"),
            )
            for field in AMOUNT_FIELDS
        }
        tables = {
            "raw_postings": records.select(
                *TABLE_SCHEMAS["raw_postings"].names, outcome.alias("outcome")
            ),
            "unreadable_amounts": union_with_label(unparseable_by_field, "field"),
        }
        write_tables(spark, version.folder, tables)
        version.facts["outcomes"] = dict(
            count_by(build_screening_report(spark, version), "outcome").collect()
        )
    return version


def build_screening_report(spark: SparkSession, run: Version) -> DataFrame:
    """Return one row per accepted record, with its amounts and outcome, plus one row per rejected file."""
    records = spark.read.parquet(table_location(run.folder, "raw_postings"))
    rejected_files = spark.read.parquet(table_location(run.folder, "refused_files"))
    accepted = records.select(
        "dump_file",
        col("dump_pos").alias("record_no"),
        "job_url",
        *AMOUNT_FIELDS,
        "outcome",
    )
    return accepted.unionByName(
        rejected_files.select("dump_file", lit(REJECTED).alias("outcome")),
        allowMissingColumns=True,
    )


def _raw_json_type(amount_field: str) -> Column:
    return json_type(col(f"given_{amount_field}"))


def _is_unparseable(amount_field: str) -> Column:
    return col(amount_field).isNull() & (_raw_json_type(amount_field) != "null")


def _find_empty_files(spark: SparkSession, dumps_folder: str) -> DataFrame:
    """Find zero-byte dump files using the directory listing, since Spark's readers skip them."""
    dump_names = list_dump_names(spark, dumps_folder)
    all_files = spark.createDataFrame(
        [(name, "it is empty") for name in dump_names],
        "dump_file string, reason string",
    )
    if not dump_names:
        return all_files
    non_empty_files = (
        spark.read.format("binaryFile")
        .load(join_path(dumps_folder, DUMP_PATTERN))
        .filter(col("length") > 0)
    )
    return all_files.join(
        non_empty_files.select(file_name("_metadata.file_path").alias("dump_file")),
        "dump_file",
        "left_anti",
    )
