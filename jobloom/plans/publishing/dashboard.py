"""Export the ten precomputed JSON documents used by the static dashboard.

Each document is named ``NAME.json`` regardless of size. The two that grow with the data, ``jobs`` and
``salary_distribution``, are always folders of JSON array files (``part-00000.json``, ...) with a ``_parts.json``
manifest for the browser. The others are always single files. No document rows are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from jobloom.operators.frames import create_literal_df, union_with_label, union_all
from jobloom.operators.ranking import add_row_number
from jobloom.plans.analytics import browsing, demand, employers, pay, skills, trends
from jobloom.plans.warehouse.model import LOCATION, Warehouse
from jobloom.session import overridden, run_concurrently
from jobloom.sources.files import FileStore, join_path
from jobloom.sources.json_files import (
    to_json_object,
    first_part_name,
    part_name,
    read_written_arrays,
    write_empty_array,
    write_json_arrays,
    write_text_files,
)
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import PAY_COLUMN

CHART_DOCUMENTS = (
    "skills",
    "companies",
    "countries",
    "salary_by_experience",
    "monthly_trend",
    "skill_pairs",
)
ARRAY_DOCUMENTS = (*CHART_DOCUMENTS, "salary_distribution", "jobs")
PART, PART_LIST = "part-", "_parts.json"


def export_dashboard(warehouse: Warehouse, output: str, **facts: Any) -> Version:
    """Publish all documents as the next version of ``output``."""
    with VersionedFolder(warehouse.spark, output).publish(**facts) as version:
        write_dashboard(warehouse, version.folder)
    return version


def write_dashboard(warehouse: Warehouse, folder: str) -> None:
    """Write all documents to ``folder``, which must not already contain any of them."""
    total_jobs, salaried_count = warehouse.jobs.agg(
        F.count("*"), F.count(PAY_COLUMN)
    ).first()
    browser_rows = browsing.build_browser_rows(
        warehouse, part=part_name(PART, "job_id", total_jobs)
    )
    jobs = browser_rows.select(
        "part", xxhash64("job_url"), to_json_object(*browser_rows.drop("part").columns)
    )
    salaries = pay.get_rounded_salaries(warehouse).select(
        part_name(PART, "job_id", salaried_count),
        "job_id",
        coalesce(col("salary").cast("string"), lit("null")),
    )
    actions = {
        "objects": lambda: write_text_files(_build_object_documents(warehouse), folder),
        "charts": partial(_write_charts, warehouse, folder),
        "jobs": partial(_write_parts, jobs, total_jobs, join_path(folder, "jobs.json")),
        "amounts": partial(
            _write_parts,
            salaries,
            salaried_count,
            join_path(folder, "salary_distribution.json"),
        ),
    }
    with overridden(warehouse.spark, browsing.COPARTITION_JOIN_SETTINGS):
        run_concurrently(warehouse.spark, actions)


def exported_entries(spark: SparkSession, export: Version) -> DataFrame:
    """Read an export back and count the entries in each document."""
    arrays = read_written_arrays(
        spark,
        export.folder,
        [f"{name}.json" for name in ARRAY_DOCUMENTS],
        VariantType(),
    )
    document = regexp_extract("path", rf"/(\w+)\.json(/{PART}\d+\.json)?\z", 1).alias(
        "document"
    )
    array_counts = (
        arrays.groupBy("path")
        .agg(F.count("element").alias("entries"))
        .select(document, "entries")
    )

    def read_object(name: str, data_type: str) -> DataFrame:
        return spark.read.text(join_path(export.folder, f"{name}.json")).select(
            from_json("value", data_type).alias(name)
        )

    summary = read_object("summary", "map<string,variant>").agg(
        F.count("summary").alias("entries")
    )
    categories = read_object("distributions", "map<string,map<string,bigint>>").select(
        explode("distributions")
    )
    object_counts = {
        "summary": summary,
        "distributions": categories.select(size("value").alias("entries")),
    }
    zero_counts = create_literal_df(
        spark,
        [{"document": name, "entries": 0} for name in ARRAY_DOCUMENTS],
        "document: string, entries: bigint",
    )
    all_counts = union_all(
        [array_counts, union_with_label(object_counts, "document"), zero_counts]
    )
    return all_counts.groupBy("document").agg(F.sum("entries").alias("entries"))


def _build_object_documents(warehouse: Warehouse) -> DataFrame:
    """Build the summary and distributions documents, each as a single-line JSON object."""
    summary = browsing.summary(warehouse)
    value_counts = demand.category_distributions(warehouse).filter(
        col("value").isNotNull()
    )
    distributions = value_counts.agg(
        *[_frequency_map(attribute).alias(attribute) for attribute in demand.CATEGORIES]
    )
    documents = {"summary.json": summary, "distributions.json": distributions}
    lines = {
        name: df.select(to_json_object("*").alias("line"), lit(0).alias("position"))
        for name, df in documents.items()
    }
    return union_with_label(lines, "file")


def _frequency_map(attribute: str) -> Column:
    entry = struct(-col("postings"), struct("value", "postings").alias("entry"))
    return map_from_entries(
        sort_array(collect_list(when(col("attribute") == attribute, entry)))["entry"]
    )


def _build_chart_elements(warehouse: Warehouse) -> DataFrame:
    """Build the ordered JSON array elements for the small chart documents."""
    countries = demand.count_postings_by(warehouse, LOCATION).withColumnRenamed(
        "country_name", "country"
    )
    charts = {
        "skills.json": _to_ordered_json(
            skills.demand_versus_pay(warehouse),
            demand.postings_sort_order("skill"),
            ["skill", "postings", "pct", "avg_salary", "n_salaried"],
        ),
        "companies.json": _to_ordered_json(
            employers.get_largest_companies_with_pay(warehouse),
            ["volume_rank"],
            ["company", "postings", "avg_salary", "n_salaried"],
        ),
        "countries.json": _to_ordered_json(
            countries, demand.postings_sort_order("country"), ["country", "postings"]
        ),
        "salary_by_experience.json": _to_ordered_json(
            pay.summarize_pay_by_known_level(warehouse),
            ["level_no"],
            [
                "experience_level",
                "avg_salary",
                "min_salary",
                "max_salary",
                "n_salaried",
            ],
        ),
        "monthly_trend.json": _to_ordered_json(
            trends.monthly_postings(warehouse),
            ["posting_month"],
            ["posting_month", "postings"],
        ),
        "skill_pairs.json": _to_ordered_json(
            skills.get_top_pairs(warehouse),
            ["rank"],
            ["skill_a", "skill_b", "co_occurrences"],
        ),
    }
    return union_with_label(charts, "file")


def _to_ordered_json(
    df: DataFrame, order_by: Sequence[Column | str], fields: Sequence[str]
) -> DataFrame:
    return add_row_number(df, order_by, "position").select(
        "position", to_json_object(*fields).alias("json")
    )


def _write_charts(warehouse: Warehouse, folder: str) -> None:
    write_json_arrays(_build_chart_elements(warehouse), folder)
    for path in (join_path(folder, f"{name}.json") for name in CHART_DOCUMENTS):
        if not FileStore(warehouse.spark, folder).exists(path):
            write_empty_array(warehouse.spark, path)


def _write_parts(elements: DataFrame, count: int, folder: str) -> None:
    """Write a document's part files and manifest from ``count`` rows of (file name, position, JSON element)."""
    spark = elements.sparkSession
    if count:
        write_json_arrays(elements.toDF("file", "position", "json"), folder)
    else:
        write_empty_array(spark, join_path(folder, first_part_name(PART)))
    store = FileStore(spark, folder)
    store.write_text(join_path(folder, PART_LIST), json.dumps(store.names(folder)))
