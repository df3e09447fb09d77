"""Upsert cleaned postings into the warehouse. Loads are atomic and idempotent."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from jobloom.operators.frames import union_all
from jobloom.plans.cleaning.jobs import read_cleaned
from jobloom.plans.cleaning.postings import (
    RECORD_ORDER,
    clean_records,
    deduplicate_by_url,
)
from jobloom.plans.cleaning.rates import get_latest_rates
from jobloom.plans.warehouse.merge import MergePlan, filter_rejected
from jobloom.plans.warehouse.store import (
    UPDATED_JOBS_TABLE,
    open_layer,
    read_updated_job_ids,
    open_initial_state,
    write_warehouse,
)
from jobloom.session import run_concurrently
from jobloom.sources.schemas import CLEANED_SCHEMAS
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import read_table
from jobloom.sources.versions import CompactionPlan, Version, VersionedFolder


def load(
    spark: SparkSession,
    cleaned: DataFrame | str,
    warehouse: str,
    seed: str | None = None,
    incremental: bool = False,
    **facts: Any,
) -> Version:
    """Publish the next version of ``warehouse``, with the ``loaded_jobs`` and ``rejected`` tables and load statistics.

    ``cleaned`` is the path to the three cleaned CSV tables, or a materialized DataFrame as :class:`MergePlan` expects.
    A new warehouse is initialized from ``seed`` if given, and otherwise starts empty. An ``incremental`` load writes
    only its changes; read such versions with ``open_warehouse``. It scans existing URLs and names for matching but
    skips the bridge tables, because each manifest records the maximum ids for the next load.
    """
    versions = VersionedFolder(spark, warehouse)
    compaction = versions.next_layer() if incremental else CompactionPlan([], [])
    with Scratch(spark) as scratch, versions.publish(
        **compaction.facts, **facts
    ) as version:
        previous = versions.current()
        max_ids = previous.facts.get("highest_ids") if previous else None
        postings = (
            cleaned
            if isinstance(cleaned, DataFrame)
            else scratch.keep(read_cleaned(spark, cleaned))
        )
        merge_plan = MergePlan.plan(
            open_initial_state(spark, warehouse, seed), postings, scratch, known=max_ids
        )
        oldest_layer, *newer_layers = (
            *(open_layer(spark, layer) for layer in compaction.absorbs),
            merge_plan.changes(),
        )
        tables = (
            oldest_layer.after(*newer_layers)
            if compaction.beneath
            else merge_plan.merged()
        )
        change_type = when(col("is_new"), "inserted").otherwise("updated")
        auxiliary_tables = {
            "loaded_jobs": merge_plan.keys.select(
                "job_id", change_type.alias("change")
            ),
            "rejected": filter_rejected(merge_plan.cleaned).select(
                "reason", *CLEANED_SCHEMAS["jobs_clean"].names
            ),
        }
        if compaction.beneath:
            prior_updated_ids = [
                read_updated_job_ids(spark, layer.folder)
                for layer in compaction.absorbs
            ]
            auxiliary_tables[UPDATED_JOBS_TABLE] = union_all(
                [
                    *prior_updated_ids,
                    merge_plan.keys.filter(~col("is_new")).select("job_id"),
                ]
            ).distinct()
        actions = {
            "tables": partial(
                write_warehouse, version, tables, compaction.beneath, **auxiliary_tables
            ),
            "statistics": lambda: merge_plan.statistics().first().asDict(),
            "highest_ids": lambda: merge_plan.highest_ids(max_ids).first().asDict(),
        }
        results = run_concurrently(spark, actions)
        version.facts.update(
            statistics=results["statistics"], highest_ids=results["highest_ids"]
        )
    return version


def load_raw(
    spark: SparkSession,
    source: str,
    warehouse: str,
    seed: str | None = None,
    incremental: bool = False,
) -> Version:
    """Clean and load ``raw_postings`` from ``source`` using its ``fx_rates``, without intermediate CSV tables."""
    records = deduplicate_by_url(read_table(spark, source, "raw_postings")).withColumn(
        "arrival", struct(*RECORD_ORDER)
    )
    with Scratch(spark) as scratch:
        cleaned = scratch.keep(
            clean_records(
                records, get_latest_rates(read_table(spark, source, "fx_rates"))
            )
        )
        return load(spark, cleaned, warehouse, seed, incremental)
