"""Recompute the skill tags of all stored jobs after the keyword list changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, concat_ws, create_map, explode, lit

from jobloom.functions.text import empty_if_null
from jobloom.operators.frames import count_by
from jobloom.operators.joins import lookup_join
from jobloom.operators.keywords import tag_keywords
from jobloom.plans.warehouse.merge import build_missing_rows
from jobloom.plans.warehouse.model import SKILL, Warehouse
from jobloom.plans.warehouse.store import open_initial_state, write_warehouse
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import write_table
from jobloom.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class RetaggingPlan:
    """The updated ``skills`` and ``job_skills`` tables, plus a change log of ``added`` and ``removed`` tags."""

    tables: dict[str, DataFrame]
    changes: DataFrame


def plan_retagging(
    warehouse: Warehouse, keywords: DataFrame, scratch: Scratch
) -> RetaggingPlan:
    """Recompute skill tags in a single pass over the job texts.

    Existing skills keep their ids. Bridge rows that reference missing jobs or skills are dropped.
    """
    text = concat_ws(" ", "job_title", empty_if_null("job_description"))
    detected = scratch.keep(
        tag_keywords(warehouse.jobs, text, keywords, "detected").select(
            "job_id", "detected"
        )
    )
    tags = detected.select("job_id", explode("detected").alias(SKILL.name))
    skills = scratch.keep(
        warehouse.skills.unionByName(
            build_missing_rows(warehouse, SKILL, tags.select(SKILL.name).distinct())
        )
    )

    comparison = warehouse.with_name_lists(detected, SKILL)
    differences = {
        "added": array_except("detected", "skills"),
        "removed": array_except("skills", "detected"),
    }
    skills_by_change = create_map(
        *[
            item
            for change, names in differences.items()
            for item in (lit(change), names)
        ]
    )
    changes = comparison.select(
        "job_id", explode(skills_by_change).alias("change", "names")
    )
    return RetaggingPlan(
        tables={
            "skills": skills,
            "job_skills": lookup_join(tags, skills, SKILL.name).select(
                "job_id", "skill_id"
            ),
        },
        changes=changes.select("job_id", explode("names").alias("skill"), "change"),
    )


def retag(
    spark: SparkSession, location: str, keywords: DataFrame, seed: str | None = None
) -> Version:
    """Publish a new version of the warehouse at ``location`` with updated skills and a ``tag_changes`` table."""
    with Scratch(spark) as scratch, VersionedFolder(
        spark, location
    ).publish() as version:
        warehouse = open_initial_state(spark, location, seed)
        plan = plan_retagging(warehouse, keywords, scratch)
        changes = write_table(version.folder, "tag_changes", plan.changes)
        write_warehouse(version, warehouse.replacing(**plan.tables))
        version.facts["tags"] = dict(count_by(changes, "change").collect())
    return version
