"""Generate plain-language findings and caveats from the current metrics.

A statement is omitted if there is not enough data to compute its metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    format_string,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from jobloom.functions.dates import utc_date
from jobloom.functions.pay import is_plausible
from jobloom.operators.frames import count_by, row_count, union_all
from jobloom.plans.analytics import demand, employers, skills
from jobloom.plans.analytics.caveats import FRESH_DAYS
from jobloom.plans.warehouse.model import Warehouse
from jobloom.vocabulary import PAY_COLUMN, REMOTE, SENIORITY_LEVELS

FINDING, CAVEAT = "finding", "caveat"

# Minimum share of all jobs for a skill to count as widely used.
MIN_SKILL_SHARE = 0.05


def build_insights(warehouse: Warehouse) -> DataFrame:
    """Build ``(kind, topic, figure, statement)`` rows for the executive summary."""
    builders = (
        _build_job_insights,
        _build_employer_insights,
        _build_skill_demand_insights,
        _build_skill_pay_insights,
        _build_skill_pair_insights,
        _build_country_insights,
    )
    return union_all(builder(warehouse) for builder in builders).filter(
        col("figure").isNotNull()
    )


def _build_job_insights(warehouse: Warehouse) -> DataFrame:
    level = col("experience_level")
    pay = col(PAY_COLUMN)
    entry_level = SENIORITY_LEVELS[0]
    lead_level = SENIORITY_LEVELS[-1]
    age_days = datediff(utc_date("scraped_at"), "posting_date")
    metrics = warehouse.jobs.agg(
        _share_where(col("work_setup") == REMOTE).alias("remote"),
        _share_where(level == entry_level).alias("entry"),
        (1 - _share_where(level.isin(*SENIORITY_LEVELS))).alias("unstated"),
        _share_where(pay.isNotNull()).alias("disclosed"),
        try_divide(
            avg(when(level == lead_level, pay)), avg(when(level == entry_level, pay))
        ).alias("ladder"),
        count_if(~is_plausible(pay)).alias("implausible"),
        (avg(pay) - avg(when(is_plausible(pay), pay))).alias("distortion"),
        try_divide(count_if(age_days <= FRESH_DAYS), count(age_days)).alias("fresh"),
    )
    return _explode_insights(
        metrics,
        _insight_struct(
            FINDING,
            "remote_work",
            "remote",
            "%s of postings are fully remote.",
            _format_percent("remote"),
        ),
        _insight_struct(
            FINDING,
            "entry_level",
            "entry",
            "%s of postings are aimed at entry level.",
            _format_percent("entry"),
        ),
        _insight_struct(
            FINDING,
            "seniority_pay",
            "ladder",
            f"{lead_level} jobs pay %.2f times as much as {entry_level} jobs.",
            "ladder",
        ),
        _insight_struct(
            CAVEAT,
            "unstated_levels",
            "unstated",
            "%s of postings state no experience level.",
            _format_percent("unstated"),
        ),
        _insight_struct(
            CAVEAT,
            "pay_disclosure",
            "disclosed",
            "All pay figures rest on the %s of postings that disclose pay.",
            _format_percent("disclosed"),
        ),
        _insight_struct(
            CAVEAT,
            "implausible_pay",
            "distortion",
            "%,d postings with implausible pay move the mean by %+,.0f dollars.",
            "implausible",
            "distortion",
        ),
        _insight_struct(
            CAVEAT,
            "survivorship",
            "fresh",
            f"%s of postings were at most {FRESH_DAYS} days old when scraped; unscraped months are under-counted.",
            _format_percent("fresh"),
        ),
    )


def _build_employer_insights(warehouse: Warehouse) -> DataFrame:
    template = "%,d employers share %,d postings; the ten largest hold %s."
    insight = _insight_struct(
        FINDING,
        "employers",
        "top10_share",
        template,
        "employers",
        "total_postings",
        _format_percent("top10_share"),
    )
    return _explode_insights(employers.compute_concentration(warehouse), insight)


def _build_skill_demand_insights(warehouse: Warehouse) -> DataFrame:
    top_skill = skills.get_top_skills(warehouse, 1).withColumn(
        "share", demand.share_of_jobs(warehouse)
    )
    template = "%s is the most wanted skill: %s of postings ask for it."
    return _explode_insights(
        top_skill,
        _insight_struct(
            FINDING,
            "top_skill",
            "share",
            template,
            "skill_name",
            _format_percent("share"),
        ),
    )


def _build_skill_pay_insights(warehouse: Warehouse) -> DataFrame:
    common_skills = skills.compute_pay_premiums(warehouse).filter(
        col("market_share") >= MIN_SKILL_SHARE
    )
    best_paid_skill = common_skills.orderBy(desc("premium"), "skill").limit(1)
    template = (
        "%s pays best among widely used skills: %+.1f%% against the overall mean."
    )
    return _explode_insights(
        best_paid_skill,
        _insight_struct(
            FINDING, "skill_premium", "premium", template, "skill", col("premium") * 100
        ),
    )


def _build_skill_pair_insights(warehouse: Warehouse) -> DataFrame:
    top_pair = skills.get_top_pairs(warehouse, 1).withColumn(
        "share", demand.share_of_jobs(warehouse, "co_occurrences")
    )
    template = "%s and %s are the commonest pair of skills, in %s of postings."
    return _explode_insights(
        top_pair,
        _insight_struct(
            FINDING,
            "top_pair",
            "share",
            template,
            "skill_a",
            "skill_b",
            _format_percent("share"),
        ),
    )


def _build_country_insights(warehouse: Warehouse) -> DataFrame:
    valid_job_locations = warehouse.restricted_to(warehouse.jobs).job_locations
    multi_country_count = row_count(
        count_by(valid_job_locations, "job_id", name="countries").filter(
            col("countries") > 1
        )
    )
    return _explode_insights(
        demand.geographic_concentration(warehouse).withColumn(
            "several", demand.share_of_jobs(warehouse, multi_country_count)
        ),
        _insight_struct(
            FINDING,
            "geography",
            "top_share",
            "%s has %s of all country mentions and the five largest countries have %s.",
            "top_country",
            _format_percent("top_share"),
            _format_percent("top5_share"),
        ),
        _insight_struct(
            CAVEAT,
            "several_countries",
            "several",
            "%s of postings are open to several countries and count in each of them.",
            _format_percent("several"),
        ),
    )


def _insight_struct(
    kind: str, topic: str, metric_col: str, template: str, *format_args: Column | str
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(topic).alias("topic"),
        col(metric_col).alias("figure"),
        format_string(template, *format_args).alias("statement"),
    )


def _explode_insights(metrics: DataFrame, *insights: Column) -> DataFrame:
    return metrics.select(inline(array(*insights)))


def _share_where(condition: Column) -> Column:
    return try_divide(count_if(condition), count("*"))


def _format_percent(share_col: str) -> Column:
    return format_string("%.1f%%", col(share_col) * 100)
