"""Pay, demand and co-occurrence analytics for skills."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    array_size,
    arrays_overlap,
    avg,
    bround,
    col,
    collect_list,
    count,
    desc,
    explode,
    format_string,
    greatest,
    least,
    lit,
    median,
    nullif,
    posexplode,
    rint,
    try_divide,
    when,
)

from jobloom.operators.baskets import frequent_itemsets, greedy_cover
from jobloom.operators.frames import (
    with_columns_once,
    create_literal_df,
    count_by,
    scalar_aggregate,
    zero_if_null,
)
from jobloom.operators.ranking import top_k
from jobloom.plans.analytics.demand import (
    postings_sort_order,
    aggregate_pay_by,
    pay_aggregates,
    count_postings_by,
    share_of_jobs,
)
from jobloom.plans.warehouse.model import SKILL, Warehouse
from jobloom.sources.scratch import Scratch
from jobloom.vocabulary import PAY_COLUMN

# Minimum number of jobs required to report a skill metric.
MIN_JOBS = 3

# Baseline stack required by most postings: this skill plus at least one reporting tool.
BASELINE_SKILL = "SQL"
REPORTING_TOOLS = ("Tableau", "Power BI", "Excel")


def salary_by_skill(warehouse: Warehouse, fewest_jobs: int = MIN_JOBS) -> DataFrame:
    """Return mean, min and max pay per skill in whole dollars. A job counts fully towards each of its skills."""
    return _aggregate_skill_pay(warehouse, fewest_jobs).select(
        "skill_name",
        F.round("mean_pay").alias("avg_salary_usd"),
        F.round("min_pay").alias("min_salary_usd"),
        F.round("max_pay").alias("max_salary_usd"),
        col("n_salaried").alias("n_salaried_postings"),
    )


def compute_pay_premiums(
    warehouse: Warehouse, fewest_jobs: int = MIN_JOBS
) -> DataFrame:
    """Compute the relative difference between each skill's mean pay and the overall mean."""
    return _aggregate_skill_pay(warehouse, fewest_jobs).select(
        col("skill_name").alias("skill"),
        "postings",
        share_of_jobs(warehouse).alias("market_share"),
        "n_salaried",
        col("mean_pay").alias("avg_salary_usd"),
        (
            try_divide("mean_pay", scalar_aggregate(warehouse.jobs, avg(PAY_COLUMN)))
            - 1
        ).alias("premium"),
    )


def demand_versus_pay(warehouse: Warehouse) -> DataFrame:
    """Return each skill's demand, mean pay and quadrant. Quadrants split at the medians of skills with pay data."""
    skill_stats = aggregate_pay_by(warehouse, SKILL).select(
        col("skill_name").alias("skill"),
        "postings",
        bround(share_of_jobs(warehouse, col("postings") * 100), 1).alias("pct"),
        rint("mean_pay").alias("avg_salary"),
        nullif("n_salaried", lit(0)).alias("n_salaried"),
    )
    has_pay = col("avg_salary").isNotNull()
    global_window = Window.partitionBy()
    demand_tier, pay_tier = [
        when(
            col(metric) >= median(when(has_pay, col(metric))).over(global_window),
            "high",
        ).otherwise("low")
        for metric in ("postings", "avg_salary")
    ]
    return skill_stats.withColumn(
        "quadrant",
        when(has_pay, format_string("%s_demand_%s_pay", demand_tier, pay_tier)),
    )


def compute_stack_uplift(
    warehouse: Warehouse,
    required_skill: str = BASELINE_SKILL,
    any_of_skills: Sequence[str] = REPORTING_TOOLS,
    fewest_jobs: int = MIN_JOBS,
) -> DataFrame:
    """Compare mean pay with and without each additional skill among salaried jobs with the baseline stack."""
    baskets = build_skill_baskets(warehouse.replacing(jobs=warehouse.salaried_jobs))
    skill_totals = (
        baskets.filter(
            array_contains("items", required_skill)
            & arrays_overlap("items", lit(list(any_of_skills)))
        )
        .withColumn("skill", explode("items"))
        .groupBy("skill")
        .agg(F.sum("weight").alias("n_with"), F.sum("total_pay").alias("pay_with"))
    )

    def sum_without_skill(metric: str) -> Column:
        """Subtract this skill's value from the total in the required skill's row, which covers every baseline job."""
        return F.sum(when(col("skill") == required_skill, col(metric))).over(
            Window.partitionBy()
        ) - col(metric)

    avg_with = col("pay_with") / col("n_with")
    avg_without = try_divide(sum_without_skill("pay_with"), sum_without_skill("n_with"))
    return skill_totals.select(
        "skill",
        "n_with",
        avg_with.alias("avg_with"),
        sum_without_skill("n_with").alias("n_without"),
        avg_without.alias("avg_without"),
        try_divide(avg_with, avg_without).alias("pay_ratio"),
    ).filter(
        ~col("skill").isin(required_skill, *any_of_skills)
        & (col("n_with") >= fewest_jobs)
    )


def build_skill_baskets(warehouse: Warehouse) -> DataFrame:
    """Group existing jobs by distinct skill set (``items``), with the job count (``weight``) and pay totals."""
    skill_sets = warehouse.name_sets(SKILL)
    totals = (
        skill_sets.rows.join(warehouse.jobs, "job_id")
        .groupBy("packed")
        .agg(
            count("*").alias("weight"),
            count(PAY_COLUMN).alias("n_salaried"),
            F.sum(PAY_COLUMN).alias("total_pay"),
        )
    )
    return with_columns_once(totals, items=skill_sets.names).drop("packed")


def cooccurrence(warehouse: Warehouse) -> DataFrame:
    """Count jobs per skill pair, with each pair's names in code point order.

    To avoid a self-join on the bridge table, jobs with identical skills are grouped into one weighted set. Each task
    partially aggregates the pairs in those sets, so the final shuffle carries only its count for each distinct pair.
    """
    skill_sets = warehouse.name_sets(SKILL)
    subsequent_skills = F.slice("items", col("place") + 2, array_size("items"))
    return (
        with_columns_once(count_by(skill_sets.rows, "packed"), items=skill_sets.names)
        .select("*", posexplode("items").alias("place", "skill_a"))
        .withColumn("skill_b", explode(subsequent_skills))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("co_occurrences"))
    )


def get_top_pairs(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent skill pairs."""
    return top_k(
        cooccurrence(warehouse), k, [desc("co_occurrences"), "skill_a", "skill_b"]
    )


def get_top_skills(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` skills by posting count."""
    return top_k(
        count_postings_by(warehouse, SKILL), k, postings_sort_order("skill_name")
    )


def build_cooccurrence_matrix(warehouse: Warehouse) -> DataFrame:
    """Return all off-diagonal co-occurrence cells, including zeros. Output size depends only on the number of skills."""
    other_skills = array_remove(
        scalar_aggregate(warehouse.skills, collect_list("skill_name")),
        col("skill_name"),
    )
    matrix_rows = warehouse.skills.join(
        count_postings_by(warehouse, SKILL), "skill_name", "left"
    ).select(
        col("skill_name").alias("skill_a"), "postings", other_skills.alias("others")
    )
    cells = matrix_rows.withColumn("skill_b", explode("others")).withColumns(
        {"first": least("skill_a", "skill_b"), "second": greatest("skill_a", "skill_b")}
    )
    pair_count = zero_if_null("together")
    return cells.join(
        cooccurrence(warehouse).toDF("first", "second", "together"),
        ["first", "second"],
        "left",
    ).select(
        "skill_a",
        "skill_b",
        pair_count.alias("co_occurrences"),
        (pair_count / col("postings")).alias("share_of_a"),
    )


def find_frequent_skill_sets(
    warehouse: Warehouse, min_support: float = 0.01, fewest_jobs: int = MIN_JOBS
) -> DataFrame:
    """Return itemsets of two or more skills that meet the support and job count thresholds, with their mean pay."""
    scratch = Scratch(warehouse.spark)
    total_jobs = warehouse.jobs.count()
    min_support_count = max(
        fewest_jobs, math.ceil(total_jobs * Fraction(str(min_support)))
    )
    itemsets = frequent_itemsets(
        scratch.keep(build_skill_baskets(warehouse)),
        min_support_count,
        ["n_salaried", "total_pay"],
        scratch,
    )
    return itemsets.filter(array_size("itemset") > 1).select(
        array_join("itemset", " + ").alias("skill_set"),
        array_size("itemset").alias("n_skills"),
        col("weight").alias("postings"),
        (col("weight") / total_jobs).alias("support"),
        try_divide("total_pay", "n_salaried").alias("avg_salary_usd"),
    )


def compute_learning_order(warehouse: Warehouse, steps: int = 10) -> DataFrame:
    """Compute a learning order by greedily selecting the skill that covers the most additional jobs at each step."""
    with Scratch(warehouse.spark) as scratch:
        baskets = scratch.keep(build_skill_baskets(warehouse).select("items", "weight"))
        selections = greedy_cover(baskets, steps)
        jobs_with_skills = baskets.agg(F.sum("weight")).first()[0]
    rows = [
        {
            "step": step,
            "skill": selection.item,
            "newly_covered": selection.gain,
            "covered_jobs": covered_jobs,
            "covered_share": covered_jobs / jobs_with_skills,
        }
        for step, (selection, covered_jobs) in enumerate(
            zip(selections, accumulate(s.gain for s in selections)), start=1
        )
    ]
    schema = "step: int, skill: string, newly_covered: bigint, covered_jobs: bigint, covered_share: double"
    return create_literal_df(warehouse.spark, rows, schema)


def _aggregate_skill_pay(warehouse: Warehouse, fewest_jobs: int) -> DataFrame:
    return (
        warehouse.job_skills.join(warehouse.jobs, "job_id")
        .groupBy("skill_id")
        .agg(count("*").alias("postings"), *pay_aggregates())
        .filter(col("n_salaried") >= fewest_jobs)
        .join(warehouse.skills, "skill_id")
    )
