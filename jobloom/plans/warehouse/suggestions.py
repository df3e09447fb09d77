"""Suggest missing keywords from the terms listed next to known skills in job descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    concat,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    upper,
)

from jobloom.functions.text import empty_if_null
from jobloom.operators.frames import with_columns_once, count_by
from jobloom.operators.joins import lookup_join
from jobloom.operators.keywords import WORD_CHARACTER, tag_keywords
from jobloom.plans.warehouse.model import Warehouse
from jobloom.sources.scratch import Scratch

CONJUNCTIONS = ("AND", "OR")


def suggest_keywords(warehouse: Warehouse, min_jobs: int = 3) -> DataFrame:
    """Return the upper-cased terms listed directly before or after a known skill in at least ``min_jobs`` jobs.

    List items are separated by a comma, a slash or a conjunction. ``listed_share`` is the fraction of jobs containing
    the term that list it next to a skill: near 1 for a tool, near 0 for an ordinary word. Words that occur in existing
    skill names are excluded.
    """
    scratch = Scratch(warehouse.spark)
    skills = warehouse.skills.select("skill_id", "skill_name").toDF(
        "keyword_no", "keyword"
    )
    descriptions = with_columns_once(
        warehouse.jobs, text=upper(empty_if_null("job_description"))
    )
    tagged = with_columns_once(
        tag_keywords(descriptions, col("text"), skills, "named"),
        backwards=reverse("text"),
    )

    def extract_adjacent_terms(skill: Column) -> Column:
        keyword = upper(skill)
        following = _extract_next_list_items(col("text"), keyword, CONJUNCTIONS)
        preceding = _extract_next_list_items(
            col("backwards"), reverse(keyword), [word[::-1] for word in CONJUNCTIONS]
        )
        terms = array_union(following, transform(preceding, lambda term: reverse(term)))
        return transform(
            terms, lambda term: struct(skill.alias("skill"), term.alias("term"))
        )

    cooccurrences = tagged.select(
        "job_id", inline(flatten(transform("named", extract_adjacent_terms)))
    )
    known_terms = skills.select(explode(_words(upper("keyword"))).alias("term"))
    candidates = scratch.keep(
        cooccurrences.groupBy("term")
        .agg(
            count_distinct("job_id").alias("listed_postings"),
            count_distinct("skill").alias("neighbour_skills"),
        )
        .filter((col("listed_postings") >= min_jobs) & ~col("term").isin(*CONJUNCTIONS))
        .join(known_terms, "term", "left_anti")
    )
    mentions = lookup_join(
        descriptions.select(explode(_words(col("text"))).alias("term")),
        candidates,
        "term",
        "left_semi",
    )
    listed_share = (col("listed_postings") / col("postings")).alias("listed_share")
    term_counts = candidates.join(count_by(mentions, "term"), "term")
    return term_counts.select(
        "term", "listed_postings", "postings", listed_share, "neighbour_skills"
    )


def _words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0))


def _extract_next_list_items(
    text: Column, keyword: Column, conjunctions: list[str] | tuple[str, ...]
) -> Column:
    """Extract each word that follows ``keyword`` and a single list separator.

    The pattern uses a lookahead and consumes only the character before the keyword, so matches can overlap.
    """
    escaped_keyword = regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    separator = "|".join([" *+[,/] *+", *[f" {word} " for word in conjunctions]])
    pattern = concat(
        lit(f"[^{WORD_CHARACTER}](?="),
        escaped_keyword,
        lit(f"(?:{separator})({WORD_CHARACTER}++))"),
    )
    return regexp_extract_all(concat(lit(" "), text), pattern, 1)
