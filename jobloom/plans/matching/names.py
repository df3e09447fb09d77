"""Fuzzy-match company names to find rows that may refer to the same employer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    split,
)

from jobloom.functions.text import normalize_name
from jobloom.operators.frames import with_columns_once
from jobloom.operators.joins import lookup_join
from jobloom.operators.pairing import block_join
from jobloom.operators.set_similarity import find_similar_sets
from jobloom.sources.scratch import Scratch


def find_similar_companies(companies: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return company pairs whose normalized names have a trigram similarity of at least ``threshold``.

    The search is exact, so no qualifying pair is missed. Identical trigram sets are deduplicated before the search
    and expanded back to individual companies afterwards.
    """
    scratch = Scratch(companies.sparkSession)
    trigrams = sort_array(
        array_distinct(
            regexp_extract_all(normalize_name("company_name"), lit("(?=(...))."), 1)
        )
    )
    with_trigrams = with_columns_once(
        companies, spelling=array_join(trigrams, " ")
    ).filter(col("spelling") != "")
    company_trigrams = scratch.keep(with_trigrams.select("company_id", "spelling"))
    trigram_sets = scratch.keep(
        company_trigrams.groupBy("spelling").agg(
            F.min("company_id").alias("set_id"), count("*").alias("size")
        )
    )
    company_sets = lookup_join(company_trigrams, trigram_sets, "spelling").select(
        "set_id", "company_id"
    )
    fuzzy_matches = find_similar_sets(
        trigram_sets.select("set_id", split("spelling", " ").alias("tokens")),
        threshold,
        scratch,
    )
    exact_matches = trigram_sets.filter(col("size") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    pairs, company_sets = scratch.keep_all(
        {"pairs": fuzzy_matches.union(exact_matches), "holders": company_sets}
    ).values()
    for side in "ab":
        pairs = block_join(
            pairs, company_sets.toDF(f"set_{side}", side), f"set_{side}", scratch
        )
    unique_pairs = pairs.filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
    return unique_pairs.select(
        least("a", "b").alias("company_id_a"),
        greatest("a", "b").alias("company_id_b"),
        "similarity",
    )
