"""Whole-word keyword tagging.

Text and keywords are compared in upper case. A keyword matches if it occurs literally with no letter, digit or
underscore directly before or after it. Matches may overlap.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    upper,
)

from jobloom.functions.text import empty_if_null, empty_array_if_null
from jobloom.operators.frames import nested_literal

# Keyword lists up to this size are inlined in the query plan. Longer lists are matched with a join.
MAX_INLINE_KEYWORDS = 2_000

WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NOT_WORD = r"[^\p{L}\p{N}_]"


def tag_keywords(
    df: DataFrame,
    text: Column,
    keywords: DataFrame,
    output_col: str,
    max_inline: int = MAX_INLINE_KEYWORDS,
) -> DataFrame:
    """Add ``output_col`` with the distinct keywords found in ``text``, ordered by ``keyword_no``, or [] if none."""
    terms = keywords.filter(col("keyword") != "").select(
        "keyword_no", "keyword", upper("keyword").alias("term")
    )
    upper_text = upper(empty_if_null(text))
    term_rows = terms.limit(max_inline + 1).collect()
    if len(term_rows) <= max_inline:
        return df.withColumn(output_col, _match_inline(upper_text, sorted(term_rows)))
    return _match_by_join(df, upper_text, terms, output_col)


def _match_inline(upper_text: Column, term_rows: Sequence[Row]) -> Column:
    """Match the longest term at each word start in one scan, then add the terms that are its whole-word prefixes."""
    if not term_rows:
        return nested_literal([], "array<string>")
    term_indices = defaultdict(list)
    for index, row in enumerate(term_rows):
        term_indices[row.term].append(index)
    prefix_indices = {
        term: [
            index
            for prefix in _whole_word_prefixes(term)
            for index in term_indices.get(prefix, [])
        ]
        for term in term_indices
    }

    pattern = f"{_NOT_WORD}(?=({_build_longest_match_pattern(term_indices)})(?!{WORD_CHARACTER}))"
    matched_terms = array_distinct(
        regexp_extract_all(concat(lit(" "), upper_text), lit(pattern), 1)
    )
    index_lookup = nested_literal(prefix_indices, "map<string,array<int>>")
    keywords = nested_literal([row.keyword for row in term_rows], "array<string>")
    matched_indices = sort_array(
        flatten(transform(matched_terms, lambda term: index_lookup[term]))
    )
    return array_distinct(transform(matched_indices, lambda index: keywords[index]))


def _whole_word_prefixes(term: str) -> list[str]:
    """Return each prefix of ``term`` that is followed by a non-word character, plus the term itself."""
    boundaries = [
        end
        for end, char in enumerate(term)
        if char != "_" and unicodedata.category(char)[0] not in "LN"
    ]
    return [term[:end] for end in boundaries] + [term]


def _build_longest_match_pattern(terms: Iterable[str]) -> str:
    """Build a regex alternation of the terms, grouped by first character with the longest terms first."""
    sorted_terms = sorted(terms, key=lambda term: (term[0], -len(term)))
    return "|".join(
        f"{_escape_regex(first_char)}(?:{'|'.join(_escape_regex(term[1:]) for term in group)})"
        for first_char, group in groupby(sorted_terms, key=lambda term: term[0])
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def _match_by_join(
    df: DataFrame, upper_text: Column, terms: DataFrame, output_col: str
) -> DataFrame:
    """Extract token n-grams of every term length from each distinct text and join them to ``terms``."""
    token_pattern = f"(?:{WORD_CHARACTER}++|{_NOT_WORD})"
    ngram_sizes = terms.agg(
        collect_set(regexp_count("term", lit(token_pattern)))
    ).first()[0]
    ngrams = [
        regexp_extract_all(
            "_text",
            lit(f"{_NOT_WORD}(?=({token_pattern}{{{n}}})(?!{WORD_CHARACTER}))"),
            1,
        )
        for n in ngram_sizes
    ]
    padded_text = concat(lit(" "), upper_text)
    matches = (
        df.select(padded_text.alias("_text"))
        .distinct()
        .select(
            sha2("_text", 256).alias("_digest"),
            explode(array_distinct(concat(*ngrams))).alias("term"),
        )
        .join(terms, "term")
        .groupBy("_digest")
        .agg(
            sort_array(collect_list(struct("keyword_no", "keyword"))).alias("_matches")
        )
    )
    tagged = df.withColumn("_digest", sha2(padded_text, 256)).join(
        matches, "_digest", "left"
    )
    return tagged.withColumn(
        output_col, empty_array_if_null(array_distinct("_matches.keyword"))
    ).drop("_digest", "_matches")
