"""Quality rules by distribution divergence, with built-in functions only.

A document's histograms of character classes and of common words are compared with the reference histograms of its
language by Jensen-Shannon distance. Menus, shouting and symbol noise stand out in the first; keyword lists, tables
and text in another language in the second. Texts too short to judge, or mostly repetition, fail before that.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.columns import (
    WORD,
    pack_rows,
    let,
    text_or_empty,
    unpack_rows,
    split_words,
)
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import with_columns_once, count_by
from jobloom.operators.joins import lookup_join
from jobloom.operators.ranking import top_k_per_group

SYMBOLS = "[#*$%&|<>]"
# Beside these come plain letters, white space and all the rest. A number counts once, so that a single phone
# number does not outweigh a short text.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}+", r"""[.,;:?¿'"()«»\-‐-‟、。，]""")
# Listed one by one, Latin-1 characters are a single table look-up in Java, many times faster than a category.
LATIN_LETTERS_AND_SPACE = (
    f"[{''.join(filter(str.islower, map(chr, range(256))))}{string.whitespace}]+"
)
OTHER_PLAIN_LETTERS = r"(?:(?=[^\x00-\xFF])[\p{Ll}\p{Lo}\p{Lm}\p{M}])++"

# Shares are summed as whole multiples of 1 / UNIT, which makes them independent of the order of rows.
FIXED_POINT_SCALE = 1 << 24
MIN_MASS_DUPLICATES = 10


@dataclass(frozen=True)
class QualityThresholds:
    """The distances are those allowed to a very long text; shorter ones get an allowance for sampling noise."""

    fewest_words: int = 50
    most_repeated_percent: int = 50
    character_distance: float = 0.13
    word_distance: float = 0.25
    noise: float = 3.0

    def allows(self, distance: Column, limit: float, observations: Column) -> Column:
        allowance = self.noise / greatest(observations, lit(1))
        return distance.isNull() | (distance * distance <= limit * limit + allowance)


def fit_reference_profiles(
    docs: DataFrame,
    common_words: int = 16,
    fewest_documents: int = 10,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """``lang, class_shares, common_words, word_shares`` from all documents that are long enough to judge.

    To keep junk from moving a reference, class shares are medians, every document weighs the same in the word shares,
    and a text whose copies make up over a hundredth of its language is no evidence of it. The last word share is that
    of all other words. A null ``lang`` counts as the language ``''``, and a language with fewer than
    ``fewest_documents`` gets no reference.
    """
    long_enough = size("words") >= max(limits.fewest_words, 1)
    texts = _drop_mass_duplicates(docs.select(_language(), text_or_empty()))
    measured = with_columns_once(
        _add_word_columns(texts).filter(long_enough),
        shares=_normalize_counts(_class_counts()),
    )
    medians = [
        median(F.round(col("shares")[at], 3))
        for at in range(len(CHARACTER_CLASSES) + 3)
    ]
    classes = measured.groupBy("lang").agg(
        count("*").alias("documents"), array(*medians).alias("class_shares")
    )

    worded = with_columns_once(texts, words=split_words("text")).filter(long_enough)
    uses = worded.select(
        "lang",
        (FIXED_POINT_SCALE / size("words")).cast("long").alias("weight"),
        "words",
    )
    weights = uses.select("lang", "weight", explode("words").alias("word")).groupBy(
        "lang", "word"
    )
    weighted = with_columns_once(
        weights.agg(F.sum("weight").alias("weight")),
        spelled=col("word").rlike(r"^[\p{L}\p{M}]+$"),
    )
    leading = top_k_per_group(
        weighted.filter("spelled"), ["lang"], common_words, [desc("weight"), "word"]
    )
    common = leading.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "weight"))).alias("top")
    )

    known = classes.filter(col("documents") >= fewest_documents).join(common, "lang")
    word_shares = _normalize_counts(
        _append_remainder(col("top.weight"), col("documents") * FIXED_POINT_SCALE)
    )
    references = known.select(
        "lang",
        _normalize_counts(col("class_shares")).alias("class_shares"),
        col("top.word").alias("common_words"),
        word_shares.alias("word_shares"),
    )
    return StepScratch(docs.sparkSession).keep(references)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add to every row its counts, its two distances, ``base_failed`` and the verdict ``kept``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    three-word windows that the text holds more than once. A null or empty text has zero counts, null distances and
    fails. Without a reference for its language a text has null distances and only the base rules apply. Rows are
    judged one by one, so repeated ones agree. Other columns stay, unless a result has their name.
    """
    text = col("text")
    words = col("words")
    n_words = col("n_words")
    rows = lookup_join(
        pack_rows(docs, _language(), text_or_empty()), references, "lang", "left"
    )
    split = _add_word_columns(rows).withColumn("windows", _sorted_windows(words))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = {
        "n_words": size(words).cast("long"),
        "n_symbols": regexp_count("unusual", lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(
            lines, lambda held: size(held) - size(array_distinct(held))
        ).cast("long"),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")).cast("long"),
        "character_distance": jensen_shannon_distance(
            _normalize_counts(_class_counts()), col("class_shares")
        ),
        "word_distance": jensen_shannon_distance(
            _normalize_counts(_word_counts()), col("word_shares")
        ),
    }
    repetitive = 100 * col("n_repeat_words") > limits.most_repeated_percent * n_words
    base_failed = (n_words < limits.fewest_words) | repetitive
    usual_characters = limits.allows(
        col("character_distance"), limits.character_distance, col("word_chars")
    )
    usual_words = limits.allows(col("word_distance"), limits.word_distance, n_words)
    return unpack_rows(
        with_columns_once(split, **measures),
        **{name: col(name) for name in ("n_words", "word_chars", *measures)},
        base_failed=base_failed,
        kept=~base_failed & usual_characters & usual_words,
    )


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """The root of the divergence in bits between two arrays of shares: 0 if they are equal, 1 if disjoint."""

    def term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(shares, reference, lambda p, q: (term(p, q) + term(q, p)) / 2)
    return sqrt(F.abs(_array_sum(terms)))


def _language() -> Column:
    return coalesce("lang", lit("")).alias("lang")


def _drop_mass_duplicates(texts: DataFrame) -> DataFrame:
    """A language has fewer than a hundred such texts, so their hashes fit into the plan."""
    digest = xxhash64("lang", "text")
    counts = count_by(texts, "lang", digest.alias("digest"), name="copies")
    totals = counts.groupBy("lang").agg(F.sum("copies").alias("documents"))
    copied = (
        counts.filter(col("copies") >= MIN_MASS_DUPLICATES)
        .join(totals, "lang")
        .filter("100 * copies > documents")
    )
    return texts.filter(~digest.isin([row.digest for row in copied.collect()]))


def _add_word_columns(rows: DataFrame) -> DataFrame:
    """Add ``words``, ``word_chars`` and the few ``unusual`` characters that are neither plain letters nor space."""
    unusual = regexp_replace(
        regexp_replace("text", LATIN_LETTERS_AND_SPACE, " "), OTHER_PLAIN_LETTERS, " "
    )
    split = with_columns_once(rows, words=split_words("text"), unusual=unusual)
    return split.withColumn("word_chars", length(array_join("words", "")).cast("long"))


def _class_counts() -> Column:
    unusual = col("unusual")
    word_chars = col("word_chars")
    capitals, numbers, marks = (
        regexp_extract_all(unusual, lit(pattern), 0) for pattern in CHARACTER_CLASSES
    )

    def counted(found: Column) -> Column:
        n_unusual = length(replace(unusual, lit(" ")))
        rest = (
            n_unusual
            - size(found[0])
            - length(array_join(found[1], ""))
            - size(found[2])
        )
        return array(
            word_chars - n_unusual,
            length("text") - word_chars,
            *[size(found[at]) for at in range(3)],
            rest,
        )

    return let(array(capitals, numbers, marks), counted)


def _word_counts() -> Column:
    """Common words consist of letters, so they can stand in a pattern as they are."""

    def counted(hits: Column) -> Column:
        def uses(word: Column) -> Column:
            without = replace(hits, concat(lit("<"), word, lit(">")))
            return (octet_length(hits) - octet_length(without)) / (
                octet_length(word) + 2
            )

        return transform("common_words", uses)

    pattern = concat(lit(" ("), array_join("common_words", "|"), lit(")(?= )"))
    hits = regexp_extract_all(concat_ws(" ", lit(""), "words", lit("")), pattern, 1)
    return _append_remainder(
        let(concat(lit("<"), array_join(hits, "><"), lit(">")), counted), size("words")
    )


def _sorted_windows(words: Column) -> Column:
    """The hash and place of each three-word window, equal ones side by side."""

    def window(third: Column, at: Column) -> Column:
        return struct(
            xxhash64(words[at], words[at + 1], third).alias("hash"), at.alias("at")
        )

    return sort_array(transform(F.slice(words, 3, size(words)), window))


def _count_repeated_trigram_words(windows: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        return (window["hash"] == get(windows, at - 1)["hash"]) | (
            window["hash"] == get(windows, at + 1)["hash"]
        )

    covered = transform(
        F.filter(windows, has_twin),
        lambda window: sequence(window["at"], window["at"] + 2),
    )
    return size(array_distinct(flatten(covered)))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _append_remainder(counts: Column, whole: Column) -> Column:
    return let(
        counts.cast("array<double>"),
        lambda parts: concat(parts, array(whole - _array_sum(parts))),
    )


def _normalize_counts(counts: Column) -> Column:
    def divided(parts: Column) -> Column:
        return let(
            _array_sum(parts),
            lambda whole: transform(parts, lambda part: try_divide(part, whole)),
        )

    return let(counts, divided)
