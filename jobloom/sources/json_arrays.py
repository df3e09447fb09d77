"""Parallel reader for files that each contain a single JSON array, regardless of formatting or size.

Each file is read as chunks, delimited by a character that may end an element. Whether a delimiter is a real element
boundary depends on the preceding quote count and nesting depth, both of which are running sums. These are computed
within each input split, and only the split totals are accumulated per file. Chunks that belong to the same element
are then reassembled. No task holds more than one split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    json_array_length,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    translate,
    when,
)

from jobloom.operators.frames import with_columns_once
from jobloom.operators.joins import lookup_join
from jobloom.sources.json_files import read_text_chunks
from jobloom.sources.scratch import Scratch

_SPLIT_KEYS = ["path", "split"]
_BYTE_ORDER_MARK_BYTES = 3


def read_elements(
    spark: SparkSession,
    folders: Sequence[str],
    patterns: Sequence[str],
    scratch: Scratch,
    objects: bool = True,
) -> DataFrame:
    """Read array elements into a materialized table of ``path, place, json, damage``.

    ``json`` is the element's text and ``place`` is its zero-based index. A file that is not a single complete array
    (of objects, if ``objects`` is set) produces a row with the error in ``damage``. Zero-byte files produce no rows.
    """
    delimiter = "}" if objects else ","
    chunks = scratch.keep(
        _with_depth_deltas(
            read_text_chunks(spark, folders, patterns, delimiter), delimiter
        )
    )
    elements = _assemble_elements(
        scratch.keep(_mark_element_boundaries(chunks, scratch)), delimiter, scratch
    )

    text = col("text")
    is_first = col("place") == 0
    is_last = col("last")
    prefix_pattern = (
        when(is_first, r"\A\s*\[")
        .when(~is_last & lit(objects), r"\A\s*,")
        .otherwise(r"\A")
    )
    stripped = regexp_replace(text, prefix_pattern, "")
    element_text = when(is_last, regexp_replace(stripped, r"\]\s*\z", "")).otherwise(
        concat(stripped, lit(delimiter * objects))
    )
    json = col("json")
    is_terminator = is_last & (is_first | lit(objects)) & json.rlike(r"\A\s*\z")
    parse_error = (
        when(is_first & ~rlike(text, prefix_pattern), "it does not begin with an array")
        .when(
            is_last & ~(col("closed") & text.rlike(r"\]\s*\z")),
            "it does not end where its array does",
        )
        .when(is_terminator, None)
        .when(
            ~rlike(text, prefix_pattern) | ~_is_single_json_value(json),
            "an element is not valid JSON",
        )
        .when(lit(objects) & ~json.rlike(r"\A\s*\{"), "an element is not an object")
    )
    validated = with_columns_once(
        with_columns_once(elements, json=element_text),
        damage=parse_error,
        only_closes=is_terminator,
    )
    return scratch.keep(
        validated.filter("damage IS NOT NULL OR NOT only_closes").select(
            "path", "place", json, "damage"
        )
    )


def require_well_formed(elements: DataFrame) -> DataFrame:
    malformed_row = (
        elements.filter(col("damage").isNotNull()).select("path", "damage").first()
    )
    if malformed_row:
        raise ValueError(
            f"not a JSON array: {malformed_row.path}: {malformed_row.damage}"
        )
    return elements


def _is_single_json_value(json: Column) -> Column:
    return json_array_length(concat(lit("["), json, lit(",0]"))).eqNullSafe(2)


def _with_depth_deltas(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Add each chunk's quote count and its nesting depth delta if it starts ``outside`` or ``inside`` a string."""

    def compute_depth_delta(tokens: Column) -> Column:
        brackets = regexp_replace(tokens, r'"[^"]*("|\z)', "")
        return 2 * length(translate(brackets, "]}", "")) - length(brackets)

    tokens = regexp_replace(
        concat("text", lit(delimiter)), r'(?s)\\.|[^"\\\[\]{}]+', ""
    )
    return chunks.withColumns(
        {
            "serial": monotonically_increasing_id(),
            "bytes": octet_length("text") + 1,
            "quotes": length(translate(tokens, "[]{}", "")),
            "outside": compute_depth_delta(tokens),
            "inside": compute_depth_delta(concat(lit('"'), tokens)),
        }
    )


def _mark_element_boundaries(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Flag whether each chunk ``begins`` or ``ends`` an element. ``begun`` is the running count of starts per split."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    file_window = Window.partitionBy("path").orderBy("split")
    starts_in_string = col("quoted") % 2 == 1
    outside = col("outside")
    inside = col("inside")
    delta = when(starts_in_string, inside).otherwise(outside)
    alternate_delta = when(starts_in_string, outside).otherwise(inside)
    split_offsets = (
        chunks.withColumn("quoted", _exclusive_running_sum(col("quotes"), split_window))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.sum(delta).alias("outside"),
            F.sum(alternate_delta).alias("inside"),
        )
        .withColumn("quoted", _exclusive_running_sum(col("quotes"), file_window))
        .select(
            *_SPLIT_KEYS,
            col("quoted").alias("first_quoted"),
            _exclusive_running_sum(delta, file_window).alias("first_depth"),
        )
    )
    depth = col("depth")
    ends_outside_string = (col("quoted") + col("quotes")) % 2 == 0
    return (
        lookup_join(chunks, scratch.keep(split_offsets), _SPLIT_KEYS)
        .withColumn(
            "quoted",
            col("first_quoted") + _exclusive_running_sum(col("quotes"), split_window),
        )
        .withColumn("depth", col("first_depth") + F.sum(delta).over(split_window))
        .withColumns(
            {
                "begins": ~starts_in_string & (depth - delta <= 1),
                "ends": ends_outside_string & (depth <= 1),
            }
        )
        .withColumn("begun", count_if("begins").over(split_window))
        .select(
            *_SPLIT_KEYS,
            "file_size",
            "bytes",
            "serial",
            "text",
            "depth",
            "begins",
            "ends",
            "begun",
        )
    )


def _assemble_elements(
    chunks: DataFrame, delimiter: str, scratch: Scratch
) -> DataFrame:
    """Concatenate chunks into elements, returning ``path, place, last, closed, text``.

    ``last`` flags a file's final row, and ``closed`` is true if the file's array is terminated. Continuation chunks
    of unterminated files are dropped, because one missing quote can make the rest of the file look like one element.
    """
    file_window = Window.partitionBy("path")
    split_totals = chunks.groupBy(*_SPLIT_KEYS, "file_size").agg(
        F.max("begun").alias("begun"),
        F.sum("bytes").alias("bytes"),
        max_by(col("ends") & (col("depth") <= 0), "serial").alias("closed"),
    )
    # The text reader silently drops a byte order mark and a trailing delimiter, so detect them from the file size.
    unread_bytes = col("file_size") + 1 - F.sum("bytes").over(file_window)
    split_metadata = split_totals.select(
        *_SPLIT_KEYS,
        _exclusive_running_sum(col("begun"), file_window.orderBy("split")).alias(
            "earlier"
        ),
        F.sum("begun").over(file_window).alias("stretches"),
        (
            max_by("closed", "split").over(file_window)
            & unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES)
        ).alias("closed"),
    )
    element_number = col("earlier") + col("begun")
    indexed = lookup_join(chunks, scratch.keep(split_metadata), _SPLIT_KEYS).filter(
        "closed OR begins"
    )
    indexed = indexed.withColumns(
        {"place": element_number - 1, "last": element_number == col("stretches")}
    )
    keys = ["path", "place", "last", "closed"]
    is_complete = col("begins") & col("ends")
    sorted_chunks = sort_array(collect_list(struct("split", "serial", "text")))
    reassembled = (
        indexed.filter(~is_complete)
        .groupBy(*keys)
        .agg(array_join(sorted_chunks["text"], delimiter).alias("text"))
    )
    return indexed.filter(is_complete).select(*keys, "text").union(reassembled)


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
