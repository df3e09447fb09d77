"""Main text extraction from web pages by removing site-wide boilerplate.

Every element subtree is hashed from its tag, text and children. Spark counts the hashes per host, and subtrees that
recur on many of a host's pages form its template, regardless of markup. Boilerplate that varies between pages, such
as adverts and reader comments, is detected by tag, role, class or id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from jobloom.llm.batches import slice_batches
from jobloom.llm.columns import text_or_empty
from jobloom.llm.outline import Outline
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import count_by
from jobloom.operators.joins import lookup_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"


def learn_templates(
    pages: DataFrame, min_pages: int = 5, min_fraction: float = 0.5
) -> DataFrame:
    """Return ``host, template`` with the subtrees on at least ``min_pages`` and ``min_fraction`` of a host's pages.

    Pages are deduplicated by content, so an article fetched or published many times is not mistaken for a template.
    A template has at most ``1 / min_fraction`` times as many subtrees as an average page.
    """

    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches):
            parsed = [Outline(html) for html in chunk["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "host": chunk["host"].combine_chunks(),
                    "content": pa.array(
                        [page.content_hash() for page in parsed], pa.int64()
                    ),
                    "subtrees": pa.array(
                        [page.subtree_hashes() for page in parsed], pa.list_(pa.int64())
                    ),
                }
            )

    with_host = pages.select(
        _extract_host(), text_or_empty("html").alias("text")
    ).filter(col("host").isNotNull())
    page_hashes = with_host.mapInArrow(
        hash_pages, "host string, content long, subtrees array<long>"
    )
    with StepScratch(pages.sparkSession) as scratch:
        deduped = scratch.keep(
            page_hashes.groupBy("host", "content").agg(
                F.min("subtrees").alias("subtrees")
            )
        )
        freqs = count_by(
            deduped.select("host", explode("subtrees").alias("subtree")),
            "host",
            "subtree",
            name="uses",
        )
        page_counts = scratch.keep(count_by(deduped, "host", name="pages"))
        candidates = lookup_join(
            freqs.filter(col("uses") >= min_pages), page_counts, "host"
        )
        template_subtrees = scratch.keep(
            candidates.filter(col("uses") >= min_fraction * col("pages"))
        )
        return StepScratch(pages.sparkSession).keep(
            template_subtrees.groupBy("host").agg(
                collect_list("subtree").alias("template")
            )
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of every row, including duplicates. Other columns are ignored.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null HTML or a page with only template content yields an empty string. Pages without a host have no template.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches):
            pairs = zip(chunk["text"].to_pylist(), chunk["template"].to_pylist())
            texts = pa.array(
                [
                    Outline(html).main_text(set(template or ()))
                    for html, template in pairs
                ],
                pa.string(),
            )
            yield from chunk.select(["page_id", "url"]).append_column(
                "text", texts
            ).to_batches()

    with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        _extract_host(),
        text_or_empty("html").alias("text"),
    )
    return lookup_join(with_host, templates, "host", "left", "page_id").mapInArrow(
        extract_text, "page_id long, url string, text string"
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("host")
