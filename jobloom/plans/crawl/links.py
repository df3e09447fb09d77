"""Extract posting links and page counts from search result pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    regexp_extract,
    substr,
    substring_index,
    transform,
    when,
)

from jobloom.functions.markup import anchor_hrefs
from jobloom.operators.ranking import first_per_key

HTTP_OK = 200
HTTP_NOT_FOUND = 404

# Patterns for posting page paths and the search pagination parameter, and the page limit per crawl.
POSTING_LINK_PATTERN = r"\A/companies/[^/]+/jobs/[^/]+\z"
PAGE_PARAMETER_PATTERN = r"[?&]page=(\d+)"
MAX_PAGES = 30


def is_successful_fetch() -> Column:
    """Return true for an HTTP 200 response and false (never null) for an error or a timeout."""
    return col("http_status").eqNullSafe(HTTP_OK)


def extract_link_path(url: Column, board: str) -> Column:
    """Return the path of a job board URL, or null for any other URL."""
    return when(url.startswith(board), substr(url, lit(len(board) + 1)))


def extract_posting_links(
    search_pages: DataFrame, pattern: str = POSTING_LINK_PATTERN
) -> DataFrame:
    """Return ``(link, fetch_id, fetched_at)`` per posting link and successful fetch, with query strings stripped."""
    paths = transform(anchor_hrefs("html"), lambda href: substring_index(href, "?", 1))
    return (
        search_pages.filter(is_successful_fetch())
        .select(explode(array_distinct(paths)).alias("link"), "fetch_id", "fetched_at")
        .filter(col("link").rlike(pattern))
    )


def summarize_discovered_links(search_pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the fetches listing each posting link, with first and last seen times, and flag links not in the ledger."""
    links = (
        extract_posting_links(search_pages)
        .distinct()
        .groupBy("link")
        .agg(
            count("*").alias("pages"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    known_links = ledger.select("link", lit(True).alias("known"))
    return (
        links.join(known_links, "link", "left")
        .withColumn("is_new", col("known").isNull())
        .drop("known")
    )


def compute_page_coverage(
    search_pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the reported, planned, fetched and missing page counts for each crawl.

    The reported count comes from the crawl's first page. All counts are null if it was never fetched successfully.
    """
    page_numbers = transform(
        anchor_hrefs("html"),
        lambda href: regexp_extract(href, PAGE_PARAMETER_PATTERN, 1).try_cast("long"),
    )
    first_pages = search_pages.filter(
        is_successful_fetch() & (col("page_no") == 1)
    ).select(
        "crawl_id",
        "fetched_at",
        "fetch_id",
        coalesce(array_max(page_numbers), lit(1)).alias("reported_pages"),
    )
    within_limit = is_successful_fetch() & col("page_no").between(1, max_pages)
    crawls = search_pages.groupBy("crawl_id").agg(
        collect_set(when(within_limit, col("page_no"))).alias("pages")
    )

    has_first_page = col("reported_pages").isNotNull()
    planned_pages = when(has_first_page, least("reported_pages", lit(max_pages))).cast(
        "int"
    )
    fetched_pages = when(
        has_first_page,
        array_size(F.filter("pages", lambda page: page <= planned_pages)),
    )
    return crawls.join(
        first_per_key(first_pages, "crawl_id", ["fetched_at", "fetch_id"]),
        "crawl_id",
        "left",
    ).select(
        "crawl_id",
        "reported_pages",
        planned_pages.alias("planned_pages"),
        fetched_pages.alias("fetched_pages"),
        (planned_pages - fetched_pages).alias("missing_pages"),
    )
