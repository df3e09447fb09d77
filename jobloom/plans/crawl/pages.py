"""Parse the schema.org ``JobPosting`` from each posting page and flatten it into a record.

Pages are parsed map-side. Duplicate fetches are dropped afterwards from the smaller parsed result, so the HTML
never has to be shuffled for deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    inline_outer,
    length,
    lit,
    map_entries,
    nullif,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from jobloom.functions import classification
from jobloom.functions.json_values import (
    allow_duplicate_keys,
    get_amount,
    is_non_string,
    json_type,
    parse_document,
    get_string,
    get_variant,
)
from jobloom.functions.markup import json_ld_blocks, plain_text
from jobloom.functions.text import LIST_SEPARATOR, empty_if_null, null_if_empty
from jobloom.operators.frames import with_columns_once, count_by, scalar_aggregate
from jobloom.operators.keywords import tag_keywords
from jobloom.plans.crawl.links import is_successful_fetch
from jobloom.sources.scratch import keep
from jobloom.sources.tables import write_table
from jobloom.sources.versions import VersionedFolder

SCRAPED = "scraped"
NO_POSTING = "no_posting"
PARSE_FAILED = "parse_failed"
FETCH_FAILED = "fetch_failed"


def parse_pages(detail_pages: DataFrame) -> DataFrame:
    """Replace each fetch's ``html`` with ``posting`` (a variant), ``blocks``, ``posting_block`` and ``outcome``.

    The posting is the first JSON-LD block that is an object of type ``JobPosting``. Malformed pages never raise
    an error.
    """
    allow_duplicate_keys(detail_pages.sparkSession)
    documents = when(
        is_successful_fetch(),
        transform(json_ld_blocks(empty_if_null("html")), parse_document),
    )
    document_types = transform(
        "documents", lambda document: try_variant_get(document, '$["@type"]', "string")
    )
    posting_index = nullif(array_position(document_types, "JobPosting"), lit(0)).cast(
        "int"
    )
    has_invalid_type = is_non_string(_posting_field("description")) | is_non_string(
        _posting_field("jobLocationType")
    )
    outcome = (
        when(~is_successful_fetch(), FETCH_FAILED)
        .when(col("posting_block").isNull(), NO_POSTING)
        .when(has_invalid_type, PARSE_FAILED)
        .otherwise(SCRAPED)
    )
    return (
        with_columns_once(
            with_columns_once(detail_pages, documents=documents),
            posting_block=posting_index,
        )
        .withColumn("posting", try_element_at("documents", "posting_block"))
        .withColumns({"blocks": array_size("documents"), "outcome": outcome})
        .drop("html", "documents")
    )


def with_posting_fields(parsed_pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the 18 posting record fields to parsed pages. Values are only meaningful where a posting was found."""
    requirements = try_variant_get(
        "posting", "$.applicantLocationRequirements", "array<variant>"
    )
    countries = F.filter(
        transform(requirements, lambda location: get_string(location, "name")),
        lambda name: name != "",
    )
    return _with_skills(_with_text_columns(parsed_pages), keywords).withColumns(
        {
            "company": empty_if_null(get_string("posting", "hiringOrganization.name")),
            "company_url": empty_if_null(
                get_string("posting", "hiringOrganization.url")
            ),
            "city": get_string("posting", "jobLocation.address.addressLocality"),
            "country": null_if_empty(array_join(countries, LIST_SEPARATOR)),
            "salary_min": get_amount("posting", "baseSalary.value.minValue"),
            "salary_max": get_amount("posting", "baseSalary.value.maxValue"),
            "salary_currency": get_string("posting", "baseSalary.currency"),
            "salary_period": get_string("posting", "baseSalary.value.unitText"),
            "employment_type": get_string("posting", "employmentType"),
            "work_setup": _work_setup(),
            "experience_level": _experience_level(),
            "posting_date": get_string("posting", "datePosted"),
            "valid_through": get_string("posting", "validThrough"),
            "job_url": col("url"),
            "scraped_at": col("fetched_at"),
        }
    )


def classify_fetches(detail_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its outcome, JSON-LD block count and the position of the posting block."""
    return (
        parse_pages(detail_pages)
        .select("fetch_id", "url", "outcome", "blocks", "posting_block")
        .distinct()
    )


def count_outcomes(outcomes: DataFrame) -> dict[str, int]:
    return dict(count_by(outcomes, "outcome").collect())


def audit_fetches(detail_pages: DataFrame, output: str) -> DataFrame:
    """Publish and return the outcome of every fetch, also writing skipped fetches to a separate table."""
    with VersionedFolder(detail_pages.sparkSession, output).publish() as version:
        outcomes = write_table(
            version.folder, "outcomes", classify_fetches(detail_pages)
        )
        write_table(
            version.folder, "skipped", outcomes.filter(col("outcome") != SCRAPED)
        )
        version.facts["outcomes"] = count_outcomes(outcomes)
    return outcomes


def posting_records(detail_pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one flattened record for each fetch whose posting was parsed successfully."""
    records = with_posting_fields(
        parse_pages(detail_pages).filter(col("outcome") == SCRAPED), keywords
    )
    return records.select(
        "fetch_id",
        "job_title",
        "company",
        "company_url",
        "city",
        "country",
        "salary_min",
        "salary_max",
        "salary_currency",
        "salary_period",
        "employment_type",
        "work_setup",
        "experience_level",
        "required_skills",
        "job_description",
        "posting_date",
        "valid_through",
        "job_url",
        "scraped_at",
    ).distinct()


def extract_plain_descriptions(detail_pages: DataFrame) -> DataFrame:
    """Return each posting's full description as plain text, with its length in code points."""
    descriptions = (
        _with_text_columns(_parse_postings(detail_pages))
        .select("fetch_id", "job_description")
        .distinct()
    )
    return descriptions.withColumn("n_chars", length("job_description"))


def required_skills(detail_pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the skill keywords found in each posting's title or description."""
    return (
        _with_skills(_with_text_columns(_parse_postings(detail_pages)), keywords)
        .select("fetch_id", "required_skills")
        .distinct()
    )


def classify_levels_and_setups(detail_pages: DataFrame) -> DataFrame:
    """Classify each posting's experience level and work setup."""
    return (
        _with_text_columns(_parse_postings(detail_pages))
        .select(
            "fetch_id",
            _experience_level().alias("experience_level"),
            _work_setup().alias("work_setup"),
        )
        .distinct()
    )


def profile_field_types(detail_pages: DataFrame) -> DataFrame:
    """Count postings by top-level field and JSON type, reporting missing fields as ``absent``."""
    fields = col("posting").cast("map<string,variant>")
    field_types = map_entries(
        transform_values(fields, lambda _, value: json_type(value))
    )
    schemas = (
        _parse_postings(detail_pages)
        .select("fetch_id", field_types.alias("shape"))
        .distinct()
    )
    type_counts = keep(
        count_by(
            schemas.select(inline_outer("shape").alias("field", "json_type")),
            "field",
            "json_type",
        )
    )
    # Every posting has an @type field, so its count equals the total number of postings.
    total = scalar_aggregate(
        type_counts.filter(col("field") == "@type"), F.sum("postings")
    )
    absent_counts = (
        type_counts.groupBy("field")
        .agg(F.sum("postings").alias("having"))
        .select(
            "field",
            lit("absent").alias("json_type"),
            (total - col("having")).alias("postings"),
        )
        .filter(col("postings") > 0)
    )
    return type_counts.unionByName(absent_counts).withColumn(
        "share", col("postings") / total
    )


def _parse_postings(detail_pages: DataFrame) -> DataFrame:
    return parse_pages(detail_pages.filter(is_successful_fetch())).filter(
        col("posting_block").isNotNull()
    )


def _posting_field(path: str) -> Column:
    return get_variant("posting", path)


def _with_text_columns(parsed_pages: DataFrame) -> DataFrame:
    with_description = with_columns_once(
        parsed_pages,
        job_description=plain_text(empty_if_null(get_string("posting", "description"))),
    )
    return with_description.withColumn(
        "job_title", empty_if_null(get_string("posting", "title"))
    )


def _with_skills(postings: DataFrame, keywords: DataFrame) -> DataFrame:
    return tag_keywords(
        postings,
        concat_ws(" ", "job_title", "job_description"),
        keywords,
        "required_skills",
    )


def _experience_level() -> Column:
    months = classification.parse_experience_months(
        _posting_field("experienceRequirements.monthsOfExperience")
    )
    return classification.experience_level(months)


def _work_setup() -> Column:
    return classification.work_setup(
        _posting_field("jobLocationType"), col("job_description")
    )
