"""Data quality audits of what cleaning rejects, drops or silently loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    sha2,
    split,
    struct,
    to_json,
    when,
)

from jobloom.functions.dates import iso_date
from jobloom.functions.pay import periods_per_year, annualize
from jobloom.functions.text import collapse_spaces, is_missing
from jobloom.operators.frames import count_by
from jobloom.plans.cleaning.postings import (
    RECORD_ORDER,
    SALARY_FIELDS,
    deduplicate_by_url,
)
from jobloom.plans.cleaning.rates import USD, has_salary, with_rate, with_usd_pay
from jobloom.sources.schemas import POSTING_RECORD_SCHEMA
from jobloom.vocabulary import PAY_COLUMN


def find_invalid_records(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the full raw records that fail validation, with the failed checks in a ``problems`` array."""
    checks = {
        "missing_url": is_missing("job_url"),
        "missing_title": is_missing(collapse_spaces("job_title")),
        "missing_company": is_missing(collapse_spaces("company")),
        **{
            f"bad_{field}": ~is_missing(field) & iso_date(field).isNull()
            for field in ("posting_date", "valid_through", "scraped_at")
        },
        "unknown_currency": has_salary() & col("units_per_usd").isNull(),
        "unknown_period": has_salary()
        & ~is_missing("salary_period")
        & periods_per_year("salary_period").isNull(),
        "reversed_salary": col("salary_min") > col("salary_max"),
    }
    failed_checks = concat_ws(
        ",",
        *[when(is_invalid, check_name) for check_name, is_invalid in checks.items()],
    )
    return (
        with_rate(raw, rates)
        .filter(failed_checks != "")
        .select(*raw.columns, split(failed_checks, ",").alias("problems"))
    )


def audit_duplicate_urls(raw: DataFrame) -> DataFrame:
    """Report which record is retained for each duplicate URL and whether later records differ from it."""
    # Adding zero normalises -0.0 to 0.0. Versions are compared by hash to avoid shuffling the text columns.
    content_columns = [
        (col(name) + 0.0 if name in ("salary_min", "salary_max") else col(name)).alias(
            name
        )
        for name in POSTING_RECORD_SCHEMA.names
        if name != "scraped_at"
    ]
    record = struct(*RECORD_ORDER, struct(*SALARY_FIELDS).alias("salary"))
    hashed_records = raw.select(
        "job_url",
        record.alias("record"),
        sha2(to_json(struct(*content_columns)), 256).alias("version"),
    )
    url_stats = hashed_records.groupBy("job_url").agg(
        count("*").alias("records"),
        count_distinct("record.dump_file").alias("files"),
        count_distinct("version").alias("versions"),
        F.min("record").alias("first"),
        F.max("record").alias("last"),
    )
    return url_stats.filter(col("records") > 1).select(
        "job_url",
        "records",
        "files",
        col("first.dump_file").alias("kept_file"),
        col("first.dump_pos").alias("kept_pos"),
        col("last.dump_file").alias("last_file"),
        "versions",
        (col("first.salary") != col("last.salary")).alias("salary_changed"),
    )


def get_applied_rates(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the exchange rate applied to each currency in the deduplicated records, always including USD."""
    records_with_currency = deduplicate_by_url(raw, "salary_currency").filter(
        col("salary_currency") != ""
    )
    usd_row = rates.filter(col("currency") == USD).select(
        "currency", lit(0).alias("postings")
    )
    counts = count_by(
        records_with_currency, col("salary_currency").alias("currency")
    ).unionByName(usd_row)
    return (
        counts.groupBy("currency")
        .agg(F.sum("postings").alias("postings"))
        .join(rates, "currency", "left")
    )


def audit_salary_conversions(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return annual salary bounds in local currency and USD for each deduplicated record with a salary."""
    return with_usd_pay(
        deduplicate_by_url(raw, *SALARY_FIELDS).filter(has_salary()), rates
    ).select(
        "job_url",
        "salary_currency",
        annualize(col("salary_min"), "salary_period").alias("salary_min_annual_local"),
        annualize(col("salary_max"), "salary_period").alias("salary_max_annual_local"),
        "salary_min_usd_annual",
        "salary_max_usd_annual",
        PAY_COLUMN,
    )
