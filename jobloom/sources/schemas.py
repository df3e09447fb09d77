"""Explicit schemas. Skipping schema inference saves a pass over the data and preserves the columns of empty tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(_build_fields(**column_types))


# A scraped record as stored in dump files.
POSTING_RECORD_SCHEMA = _build_schema(
    job_url=TEXT,
    job_title=TEXT,
    company=TEXT,
    company_url=TEXT,
    city=TEXT,
    country=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    salary_currency=TEXT,
    salary_period=TEXT,
    employment_type=TEXT,
    work_setup=TEXT,
    experience_level=TEXT,
    required_skills=ArrayType(TEXT),
    job_description=TEXT,
    posting_date=TEXT,
    valid_through=TEXT,
    scraped_at=TEXT,
)

# The three CSV tables passed from the cleaning stage to the load stage, with columns in file order.
CLEANED_SCHEMAS = {
    "jobs_clean": _build_schema(
        job_url=TEXT,
        job_title_clean=TEXT,
        company_clean=TEXT,
        primary_country=TEXT,
        country=TEXT,
        country_count=INT,
        salary_min=DOUBLE,
        salary_max=DOUBLE,
        salary_currency=TEXT,
        salary_period=TEXT,
        salary_min_usd_annual=DOUBLE,
        salary_max_usd_annual=DOUBLE,
        salary_avg_usd_annual=DOUBLE,
        employment_type=TEXT,
        work_setup=TEXT,
        experience_level=TEXT,
        skills_list=TEXT,
        skill_count=INT,
        job_description=TEXT,
        posting_date=DATE,
        valid_through=DATE,
        scraped_at=TIMESTAMP,
        company_url=TEXT,
        city=TEXT,
    ),
    "job_countries": _build_schema(job_url=TEXT, country=TEXT),
    "job_skills": _build_schema(job_url=TEXT, skill=TEXT),
}

# The warehouse: the jobs fact table, three dimension tables and two bridge tables.
WAREHOUSE_SCHEMAS = {
    "jobs": _build_schema(
        job_id=LONG,
        job_url=TEXT,
        job_title=TEXT,
        company_id=LONG,
        city=TEXT,
        primary_location_id=LONG,
        salary_min=DOUBLE,
        salary_max=DOUBLE,
        salary_currency=TEXT,
        salary_period=TEXT,
        salary_min_usd_annual=DOUBLE,
        salary_max_usd_annual=DOUBLE,
        salary_avg_usd_annual=DOUBLE,
        employment_type=TEXT,
        work_setup=TEXT,
        experience_level=TEXT,
        job_description=TEXT,
        posting_date=DATE,
        valid_through=DATE,
        scraped_at=TIMESTAMP,
    ),
    "companies": _build_schema(company_id=LONG, company_name=TEXT, company_url=TEXT),
    "skills": _build_schema(skill_id=LONG, skill_name=TEXT),
    "locations": _build_schema(location_id=LONG, country_name=TEXT),
    "job_skills": _build_schema(job_id=LONG, skill_id=LONG),
    "job_locations": _build_schema(job_id=LONG, location_id=LONG),
}

# All tables that a source folder may contain.
TABLE_SCHEMAS = {
    "search_pages": _build_schema(
        fetch_id=LONG,
        crawl_id=LONG,
        page_no=INT,
        url=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        html=TEXT,
    ),
    "detail_pages": _build_schema(
        fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, http_status=INT, html=TEXT
    ),
    "seen_urls": _build_schema(link=TEXT),
    "raw_postings": StructType(
        POSTING_RECORD_SCHEMA.fields + _build_fields(dump_file=TEXT, dump_pos=LONG)
    ),
    "fx_rates": _build_schema(rate_date=DATE, currency=TEXT, units_per_usd=DOUBLE),
    "skill_keywords": _build_schema(keyword_no=LONG, keyword=TEXT),
    **WAREHOUSE_SCHEMAS,
}
