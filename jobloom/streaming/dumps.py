"""Streaming jobs over incoming raw posting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, explode, lit, struct

from jobloom.functions.dates import iso_date, year_month
from jobloom.functions.pay import implausibility
from jobloom.functions.text import collapse_spaces
from jobloom.operators.joins import null_safe_join
from jobloom.plans.cleaning.postings import (
    RECORD_ORDER,
    deduplicate_by_url,
    parse_skill_names,
)
from jobloom.plans.cleaning.rates import with_usd_pay
from jobloom.sources.files import join_path
from jobloom.sources.scratch import Scratch
from jobloom.streaming.feeds import StreamingJob, batch_stamp
from jobloom.streaming.keyed_tables import KeyedTable
from jobloom.vocabulary import PAY_COLUMN


def first_postings_job(raw: DataFrame, output: str) -> StreamingJob:
    """Build a job that maintains the first record and record count per URL, regardless of dump arrival order."""
    normalized = raw.withColumns(
        {
            "job_title_clean": collapse_spaces("job_title"),
            "company_clean": collapse_spaces("company"),
        }
    )
    first_records = deduplicate_by_url(
        normalized, "job_title_clean", "company_clean", records=count("*")
    )
    writer = first_records.writeStream.outputMode("update").foreachBatch(
        _postings_table(output).upsert
    )
    return StreamingJob(raw.sparkSession, writer, output)


def read_first_postings(spark: SparkSession, output: str) -> DataFrame:
    return _postings_table(output).read(spark)


def skill_demand_job(raw: DataFrame, output: str) -> StreamingJob:
    """Build a job that counts postings per month and skill, using only the first record of each URL.

    Each batch adds the records that have become the first for their URL. If one supersedes a previously received
    record, the old contribution is looked up and retracted; other batches do not read the history at all.
    """
    contributions = _contributions_table(output)
    counts = _counts_table(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with Scratch(spark) as scratch:
            updates = scratch.keep(
                batch_df.select("job_url", "posting_month", "skills", "displaces")
            )
            superseded_urls = scratch.keep(
                updates.filter("displaces").select("job_url")
            )
            retractions = null_safe_join(
                contributions.read(spark), superseded_urls, ["job_url"], "left_semi"
            )
            # Write the counts first: a replay can skip them, but cannot recompute them from updated contributions.
            counts.add(
                _build_demand_deltas(retractions, -1).union(
                    _build_demand_deltas(updates, 1)
                ),
                batch_id,
            )
            contributions.upsert(updates.drop("displaces"), batch_id)

    enriched = raw.withColumns(
        {
            "posting_month": year_month(iso_date("posting_date")),
            "skills": parse_skill_names(),
            "stamp": batch_stamp(),
        }
    )
    first_records = deduplicate_by_url(
        enriched,
        "posting_month",
        "skills",
        "stamp",
        displaces=F.min("stamp") != F.max("stamp"),
    )
    writer = first_records.filter(col("stamp") == batch_stamp()).writeStream.outputMode(
        "update"
    )
    return StreamingJob(raw.sparkSession, writer.foreachBatch(process_batch), output)


def read_skill_demand(spark: SparkSession, output: str) -> DataFrame:
    """Return posting counts per month and skill, with their share of that month's postings."""
    counts = (
        _counts_table(output)
        .read(spark)
        .select("cell.*", "postings")
        .filter(col("postings") > 0)
    )
    monthly_totals = counts.filter(col("skill").isNull()).select(
        "posting_month", col("postings").alias("in_month")
    )
    skill_counts = counts.filter(col("skill").isNotNull()).join(
        monthly_totals, "posting_month"
    )
    return skill_counts.select(
        *counts.columns, (col("postings") / col("in_month")).alias("share")
    )


def pay_alerts_job(raw: DataFrame, rates: DataFrame, output: str) -> StreamingJob:
    """Build a job that queues records with implausible pay. The file sink's log guarantees exactly-once appends."""
    validated = with_usd_pay(raw, rates).select(
        *RECORD_ORDER,
        "job_url",
        PAY_COLUMN,
        implausibility(col(PAY_COLUMN)).alias("reason"),
    )
    writer = validated.filter(col("reason").isNotNull()).writeStream.format("parquet")
    return StreamingJob(
        raw.sparkSession, writer.option("path", join_path(output, "queue")), output
    )


def read_pay_alerts(spark: SparkSession, output: str) -> DataFrame:
    schema_ddl = f"dump_file string, dump_pos bigint, job_url string, {PAY_COLUMN} double, reason string"
    return spark.read.schema(schema_ddl).parquet(join_path(output, "queue"))


def _build_demand_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Return one count delta per skill of each dated posting, plus a null-skill delta for the monthly total."""
    dated_postings = contributions.filter(col("posting_month").isNotNull())
    exploded = dated_postings.withColumn(
        "skill", explode(array_append("skills", lit(None).cast("string")))
    )
    return exploded.select(
        struct("posting_month", "skill").alias("cell"), lit(sign).alias("postings")
    )


def _postings_table(output: str) -> KeyedTable:
    value_ddl = "dump_file string, dump_pos bigint, job_title_clean string, company_clean string, records bigint"
    return KeyedTable(
        join_path(output, "postings"), "job_url", f"job_url string, {value_ddl}"
    )


def _contributions_table(output: str) -> KeyedTable:
    schema_ddl = "job_url string, posting_month string, skills array<string>"
    return KeyedTable(join_path(output, "contributions"), "job_url", schema_ddl)


def _counts_table(output: str) -> KeyedTable:
    schema_ddl = "cell struct<posting_month: string, skill: string>, postings bigint"
    return KeyedTable(join_path(output, "demand"), "cell", schema_ddl)
