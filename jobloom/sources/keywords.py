"""The manually maintained list of skill keywords to detect in postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from jobloom.sources.tables import has_table, read_table

# Data analyst skills, used when a source has no keyword list. Records list their skills in this order.
DEFAULT_KEYWORDS = (
    "SQL",
    "Python",
    "Excel",
    "Power BI",
    "Tableau",
    "R",
    "Snowflake",
    "AWS",
    "Azure",
    "Google Cloud",
    "Spark",
    "Pandas",
    "NumPy",
    "Machine Learning",
    "Statistics",
    "ETL",
    "Git",
    "Docker",
)


def read_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``skill_keywords`` table from ``folder``, falling back to the default list with the same columns."""
    if has_table(spark, folder, "skill_keywords"):
        return read_table(spark, folder, "skill_keywords")
    return spark.range(1).select(
        posexplode(lit(list(DEFAULT_KEYWORDS))).alias("keyword_no", "keyword")
    )
