"""The warehouse data model: a snapshot of the six tables and the relationships between them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators.frames import union_all
from jobloom.operators.joins import lookup_join
from jobloom.operators.layers import merge_layers
from jobloom.operators.name_sets import NameSets, name_sets
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.sources.tables import empty_table
from jobloom.vocabulary import PAY_COLUMN


@dataclass(frozen=True)
class Dimension:
    """Metadata for a dimension table. Jobs reference it through a foreign key, a bridge table, or both."""

    label: str
    table: str
    id: str
    name: str
    job_column: str | None = None
    bridge: str | None = None
    list_column: str | None = None


COMPANY = Dimension(
    "company", "companies", "company_id", "company_name", job_column="company_id"
)
SKILL = Dimension(
    "skill",
    "skills",
    "skill_id",
    "skill_name",
    bridge="job_skills",
    list_column="skills",
)
LOCATION = Dimension(
    "location",
    "locations",
    "location_id",
    "country_name",
    job_column="primary_location_id",
    bridge="job_locations",
    list_column="countries",
)
DIMENSIONS = (COMPANY, SKILL, LOCATION)
BRIDGED_DIMENSIONS = (SKILL, LOCATION)


class Warehouse:
    """A consistent snapshot of the tables. Each is opened lazily with ``open_table(name)`` on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(open_table)

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @property
    def skills(self) -> DataFrame:
        return self.table("skills")

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def job_skills(self) -> DataFrame:
        return self.table("job_skills")

    @property
    def job_locations(self) -> DataFrame:
        return self.table("job_locations")

    @property
    def salaried_jobs(self) -> DataFrame:
        return self.jobs.filter(col(PAY_COLUMN).isNotNull())

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_SCHEMAS}

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a snapshot with the named tables replaced by the given DataFrames."""
        return Warehouse(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def emptying(self, *table_names: str) -> Warehouse:
        """Return a snapshot in which the named tables are empty. The original tables are never opened."""
        return self.replacing(
            **{
                name: empty_table(self.spark, WAREHOUSE_SCHEMAS[name])
                for name in table_names
            }
        )

    def after(
        self, *change_sets: Warehouse, replaced: Sequence[DataFrame] = ()
    ) -> Warehouse:
        """Return a snapshot with the change sets applied, oldest first.

        A change set contains new dimension rows, upserted jobs, and all bridge rows for those jobs. If the ids of
        the updated jobs are already available, pass them in ``replaced``, one DataFrame per change set.
        """
        layers = [self, *change_sets]

        def merge_table(name: str) -> DataFrame:
            versions = [layer.table(name) for layer in layers]
            if "job_id" in WAREHOUSE_SCHEMAS[name].names:
                return merge_layers(
                    versions,
                    "job_id",
                    replaced or [change_set.jobs for change_set in change_sets],
                )
            return union_all(versions)

        return Warehouse(self.spark, merge_table) if change_sets else self

    def names(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's id and name columns."""
        return self.table(dimension.table).select(dimension.id, dimension.name)

    def links(self, dimension: Dimension) -> DataFrame:
        """Join a bridge table to its dimension's names, dropping rows with no matching skill or country."""
        return lookup_join(
            self.table(dimension.bridge), self.names(dimension), dimension.id
        )

    def name_sets(self, dimension: Dimension) -> NameSets:
        """Return the set of skills or countries for each job id that has at least one."""
        return name_sets(self.table(dimension.bridge), self.names(dimension), "job_id")

    def with_company_name(self, jobs: DataFrame) -> DataFrame:
        """Add ``company_name`` to ``jobs``; null where the foreign key has no match."""
        return lookup_join(jobs, self.names(COMPANY), "company_id", "left")

    def with_primary_country(self, jobs: DataFrame) -> DataFrame:
        """Add ``primary_country`` to ``jobs``; null where the foreign key has no match."""
        countries = self.names(LOCATION).toDF("primary_location_id", "primary_country")
        return lookup_join(jobs, countries, "primary_location_id", "left")

    def with_name_lists(self, jobs: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Add each job's ``skills`` or ``countries`` as a sorted array."""
        for dimension in dimensions:
            job_name_sets = self.name_sets(dimension)
            jobs = (
                jobs.join(job_name_sets.rows, "job_id", "left")
                .withColumn(dimension.list_column, job_name_sets.names)
                .drop("packed")
            )
        return jobs

    def restricted_to(self, jobs: DataFrame) -> Warehouse:
        """Return a snapshot with only these jobs and their bridge rows. Dimension tables are not filtered."""
        bridges = {
            d.bridge: self.table(d.bridge).join(
                jobs.select("job_id"), "job_id", "left_semi"
            )
            for d in BRIDGED_DIMENSIONS
        }
        return self.replacing(jobs=jobs, **bridges)

    def named_jobs(self) -> DataFrame:
        """Return all jobs denormalized with their company name, primary country, skills and countries."""
        return self.with_name_lists(
            self.with_primary_country(self.with_company_name(self.jobs)),
            *BRIDGED_DIMENSIONS,
        )
