"""Compute warehouse changes from cleaned postings, using a set-based join instead of per-row lookups.

Cleaned postings have ``skills`` and ``countries`` as arrays of distinct names, and an ``arrival`` ordering column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from jobloom.functions.text import distinct_names, is_missing, null_if_empty
from jobloom.operators.frames import (
    scalar_aggregate,
    row_count,
    union_all,
    zero_if_null,
)
from jobloom.operators.identifiers import fill_ids
from jobloom.operators.joins import lookup_join, prefilter_by_batch
from jobloom.operators.ranking import first_per_key
from jobloom.plans.warehouse.model import (
    BRIDGED_DIMENSIONS,
    COMPANY,
    DIMENSIONS,
    LOCATION,
    SKILL,
    Dimension,
    Warehouse,
)
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.sources.scratch import Scratch

# Source fields whose empty strings are stored as null. Categorical columns that reports group by are left unchanged.
OPTIONAL_TEXT_COLUMNS = ("city", "salary_currency", "salary_period")


def rejection_reason() -> Column:
    """Return the reason a cleaned posting fails validation, or null if it is valid."""
    return (
        when(is_missing("job_url"), "missing_url")
        .when(is_missing("job_title_clean"), "missing_title")
        .when(is_missing("company_clean"), "missing_company")
    )


def filter_accepted(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(rejection_reason().isNull())


def filter_rejected(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_max_id(
    warehouse: Warehouse, id_column: str, known: Mapping[str, int] | None = None
) -> Column:
    """Return the maximum ``id_column`` value in use, scanning the tables unless it is ``known`` from an earlier load.

    Orphaned foreign keys are included so that a new row is never assigned an id that is already referenced.
    """
    if known:
        return lit(known[id_column]).cast("long")
    references = [
        warehouse.table(name).select(id_column)
        for name in WAREHOUSE_SCHEMAS
        if id_column in WAREHOUSE_SCHEMAS[name].names
    ]
    if id_column == LOCATION.id:
        references.append(warehouse.jobs.select(LOCATION.job_column))
    return scalar_aggregate(
        union_all(ids.toDF("id") for ids in references), zero_if_null(F.max("id"))
    )


def build_missing_rows(
    warehouse: Warehouse,
    dimension: Dimension,
    candidates: DataFrame,
    known: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the candidates missing from a dimension, with new surrogate keys. Candidate names must be unique."""
    new_rows = candidates.join(warehouse.names(dimension), dimension.name, "left_anti")
    with_null_ids = new_rows.withColumn(dimension.id, lit(None).cast("long"))
    with_ids = fill_ids(
        with_null_ids,
        dimension.id,
        dimension.name,
        get_max_id(warehouse, dimension.id, known),
    )
    return with_ids.select(*WAREHOUSE_SCHEMAS[dimension.table].names)


def build_new_dimension_rows(
    warehouse: Warehouse,
    incoming: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    known: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Return new dimension rows from accepted postings, by table. A new company's URL comes from its first posting."""
    companies = incoming.select(
        col("company_clean").alias(COMPANY.name),
        null_if_empty("company_url").alias("company_url"),
        "arrival",
    )
    countries = distinct_names(array_append("countries", col("primary_country")))
    candidates = {
        COMPANY: first_per_key(companies, COMPANY.name, ["arrival"]),
        SKILL: incoming.select(explode("skills").alias(SKILL.name)).distinct(),
        LOCATION: incoming.select(explode(countries).alias(LOCATION.name)).distinct(),
    }
    return {
        d.table: build_missing_rows(warehouse, d, candidates[d], known)
        for d in dimensions
    }


def resolve_job_keys(
    warehouse: Warehouse, incoming: DataFrame, known: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each accepted URL with its existing or new ``job_id``, an ``is_new`` flag and its dimension names."""
    job_keys = (
        incoming.select(
            "job_url", "company_clean", "primary_country", "skills", "countries"
        )
        .join(
            prefilter_by_batch(
                warehouse.jobs.select("job_url", "job_id"), incoming, "job_url"
            ),
            "job_url",
            "left",
        )
        .withColumn("is_new", col("job_id").isNull())
    )
    return fill_ids(
        job_keys, "job_id", "job_url", get_max_id(warehouse, "job_id", known)
    )


@dataclass(frozen=True)
class MergePlan:
    """A batch of cleaned postings, one per URL, matched against a warehouse snapshot, with all new ids assigned."""

    stored: Warehouse
    cleaned: DataFrame
    keys: DataFrame
    new_rows: dict[str, DataFrame]
    updated_ids: DataFrame

    @classmethod
    def plan(
        cls,
        warehouse: Warehouse,
        cleaned: DataFrame,
        scratch: Scratch,
        dimensions: Sequence[Dimension] = DIMENSIONS,
        known: Mapping[str, int] | None = None,
    ) -> MergePlan:
        """Assign ids for jobs and ``dimensions``. ``cleaned`` is read several times, so it should be materialized."""
        incoming = filter_accepted(cleaned)
        new_rows = build_new_dimension_rows(warehouse, incoming, dimensions, known)
        materialized = scratch.keep_all(
            {"keys": resolve_job_keys(warehouse, incoming, known), **new_rows}
        )
        keys = materialized.pop("keys")
        # Materialize the updated ids for an accurate size estimate, so a broadcast can avoid shuffling existing jobs.
        return cls(
            warehouse,
            cleaned,
            keys,
            materialized,
            scratch.keep(keys.filter(~col("is_new")).select("job_id")),
        )

    def highest_ids(self, known: Mapping[str, int] | None = None) -> DataFrame:
        """Return one row with each id column's maximum after the merge, as the high-water marks for the next merge."""
        rows_by_id_column = {"job_id": self.keys} | {
            dimension.id: self.new_rows[dimension.table] for dimension in DIMENSIONS
        }
        max_ids = [
            greatest(
                get_max_id(self.stored, id_column, known),
                scalar_aggregate(df, F.max(id_column)),
            ).alias(id_column)
            for id_column, df in rows_by_id_column.items()
        ]
        return self.stored.spark.range(0, 1, 1, 1).select(*max_ids)

    def changes(self) -> Warehouse:
        """Return the change set: new dimension rows, incoming jobs with their ids, and all their bridge rows."""
        dimensions_by_bridge = {
            dimension.bridge: dimension for dimension in BRIDGED_DIMENSIONS
        }

        def build_table_changes(name: str) -> DataFrame:
            if name in dimensions_by_bridge:
                return self._links(dimensions_by_bridge[name])
            return self._jobs() if name == "jobs" else self.new_rows[name]

        return Warehouse(self.stored.spark, build_table_changes)

    def merged(self, **overrides: DataFrame) -> Warehouse:
        """Return the snapshot with the change set applied. ``overrides`` replaces tables in the change set."""
        return self.stored.after(
            self.changes().replacing(**overrides), replaced=[self.updated_ids]
        )

    def statistics(self) -> DataFrame:
        """Return one row with counts of inserted, updated and rejected jobs, and of new rows in each dimension."""
        dimension_counts = [
            row_count(self.new_rows[d.table]).alias(f"{d.table}_created")
            for d in DIMENSIONS
        ]
        job_counts = self.keys.agg(
            count_if("is_new").alias("new_jobs"),
            count_if(~col("is_new")).alias("updated_jobs"),
        )
        return job_counts.select(
            "*",
            row_count(filter_rejected(self.cleaned)).alias("rejected_jobs"),
            *dimension_counts,
        )

    def link_changes(self) -> DataFrame:
        """Classify each incoming job's skills and countries as ``added``, ``removed`` or ``unchanged``."""
        incoming = self.keys.withColumnsRenamed(
            {d.list_column: f"new_{d.list_column}" for d in BRIDGED_DIMENSIONS}
        )
        joined = self.stored.restricted_to(self._updated()).with_name_lists(
            incoming, *BRIDGED_DIMENSIONS
        )
        change_structs = []
        for dimension in BRIDGED_DIMENSIONS:
            old_column = dimension.list_column
            new_column = f"new_{dimension.list_column}"
            names_by_change = {
                "added": array_except(new_column, old_column),
                "removed": array_except(old_column, new_column),
                "unchanged": array_intersect(old_column, new_column),
            }
            change_structs += [
                struct(
                    lit(dimension.label).alias("bridge"),
                    lit(change).alias("change"),
                    names.alias("names"),
                )
                for change, names in names_by_change.items()
            ]
        grouped_changes = joined.select("job_url", inline(array(*change_structs)))
        return grouped_changes.select(
            "job_url", "bridge", explode("names").alias("name"), "change"
        )

    def _updated(self) -> DataFrame:
        return self.keys.filter(~col("is_new"))

    def _all_names(self, dimension: Dimension) -> DataFrame:
        """Return one id per name. Existing duplicate names resolve to their lowest id to prevent join fan-out."""
        existing = (
            self.stored.names(dimension)
            .groupBy(dimension.name)
            .agg(F.min(dimension.id).alias(dimension.id))
        )
        return (
            self.new_rows[dimension.table]
            .select(dimension.id, dimension.name)
            .unionByName(existing)
        )

    def _links(self, dimension: Dimension) -> DataFrame:
        exploded = self.keys.select(
            "job_id", explode(dimension.list_column).alias(dimension.name)
        )
        return lookup_join(exploded, self._all_names(dimension), dimension.name).select(
            "job_id", dimension.id
        )

    def _jobs(self) -> DataFrame:
        """Build job rows. Ids are resolved on the narrow key table, so the wide postings need just one unskewed join."""
        job_keys = self.keys
        for dimension, join_key in (
            (COMPANY, "company_clean"),
            (LOCATION, "primary_country"),
        ):
            job_keys = lookup_join(
                job_keys,
                self._all_names(dimension).toDF(dimension.job_column, join_key),
                join_key,
                "left",
            )
        optional_columns = {name: null_if_empty(name) for name in OPTIONAL_TEXT_COLUMNS}
        return (
            filter_accepted(self.cleaned)
            .withColumns({"job_title": col("job_title_clean"), **optional_columns})
            .join(
                job_keys.select(
                    "job_url", "job_id", "company_id", "primary_location_id"
                ),
                "job_url",
            )
            .select(*WAREHOUSE_SCHEMAS["jobs"].names)
        )
