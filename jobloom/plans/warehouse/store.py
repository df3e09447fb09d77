"""Warehouse storage: six tables, stored either directly in a folder or as published versions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.warehouse.model import Warehouse
from jobloom.sources.files import FileStore, join_path
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.sources.tables import (
    empty_table,
    has_table,
    read_for_parsing,
    read_table,
    table_location,
    write_tables,
)
from jobloom.sources.versions import POINTER_FILE, Version, VersionedFolder

# Written to every version. Maps each table name to its CREATE VIEW statement.
TABLE_DEFINITIONS_FILE = "tables.json"

# The ids of the jobs that an incremental layer updates. Only these supersede older rows, and they are a small subset
# of the layer's jobs, so Spark can usually broadcast them instead of shuffling the older layers on every read.
UPDATED_JOBS_TABLE = "updated_jobs"


def open_warehouse(
    spark: SparkSession, location: str, for_parsing: str | None = None
) -> Warehouse:
    """Return the current snapshot of the warehouse at ``location``. Later loads do not affect it.

    ``for_parsing`` names a table whose text will be parsed in full, so it may be repartitioned on read.
    """

    def read_layer_table(folder: str, name: str) -> DataFrame:
        return (read_for_parsing if name == for_parsing else read_table)(
            spark, folder, name
        )

    folders = [
        version.folder for version in VersionedFolder(spark, location).layers()
    ] or [location]
    base, *increments = [
        Warehouse(spark, partial(read_layer_table, folder)) for folder in folders
    ]
    return base.after(
        *increments,
        replaced=[read_updated_job_ids(spark, folder) for folder in folders[1:]],
    )


def read_updated_job_ids(spark: SparkSession, layer: str) -> DataFrame:
    """Read the ``job_id`` of every job whose older rows may be superseded by the ``layer`` folder."""
    return spark.read.schema("job_id long").parquet(
        table_location(layer, _resolve_updates_table(spark, layer))
    )


def has_warehouse(spark: SparkSession, location: str) -> bool:
    return VersionedFolder(spark, location).current() is not None or has_table(
        spark, location, "jobs"
    )


def open_initial_state(
    spark: SparkSession, location: str, seed: str | None = None
) -> Warehouse:
    """Open the warehouse at ``location`` for a load, falling back to ``seed`` and then to empty tables."""
    if has_warehouse(spark, location):
        return open_warehouse(spark, location)
    return (
        open_warehouse(spark, seed)
        if seed
        else Warehouse(spark, lambda name: empty_table(spark, WAREHOUSE_SCHEMAS[name]))
    )


def open_layer(spark: SparkSession, version: Version) -> Warehouse:
    """Open the tables of a single version, which is either a full snapshot or an incremental layer."""
    return Warehouse(spark, partial(read_table, spark, version.folder))


def write_warehouse(
    version: Version,
    tables: Warehouse,
    beneath: Sequence[Version] = (),
    **beside: DataFrame,
) -> None:
    """Write the six tables, their view definitions and any extra tables in ``beside`` to ``version``.

    If ``beneath`` lists earlier layers, the tables form an incremental layer on top of them.
    """
    write_tables(tables.spark, version.folder, tables.tables() | beside)
    store = FileStore(tables.spark, version.folder)
    folders = [store.qualified(layer.folder) for layer in (*beneath, version)]
    store.write_text(
        join_path(version.folder, TABLE_DEFINITIONS_FILE),
        json.dumps(_build_table_definitions(tables.spark, folders)),
    )


def build_tables_script(spark: SparkSession, location: str) -> str:
    """Build a Spark SQL script that creates views of the six tables, resolving the current version at run time."""
    root = FileStore(spark, location).qualified(location)
    if VersionedFolder(spark, location).current() is None:
        statements = list(_build_table_definitions(spark, [root]).values())
    else:
        prefix = f"CREATE OR REPLACE TEMPORARY VIEW warehouse_tables AS FROM json.{_quote_identifier(root)[:-1]}/"
        escaped_prefix = prefix.replace("\\", "\\\\").replace("'", "\\'")
        queries = [
            f"SELECT '{escaped_prefix}' || value || '/{TABLE_DEFINITIONS_FILE}`' FROM text.{_quote_identifier(join_path(root, POINTER_FILE))}"
        ]
        queries += [
            f"SELECT {name} FROM warehouse_tables" for name in WAREHOUSE_SCHEMAS
        ]
        statements = ["DECLARE OR REPLACE VARIABLE table_definition STRING"]
        for query in queries:
            statements += [
                f"SET VARIABLE table_definition = ({query})",
                "EXECUTE IMMEDIATE table_definition",
            ]
    return "".join(f"{statement};\n" for statement in statements)


def _resolve_updates_table(spark: SparkSession, layer: str) -> str:
    return UPDATED_JOBS_TABLE if has_table(spark, layer, UPDATED_JOBS_TABLE) else "jobs"


def _build_table_definitions(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, str]:
    def build_table_ref(folder: str, name: str) -> str:
        return f"parquet.{_quote_identifier(table_location(folder, name))}"

    updated_id_queries = [
        f"SELECT job_id FROM {build_table_ref(layer, _resolve_updates_table(spark, layer))}"
        for layer in folders[1:]
    ]

    def build_layer_query(index: int, name: str) -> str:
        query = f"SELECT {', '.join(WAREHOUSE_SCHEMAS[name].names)} FROM {build_table_ref(folders[index], name)}"
        superseded_ids = " UNION ALL ".join(updated_id_queries[index:])
        needs_anti_join = superseded_ids and "job_id" in WAREHOUSE_SCHEMAS[name].names
        return (
            f"{query} LEFT ANTI JOIN ({superseded_ids}) USING (job_id)"
            if needs_anti_join
            else query
        )

    view_queries = {
        name: " UNION ALL ".join(
            build_layer_query(index, name) for index in range(len(folders))
        )
        for name in WAREHOUSE_SCHEMAS
    }
    return {
        name: f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
        for name, query in view_queries.items()
    }


def _quote_identifier(location: str) -> str:
    return f"`{location.replace('`', '``')}`"
