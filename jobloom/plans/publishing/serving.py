"""The serving layer: one location with stable paths for BI tools, the dashboard and SQL sessions::

    views.sql                          a Spark SQL script that defines the six tables and the eleven views
    fact_jobs.csv/, dim_date.csv/ ...  the seven star schema tables
    summary.json, jobs.json/ ...       the ten dashboard documents
    releases/v000002/replaced/         the exports replaced by release 2

A release is fully staged under ``releases`` and then moved into place, with one rename per export. The script resolves
the current warehouse version at run time, so new sessions see later loads without a new release.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from jobloom.plans.publishing import dashboard, star, views
from jobloom.plans.warehouse.store import open_warehouse, build_tables_script
from jobloom.session import run_concurrently
from jobloom.sources.files import FileStore, join_path
from jobloom.sources.versions import Version, VersionedFolder

VIEWS_SCRIPT_FILE = "views.sql"
RELEASES = "releases"
STAGED = "staged"
REPLACED = "replaced"


def release(spark: SparkSession, warehouse_path: str, location: str) -> Version:
    """Complete any interrupted release, then export the warehouse to the stable paths under ``location``.

    A path never holds a partial export, but it is briefly missing between the two renames that replace it.
    """
    releases = VersionedFolder(spark, join_path(location, RELEASES))
    store = FileStore(spark, location)
    if previous_release := releases.current():
        _move_into_place(store, previous_release, location)
    snapshot = open_warehouse(spark, warehouse_path)
    with releases.publish(warehouse=warehouse_path) as version:
        staging_path = join_path(version.folder, STAGED)
        exports = {
            "tables": partial(star.write_star, snapshot, staging_path),
            "documents": partial(dashboard.write_dashboard, snapshot, staging_path),
        }
        version.facts.update(run_concurrently(spark, exports)["tables"])
        script = f"{build_tables_script(spark, warehouse_path)}\n{views.build_views_script()}"
        script_path = join_path(location, VIEWS_SCRIPT_FILE)
        if not store.exists(script_path) or store.read_text(script_path) != script:
            store.write_text(join_path(staging_path, VIEWS_SCRIPT_FILE), script)
    _move_into_place(store, version, location)
    return version


def register_published_views(spark: SparkSession, location: str) -> None:
    """Run the published script in a session, as ``spark-sql -i views.sql`` would."""
    for statement in (
        FileStore(spark, location)
        .read_text(join_path(location, VIEWS_SCRIPT_FILE))
        .split(";\n")[:-1]
    ):
        spark.sql(statement)


def summarize_release(spark: SparkSession, location: str) -> DataFrame:
    """Return ``name, entries, total`` for every view, table and document, given only the serving location."""
    register_published_views(spark, location)
    latest_release = VersionedFolder(spark, join_path(location, RELEASES)).current()
    served_version = Version(latest_release.number, location, latest_release.facts)
    summary = views.compute_view_totals(spark).toDF("name", "entries", "total")
    for suffix, count_entries in (
        (".csv", star.exported_rows),
        (".json", dashboard.exported_entries),
    ):
        counts = (
            count_entries(spark, served_version)
            .toDF("name", "entries")
            .withColumn("name", concat("name", lit(suffix)))
        )
        summary = summary.unionByName(counts, allowMissingColumns=True)
    return summary


def _move_into_place(store: FileStore, version: Version, location: str) -> None:
    for name in store.names(join_path(version.folder, STAGED)):
        if store.exists(join_path(location, name)):
            store.make_folder(join_path(version.folder, REPLACED))
            store.rename(
                join_path(location, name), join_path(version.folder, REPLACED, name)
            )
        store.rename(join_path(version.folder, STAGED, name), join_path(location, name))
