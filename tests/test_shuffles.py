"""Tests that loads and exports minimize shuffles of wide rows."""

from __future__ import annotations

import hashlib

from jobloom.plans.analytics import browsing
from jobloom.plans.warehouse import load as load_job
from jobloom.plans.warehouse.store import (
    open_warehouse,
    read_updated_job_ids,
    write_warehouse,
)
from jobloom.session import overridden
from jobloom.sources.json_files import part_name
from tests.support import assert_same_rows, write_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_insert_heavy_tables(folder) -> str:
    urls = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3_999)]
    existing_jobs = [
        {"job_id": i, "job_url": url, "job_title": "Old"}
        for i, url in enumerate(urls[:2_000])
    ]
    raw_postings = [
        {
            "job_url": url,
            "job_title": "New",
            "company": "C",
            "dump_file": "f",
            "dump_pos": position,
        }
        for position, url in enumerate(urls[1_999:])
    ]
    return write_tables(folder, jobs=existing_jobs, raw_postings=raw_postings)


def test_layer_merge_joins_only_updated_job_ids_against_older_rows(
    spark, empty_folder, tmp_path
):
    source = write_insert_heavy_tables(tmp_path / "source")
    warehouse_path = str(tmp_path / "warehouse")
    load_job.load_raw(spark, empty_folder, warehouse_path, seed=source)
    layer = load_job.load_raw(spark, source, warehouse_path, incremental=True)
    assert_same_rows(read_updated_job_ids(spark, layer.folder), [{"job_id": 1_999}])
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "2k"}):
        jobs = open_warehouse(spark, warehouse_path).jobs
        assert "Exchange hashpartitioning" not in get_executed_plan(jobs)
        assert dict(jobs.groupBy("job_title").count().collect()) == {
            "Old": 1_999,
            "New": 2_000,
        }


def test_browser_rows_are_partitioned_in_one_shuffle(spark, awkward_folder):
    warehouse = open_warehouse(spark, awkward_folder)
    with overridden(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", **browsing.COPARTITION_JOIN_SETTINGS}
    ):
        partitioned_df = browsing.build_browser_rows(
            warehouse, part=part_name("part-", "job_id", 1)
        )
        plan_above_scan = get_executed_plan(
            partitioned_df.groupBy(*partitioned_df.columns).count()
        ).partition("FileScan")[0]
        assert plan_above_scan.count("Exchange") == 1
        assert_same_rows(
            partitioned_df.drop("part"), browsing.build_browser_rows(warehouse)
        )


def test_insert_heavy_load_does_not_shuffle_existing_jobs(spark, tmp_path, monkeypatch):
    def write_warehouse_spy(version, tables, *args, **kwargs):
        plans.append(get_executed_plan(tables.jobs))
        write_warehouse(version, tables, *args, **kwargs)

    source = write_insert_heavy_tables(tmp_path / "source")
    plans = []
    monkeypatch.setattr(load_job, "write_warehouse", write_warehouse_spy)
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "2k"}):
        load_job.load_raw(spark, source, str(tmp_path / "warehouse"), seed=source)
    assert "Exchange" not in plans[0].partition("FileScan")[0]
