"""Tests that streaming results match batch results regardless of arrival order or worst-case crash timing."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from jobloom.plans.cleaning.rates import get_latest_rates
from jobloom.sources import versions
from jobloom.sources.tables import read_table
from jobloom.streaming import crawl, dumps, ingest
from jobloom.streaming.feeds import read_feed
from jobloom.streaming.keyed_tables import KeyedTable
from tests.expectations import check_result
from tests.support import read_rows, collect_rows, run_sql, write_rows

STREAM_SOURCE_TABLES = ("search_pages", "detail_pages", "raw_postings")

JOBS = {
    "stream_first_postings": (
        dumps.first_postings_job,
        ["raw_postings"],
        dumps.read_first_postings,
    ),
    "stream_monthly_skill_demand": (
        dumps.skill_demand_job,
        ["raw_postings"],
        dumps.read_skill_demand,
    ),
    "stream_pay_alerts": (
        dumps.pay_alerts_job,
        ["raw_postings", "fx_rates"],
        dumps.read_pay_alerts,
    ),
    "stream_crawl_health": (crawl.health_job, ["detail_pages"], crawl.read_health),
    "stream_crawl_backlog": (
        crawl.backlog_job,
        ["search_pages", "detail_pages", "seen_urls"],
        crawl.read_backlog,
    ),
    "stream_pages_to_warehouse": (
        ingest.warehouse_job,
        ["detail_pages", "seen_urls", "skill_keywords", "fx_rates"],
        ingest.read_jobs,
    ),
}


class StreamingJobHarness:
    """Runs a streaming job on the edge-case tables, with rows shuffled and delivered in three chunks."""

    def __init__(self, spark, name: str, source: str, folder: Path):
        self.spark = spark
        self.name = name
        self.source = source
        self.folder = folder
        self.output = str(folder / "output")

    def deliver(self, chunk_index: int) -> None:
        for table in STREAM_SOURCE_TABLES:
            rows = read_rows(self.source, table)
            random.Random(9).shuffle(rows)
            write_rows(
                self.folder / table / f"{chunk_index}.parquet",
                table,
                rows[chunk_index::3],
            )

    def run(self) -> None:
        build_job, input_tables, _ = JOBS[self.name]
        build_job(*map(self._input, input_tables), self.output).start(
            state_partitions=2
        ).awaitTermination()

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit files to simulate a crash between its write and its commit."""
        for path in Path(self.output, "_checkpoint", "commits").glob(f"*{batch_id}*"):
            path.unlink()

    def check(self) -> None:
        check_result(
            self.name,
            collect_rows(JOBS[self.name][2](self.spark, self.output)),
            self.source,
        )

    def _input(self, table: str):
        if table in STREAM_SOURCE_TABLES:
            return read_feed(
                self.spark, str(self.folder / table), table, files_per_batch=1
            )
        static_df = read_table(self.spark, self.source, table)
        return get_latest_rates(static_df) if table == "fx_rates" else static_df


@pytest.mark.parametrize("name", JOBS)
def test_restart_and_batch_replay_are_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(versions, "FEWEST_MERGED", 2)
    job = StreamingJobHarness(spark, name, awkward_folder, tmp_path)
    job.deliver(2)
    job.deliver(0)
    job.run()
    job.forget_commit(1)
    job.deliver(1)
    job.run()
    job.check()


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("stream_monthly_skill_demand", "contributions"),
        ("stream_pages_to_warehouse", "origins"),
    ],
)
def test_recovers_from_partially_written_batch(
    spark, awkward_folder, tmp_path, monkeypatch, name, last_table
):
    original_upsert = KeyedTable.upsert

    def crash_in_second_batch(table, df, batch_id):
        if batch_id == 1 and table.location.endswith(last_table):
            raise InterruptedError
        original_upsert(table, df, batch_id)

    job = StreamingJobHarness(spark, name, awkward_folder, tmp_path)
    for chunk_index in range(3):
        job.deliver(chunk_index)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", crash_in_second_batch)
        job.run()
    job.run()
    job.check()
    if name == "stream_pages_to_warehouse":
        skip_reasons = {
            row.fetch_id: row.reason
            for row in ingest.read_skipped(spark, job.output).collect()
        }
        for fetch in run_sql(awkward_folder, "classify_page_fetches"):
            assert fetch["outcome"] in ("scraped", skip_reasons.get(fetch["fetch_id"]))
        assert set(skip_reasons.values()) == {
            "fetch_failed",
            "no_posting",
            "parse_failed",
            "missing_title",
            "missing_company",
        }


def test_keyed_table_ignores_replayed_batch_and_rejects_checkpoint_reset(
    spark, tmp_path
):
    table = KeyedTable(str(tmp_path), "id", "id bigint, hits bigint")
    for batch_id in (0, 1, 1):
        table.add(spark.sql("SELECT 7L AS id, 1L AS hits"), batch_id)
    assert collect_rows(table.read(spark)) == [{"id": 7, "hits": 2}]
    with pytest.raises(RuntimeError, match="checkpoint was reset"):
        table.upsert(table.read(spark), 0)


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "id", "id bigint, hits bigint")
    output = versions.VersionedFolder(spark, tmp_path)
    table.upsert(spark.range(100_000).selectExpr("id", "0L AS hits"), 0)
    for batch_id in range(1, 41):
        table.upsert(
            spark.sql(f"SELECT {batch_id % 30}L AS id, {batch_id}L AS hits"), batch_id
        )
        assert output.layers()[0].number == 1 and len(output.layers()) <= 8
    expected = [{"id": batch_id % 30, "hits": batch_id} for batch_id in range(11, 41)]
    assert (
        sorted(
            collect_rows(table.read(spark).filter("hits > 0")),
            key=lambda row: row["hits"],
        )
        == expected
    )
    assert table.read(spark).count() == 100_000
