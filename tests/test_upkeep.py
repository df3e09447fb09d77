"""Tests for serving, dump screening, curation and ledger reconciliation. Malformed files are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from jobloom.plans.cleaning.jobs import clean
from jobloom.plans.cleaning.screening import screen_dumps
from jobloom.plans.crawl.ledger import reconcile_ledger
from jobloom.plans.matching.curation import USD_AMOUNT_COLUMNS, curate
from jobloom.plans.publishing import serving, views
from jobloom.plans.warehouse.load import load_raw
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.session import run_concurrently
from jobloom.sources.files import FileStore
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.vocabulary import PAY_COLUMN
from tests.support import assert_same_rows, select_columns, read_rows, run_sql


def test_interrupted_release_recovers_and_views_script_reflects_later_loads(
    spark, empty_folder, awkward_folder, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "it's here")
    serving_dir = tmp_path / "served"
    load_raw(spark, empty_folder, warehouse_dir, seed=awkward_folder)
    original_rename = FileStore.rename

    def crash_on_jobs_rename(store, source, target):
        if target == f"{serving_dir}/jobs.json":
            raise InterruptedError
        original_rename(store, source, target)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileStore, "rename", crash_on_jobs_rename)
        serving.release(spark, warehouse_dir, str(serving_dir))
    first_part_files = set(serving_dir.glob("fact_jobs.csv/part-*"))
    assert first_part_files and not (serving_dir / "jobs.json").exists()
    second_release = serving.release(spark, warehouse_dir, str(serving_dir))
    assert (
        len(list(serving_dir.glob("*.csv"))) == 7
        and len(list(serving_dir.glob("*.json"))) == 10
    )
    assert len(list(Path(second_release.folder).glob("replaced/[!.]*"))) == 17
    assert not first_part_files & set(serving_dir.glob("fact_jobs.csv/part-*"))

    assert load_raw(spark, awkward_folder, warehouse_dir, incremental=True).is_increment
    session = spark.newSession()
    for statement in (serving_dir / "views.sql").read_text().split(";")[:-1]:
        session.sql(statement)
    views.create_views(open_warehouse(spark, warehouse_dir))
    run_concurrently(
        spark,
        {
            v: lambda v=v: assert_same_rows(session.table(v), spark.table(v))
            for v in views.VIEWS
        },
    )
    assert session.table("jobs").count() == len(
        run_sql(awkward_folder, "jobs_after_load")
    )


def test_screening_accepts_valid_files_and_reports_invalid_files_and_amounts(
    spark, tmp_path
):
    amounts = [
        5,
        " +1.5e3 ",
        "50000",
        None,
        "negotiable",
        "1e999",
        True,
        {"from": 1},
        "5d",
    ]
    valid_files = {
        "jobs_amounts.json": json.dumps(
            [
                {"job_url": str(n), "salary_min": value}
                for n, value in enumerate(amounts)
            ]
        ),
        "jobs_none.json": " [ ]\n",
    }
    malformed = [
        "",
        " ",
        "[",
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1},',
        '[{"a": 1},]',
        '[{"a": 1} {"a": 2}]',
        '[{"a": }]',
    ]
    malformed += [
        '[{"a": "}]',
        '[{"a": [1]',
        '[{"a": 1}]}',
        '[{"a": 1}] []',
        '[{"a": 1}][{"a": 2}]',
        "[1]",
        '[{"a": 1}, 2]',
    ]
    for name, content in (
        valid_files | {f"jobs_{n}.json": content for n, content in enumerate(malformed)}
    ).items():
        (tmp_path / name).write_text(content)
    run = screen_dumps(spark, str(tmp_path), str(tmp_path / "screened"))

    rejections = {
        row["dump_file"]: row["reason"]
        for row in read_rows(run.folder, "refused_files")
    }
    assert set(rejections) == {f"jobs_{n}.json" for n in range(len(malformed))} and all(
        rejections.values()
    )
    records = sorted(
        read_rows(run.folder, "raw_postings"), key=lambda record: record["dump_pos"]
    )
    assert [record["salary_min"] for record in records] == [
        5.0,
        1500.0,
        50000.0,
        *[None] * 6,
    ]
    assert [record["outcome"] for record in records] == [
        "ok",
        "converted",
        "converted",
        "ok",
        *["unreadable_amount"] * 5,
    ]
    originals = {
        row["dump_pos"]: json.loads(row["original"])
        for row in read_rows(run.folder, "unreadable_amounts")
    }
    assert originals == dict(list(enumerate(amounts))[4:])
    cleaned = clean(spark, str(tmp_path / "screened"), str(tmp_path / "cleaned"))
    assert cleaned.facts["counters"]["raw_records"] == len(amounts)


def test_reconcile_ledger_is_idempotent(spark, awkward_folder, tmp_path):
    first_run, second_run = (
        reconcile_ledger(spark, awkward_folder, str(tmp_path)) for _ in range(2)
    )
    actions = {
        row["link"]: row["action"]
        for row in run_sql(awkward_folder, "reconcile_crawl_ledger")
    }
    retained_rows = [
        row
        for row in read_rows(awkward_folder, "seen_urls")
        if actions[row["link"]] != "reopen"
    ]
    added_rows = [{"link": link} for link, action in actions.items() if action == "add"]
    assert added_rows and set(second_run.facts["actions"]) == {"none"}
    for run in (first_run, second_run):
        assert_same_rows(read_rows(run.folder, "seen_urls"), retained_rows + added_rows)


def test_curation_preserves_referential_integrity_and_records_removals(
    spark, awkward_folder, tmp_path
):
    curated_dir = curate(
        open_warehouse(spark, awkward_folder), str(tmp_path / "curated")
    ).folder
    tables = {name: read_rows(curated_dir, name) for name in WAREHOUSE_SCHEMAS}
    assert all(
        list(rows[0]) == WAREHOUSE_SCHEMAS[name].names for name, rows in tables.items()
    )
    ids = {
        WAREHOUSE_SCHEMAS[name].names[0]: {
            row[WAREHOUSE_SCHEMAS[name].names[0]] for row in tables[name]
        }
        for name in list(tables)[:4]
    }
    ids["primary_location_id"] = ids["location_id"]
    for rows in tables.values():
        assert all(
            row[name] is None or row[name] in ids[name]
            for row in rows
            for name in ids.keys() & row.keys()
        )
        assert len({tuple(row.values()) for row in rows}) == len(rows)

    merge_specs = (
        ("jobs", "merged_jobs", "job_id", "kept_job_id"),
        ("companies", "merged_companies", "company_id", "employer_id"),
    )
    for table, mapping_table, id_col, canonical_id_col in merge_specs:
        id_mapping = {
            row[id_col]: row[canonical_id_col]
            for row in read_rows(curated_dir, mapping_table)
        }
        assert (
            set(id_mapping)
            == {row[id_col] for row in read_rows(awkward_folder, table)} - ids[id_col]
            != set()
        )
        assert set(id_mapping.values()) <= ids[id_col]
    withheld_pay = {
        row["job_id"]: row[PAY_COLUMN] for row in read_rows(curated_dir, "withheld_pay")
    }
    assert withheld_pay and not any(
        15_000 <= pay <= 300_000 for pay in withheld_pay.values()
    )
    nulled_pay = select_columns(
        [job for job in tables["jobs"] if job["job_id"] in withheld_pay],
        *USD_AMOUNT_COLUMNS,
    )
    assert nulled_pay == [dict.fromkeys(USD_AMOUNT_COLUMNS)] * len(withheld_pay)
