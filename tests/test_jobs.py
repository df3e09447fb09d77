"""End-to-end tests for the batch jobs: idempotent reruns, recovery after interruption, and output files."""

from __future__ import annotations

import csv
import json
from functools import partial
from pathlib import Path

import pytest

from jobloom import cli
from jobloom.plans.cleaning.jobs import clean, read_cleaned_table
from jobloom.plans.crawl.pages import parse_pages
from jobloom.plans.crawl.scrape import read_ledger, scrape
from jobloom.plans.publishing import refresh as refresh_job
from jobloom.plans.publishing.dashboard import export_dashboard, exported_entries
from jobloom.plans.publishing.star import (
    COPIED_TABLES,
    export_star,
    exported_rows,
    read_star_table,
)
from jobloom.plans.publishing.views import create_views
from jobloom.plans.warehouse import load as load_job
from jobloom.plans.warehouse import store
from jobloom.plans.warehouse.audits import check_referential_integrity
from jobloom.plans.warehouse.load import load, load_raw
from jobloom.plans.warehouse.merge import get_max_id
from jobloom.plans.warehouse.queries import replace_bridge_rows
from jobloom.plans.warehouse.retag import retag
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.session import run_concurrently
from jobloom.sources import versions
from jobloom.sources.files import FileStore
from jobloom.sources.tables import read_table
from jobloom.sources.versions import VersionedFolder
from tests.expectations import check_result
from tests.page_model import read_page_records
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def stop(*args, **kwargs):
    raise InterruptedError


def assert_same_warehouse(actual, expected):
    comparisons = {
        name: partial(assert_same_rows, table, expected.table(name))
        for name, table in actual.tables().items()
    }
    run_concurrently(actual.spark, comparisons)


def read_json(folder, pattern):
    """Parse the JSON files matching the pattern, rejecting NaN and Infinity, which Python accepts by default."""
    return [
        json.loads(path.read_bytes(), parse_constant=stop)
        for path in sorted(Path(folder).glob(pattern))
    ]


def json_round_trip(rows):
    return json.loads(json.dumps(rows, default=str))


@pytest.fixture(scope="module")
def cleaned(spark, awkward_folder, tmp_path_factory):
    return clean(
        spark,
        awkward_folder,
        str(tmp_path_factory.mktemp("cleaned")),
        read_table(spark, awkward_folder, "fx_rates"),
    )


def test_scrape_writes_each_record_once_and_retries_failures(
    spark, awkward_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("jobloom.plans.crawl.scrape.write_dumps", stop)
        scrape(spark, awkward_folder, str(tmp_path))
    first = scrape(spark, awkward_folder, str(tmp_path))
    parsed = []
    monkeypatch.setattr(
        "jobloom.plans.crawl.scrape.parse_pages",
        lambda pages: parsed.extend(pages.collect()) or parse_pages(pages),
    )
    second = scrape(spark, awkward_folder, str(tmp_path))

    links = run_sql(awkward_folder, "scrape_new_postings")
    assert {page.link for page in parsed} == {
        link["link"] for link in links if link["outcome"].endswith("failed")
    }
    dumped_ids = {link["fetch_id"] for link in links if link["in_dump"]}
    fields = (
        "job_url",
        "job_title",
        "salary_min",
        "required_skills",
        "job_description",
    )
    shards = read_json(first.folder, "jobs_*.json")
    assert len(shards) > 1
    assert_same_rows(
        select_columns(sum(shards, []), *fields),
        select_columns(
            [
                record
                for record in read_page_records(awkward_folder)
                if record["fetch_id"] in dumped_ids
            ],
            *fields,
        ),
    )
    ledger = read_rows(awkward_folder, "seen_urls") + select_columns(
        [link for link in links if link["in_ledger"]], "link"
    )
    assert_same_rows(read_ledger(spark, second.folder), ledger)
    assert read_json(second.folder, "jobs_*.json") == [[]]
    assert sum(second.facts["outcomes"].values()) == sum(
        not link["in_ledger"] for link in links
    )


def test_clean_writes_long_format_tables_and_reports_counters(
    spark, awkward_folder, cleaned
):
    for table_suffix, column in (("countries", "country"), ("skills", "skill")):
        actual_df = read_cleaned_table(spark, cleaned.folder, f"job_{table_suffix}")
        assert_same_rows(
            actual_df,
            select_columns(
                run_sql(awkward_folder, f"posting_{table_suffix}_long"),
                "job_url",
                column,
            ),
        )
    assert [cleaned.facts["counters"]] == run_sql(awkward_folder, "cleaning_summary")


def test_clean_falls_back_to_fixed_fx_rates_and_overwrites_output_on_rerun(
    spark, tmp_path
):
    output = str(tmp_path / "cleaned")
    (tmp_path / "jobs_0.json").write_text("[]")
    assert clean(spark, str(tmp_path), output) is None and not Path(output).exists()
    for name, amount in (("jobs_2.json", 88), ("jobs_1.json", 176)):
        (tmp_path / name).write_text(
            json.dumps(
                [{"job_url": "a", "salary_min": amount, "salary_currency": "EUR"}]
            )
        )
        clean(spark, str(tmp_path), output)
        salaries = [
            row.salary_avg_usd_annual
            for row in read_cleaned_table(spark, output, "jobs_clean").collect()
        ]
        assert salaries == [amount / 0.88]


def test_csv_load_is_complete_and_idempotent(spark, awkward_folder, cleaned, tmp_path):
    first = load(spark, cleaned.folder, str(tmp_path), seed=awkward_folder)
    warehouse = open_warehouse(spark, str(tmp_path))
    second = load(spark, cleaned.folder, str(tmp_path), seed=awkward_folder)
    assert_same_warehouse(open_warehouse(spark, str(tmp_path)), warehouse)

    columns = (
        "job_url",
        "job_title",
        "company_name",
        "primary_country",
        "salary_avg_usd_annual",
        "skills",
        "countries",
    )
    assert_same_rows(
        warehouse.named_jobs().select(*columns),
        select_columns(run_sql(awkward_folder, "jobs_after_load"), *columns),
    )
    companies = [
        row
        for row in run_sql(awkward_folder, "dimensions_after_load")
        if row["dimension"] == "company"
    ]
    assert_same_rows(
        warehouse.companies.toDF("id", "name", "company_url").drop("id"),
        select_columns(companies, "name", "company_url"),
    )
    load_stats = [
        {"load_no": no} | version.facts["statistics"]
        for no, version in enumerate((first, second), start=1)
    ]
    assert_same_rows(load_stats, run_sql(awkward_folder, "load_statistics"))
    reasons = [row["reason"] for row in read_rows(first.folder, "rejected")]
    assert len(reasons) == load_stats[0]["rejected_jobs"]
    assert set(reasons) == {"missing_url", "missing_title", "missing_company"}


def test_incremental_loads_match_full_load_and_interrupted_load_preserves_state(
    spark, tmp_path, monkeypatch
):
    # Mock the folder sizes so the fourth load compacts two increments and the fifth rewrites the base.
    sizes = {"v000001": 10, "v000002": 1, "v000003": 1}
    monkeypatch.setattr(versions, "FEWEST_MERGED", 2)
    monkeypatch.setattr(
        FileStore, "folder_size", lambda _, folder: sizes.get(Path(folder).name, 10)
    )
    full_path = str(tmp_path / "whole")
    incremental_path = str(tmp_path / "layered")
    batches = [
        {"a": ["SQL"], "b": ["R"]},
        {"a": [], "c": ["SQL", "dbt"]},
        {"c": ["R"]},
        {"a": ["R"], "d": []},
        {"b": []},
    ]
    for batch_index, batch in enumerate(batches):
        records = [
            {
                "job_url": url,
                "job_title": "T",
                "company": f"C{batch_index}",
                "required_skills": skills,
                "dump_file": "f",
                "dump_pos": 0,
            }
            for url, skills in batch.items()
        ]
        batch_folder = clean(
            spark,
            write_tables(tmp_path / str(batch_index), raw_postings=records),
            str(tmp_path / "csv"),
        ).folder
        load(spark, batch_folder, full_path)
        load(spark, batch_folder, incremental_path, incremental=True)
        layers = [
            layer.number for layer in VersionedFolder(spark, incremental_path).layers()
        ]
        assert layers == [[1], [1, 2], [1, 2, 3], [1, 4], [5]][batch_index]
        assert_same_warehouse(
            open_warehouse(spark, incremental_path), open_warehouse(spark, full_path)
        )
    monkeypatch.setattr(load_job, "write_warehouse", stop)
    with pytest.raises(InterruptedError):
        load(spark, str(tmp_path / "csv" / "v000001"), incremental_path)
    assert_same_warehouse(
        open_warehouse(spark, incremental_path), open_warehouse(spark, full_path)
    )


def test_incremental_load_does_not_read_existing_bridge_tables(
    spark, empty_folder, awkward_folder, tmp_path, monkeypatch
):
    load_raw(spark, empty_folder, str(tmp_path), seed=awkward_folder)
    tables_read = set()
    with monkeypatch.context() as patched:
        patched.setattr(
            store,
            "read_table",
            lambda *args: tables_read.add(args[-1]) or read_table(*args),
        )
        increment = load_raw(spark, awkward_folder, str(tmp_path), incremental=True)
    assert tables_read == {"jobs", "companies", "skills", "locations"}
    warehouse = open_warehouse(spark, str(tmp_path))
    max_ids = increment.facts["highest_ids"]
    assert [max_ids] == collect_rows(
        spark.range(1).select(
            *[get_max_id(warehouse, name).alias(name) for name in max_ids]
        )
    )


def test_replace_bridge_rows_writes_referenced_ids_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    table_names = ("jobs", "skills", "locations", "job_skills", "job_locations")
    replace_bridge_rows(spark, awkward_folder, str(tmp_path / "first"))
    first_output = {
        name: read_rows(f"{tmp_path}/first/v000001", name) for name in table_names
    }
    rerun_folder = write_tables(
        tmp_path / "again",
        **first_output,
        raw_postings=read_rows(awkward_folder, "raw_postings"),
    )
    links = [
        select_columns(run_sql(*query_args), "job_url", "skills", "countries")
        for query_args in (
            (rerun_folder, "named_jobs"),
            (awkward_folder, "jobs_after_load"),
        )
    ]
    assert_same_rows(*links)
    changes = replace_bridge_rows(spark, rerun_folder, str(tmp_path / "second"))
    assert {row.change for row in changes.collect()} == {"unchanged"}
    for name in table_names:
        assert_same_rows(
            read_rows(f"{tmp_path}/second/v000001", name), first_output[name]
        )


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("jobloom.operators.identifiers.LANES", 1)
    record = {
        "job_url": "new",
        "job_title": "T",
        "company": "C",
        "country": "X",
        "required_skills": ["S"],
    }
    folder = write_tables(
        tmp_path / "source",
        jobs=[
            {
                "job_id": 1,
                "job_url": "old",
                "job_title": "T",
                "company_id": 1,
                "primary_location_id": 1,
            }
        ],
        job_skills=[{"job_id": 2, "skill_id": 1}],
        raw_postings=[record | {"dump_file": "f", "dump_pos": 0}],
    )
    load(
        spark,
        clean(spark, folder, str(tmp_path / "csv")).folder,
        str(tmp_path / "loaded"),
        seed=folder,
    )
    before, after = (
        check_referential_integrity(open_warehouse(spark, path))
        for path in (folder, str(tmp_path / "loaded"))
    )
    assert_same_rows(after.drop("checked"), before.drop("checked"))


def test_retag_is_idempotent(spark, awkward_folder, tmp_path):
    keywords = read_table(spark, awkward_folder, "skill_keywords")
    first, second = (
        retag(spark, str(tmp_path), keywords, seed=awkward_folder) for _ in range(2)
    )
    assert (
        set(first.facts["tags"]) == {"added", "removed"} and second.facts["tags"] == {}
    )
    skills = read_rows(second.folder, "skills")
    assert all(skill in skills for skill in read_rows(awkward_folder, "skills"))
    assert_same_rows(skills, read_rows(first.folder, "skills"))


def test_views_are_queryable_and_replaced_on_rerun(spark, empty_folder, awkward_folder):
    for folder in (empty_folder, awkward_folder):
        create_views(open_warehouse(spark, folder))
    for name in (
        "jobs_enriched",
        "skill_demand",
        "salary_by_skill",
        "salary_by_experience",
        "monthly_trend",
    ):
        assert_same_rows(
            spark.sql(f"SELECT * FROM v_{name}"), run_sql(awkward_folder, name)
        )


def test_star_schema_export_matches_warehouse(spark, awkward_folder, tmp_path):
    export = export_star(open_warehouse(spark, awkward_folder), str(tmp_path))
    for name, table in COPIED_TABLES.items():
        assert_same_rows(
            read_star_table(spark, export, name), read_rows(awkward_folder, table)
        )
    assert_same_rows(
        read_star_table(spark, export, "dim_date"),
        run_sql(awkward_folder, "date_dimension"),
    )
    assert export.facts["rows"] == dict(exported_rows(spark, export).collect())
    (part_file,) = Path(export.folder, "fact_jobs.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        titles = {
            int(row["job_id"]): row["job_title"] for row in csv.DictReader(csv_file)
        }
    assert titles == {
        job["job_id"]: job["job_title"] for job in read_rows(awkward_folder, "jobs")
    }


def test_dashboard_export_contains_expected_metrics_in_order(
    spark, awkward_folder, tmp_path
):
    export = export_dashboard(open_warehouse(spark, awkward_folder), str(tmp_path))
    assert_same_rows(
        exported_entries(spark, export),
        run_sql(awkward_folder, "export_dashboard_json"),
    )
    assert read_json(export.folder, "summary.json") == json_round_trip(
        run_sql(awkward_folder, "dashboard_summary")
    )
    charts = {
        "skills": (
            "skill, postings, pct, avg_salary, n_salaried",
            "skill_demand_vs_pay",
            "postings DESC, skill",
        ),
        "companies": (
            "company, postings, avg_salary, n_salaried",
            "top_companies_with_pay",
            "volume_rank",
        ),
        "countries": (
            "country_name AS country, postings",
            "country_demand",
            "postings DESC, country",
        ),
        "salary_by_experience": (
            "experience_level, avg_salary, min_salary, max_salary, n_salaried",
            "level_pay_ladder",
            "level_no",
        ),
        "monthly_trend": ("posting_month, postings", "monthly_trend", "posting_month"),
        "skill_pairs": ("skill_a, skill_b, co_occurrences", "top_skill_pairs", "rank"),
    }
    for name, (columns, statement, order_by) in charts.items():
        expected = run_sql(
            awkward_folder,
            f"SELECT {columns} FROM ({SQL_STATEMENTS[statement]}) ORDER BY {order_by}",
        )
        assert read_json(export.folder, f"{name}.json") == [expected]

    (distributions,) = read_json(export.folder, "distributions.json")
    for row in run_sql(awkward_folder, "category_distributions"):
        assert (
            row["value"] is None
            or distributions[row["attribute"]][row["value"]] == row["postings"]
        )
    jobs = sum(read_json(export.folder, "jobs.json/part-*"), [])
    assert_same_rows(jobs, json_round_trip(run_sql(awkward_folder, "job_browser_rows")))
    salaries = sum(read_json(export.folder, "salary_distribution.json/part-*"), [])
    assert sorted(salaries) == sorted(
        row["salary"] for row in run_sql(awkward_folder, "salary_distribution")
    )


def test_dashboard_file_layout_is_independent_of_data_size(
    spark, empty_folder, sample_folder, tmp_path
):
    files = "summary distributions skills companies countries salary_by_experience monthly_trend skill_pairs".split()
    layout = {
        f"{name}.json": name not in files
        for name in (*files, "jobs", "salary_distribution")
    }
    for folder, num_parts in ((empty_folder, 1), (sample_folder, 8)):
        export = Path(
            export_dashboard(open_warehouse(spark, folder), str(tmp_path)).folder
        )
        assert {path.name: path.is_dir() for path in export.glob("[a-z]*")} == layout
        part_files = sorted(path.name for path in export.glob("jobs.json/part-*"))
        assert (
            read_json(export, "jobs.json/_parts.json") == [part_files]
            and len(part_files) == num_parts
        )


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, awkward_folder, tmp_path, monkeypatch
):
    stages = {
        "clean": "cleaned",
        "load": "warehouse",
        "export_star": "star",
        "export_dashboard": "dashboard",
    }

    def count_published_versions():
        return [
            len(list(VersionedFolder(spark, str(tmp_path / name)).history()))
            for name in ("crawl", *stages.values())
        ]

    for num_completed, stage in enumerate(stages, start=1):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(refresh_job, stage, stop)
            refresh_job.refresh(spark, awkward_folder, str(tmp_path))
        assert count_published_versions() == [1] * num_completed + [0] * (
            5 - num_completed
        )
    for count in (1, 2):
        result = refresh_job.refresh(spark, awkward_folder, str(tmp_path))
        assert count_published_versions() == [count] * 5
        check_result(
            "full_refresh",
            collect_rows(exported_rows(spark, result.star)),
            awkward_folder,
        )
    assert result.warehouse.is_increment and not read_rows(
        result.warehouse.folder, "jobs"
    )


def test_refresh_requires_only_page_tables_and_parses_each_dump_once(
    spark, awkward_folder, tmp_path
):
    source = tmp_path / "source"
    for table, partition_col in (
        ("search_pages", "page_no"),
        ("detail_pages", "http_status"),
    ):
        read_table(spark, awkward_folder, table).write.partitionBy(
            partition_col
        ).parquet(f"{source}/{table}.parquet")
    result = refresh_job.refresh(spark, str(source), str(tmp_path / "output"))
    load_stats = result.warehouse.facts["statistics"]
    assert (
        load_stats["new_jobs"] + load_stats["rejected_jobs"]
        == result.crawl.facts["outcomes"]["scraped"]
    )
    assert result.star.facts["rows"]["fact_jobs"] == load_stats["new_jobs"] > 0

    for dump_number in (1, 2):
        # Corrupt the already processed dumps so that any attempt to parse them again fails.
        for processed_dump in tmp_path.rglob("jobs_*.json"):
            processed_dump.write_text("ruined")
        record = {
            "job_url": f"elsewhere/{dump_number}",
            "job_title": "T",
            "company": "C",
        }
        (source / f"jobs_[{dump_number}].json").write_text(json.dumps([record]))
        result = refresh_job.refresh(spark, str(source), str(tmp_path / "output"))
        assert [
            job["job_url"] for job in read_rows(result.warehouse.folder, "jobs")
        ] == [record["job_url"]]
        assert (
            result.star.facts["rows"]["fact_jobs"]
            == load_stats["new_jobs"] + dump_number
        )


def test_cli_runs_end_to_end_from_scrape_to_sql(
    spark, awkward_folder, tmp_path, capsys
):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    scraped = json.loads(run_cli("scrape", awkward_folder, tmp_path / "crawl"))[
        "outcomes"
    ]["scraped"]
    run_cli("land", tmp_path / "crawl", tmp_path / "raw")
    counters = json.loads(
        run_cli(
            "clean", tmp_path / "raw", tmp_path / "clean", "--rates", awkward_folder
        )
    )["counters"]
    load_stats = json.loads(
        run_cli("load", tmp_path / "clean", tmp_path / "warehouse")
    )["statistics"]
    assert (
        counters["raw_records"]
        == scraped
        == load_stats["new_jobs"] + load_stats["rejected_jobs"]
    )
    assert f"|{load_stats['new_jobs']} " in run_cli(
        "sql", tmp_path / "warehouse", "SELECT count(*) FROM v_jobs_enriched"
    )
    published = json.loads(
        run_cli(
            "query",
            "jobs_enriched",
            tmp_path / "warehouse",
            "--output",
            tmp_path / "result",
        )
    )
    assert (
        len(read_rows(published["folder"], "jobs_enriched")) == load_stats["new_jobs"]
    )
