"""Expected results for each named query, computed from a folder of tables without Spark.

Queries with reference SQL must match its output. Every other query has a brute-force check of the same name here.
"""

from __future__ import annotations

import math
import re
import statistics
import tempfile
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date
from itertools import count
from pathlib import Path

import numpy as np

from jobloom.plans.publishing.star import COPIED_TABLES
from jobloom.plans.warehouse.model import BRIDGED_DIMENSIONS, COMPANY, DIMENSIONS
from jobloom.sources.schemas import (
    POSTING_RECORD_SCHEMA,
    TABLE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
)
from jobloom.vocabulary import BOARD_BASE_URL, PAY_COLUMN, SENIORITY_LEVELS
from tests.page_model import to_raw_rows, find_keywords, read_page_records
from tests.support import (
    SQL_STATEMENTS,
    Rows,
    assert_same_rows,
    select_columns,
    read_rows,
    run_sql,
    write_tables,
)

CHECKS: dict[str, Callable[[Rows, str], None]] = {}

# With fewer training or held-out jobs than this, model quality metrics are too noisy to assert on.
MIN_SAMPLE_SIZE = 200


def check_result(query: str, rows: Rows, folder: str) -> None:
    if query in SQL_STATEMENTS:
        assert_same_rows(rows, run_sql(folder, query))
    else:
        CHECKS[query](rows, folder)


def _check(function: Callable[[Rows, str], None]) -> Callable[[Rows, str], None]:
    CHECKS[function.__name__] = function
    return function


@_check
def extract_posting_records(rows, folder):
    readable = [record for record in read_page_records(folder) if record["readable"]]
    assert_same_rows(
        rows, select_columns(readable, "fetch_id", *POSTING_RECORD_SCHEMA.names)
    )


@_check
def description_plain_text(rows, folder):
    descriptions = select_columns(
        read_page_records(folder), "fetch_id", "job_description"
    )
    assert_same_rows(
        rows, [row | {"n_chars": len(row["job_description"])} for row in descriptions]
    )


@_check
def detect_required_skills(rows, folder):
    assert_same_rows(
        rows, select_columns(read_page_records(folder), "fetch_id", "required_skills")
    )


@_check
def classify_level_and_setup(rows, folder):
    assert_same_rows(
        rows,
        select_columns(
            read_page_records(folder), "fetch_id", "experience_level", "work_setup"
        ),
    )


@_check
def load_warehouse(rows, folder):
    assert len({row["job_id"] for row in rows} - {None}) == len(rows)
    without_new_ids = [
        row | {"job_id": None} if row["change"] == "inserted" else row for row in rows
    ]
    assert_same_rows(without_new_ids, run_sql(folder, "jobs_after_load"))


@_check
def merge_dimensions(rows, folder):
    assert len(
        {(row["dimension"], row["id"]) for row in rows if row["id"] is not None}
    ) == len(rows)
    without_new_ids = [row | {"id": None} if row["created"] else row for row in rows]
    assert_same_rows(without_new_ids, run_sql(folder, "dimensions_after_load"))


@_check
def warehouse_key_audit(rows, folder):
    assert len(rows) == 10
    for row in rows:
        key_counts = Counter(
            tuple(map(record.get, row["key"].split(", ")))
            for record in read_rows(folder, row["table_name"])
        )
        assert row["repeated_values"] == sum(count > 1 for count in key_counts.values())
        assert row["surplus_rows"] == key_counts.total() - len(key_counts)


@_check
def retag_skills_backfill(rows, folder):
    keywords = [row["keyword"] for row in read_rows(folder, "skill_keywords")]
    expected = []
    for job in run_sql(folder, "named_jobs"):
        detected = set(
            find_keywords(
                f"{job['job_title']} {job['job_description'] or ''}", keywords
            )
        )
        for skill in detected ^ set(job["skills"]):
            expected.append(
                {
                    "job_id": job["job_id"],
                    "skill": skill,
                    "change": "added" if skill in detected else "removed",
                }
            )
    assert_same_rows(rows, expected)


@_check
def bi_report_datasets(rows, folder):
    selected = [
        job for job in run_sql(folder, "named_jobs") if _in_default_selection(job)
    ]
    row_counts = {(row["page"], row["visual"]): row["row_count"] for row in rows}
    assert len({page for page, _ in row_counts}) == 7
    assert row_counts["companies", "drill_through"] == len(selected)
    assert row_counts["companies", "scorecards"] == len(
        {job["company_name"] for job in selected} - {None}
    )
    assert row_counts["geography", "countries"] == len(
        {country for job in selected for country in job["countries"]}
    )
    assert row_counts["skills", "demand_versus_pay"] == len(
        {skill for job in selected for skill in job["skills"]}
    )
    assert row_counts["salaries", "bands"] == len(
        {job[PAY_COLUMN] // 20_000 for job in selected if job[PAY_COLUMN] is not None}
    )


@_check
def suggest_skill_keywords(rows, folder):
    names = {
        row["skill_name"]: row["skill_name"].upper()
        for row in read_rows(folder, "skills")
        if row["skill_name"]
    }
    excluded_terms = {"AND", "OR", *re.findall(r"\w+", " ".join(names.values()))}
    doc_frequency = Counter()
    job_ids_by_term = defaultdict(set)
    neighbours = defaultdict(set)
    separator = "(?: *[,/] *| AND | OR )"
    for job in read_rows(folder, "jobs"):
        text = (job["job_description"] or "").upper()
        doc_frequency.update(set(re.findall(r"\w+", text)))
        for skill, name in names.items():
            for mention in (
                re.finditer(rf"(?<!\w)(?={re.escape(name)}(?!\w))", text)
                if name in text
                else ()
            ):
                start = mention.start()
                end = mention.start() + len(name)
                preceding_terms = re.findall(
                    rf"\b(\w+){separator}\Z", text[max(start - 200, 0) : start]
                )
                for term in preceding_terms + re.findall(
                    rf"\A{separator}(\w+)", text[end : end + 200]
                ):
                    job_ids_by_term[term].add(job["job_id"])
                    neighbours[term].add(skill)
    expected = [
        {
            "term": term,
            "listed_postings": len(job_ids),
            "postings": doc_frequency[term],
            "listed_share": len(job_ids) / doc_frequency[term],
            "neighbour_skills": len(neighbours[term]),
        }
        for term, job_ids in job_ids_by_term.items()
        if len(job_ids) >= 3 and term not in excluded_terms
    ]
    assert_same_rows(rows, expected)


@_check
def publish_serving_layer(rows, folder):
    existing = {name: read_rows(folder, name) for name in WAREHOUSE_SCHEMAS}
    expected = []
    for release_no, tables in enumerate(
        (existing, _build_expected_warehouse(folder, existing)), start=1
    ):
        views, documents, dates = _run_sql_on_tables(
            tables, "create_analytic_views", "export_dashboard_json", "date_dimension"
        )
        star_tables = {"fact_jobs": tables["jobs"], "dim_date": dates} | {
            csv_name: tables[name] for csv_name, name in COPIED_TABLES.items()
        }
        output_stats = [
            (view["view_name"], view["row_count"], view["total"]) for view in views
        ]
        output_stats += [
            (f"{document['document']}.json", document["entries"], None)
            for document in documents
        ]
        output_stats += [
            (f"{name}.csv", len(table), None) for name, table in star_tables.items()
        ]
        expected += [
            dict(zip(("name", "entries", "total"), stats), release_no=release_no)
            for stats in output_stats
        ]
    assert_same_rows(rows, expected)


@_check
def full_refresh(rows, folder):
    dumped_fetch_ids = {
        link["fetch_id"]
        for link in run_sql(folder, "scrape_new_postings")
        if link["in_dump"]
    }
    tables = {name: read_rows(folder, name) for name in TABLE_SCHEMAS}
    tables["raw_postings"] += to_raw_rows(
        [
            record
            for record in read_page_records(folder)
            if record["fetch_id"] in dumped_fetch_ids
        ],
        "new",
    )
    jobs, dimension_rows = _run_sql_on_tables(
        tables, "jobs_after_load", "dimensions_after_load"
    )

    upserted = [job for job in jobs if job["change"] != "kept"]
    upserted_ids = {job["job_id"] for job in upserted}
    dates = [job["posting_date"] for job in jobs if job["posting_date"]]
    month_range = (
        np.array([min(dates), max(dates)], "datetime64[M]") + [0, 1]
        if dates
        else np.zeros(2, "datetime64[M]")
    )
    dimension_counts = Counter(row["dimension"] for row in dimension_rows)

    def count_bridge_rows(bridge: str, column: str) -> int:
        return sum(row["job_id"] not in upserted_ids for row in tables[bridge]) + sum(
            len(job[column]) for job in upserted
        )

    assert {row["table_name"]: row["row_count"] for row in rows} == {
        "fact_jobs": len(jobs),
        "dim_companies": dimension_counts["company"],
        "dim_skills": dimension_counts["skill"],
        "dim_locations": dimension_counts["location"],
        "dim_date": len(np.arange(*month_range, dtype="datetime64[D]")),
        "bridge_job_skills": count_bridge_rows("job_skills", "skills"),
        "bridge_job_locations": count_bridge_rows("job_locations", "countries"),
    }


@_check
def stream_pages_to_warehouse(rows, folder):
    seen_urls = {BOARD_BASE_URL + row["link"] for row in read_rows(folder, "seen_urls")}
    valid_records = [
        record
        for record in read_page_records(folder)
        if record["readable"] and record["job_url"] not in seen_urls
        if record["job_title"].strip() and record["company"].strip()
    ]
    tables = {
        "raw_postings": to_raw_rows(valid_records, "stream"),
        "fx_rates": read_rows(folder, "fx_rates"),
    }
    jobs, cleaned = _run_sql_on_tables(tables, "jobs_after_load", "clean_postings")
    postings_by_url = {posting["job_url"]: posting for posting in cleaned}
    columns = (
        "job_url",
        "job_title",
        "company_name",
        "primary_country",
        "experience_level",
        "work_setup",
        PAY_COLUMN,
    )
    expected = [postings_by_url[job["job_url"]] | job for job in jobs]
    assert_same_rows(
        rows,
        select_columns(
            expected, *columns, "posting_date", "scraped_at", "skills", "countries"
        ),
    )


@_check
def skill_learning_order(rows, folder):
    skill_sets = [
        set(job["skills"]) for job in run_sql(folder, "named_jobs") if job["skills"]
    ]
    demand = Counter(skill for skills in skill_sets for skill in skills)
    selected, covered, expected = set(), 0, []
    for step in range(1, min(10, len(demand)) + 1):
        coverage = {
            skill: sum(skills <= selected | {skill} for skills in skill_sets)
            for skill in demand.keys() - selected
        }
        best = min(
            coverage, key=lambda skill: (-coverage[skill], -demand[skill], skill)
        )
        gain = coverage[best] - covered
        covered = coverage[best]
        selected.add(best)
        share = covered / len(skill_sets)
        expected.append(
            {
                "step": step,
                "skill": best,
                "newly_covered": gain,
                "covered_jobs": covered,
                "covered_share": share,
            }
        )
    assert_same_rows(rows, expected)


@_check
def approx_employers_by_country_month(rows, folder):
    groups = defaultdict(list)
    for job in run_sql(folder, "named_jobs"):
        if job["company_id"] is not None and job["posting_date"]:
            for country in job["countries"]:
                for month in (f"{job['posting_date']:%Y-%m}", None):
                    groups[country, month].append(job["company_id"])
    assert len(rows) == len(groups)
    for row in rows:
        employers = groups[row["country"], row["posting_month"]]
        assert row["postings"] == len(employers)
        assert abs(row["employers_estimate"] - len(set(employers))) <= max(
            2, 0.05 * len(set(employers))
        )


@_check
def approx_pay_quantiles(rows, folder):
    groups = defaultdict(list)
    for job in run_sql(folder, "named_jobs"):
        for skill in job["skills"] if job[PAY_COLUMN] is not None else []:
            for country in job["countries"]:
                groups[skill, country].append(job[PAY_COLUMN])
    assert len(rows) == sum(len(amounts) >= 3 for amounts in groups.values())
    for row in rows:
        amounts = sorted(groups[row["skill"], row["country"]])
        n = row["n_salaried"]
        assert (
            n == len(amounts) and row["p25"] <= row["p50"] <= row["p75"] <= row["p90"]
        )
        for percentile in (25, 50, 75, 90):
            min_rank = max(1, (percentile - 1) * n // 100)
            max_rank = min(n, math.ceil((percentile + 1) * n / 100) + 1)
            assert (
                amounts[min_rank - 1] <= row[f"p{percentile}"] <= amounts[max_rank - 1]
            )


@_check
def approx_frequent_titles(rows, folder):
    counts = Counter(job["job_title"] for job in read_rows(folder, "jobs"))
    total = counts.total()
    reported_titles = {row["job_title"] for row in rows}
    assert len(reported_titles) == len(rows)
    assert {
        title for title, count in counts.items() if count >= 0.005 * total
    } <= reported_titles
    for row in rows:
        assert row["total_jobs"] == total and counts[row["job_title"]] >= 0.004 * total
        assert abs(row["postings_estimate"] - counts[row["job_title"]]) <= 0.001 * total


@_check
def estimate_undisclosed_pay(rows, folder):
    train, test = _check_and_split_jobs(rows, folder, _has_plausible_pay)
    estimates = {row["job_id"]: row["estimated_pay"] for row in rows}
    assert all(
        0 < estimate < math.inf if train else estimate is None
        for estimate in estimates.values()
    )
    if min(len(train), len(test)) >= MIN_SAMPLE_SIZE:
        median = statistics.median(job[PAY_COLUMN] for job in train)
        error = sum(abs(estimates[job["job_id"]] - job[PAY_COLUMN]) for job in test)
        assert error <= 0.75 * sum(abs(median - job[PAY_COLUMN]) for job in test)


@_check
def infer_experience_level(rows, folder):
    train, test = _check_and_split_jobs(
        rows, folder, lambda job: job["experience_level"] in SENIORITY_LEVELS
    )
    inferred = {row["job_id"]: row["inferred_level"] for row in rows}
    assert set(inferred.values()) <= (set(SENIORITY_LEVELS) if train else {None})
    predictions = {
        (job["job_title"], job["job_description"] or "", inferred[job["job_id"]])
        for job in read_rows(folder, "jobs")
    }
    assert len(predictions) == len({prediction[:2] for prediction in predictions})
    if min(len(train), len(test)) >= MIN_SAMPLE_SIZE:
        majority_class = statistics.mode(job["experience_level"] for job in train)
        n_correct = sum(
            inferred[job["job_id"]] == job["experience_level"] for job in test
        )
        assert n_correct >= sum(
            job["experience_level"] == majority_class for job in test
        ) + 0.15 * len(test)


@_check
def model_holdout_report(rows, folder):
    salaried = [job for job in read_rows(folder, "jobs") if _has_plausible_pay(job)]
    train, test = (
        [job[PAY_COLUMN] for job in salaried if _is_held_out(job) == held_out]
        for held_out in (False, True)
    )
    pay_metrics, level_metrics = sorted(
        rows, key=lambda row: row["measure"], reverse=True
    )
    assert pay_metrics["test_jobs"] == len(test)
    if min(len(train), len(test)) >= MIN_SAMPLE_SIZE:
        assert math.isclose(
            pay_metrics["naive_guess"], np.abs(np.array(test) - np.median(train)).mean()
        )
        assert (
            pay_metrics["model"] < pay_metrics["naive_guess"]
            and level_metrics["model"] > level_metrics["naive_guess"]
        )


@_check
def adjusted_skill_premiums(rows, folder):
    jobs = [job for job in run_sql(folder, "named_jobs") if _has_plausible_pay(job)]
    attributes = ("experience_level", "primary_location_id")
    features = [
        {
            *job["skills"],
            *[(name, job[name]) for name in attributes if job[name] is not None],
        }
        for job in jobs
    ]
    weights = (
        solve_ridge(features, [math.log(job[PAY_COLUMN]) for job in jobs])
        if jobs
        else {}
    )
    counts = Counter(skill for job in jobs for skill in job["skills"])
    expected = [
        {"skill": s, "n_jobs": n, "pay_factor": math.exp(weights[s])}
        for s, n in counts.items()
        if n >= 3
    ]
    assert_same_rows(rows, expected)


@_check
def skill_profile_segments(rows, folder):
    skills = {
        job["job_id"]: job["skills"]
        for job in run_sql(folder, "named_jobs")
        if job["skills"]
    }
    assert sorted((row["job_id"], row["n_skills"]) for row in rows) == sorted(
        (job_id, len(s)) for job_id, s in skills.items()
    )
    members = defaultdict(list)
    for row in rows:
        members[row["segment"]].append(row["job_id"])
    segments_by_size = sorted(
        members, key=lambda segment: (-len(members[segment]), min(members[segment]))
    )
    assert segments_by_size == list(
        range(1, min(5, len(set(map(tuple, skills.values())))) + 1)
    )
    if len(members) == 5:
        vocabulary = sorted({skill for names in skills.values() for skill in names})
        profiles = np.array(
            [[skill in skills[row["job_id"]] for skill in vocabulary] for row in rows],
            float,
        )
        labels = np.array([row["segment"] - 1 for row in rows])
        distances = np.stack(
            [
                ((profiles - profiles[labels == k].mean(0)) ** 2).sum(1)
                for k in range(5)
            ],
            axis=1,
        )
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert (
            assigned_distances.sum() <= 0.9 * ((profiles - profiles.mean(0)) ** 2).sum()
        )
        assert (assigned_distances <= distances.min(1) + 1e-9).mean() >= 0.95


def solve_ridge(features: list[set], labels: list[float]) -> dict:
    """Return the closed-form ridge regression coefficients with penalty 1 and an unpenalised intercept."""
    names = list(set().union(*features))
    design = np.array(
        [[name in feature_set for name in names] for feature_set in features], float
    )
    design -= design.mean(0)
    return dict(
        zip(
            names,
            np.linalg.solve(
                design.T @ design + np.eye(len(names)), design.T @ np.array(labels)
            ),
        )
    )


def _build_expected_warehouse(
    folder: str, existing: dict[str, Rows]
) -> dict[str, Rows]:
    """Return the warehouse after upserting the folder's raw postings. New ids start high to avoid collisions."""
    new_ids, tables, ids = count(10**15), {}, {}
    dimension_rows = run_sql(folder, "dimensions_after_load")
    for dimension in DIMENSIONS:
        members = [row for row in dimension_rows if row["dimension"] == dimension.label]
        ids[dimension] = {
            row["name"]: next(new_ids) if row["created"] else row["id"]
            for row in members
        }
        tables[dimension.table] = [
            {dimension.name: name, dimension.id: id_}
            for name, id_ in ids[dimension].items()
        ]
    cleaned = {
        posting["job_url"]: posting for posting in run_sql(folder, "clean_postings")
    }
    incoming = [
        cleaned[job["job_url"]] | job
        for job in run_sql(folder, "jobs_after_load")
        if job["change"] != "kept"
    ]
    for job in incoming:
        job["job_id"] = next(new_ids) if job["change"] == "inserted" else job["job_id"]
        job["company_id"] = ids[COMPANY][job["company_name"]]
    upserted_ids = {job["job_id"] for job in incoming}
    new_rows = {"jobs": incoming}
    for d in BRIDGED_DIMENSIONS:
        new_rows[d.bridge] = [
            {"job_id": job["job_id"], d.id: ids[d][name]}
            for job in incoming
            for name in job[d.list_column]
        ]
    return tables | {
        name: [row for row in existing[name] if row["job_id"] not in upserted_ids]
        + new_rows[name]
        for name in new_rows
    }


def _run_sql_on_tables(tables: dict[str, Rows], *statements: str) -> list[Rows]:
    with tempfile.TemporaryDirectory() as tmp_dir:
        folder = write_tables(Path(tmp_dir), **tables)
        return [run_sql(folder, statement) for statement in statements]


def _in_default_selection(job: dict) -> bool:
    return job["work_setup"] in ("Remote", "Hybrid") and (
        job["posting_date"] or date.min
    ) >= date(2025, 1, 1)


def _has_plausible_pay(job: dict) -> bool:
    return job[PAY_COLUMN] is not None and 15_000 <= job[PAY_COLUMN] <= 300_000


def _is_held_out(job: dict) -> bool:
    return job["posting_date"] is not None and job["posting_date"] >= date(2026, 1, 1)


def _check_and_split_jobs(
    rows: Rows, folder: str, is_labelled: Callable[[dict], bool]
) -> tuple[Rows, Rows]:
    """Assert that every job is assigned to the correct split, then return the training and held-out jobs."""
    jobs_by_role = defaultdict(list)
    for job in read_rows(folder, "jobs"):
        jobs_by_role[
            (
                ("test" if _is_held_out(job) else "train")
                if is_labelled(job)
                else "unlabelled"
            )
        ].append(job)
    expected_roles = [
        {"job_id": job["job_id"], "role": role}
        for role, jobs in jobs_by_role.items()
        for job in jobs
    ]
    assert_same_rows(select_columns(rows, "job_id", "role"), expected_roles)
    return jobs_by_role["train"], jobs_by_role["test"]
