"""Reference parser for posting pages, built on Python's HTML and JSON parsers and used to verify the Spark jobs."""

from __future__ import annotations

import html
import json
import re
from html.parser import HTMLParser
from typing import Any

from jobloom.sources.schemas import POSTING_RECORD_SCHEMA
from tests.support import Rows, read_rows


class PageParser(HTMLParser):
    """Collect the anchor hrefs and JSON-LD blocks of a page."""

    def __init__(self, markup: str):
        super().__init__()
        self.hrefs: list[str] = []
        self.blocks: list[str] = []
        self._in_block = False
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        first_values = dict(reversed(attrs))
        if tag == "a" and first_values.get("href") is not None:
            self.hrefs.append(first_values["href"])
        self._in_block = (
            tag == "script" and first_values.get("type") == "application/ld+json"
        )
        if self._in_block:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self._in_block = False

    def handle_data(self, data):
        if self._in_block:
            self.blocks[-1] += data


def find_keywords(text: str, keywords: list[str]) -> list[str]:
    return [
        keyword
        for keyword in dict.fromkeys(keywords)
        if keyword
        and re.search(rf"(?<!\w){re.escape(keyword.upper())}(?!\w)", text.upper())
    ]


def read_page_records(folder: str) -> Rows:
    """Return one record per successful fetch that contains a posting, with its ``fetch_id`` and a ``readable`` flag."""
    keywords = [
        row["keyword"]
        for row in sorted(
            read_rows(folder, "skill_keywords"), key=lambda row: row["keyword_no"]
        )
    ]
    fetches = {
        row["fetch_id"]: row
        for row in read_rows(folder, "detail_pages")
        if row["http_status"] == 200
    }
    postings = (
        (fetch, _extract_first_posting(fetch["html"] or ""))
        for fetch in fetches.values()
    )
    return [
        _build_record(fetch, posting, keywords)
        for fetch, posting in postings
        if posting
    ]


def to_raw_rows(records: Rows, dump_file: str) -> Rows:
    """Convert page records to raw table rows, ordered by scrape time and fetch ID."""
    sorted_records = sorted(
        records, key=lambda record: (record["scraped_at"], record["fetch_id"])
    )
    return [
        {field: record[field] for field in POSTING_RECORD_SCHEMA.names}
        | {
            "scraped_at": record["scraped_at"].isoformat(),
            "dump_file": dump_file,
            "dump_pos": position,
        }
        for position, record in enumerate(sorted_records)
    ]


def _extract_first_posting(markup: str) -> dict | None:
    for block in PageParser(markup).blocks:
        try:
            document = json.loads(block)
        except ValueError:
            continue
        if _get_nested(document, "@type") == "JobPosting":
            return document
    return None


def _build_record(fetch: dict, posting: dict, keywords: list[str]) -> dict:
    def get_text(path: str, default: str | None = None) -> str | None:
        value = _get_nested(posting, path)
        return value if isinstance(value, str) else default

    def get_amount(path: str) -> float | None:
        value = _get_nested(posting, path)
        is_numeric = (
            type(value) in (int, float)
            or isinstance(value, str)
            and re.fullmatch(r"[+-]?\d+(\.\d+)?", value)
        )
        return float(value) if is_numeric else None

    title = get_text("title", "")
    description = " ".join(
        html.unescape(re.sub("<[^>]+>", " ", get_text("description", ""))).split()
    )
    locations = posting.get("applicantLocationRequirements")
    country_names = (
        [_get_nested(location, "name") for location in locations]
        if isinstance(locations, list)
        else []
    )
    return {
        "fetch_id": fetch["fetch_id"],
        "readable": all(
            isinstance(posting.get(field), str | None)
            for field in ("description", "jobLocationType")
        ),
        "job_url": fetch["url"],
        "job_title": title,
        "company": get_text("hiringOrganization.name", ""),
        "company_url": get_text("hiringOrganization.url", ""),
        "city": get_text("jobLocation.address.addressLocality"),
        "country": "; ".join(
            name for name in country_names if name and isinstance(name, str)
        )
        or None,
        "salary_min": get_amount("baseSalary.value.minValue"),
        "salary_max": get_amount("baseSalary.value.maxValue"),
        "salary_currency": get_text("baseSalary.currency"),
        "salary_period": get_text("baseSalary.value.unitText"),
        "employment_type": get_text("employmentType"),
        "work_setup": _classify_work_setup(posting.get("jobLocationType"), description),
        "experience_level": _classify_experience_level(
            _get_nested(posting, "experienceRequirements.monthsOfExperience")
        ),
        "required_skills": find_keywords(f"{title} {description}", keywords),
        "job_description": description,
        "posting_date": get_text("datePosted"),
        "valid_through": get_text("validThrough"),
        "scraped_at": fetch["fetched_at"],
    }


def _get_nested(value: Any, path: str) -> Any:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _classify_experience_level(months: Any) -> str:
    if (
        isinstance(months, int | float)
        or isinstance(months, str)
        and re.fullmatch(r"\s*[+-]?\d+\s*", months)
    ):
        level_index = sum(int(months) > threshold for threshold in (12, 36, 72))
        return ("Entry Level", "Mid Level", "Senior Level", "Lead/Principal")[
            level_index
        ]
    return "Not Specified"


def _classify_work_setup(location_type: Any, description: str) -> str | None:
    setup_by_type = {
        None: "On-site",
        "ONSITE": "On-site",
        "TELECOMMUTE": "Hybrid" if "hybrid" in description.lower() else "Remote",
    }
    return (
        setup_by_type.get(location_type) or location_type.title()
        if isinstance(location_type, str | None)
        else None
    )
