"""Small test tables sampled from edge-case values. All data, including the malformed pages, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

from jobloom.vocabulary import BOARD_BASE_URL, LEVELS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
START_TIME = datetime(2026, 3, 8, 5, tzinfo=timezone.utc)

SKILLS = [
    "Tableau",
    "SQL",
    "Python",
    "R",
    "Excel",
    "Power BI",
    "dbt",
    "Zéphyra",
    "C++",
    "Retired Tool",
    "Unused",
]
KEYWORDS = [
    "SQL",
    "Python",
    "R",
    "Power BI",
    "Power",
    "",
    "sql",
    "C++",
    ".NET",
    "Zéphyra",
    "SQL",
    "Straße",
    "A/B",
]
COUNTRIES = ["Veloria", "Caldovia", "Côte d'Or, North", "veloria", "Østrine", "Nowhere"]
COMPANIES = [
    "Brightquill Staffing",
    "Brightquill",
    "BRIGHTQUILL, Staffing!",
    "Brihgtquill Staffing",
    "Acme",
    "Acme Group",
    "Akmé",
    "Ackmee Ltd",
    'Quo "Vadis", Inc.',
    "Zeta\nWorks",
    "éclair 🙂",
    "???",
    "!!!",
    "NA",
    "Idle Holdings",
]
TITLES = [
    "Data Analyst",
    "DATA ANALYST",
    'Analyst, "BI"',
    " Lead\r\nEngineer ",
    "#1 back\\slash\\",
    "",
    "null",
    "a\rb",
]
TEXTS = [
    None,
    "",
    "R&D with NoSQL, R2 and ÉR",
    "power bi, C++ and ASP.NET; hybrid",
    "Uses .net, sql_x, ZÉPHYRA and STRASSE",
    'SQL/Python,\n  {"quoted"} \\ A/B',
]
DATES = [
    None,
    "",
    "2026-02-28",
    "2026-02-30",
    "2026-04-30T23:30:00-05:00",
    "2026-05-01 00:10+13:00",
    "2026-03-08T02:30",
    "2026-05-02T10:00:00.123456Z",
    "2026-05-02T24:00",
    "2026-05-02T10:61:00",
    " 2026-05-02",
    "2026-05-02\n",
    "2026-5-2",
    "2026",
]
AMOUNTS = [
    None,
    None,
    0.0,
    -20_000.5,
    14_999.5,
    15_000.0,
    40_000.0,
    50_000.5,
    50_001.5,
    90_000.25,
    300_000.0,
    2e6,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    links = [f"/companies/c{number % 7}/jobs/j{number}" for number in range(60)]
    return {
        **_generate_warehouse(rng),
        "raw_postings": _generate_raw_postings(rng),
        "search_pages": _generate_search_pages(rng, links),
        "detail_pages": _generate_detail_pages(rng, links),
        "seen_urls": [{"link": link} for link in rng.sample(links, 8)],
        "skill_keywords": [
            {"keyword_no": 100 - index, "keyword": keyword}
            for index, keyword in enumerate(KEYWORDS)
        ],
        "fx_rates": [
            {
                "currency": currency,
                "rate_date": date.fromisoformat(rate_date),
                "units_per_usd": units_per_usd,
            }
            for currency, rate_date, units_per_usd in [
                ("EUR", "2025-01-03", 0.5),
                ("EUR", "2025-06-02", 0.0),
                ("EUR", "2026-01-01", 0.7),
                ("EUR", "2026-02-02", -1.0),
                ("JPY", "2025-12-31", 151.3),
                ("XXX", "2025-01-01", 0.0),
                ("USD", "2025-01-01", 2.0),
            ]
        ],
    }


def _generate_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    dates = [
        None,
        date(2024, 12, 30),
        date(2025, 1, 1),
        date(2025, 6, 15),
        date(2026, 3, 31),
        date(2026, 4, 1),
    ]
    jobs = [
        {
            "job_id": job_id,
            "job_url": f"{BOARD_BASE_URL}/companies/old/jobs/{job_id}",
            "job_title": rng.choice(TITLES[:2] * 6 + TITLES),
            "company_id": rng.choice([None, 99, 1, 1, 1, *range(1, len(COMPANIES))]),
            "city": rng.choice([None, "", " Saint Orrel "]),
            "primary_location_id": rng.choice([None, 1, 1, 1, 2, 40]),
            "salary_min": rng.choice([None, 0.0, -0.0, 50.0]),
            "salary_max": rng.choice([None, 70.0]),
            "salary_currency": rng.choice(
                [None, "EUR", "EUR", "EUR", "EUR", "USD", "usd", "JPY", "XXX", ""]
            ),
            "salary_period": rng.choice([None, "hour", "MONTH", "FORTNIGHT"]),
            "salary_min_usd_annual": rng.choice(AMOUNTS),
            "salary_max_usd_annual": rng.choice(AMOUNTS),
            "salary_avg_usd_annual": rng.choice(AMOUNTS),
            "employment_type": rng.choice(
                [None, "", "FULL_TIME", "FULL_TIME", "INTERN", "OTHER", "full_time"]
            ),
            "work_setup": rng.choice(
                [None, "", "Remote", "Remote", "Remote", "Hybrid", "On-site", "remote"]
            ),
            "experience_level": rng.choice(
                [None, "", "mid level", "Senior Level", "Mid Level", *LEVELS]
            ),
            "job_description": rng.choice(TEXTS),
            "posting_date": rng.choice(dates),
            "valid_through": rng.choice([*dates, date(2099, 12, 31)]),
            "scraped_at": rng.choice(
                [
                    None,
                    START_TIME,
                    datetime(2026, 3, 31, 23, 59, 59, tzinfo=timezone.utc),
                ]
            ),
        }
        for job_id in range(1, 401, 2)
    ]

    def generate_bridge_rows(
        column: str, ids: list[int], max_per_job: int
    ) -> list[dict]:
        job_ids = [*range(1, 401, 2), 2, 404]
        return [
            {"job_id": job_id, column: id_}
            for job_id in job_ids
            for id_ in rng.sample(ids, rng.randint(0, max_per_job))
        ]

    return {
        "jobs": jobs,
        "companies": [
            {
                "company_id": company_id,
                "company_name": name,
                "company_url": rng.choice([None, "https://a.example"]),
            }
            for company_id, name in enumerate(COMPANIES, start=1)
        ],
        "skills": [
            {"skill_id": skill_id, "skill_name": name}
            for skill_id, name in enumerate(SKILLS, start=1)
        ],
        "locations": [
            {"location_id": location_id, "country_name": name}
            for location_id, name in enumerate(COUNTRIES, start=1)
        ],
        "job_skills": generate_bridge_rows("skill_id", [*range(1, len(SKILLS)), 30], 7),
        "job_locations": generate_bridge_rows(
            "location_id", [*range(1, len(COUNTRIES)), 40], 3
        ),
    }


def _generate_raw_postings(rng: random.Random) -> list[dict]:
    urls = [None, "", "hot", "hot", "hot", f"{BOARD_BASE_URL}/companies/c1/jobs/j1"]
    urls += [f"{BOARD_BASE_URL}/companies/old/jobs/{number}" for number in range(70)]
    country_lists = [
        None,
        "",
        ";",
        "Veloria",
        "; Veloria",
        f"Caldovia{NO_BREAK_SPACE};\tNew  Land; Caldovia;",
        "Côte d'Or, North",
    ]
    skill_lists = [
        None,
        [],
        [None],
        ["", "SQL", None, "SQL", "sql"],
        ["R", "New; Tool", " R"],
        ["Python", "dbt"],
    ]
    return [
        {
            "job_url": rng.choice(urls),
            "job_title": rng.choice([None, IDEOGRAPHIC_SPACE, *TITLES, *TITLES[:4]]),
            "company": rng.choice(
                [
                    None,
                    " ",
                    f"{IDEOGRAPHIC_SPACE}Acme{NO_BREAK_SPACE} Group",
                    "New Co",
                    "new co",
                    *COMPANIES,
                ]
            ),
            "company_url": rng.choice(
                [None, "", "https://b.example", "https://c.example"]
            ),
            "city": rng.choice([None, "", "Dösselheim"]),
            "country": rng.choice(country_lists),
            "salary_min": rng.choice([None, 0.0, 41.0, 90_000.0]),
            "salary_max": rng.choice([None, 7.3, 120_000.0]),
            "salary_currency": rng.choice(
                [None, "", "USD", "USD", "usd", "EUR", "JPY", "XXX", "GBP"]
            ),
            "salary_period": rng.choice(
                [None, "", "YEAR", "Month", "week", "DAY", "HOUR", " HOUR", "FORTNIGHT"]
            ),
            "employment_type": rng.choice([None, "", "FULL_TIME"]),
            "work_setup": rng.choice([None, "Remote"]),
            "experience_level": rng.choice([None, *LEVELS]),
            "required_skills": rng.choice(skill_lists),
            "job_description": rng.choice(TEXTS),
            "posting_date": rng.choice(DATES),
            "valid_through": rng.choice(DATES),
            "scraped_at": rng.choice(DATES),
            "dump_file": rng.choice(
                [
                    "jobs_20260701_000000.json",
                    "jobs_20260702_000000.json",
                    "jobs_29990101_0.json",
                ]
            ),
            "dump_pos": position,
        }
        for position in rng.sample(range(1_000), 160)
    ]


def _generate_search_pages(rng: random.Random, links: list[str]) -> list[dict]:
    anchor_templates = [
        '<a href="{}">',
        "<A\n  class=x HREF = '{}?ref=1&amp;page=4'>",
        "<a href={}>",
        '<a data-href="{}-data" href="/about">',
        '<a href="{}/">',
        '<a href="https://board.example{}">',
        '<abbr href="{}-abbr">',
        '<!-- <a href="{}-comment?page=99"> -->',
        "<script>let a = '<a href=\"{}-script\">';</script>",
        '<style>/* <a href="{}-style"> */</style>',
        '<a href="/jobs?per_page=50">',
    ]
    pages = [
        {
            "fetch_id": fetch_id,
            "crawl_id": rng.randint(1, 9),
            "page_no": rng.choice([1, 1, 2, 3, 31]),
            "url": f"{BOARD_BASE_URL}/jobs",
            "fetched_at": START_TIME + timedelta(seconds=rng.randint(0, 9) * 1_000.25),
            "http_status": rng.choice([200, 200, 200, 500, None]),
            "html": "".join(
                rng.choice(anchor_templates).format(link)
                for link in rng.choices(links, k=16)
            )
            + rng.choice(["", '<a href="?page=0">', '<a href="?page=47&page=90">']),
        }
        for fetch_id in range(40)
    ]
    pages[0]["html"] = None
    return pages + pages[:10]


def _generate_detail_pages(rng: random.Random, links: list[str]) -> list[dict]:
    hosts = [BOARD_BASE_URL] * 20 + ["https://other.example"]
    fetches = [
        {
            "fetch_id": fetch_id,
            "url": rng.choice(hosts) + rng.choice(links[:1] * 9 + links[:50]),
            "fetched_at": START_TIME + timedelta(seconds=rng.randint(0, 12) * 900.5),
            "http_status": rng.choice([200] * 8 + [404, 503, None]),
            "html": (
                None
                if fetch_id % 25 == 0
                else "<p>".join(_block(rng) for _ in range(rng.randint(0, 4)))
            ),
        }
        for fetch_id in range(200)
    ]
    return fetches + fetches[::7]


def _block(rng: random.Random) -> str:
    payload = json.dumps(
        _generate_posting(rng),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    invalid_payloads = [
        "",
        payload[:-9],
        f"[{payload}]",
        payload + payload,
        f'{{"@graph": {payload}}}',
        payload.replace('"JobPosting"', '["JobPosting"]'),
    ]
    content = rng.choice(
        [payload] * 8 + ['{"title": 1, ' + payload[1:]] + invalid_payloads
    )
    script_templates = ['<script type="application/ld+json">{}</script>'] * 5 + [
        "<SCRIPT id=a TYPE='application/ld+json' defer>\n{}\n</SCRIPT >",
        "<script type=application/ld+json>{}</script>",
        '<script type="application/json">{}</script>',
        '<script data-type="application/ld+json">{}</script>',
        '<!-- <script type="application/ld+json">{}</script> -->',
    ]
    return rng.choice(script_templates).format(content)


def _generate_posting(rng: random.Random) -> dict:
    def sample_with_noise(*values: object) -> object:
        return (
            rng.choice(values)
            if rng.random() < 0.85
            else rng.choice([None, 7, True, "text", ["a"], {"a": 1}])
        )

    descriptions = [
        *TEXTS,
        "<p>SQL</p><li>R&amp;D&nbsp; &lt;b&gt; &amp;amp; &zzq; &copy2026 &#x1F642;</li>",
        "<style>p{}</style>hy<b>brid</b> 1 < 2 > 0 <> Z&eacute;phyra",
        "seed HY&#66;RIDs",
    ]
    amounts = (50, 61.5, "70000", "80.25", "negotiable", "1e3", " 5")
    fields = {
        "title": sample_with_noise(*TITLES, "R Analyst"),
        "description": sample_with_noise(*descriptions),
        "datePosted": sample_with_noise(*DATES),
        "validThrough": sample_with_noise(*DATES),
        "employmentType": sample_with_noise("FULL_TIME", ""),
        "jobLocationType": sample_with_noise(
            "TELECOMMUTE", "TELECOMMUTE", "ONSITE", "IN_OFFICE", "état-major 2nd", ""
        ),
        "hiringOrganization": sample_with_noise(
            {
                "name": sample_with_noise(*COMPANIES, " ", "Fresh Co"),
                "url": sample_with_noise("https://d.example"),
            }
        ),
        "applicantLocationRequirements": sample_with_noise(
            [
                {"name": "Veloria"},
                "Caldovia",
                {"name": ""},
                None,
                {"name": 3},
                {"name": "Veloria"},
            ],
            [{"name": " Far; Away"}],
            [],
            {"name": "Veloria"},
        ),
        "jobLocation": sample_with_noise(
            {
                "address": sample_with_noise(
                    {"addressLocality": sample_with_noise("Saint Orrel")}
                )
            }
        ),
        "baseSalary": sample_with_noise(
            {
                "currency": sample_with_noise("USD", "EUR", "XXX"),
                "value": sample_with_noise(
                    {
                        "minValue": sample_with_noise(*amounts),
                        "maxValue": sample_with_noise(*amounts),
                        "unitText": sample_with_noise("HOUR", "year"),
                    }
                ),
            }
        ),
        "experienceRequirements": sample_with_noise(
            {
                "monthsOfExperience": sample_with_noise(
                    -3, 12, 12.9, 13, 36.5, 37, 72, 73, 1e30, " +40 ", "12.5", "", False
                )
            }
        ),
    }
    return {
        "@type": "JobPosting",
        **{name: value for name, value in fields.items() if rng.random() < 0.92},
    }
