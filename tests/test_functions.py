"""Edge case tests for the column functions. The malformed HTML and JSON inputs are synthetic."""

from __future__ import annotations

import html
import random
from datetime import date
from html.entities import html5

from pyspark.sql.functions import col, lit, parse_json, to_json

from jobloom.functions import classification, dates, json_values, markup, pay, text
from jobloom.session import overridden
from tests.awkward_tables import NO_BREAK_SPACE, IDEOGRAPHIC_SPACE
from tests.page_model import PageParser


def assert_maps(spark, column_fn, cases, data_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its expected value."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_collapses_and_trims_whitespace(spark):
    cases = {
        f"{IDEOGRAPHIC_SPACE}a \t\n b{NO_BREAK_SPACE}c d ": "a b c d",
        " ": "",
        "": "",
        None: None,
    }
    assert_maps(spark, text.collapse_spaces, cases)
    assert_maps(spark, text.trim_spaces, {f"\ta  b{NO_BREAK_SPACE}\n": "a  b", " ": ""})


def test_list_splitting_preserves_empty_elements(spark):
    assert_maps(
        spark,
        text.list_pieces,
        {f" a ;{NO_BREAK_SPACE}b, c; ;": ["a", "b, c", "", ""], None: None},
    )
    assert_maps(spark, text.piece_count, {"a; b;": 3, " ": 1, "": 0, None: 0})
    assert_maps(spark, text.first_piece, {" a ; b": "a", "; b": None, None: None})


def test_title_case_capitalizes_after_every_non_letter(spark):
    assert_maps(
        spark,
        text.title_case,
        {
            value: value.title()
            for value in ("IN_OFFICE", "état-major 2nd", "", "o'neil")
        },
    )


def test_iso_date_ignores_utc_offset_and_rejects_invalid_dates(spark):
    invalid = [
        "",
        "2026",
        "10:00",
        "2026-13-01",
        "2026-02-29",
        "0000-01-01",
        "2026-04-10Z",
        "2026-04-10T25:00",
        None,
    ]
    valid = {
        "2026-04-10T23:30:00-05:00": date(2026, 4, 10),
        "2024-02-29": date(2024, 2, 29),
    }
    assert_maps(spark, dates.iso_date, valid | dict.fromkeys(invalid))


def test_timestamps_ignore_session_time_zone(spark):
    cases = {
        "2026-03-08T02:30": "2026-03-08T02:30:00+00:00",
        "2026-04-10 23:30Z": "2026-04-10T23:30:00+00:00",
        "2026-04-10T23:30:00.1234567-00:30": "2026-04-11T00:00:00.123456+00:00",
        "2026-04-10": "2026-04-10T00:00:00+00:00",
        "2026-04-31T10:00": None,
    }
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(
            spark,
            lambda value: dates.format_iso_timestamp(dates.parse_iso_timestamp(value)),
            cases,
        )


def test_annualizes_pay_by_period(spark):
    cases = {
        "hour": 20_800,
        "DAY": 2_600,
        "Week": 520,
        "MONTH": 120,
        "YEAR": 10,
        "FORTNIGHT": 10,
        " HOUR": 10,
        None: 10,
    }
    assert_maps(spark, lambda period: pay.annualize(lit(10), period), cases)


def test_plausible_pay_bounds_are_inclusive(spark):
    cases = {
        14_999.99: "too_low",
        15_000.0: None,
        300_000.0: None,
        300_000.01: "too_high",
        None: None,
    }
    assert_maps(spark, pay.implausibility, cases, "double")


def test_strips_tags_before_decoding_character_references(spark):
    cases = {
        "a<b>&lt;i&gt;</b>&nbsp;c": "a <i> c",
        "&amp;amp; &#38;lt;": "&amp; &lt;",
        "<style>p{}</style>1<>2<": "p{} 1<>2<",
    }
    assert_maps(spark, markup.plain_text, cases)


def test_decodes_all_character_references(spark):
    numeric_references = "&#233 &#x1F642; &#X41x &#0; &#128; &#129; &#0000065; &#xFEFF;"
    invalid_references = "&#xD800; &#x110000; &#99999999999999999999;"
    texts = [f"a&{name}b" for name in html5] + [
        numeric_references,
        invalid_references,
        "& &; &#; &#x; &zzq; &notit; &&amp",
        "",
    ]
    assert_maps(
        spark,
        markup.decode_references,
        {value: html.unescape(value) for value in texts},
    )


def test_preserves_query_strings_in_attributes(spark):
    assert_maps(
        spark,
        markup.anchor_hrefs,
        {'<a href="/a&#47;b?x=1&copy=2&amp;y&notes">': ["/a/b?x=1&copy=2&y&notes"]},
    )


def test_element_extraction_matches_html_parser(spark):
    fragments = [
        '<a href="/one">',
        "<A title='x > y' HREF=/two class=c>",
        '<a title=" href=/no" href = "/three" href="/second">',
        "<a data-href='/no'>",
        '<a href="">',
        "<a class=it's href='/four\"'/>",
        "<img alt=\"<a href='/no'>\">",
        '<area href="/no">',
        '<!-- <a href="/no"> -- <script type="application/ld+json">no</script> -->',
        "<script>if (a<b) s = '<a href=\"/no\"></p>';</script>",
        '<style>a::after { content: "<!--" }</style>',
        '<script type="application/ld+json">{"a": "<a href=/no>"}</script>',
        "<SCRIPT defer TYPE='application/ld+json'></SCRIPT>",
        '<script type="APPLICATION/LD+JSON">no</script>',
        "1 < 2 + 3 </p> it's",
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=8)) for _ in range(300)]
    assert_maps(
        spark, markup.anchor_hrefs, {page: PageParser(page).hrefs for page in pages}
    )
    assert_maps(
        spark, markup.json_ld_blocks, {page: PageParser(page).blocks for page in pages}
    )


def test_parses_very_long_page_without_truncation(spark):
    filler = '<p class="x">1 + 2 < 4</p><!-- - -->' * 50_000
    page = (
        f'{filler}<script type="application/ld+json">{filler}</script><a href="/last"'
    )
    df = spark.createDataFrame([(page,)], "page string")
    blocks, hrefs = df.select(
        markup.json_ld_blocks("page"), markup.anchor_hrefs("page")
    ).first()
    assert blocks == [filler] and hrefs == ["/last"]


def test_parses_only_well_formed_json_documents(spark):
    json_values.allow_duplicate_keys(spark)
    malformed = [
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}}',
        '{"a": 1}, "b": 2',
        '{"a": 1},',
        "{'a': 1}",
    ]
    malformed.append('{"a": 1},"end of document"')
    cases = {' {"a": 1, "a": 2}\n': '{"a":2}', "[1]": "[1]"} | dict.fromkeys(malformed)
    assert_maps(spark, lambda value: to_json(json_values.parse_document(value)), cases)


def test_get_amount_accepts_only_numbers_and_decimal_strings(spark):
    cases = {
        "5": 5.0,
        "1e3": 1_000.0,
        '"7.25"': 7.25,
        '"1e3"': None,
        '"1,000"': None,
        "true": None,
        "[5]": None,
    }
    documents = {f'{{"a": {value}}}': amount for value, amount in cases.items()}
    assert_maps(
        spark, lambda value: json_values.get_amount(parse_json(value), "a"), documents
    )


def test_maps_months_of_experience_to_levels(spark):
    months_by_level = {
        "Not Specified": ["null", '""', '"abc"', '"12.5"', "[24]", "{}"],
        "Entry Level": ["-4", "0", "12", "12.9", "true"],
        "Mid Level": ["13", "36", '" +24 "'],
        "Senior Level": ["37", "72.5"],
        "Lead/Principal": ["73", "1e40", '"99999999999999999999"'],
    }
    assert_maps(
        spark,
        lambda value: classification.experience_level(
            classification.parse_experience_months(parse_json(value))
        ),
        {value: level for level, values in months_by_level.items() for value in values},
    )
