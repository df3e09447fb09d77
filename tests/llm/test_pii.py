"""Test PII spans against Python regular expressions. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

from jobloom.llm import queries
from jobloom.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, select_columns, read_rows, collect_rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark, sample_folder, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        ".",
        "1",
        "25",
        "0",
        "256",
        " ",
        "-",
        "+1",
        "(555)",
        "😀",
        "4111111111111111",
        "1.2.3",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    pii_edge_cases = [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "000255.0.00.099",
        "999.1.2.3.4",
        "a@b.c",
        "+123456789",
    ]
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            *pii_edge_cases,
            *fuzz_texts,
            *(row["text"] for row in read_rows(sample_folder, "documents")),
        ]
    )
    actual = collect_rows(
        queries.personal_data_spans(spark, write_table_folder(tmp_path, rows))
    )
    spans = [find_reference_spans(row["text"]) for row in rows]
    expected = [
        {"doc_id": doc_id, "base_sha256": sha256(",".join(doc_spans))}
        | {
            f"n_{pii_type}": sum(span.startswith(pii_type) for span in doc_spans)
            for pii_type in REFERENCE_RULES
        }
        for doc_id, doc_spans in enumerate(spans)
    ]
    assert_same_rows(select_columns(actual, *expected[0]), expected)
    assert all(
        row["spans"].startswith(",".join(spans[row["doc_id"]])) for row in actual
    )


def test_masking_validates_checksums_and_context(spark):
    masked = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83WEST12345698765432 now": None,
        "routing 110000000": "routing [ROUTING_NUMBER]",
        "routing 110000001": None,
        "about 110000000 stars": None,
        "call (555) 555-0100.": "call [LOCAL_PHONE].",
        "rows 555 555 0100": None,
        "is 123-45-6789": "is [SSN]",
        "serial 123-45-6789": None,
        "ssn 000-45-6789": None,
        "4111 1111 1111 1111 0131": "[CARD_IN_DIGITS] 0131",
        "0131 4111111111111111": "0131 [CARD_IN_DIGITS]",
        'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "[SECRET]"',
        "commit 0a1b2c3d4e5f60718293a4b5": None,
        "﻿😀 é a@192.0.2.1,b@example.com﻿😀 version 192.0.2.7": "﻿😀 é [EMAIL],[EMAIL]﻿😀 version [IP]",
        "4111111111111111": "[CARD]",
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    rows = documents(masked, [None, 1, 1, *range(2, 99)]) * 2
    expected = [row | {"text": masked[row["text"]] or row["text"]} for row in rows]
    input_df, expected_df = (
        with_clashing_columns(make_dataframe(spark, table))
        for table in (rows, expected)
    )
    assert_same_rows(mask_pii(input_df), expected_df)


def test_very_long_runs_and_very_many_spans_take_linear_time(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "é a@example.com " * 20_000,
    ]
    docs_df = make_dataframe(spark, documents(texts))
    assert [
        len(row.spans) for row in detect_pii(docs_df).orderBy("doc_id").collect()
    ] == [0, 0, 0, 1, 20_000]
    assert mask_pii(docs_df.filter("doc_id = 4")).first().text == "é [EMAIL] " * 20_000
