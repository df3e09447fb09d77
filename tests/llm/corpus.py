"""Small synthetic corpora with edge cases, and helpers to load them into Spark."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
COMMON_WORDS = "the of and to a in is that it for was on with as by be".split()
SYLLABLES = "ka lo mi ren tu sha vel or pin dé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  it's   spaced\n\n\nout, isn't it?  \n",
    "no break   em　 \u0085 \x1c\x1f space  ",
    "ÉCOLE İstanbul straße 日本語のテキスト 😀😀 é \x00 nul ﻿",
    "<|endoftext|> 12345 6.7e8 a_b-c ...!!! 'll 'LL",
    "x" * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row size shard words key count spans kept score start block bucket host epoch id component".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix common words with rare words built from random syllables."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        if rng.random() < 0.3:
            word = rng.choices(
                COMMON_WORDS, [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
            )[0]
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def documents(
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
) -> list[dict]:
    """Build rows for the ``documents`` table, numbered from 0 unless ``ids`` are given."""
    rows = [
        {
            "doc_id": ids[i] if ids else i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for i, text in enumerate(texts)
    ]
    return [
        row | {name: values[i] for name, values in columns.items()}
        for i, row in enumerate(rows)
    ]


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_table_folder(
    folder: Path,
    rows: list[dict],
    name: str = "documents",
    schema: pa.Schema = DOCUMENT_SCHEMA,
) -> str:
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
