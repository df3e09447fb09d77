"""Test the pipeline end to end, and every query on empty input tables."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from jobloom.llm import queries
from jobloom.llm.steps import StepScratch
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_site_templates import PAGES_SCHEMA
from tests.llm.test_top_k import embedding_schema
from tests.support import assert_same_rows, collect_rows


def test_stage_outputs_propagate_to_final_token_ids(spark):
    clean_texts = [generate_prose(seed, 200) for seed in range(40)]
    # The email address is synthetic.
    pii_text = f"{generate_prose(50, 200)} write to someone@example.com"
    low_quality_texts = [
        " | ".join(clean_texts[2].split()),
        "spam " * 500,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *clean_texts,
        pii_text,
        clean_texts[0],
        clean_texts[1] + " one more",
        *low_quality_texts,
    ]
    rows = documents(texts, source=(["a", "b", None] * 20)[: len(texts)])
    rows[40]["source"] = "a"
    rows += [
        rows[3],
        *documents(
            [generate_prose(51, 200)], [None], lang=[None], source=["a"], n_chars=[None]
        ),
    ]

    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    outputs = {}
    input_dtypes = docs_df.dtypes
    with StepScratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = scratch.keep(stage(spark, docs_df, ""))
            outputs[name] = collect_rows(docs_df)

    def count_doc_ids(stage: str) -> Counter:
        return Counter(row["doc_id"] for row in outputs[stage])

    assert count_doc_ids("quality_rules") == Counter([*range(43), 3, None])
    assert (
        count_doc_ids("near_dedup")
        == count_doc_ids("pii")
        == Counter([*range(41), None])
    )
    masked = pii_text.replace("someone@example.com", "[EMAIL]")
    changed = [row for row in outputs["pii"] if row not in outputs["near_dedup"]]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in changed] == [
        (40, masked, len(masked))
    ]
    assert all(
        row in outputs["pii"]
        and {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"extra"}
        for row in outputs["mixing"]
    )
    assert (
        count_doc_ids("mixing")[40] == max(count_doc_ids("mixing").values()) == 2
        and abs(len(outputs["mixing"]) - 63) <= 1
    )
    reference = build_tiktoken_encoding()
    encoded = [
        (row["doc_id"], reference.encode_ordinary(row["text"]))
        for row in outputs["mixing"]
    ]
    expected = [
        {"doc_id": doc_id, "ids": tokens, "n_tokens": len(tokens)}
        for doc_id, tokens in encoded
    ]
    assert_same_rows(outputs["byte_pair_encoding"], expected)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def drop_min_doc_id(session, docs_df, folder):
        calls.append(docs_df.count())
        if len(calls) == 2:
            raise InterruptedError
        return docs_df.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_min_doc_id), ("second", drop_min_doc_id)],
    )
    paths = write_table_folder(tmp_path, documents("abc")), str(tmp_path / "out")
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, *paths)
    assert [row.text for row in corpus_pipeline.publish(spark, *paths).collect()] == [
        "c"
    ] and calls == [3, 2, 2]


@pytest.mark.parametrize(
    "query",
    [
        queries.mix_sources,
        queries.page_main_text,
        queries.wavelet_token_shards,
        queries.substring_dedup,
        queries.exact_top_k,
        queries.quality_divergence,
        queries.byte_pair_round_trip,
        queries.minhash_near_dedup,
        queries.personal_data_spans,
        queries.context_tree_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    write_table_folder(tmp_path, [], "pages", PAGES_SCHEMA)
    write_table_folder(tmp_path, [], "embeddings", embedding_schema(pa.float32()))
    assert query(spark, write_table_folder(tmp_path, [])).collect() == []
