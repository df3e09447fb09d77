"""Tests for lossless file reads and atomic output publishing. Corrupted files are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from jobloom.plans.crawl.scrape import read_ledger
from jobloom.session import overridden
from jobloom.sources.csv_tables import csv_location, read_csv, write_csv
from jobloom.sources.dumps import read_dumps, write_dumps
from jobloom.sources.keywords import DEFAULT_KEYWORDS, read_keywords
from jobloom.sources.schemas import CLEANED_SCHEMAS, POSTING_RECORD_SCHEMA
from jobloom.sources.scratch import Scratch, get_checkpoint_dir
from jobloom.sources.tables import read_table
from jobloom.sources.versions import ConcurrentPublishError, VersionedFolder
from tests.support import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    write_tables,
)


def read_dump_rows(spark, folder):
    with Scratch(spark) as scratch:
        return collect_rows(read_dumps(spark, [str(folder)], scratch).drop("dump_path"))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é🙂",
        "null",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = [
        None,
        *["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(400)],
    ]
    df = spark.createDataFrame(
        [(a, rng.choice(texts)) for a in texts * 3], "a string, b string"
    )
    write_csv(df, csv_location(tmp_path, "texts"))
    assert_same_rows(read_csv(spark, tmp_path, "texts", df.schema, keep_empty=True), df)


@pytest.mark.parametrize("encoding, line_end", [("utf-8", "\n"), ("utf-8-sig", "\r\n")])
def test_reads_csv_written_by_external_tools(spark, tmp_path, encoding, line_end):
    lines = ["job_url,skill", 'é,"a, ""b"""', "x,", ""]
    (tmp_path / "job_skills.csv").write_bytes(line_end.join(lines).encode(encoding))
    expected = [{"job_url": "é", "skill": 'a, "b"'}, {"job_url": "x", "skill": None}]
    assert_same_rows(
        read_csv(
            spark,
            tmp_path,
            "job_skills",
            CLEANED_SCHEMAS["job_skills"],
            keep_empty=True,
        ),
        expected,
    )


def test_written_dumps_are_plain_json_arrays(spark, awkward_folder, tmp_path):
    write_dumps(
        read_table(spark, awkward_folder, "raw_postings").repartition(5), str(tmp_path)
    )
    records = sorted(
        read_rows(awkward_folder, "raw_postings"), key=lambda record: record["dump_pos"]
    )
    file_names = {record["dump_file"] for record in records}
    assert {path.name for path in tmp_path.glob("[!.]*")} == file_names
    for name in file_names:
        expected = select_columns(
            [record for record in records if record["dump_file"] == name],
            *POSTING_RECORD_SCHEMA.names,
        )
        assert json.loads((tmp_path / name).read_text(encoding="utf-8")) == expected


def test_read_dumps_preserves_order_across_splits_for_any_layout(
    spark, awkward_folder, tmp_path
):
    records = select_columns(
        read_rows(awkward_folder, "raw_postings"), *POSTING_RECORD_SCHEMA.names
    )
    records[3]["job_description"] = 'braces },{"job_url": "inside"}] and a backslash \\'
    nested = [record | {"extra": [{"a": {}}, {"b": "}"}]} for record in records]
    layouts = {
        "jobs_nested.json": json.dumps(nested, indent=1),
        "jobs_compact.json": json.dumps(records),
        "jobs_two spaces+%20é.json": json.dumps(records, indent=2, ensure_ascii=False),
        "jobs_four.json": json.dumps(records, indent=4),
        "jobs_windows.json": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + json.dumps(records, indent=2).replace("\n", "\r\n"),
    }
    for name, content in {
        **layouts,
        "jobs_none.json": "[\n]",
        "seen_urls.json": '["/a"]',
        "notes.txt": "{",
    }.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = [
        record | {"dump_file": name, "dump_pos": pos}
        for name in layouts
        for pos, record in enumerate(records)
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "9973"}):
        assert_same_rows(read_dump_rows(spark, tmp_path), expected)


def test_type_mismatch_nulls_only_the_invalid_field(spark, tmp_path):
    (tmp_path / "jobs_1.json").write_text(
        '[{"job_url": "a", "salary_min": "negotiable", "city": "b"}, {"job_url": "c", "salary_min": "50000"}]'
    )
    expected = [
        {"job_url": "a", "salary_min": None, "city": "b"},
        {"job_url": "c", "salary_min": 5e4, "city": None},
    ]
    assert_same_rows(
        select_columns(
            read_dump_rows(spark, tmp_path), "job_url", "salary_min", "city"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "content",
    [
        '[{"job_url": "a"}, {"job_url": "b',
        '[\n  {"job_url": "a"},\n  {"job_url": ',
        '[\n  {"city": "a"},\n  {"city": "b"}',
    ],
)
def test_read_dumps_raises_on_truncated_file(spark, tmp_path, content):
    (tmp_path / "jobs_1.json").write_text(content)
    with pytest.raises(Exception, match="not a JSON array.*jobs_1.json"):
        read_dump_rows(spark, tmp_path)


def test_write_dumps_rejects_path_traversal(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_postings=[{"dump_file": "../jobs_1.json", "dump_pos": 0}]
    )
    with pytest.raises(Exception, match="not a file name"):
        write_dumps(read_table(spark, folder, "raw_postings"), f"{folder}/dumps")
    assert not list(tmp_path.rglob("jobs_1.json"))


def test_read_ledger_handles_missing_file_and_json_list(spark, tmp_path):
    assert read_ledger(spark, str(tmp_path)).count() == 0
    (tmp_path / "seen_urls.json").write_text(json.dumps(["/a", "/b,", "[c]"], indent=2))
    assert sorted(row.link for row in read_ledger(spark, str(tmp_path)).collect()) == [
        "/a",
        "/b,",
        "[c]",
    ]


def test_read_keywords_uses_defaults_when_table_is_missing(spark, tmp_path):
    assert (
        tuple(
            row.keyword
            for row in read_keywords(spark, str(tmp_path))
            .orderBy("keyword_no")
            .collect()
        )
        == DEFAULT_KEYWORDS
    )


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with output.publish(run="first"):
        assert output.current() is None
    with pytest.raises(InterruptedError), output.publish(run="stopped"):
        raise InterruptedError
    assert output.current().facts == {"run": "first"}
    with output.publish(run="third"):
        pass
    assert [version.facts["run"] for version in output.history()] == ["third", "first"]
    assert str(tmp_path / (tmp_path / "CURRENT").read_text()) == output.current_folder()


def test_concurrent_publish_rejects_slower_writer(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentPublishError), output.publish(
        run="slow"
    ), output.publish(run="fast"):
        pass
    assert output.current().facts == {"run": "fast"}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_folder(spark):
    with Scratch(spark) as other_scratch, Scratch(spark) as scratch:
        assert scratch.folder.startswith(get_checkpoint_dir(spark))
        materialized_df = other_scratch.keep(spark.range(3))
        with Scratch(spark) as inner_scratch:
            inner_scratch.keep(spark.range(3))
        assert (
            not Path(inner_scratch.folder.removeprefix("file:")).exists()
            and materialized_df.count() == 3
        )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
