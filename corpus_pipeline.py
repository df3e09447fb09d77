"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII masking, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names, and empty input produces empty output.

Run as ``corpus_pipeline.py SOURCE OUTPUT`` to persist each stage's output and resume an interrupted run.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from jobloom.llm.bpe import BytePairEncoding
from jobloom.llm.columns import pack_rows, unpack_rows
from jobloom.llm.minhash import drop_near_duplicates
from jobloom.llm.mixing import MixPlan, assign_cyclic_weights
from jobloom.llm.pii import mask_pii
from jobloom.llm.quality import evaluate_quality, fit_reference_profiles
from jobloom.llm.queries import (
    RANK_FILE,
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    read_corpus_table,
    vocabulary_path,
)
from jobloom.llm.steps import StepScratch
from jobloom.session import build_session, overridden
from jobloom.sources.files import join_path
from jobloom.sources.versions import VersionedFolder, publish_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# All stages run in one application, so retained memory accumulates across them: off-heap Arrow buffers
# and the plan strings of around a hundred queries.
SESSION_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.maxPlanStringLength": "16k",
}
# The JVM heap is at its maximum by the last stage, so Python workers have less memory than in a standalone encoding job.
ENCODING_BATCH_BYTES = 3 << 20


def configured(stage: Stage) -> Stage:
    """Apply ``SESSION_SETTINGS`` before a stage. They stay set because its result is evaluated lazily, on write."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SESSION_SETTINGS.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@configured
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or an outlier for its language."""
    return unpack_rows(
        evaluate_quality(
            pack_rows(docs, "text", "lang"), fit_reference_profiles(docs)
        ).filter("kept")
    )


@configured
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


@configured
def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. Rows with no PII or null text are unchanged."""
    masked_df = mask_pii(pack_rows(docs, "text"))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    return unpack_rows(masked_df, text=col("text"), n_chars=n_chars)


@configured
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to two times in shuffled shards."""
    plan = MixPlan(
        pack_rows(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_CONFIG,
    )
    return unpack_rows(plan.documents())


@configured
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, ids, n_tokens``. Null or empty text produces no token ids."""
    encoded_df = BytePairEncoding.from_file(vocabulary_path(RANK_FILE)).encode(
        docs, slab_bytes=ENCODING_BATCH_BYTES
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_people),
    ("mixing", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    scratch = StepScratch(spark)
    with overridden(spark, SESSION_SETTINGS):
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Like :func:`run`, but publish each stage to its own directory under ``output`` and skip completed stages."""
    docs = read_corpus_table(spark, source)
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, join_path(output, name))
        if stage_output.current() is None:
            publish_table(stage_output.root, "documents", stage(spark, docs, source))
        docs = read_corpus_table(spark, stage_output.current_folder())
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output")
    given = parser.parse_args()
    publish(build_session(), given.source, given.output)
