"""Queries that run each operator on a full table with production settings and return metrics and checksums."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from jobloom.llm.bpe import BytePairEncoding
from jobloom.llm.columns import split_words
from jobloom.llm.context_tree import ContextTree
from jobloom.llm.minhash import MinHash, find_near_duplicate_groups
from jobloom.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights
from jobloom.llm.pii import BASE_RECOGNIZERS, detect_pii
from jobloom.llm.quality import evaluate_quality, fit_reference_profiles
from jobloom.llm.relative_lz import remove_repeated_passages
from jobloom.llm.scoring import Unigrams, score_documents
from jobloom.llm.site_templates import extract_main_text, learn_templates
from jobloom.llm.token_shards import write_token_shards
from jobloom.llm.top_k import search_top_k
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import repartition_single_file, table_location

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(share=1.5, most_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    location = table_location(folder, table_name)
    return repartition_single_file(spark.read.parquet(location), location)


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_corpus_table(spark, folder)
    return MixPlan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    ).report()


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding its site's template."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, learn_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def wavelet_token_shards(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ID shards to scratch storage and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, folder)
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    shards = write_token_shards(
        docs, Scratch(spark).location("tokens"), tokenizer_path, end_id=0
    )
    with_checksums = (
        shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return shards.with_start(with_checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, folder), window=13)
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th ID, with embeddings quantized to steps of 1/256."""

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(256 * x))

    embedding = transform(col("embedding").cast("array<double>"), quantize)
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", embedding.alias("embedding")
    )
    return search_top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def quality_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count metrics, distances from its language's reference profile, and pass/fail flags."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_reference_profiles(docs)).drop("text", "lang")


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token IDs and decoded bytes."""
    encoding = BytePairEncoding.from_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    return encoding.encode(read_corpus_table(spark, folder)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(encoding.packed("ids"), 256).alias("ids_sha256"),
        sha2(encoding.decode("ids"), 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder), MinHash(shingle_words=3, percent=85)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detect_pii(read_corpus_table(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under context-tree and unigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(False))
    unigrams = Unigrams(docs.filter(~held_out))
    return score_documents(
        docs, {"words": unigrams, "bytes": ContextTree(docs.filter(~held_out))}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_keys").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        col("words.score").alias("base_score"),
        col("bytes.score").alias("score"),
        (-col("bytes.score") / math.log10(2) / col("bytes.n_keys")).alias(
            "bits_per_byte"
        ),
    )
