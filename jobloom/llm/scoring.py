"""Document scoring with language models whose lookup tables are too large to broadcast."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log10, struct

from jobloom.llm.batches import Words
from jobloom.llm.shards import KeyExtractor, Shards, count_keys
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import zero_if_null

SHARD_BYTES = 16 << 20
END_OF_TEXT = 0


class Model(Protocol):
    """A model that maps text to a sequence of keys, and each key to values that are summed per document."""

    keys_of: KeyExtractor

    def values(self, lookup_keys: DataFrame) -> DataFrame:
        """Return ``key`` and its value columns, one row per key, covering at least the keys in ``lookup_keys``."""


class Unigrams:
    """Baseline unigram model with add-one smoothing over ASCII-lowercased words and an end-of-text token.

    Words are identified by 64-bit hashes.
    """

    def __init__(self, docs: DataFrame):
        self.keys_of = _extract_unigram_keys
        self.counts = StepScratch(docs.sparkSession).keep(
            count_keys(docs, self.keys_of)
        )
        self.tokens, self.vocabulary = self.counts.agg(
            zero_if_null(F.sum("count")), F.count("*")
        ).first()

    def values(self, lookup_keys: DataFrame) -> DataFrame:
        """Return ``key``, ``score`` (log10 probability) and ``known`` (1 if seen in training, otherwise 0)."""
        count = zero_if_null("count")
        score = log10((count + 1) / (self.tokens + self.vocabulary + 1))
        key_counts = (
            lookup_keys.select("key").distinct().join(self.counts, "key", "left")
        )
        return key_counts.select(
            "key", score.alias("score"), (count > 0).cast("long").alias("known")
        )


def score_documents(docs: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return ``doc_id`` and a struct column named after each model, holding ``n_keys`` and the summed values.

    Rows are scored independently, even with duplicate or null ids. Null or empty text is scored as just the
    end-of-text token, and a model trained on an empty corpus is uniform. Other columns are ignored.
    """
    shards = Shards(docs, SHARD_BYTES)

    def apply_model(name: str, model: Model) -> DataFrame:
        with StepScratch(docs.sparkSession) as scratch:
            lookup_keys = scratch.keep(shards.distinct_keys(model.keys_of))
            key_values = scratch.keep(
                lookup_keys.join(model.values(lookup_keys), "key")
            )
            sums = StepScratch(docs.sparkSession).keep(
                shards.sum_by_document(model.keys_of, key_values)
            )
        id_columns = ["doc_id", "shard", "place"]
        return sums.select(
            struct(*id_columns).alias("row"),
            struct(*sums.drop(*id_columns).columns).alias(name),
        )

    joined = reduce(
        lambda left, right: left.join(right, "row"),
        [apply_model(*item) for item in models.items()],
    )
    return joined.select("row.doc_id", *models)


def _extract_unigram_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))
