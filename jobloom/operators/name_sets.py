"""Aggregate a bridge table into one set of names per key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, collect_set, expr, sort_array

from jobloom.functions.text import empty_array_if_null
from jobloom.operators.frames import nested_literal, create_literal_df
from jobloom.operators.joins import lookup_join

# Largest vocabulary whose sets can be encoded as a bitmask in a single long.
MAX_PACKED_NAMES = 64


@dataclass(frozen=True)
class NameSets:
    """``rows`` holds each key's set in ``packed``, a canonical encoding that is cheap to join and group on.

    ``names`` decodes ``packed`` to a sorted array of names; null decodes to [].
    """

    rows: DataFrame
    names: Column


def name_sets(
    bridge: DataFrame,
    vocabulary: DataFrame,
    key: str,
    max_packed: int = MAX_PACKED_NAMES,
) -> NameSets:
    """Aggregate ``bridge`` into a set per key. ``vocabulary`` has an id and a name column; unknown ids are dropped.

    Set size is bounded by the vocabulary size. For a small vocabulary, sets are encoded as bitmasks, which Spark
    aggregates without sorting and shuffles as eight bytes each. Otherwise they are stored as sorted arrays.
    """
    id_col, name_col = vocabulary.columns
    entries = vocabulary.limit(max_packed + 1).collect()
    if len(entries) > max_packed:
        packed = sort_array(collect_set(name_col))
        names = empty_array_if_null("packed")
    else:
        sorted_names = sorted({name for _, name in entries})
        bit_positions = [
            {id_col: id_, "bit": sorted_names.index(name)} for id_, name in entries
        ]
        vocabulary = create_literal_df(
            bridge.sparkSession, bit_positions, f"{id_col}: bigint, bit: int"
        )
        packed = bit_or(expr("shiftleft(1L, bit)"))
        names = F.filter(
            nested_literal(sorted_names, "array<string>"),
            lambda _, bit: bit_get("packed", bit) == 1,
        )
    return NameSets(
        lookup_join(bridge, vocabulary, id_col, spread_by=key)
        .groupBy(key)
        .agg(packed.alias("packed")),
        names,
    )
