"""Fuzzy name matching within groups, using blocking to avoid all-pairs comparison in large groups.

Two names are similar if one is a prefix of the other or their edit distance is at most two.

Candidate pairs come from a join on blocking keys. Names within two edits reduce to the same string after at most
two deletions from each (symmetric delete), so every name is indexed by all its deletion variants. Each name also
probes for its own prefixes. Every similar pair shares a key, and names that share a key are at most four edits
apart or a prefix match, however long their common prefix or suffix. When only a few names could match, which is
the usual case, they use one common key instead, because that generates fewer rows than deletion variants would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from jobloom.operators.frames import count_by
from jobloom.operators.joins import lookup_join
from jobloom.operators.pairing import block_join
from jobloom.sources.scratch import Scratch

MAX_EDIT_DISTANCE = 2

# A name has about 200 deletion variants, so all-pairs comparison is cheaper for groups up to this size.
SMALL_GROUP_THRESHOLD = 128


def find_similar_name_pairs(
    names: DataFrame,
    group_col: str,
    name_col: str,
    node_col: str,
    scratch: Scratch,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return ``(node_a, node_b, distance)`` for each pair of similar names in a group, with the lower node id first.

    ``names`` has one row per group and non-empty name, identified by ``node_col``. ``distance`` is the edit distance.
    """
    group_sizes = count_by(names, group_col, name="size").filter(col("size") > 1)
    name_struct = struct(
        col(name_col).alias("name"), col(node_col).alias("node")
    ).alias("named")
    members = scratch.keep(
        lookup_join(names, group_sizes, group_col).select(
            col(group_col).alias("group"), name_struct, "size"
        )
    )
    small_groups = members.filter(col("size") <= small_group_threshold)
    large_groups = members.filter(col("size") > small_group_threshold)
    candidates = _generate_all_pairs(small_groups, "group")
    if not large_groups.isEmpty():
        candidates = candidates.union(
            _pair_by_blocking_keys(large_groups, small_group_threshold, scratch)
        ).distinct()
    name_a, name_b = col("a.name"), col("b.name")
    return candidates.filter(
        name_b.startswith(name_a)
        | (levenshtein(name_a, name_b, MAX_EDIT_DISTANCE) >= 0)
    ).select(
        least("a.node", "b.node").alias("node_a"),
        greatest("a.node", "b.node").alias("node_b"),
        levenshtein(name_a, name_b).alias("distance"),
    )


def _generate_all_pairs(members: DataFrame, *join_keys: str) -> DataFrame:
    left, right = (
        members.select(*join_keys, col("named").alias(side)) for side in "ab"
    )
    return (
        left.join(right, list(join_keys)).filter(col("a") < col("b")).select("a", "b")
    )


def _pair_by_blocking_keys(
    members: DataFrame, small_group_threshold: int, scratch: Scratch
) -> DataFrame:
    """Generate candidate pairs for large groups, using deletion keys only for names in heavily populated length bands.

    Names whose lengths differ by at most two share a band. Keys are shuffled with a numeric id instead of the name,
    and pairs that share multiple keys are deduplicated before the names are joined back.
    """
    name = col("named.name")
    length = F.length("named.name")
    members = scratch.keep(members.withColumn("id", monotonically_increasing_id()))
    bands = array_distinct(
        array(
            *[
                floor((length + offset) / (2 * MAX_EDIT_DISTANCE))
                for offset in (0, MAX_EDIT_DISTANCE)
            ]
        )
    )
    banded = members.withColumn("band", explode(bands))
    banded = lookup_join(
        banded, count_by(banded, "group", "band", name="peers"), ["group", "band"]
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_band_members = (
        banded.filter(col("peers") > small_group_threshold)
        .repartition(num_partitions, "id")
        .dropDuplicates(["id"])
    )

    deletion_keys = scratch.keep(_generate_deletion_keys(large_band_members))
    shared_keys = deletion_keys.join(
        count_by(deletion_keys, "key", name="names").filter("names > 1"),
        "key",
        "left_semi",
    )
    shared_keys = scratch.keep(shared_keys)
    prefix_lengths = members.withColumn("kept", explode(sequence(lit(0), length - 1)))
    full_name_keys = members.select(
        xxhash64("group", name, lit("start")).alias("key"), "id"
    )
    prefix_keys = prefix_lengths.select(
        xxhash64("group", F.left(name, "kept"), lit("start")).alias("key"), "id"
    )
    key_matches = block_join(
        shared_keys.union(full_name_keys).toDF("key", "x"),
        shared_keys.union(prefix_keys).toDF("key", "y"),
        "key",
        scratch,
    )
    pairs = (
        key_matches.filter("x != y")
        .select(least("x", "y").alias("x"), greatest("x", "y").alias("y"))
        .distinct()
    )
    for side in "xy":
        pairs = pairs.join(
            members.select("id", "group", "named").toDF(
                side, f"group_{side}", f"named_{side}"
            ),
            side,
        )
    candidates = pairs.filter("group_x = group_y").select(
        least("named_x", "named_y"), greatest("named_x", "named_y")
    )
    return _generate_all_pairs(
        banded.filter(col("peers") <= small_group_threshold), "group", "band"
    ).union(candidates)


def _generate_deletion_keys(members: DataFrame) -> DataFrame:
    """Return ``(key, id)`` for each name variant with up to two deletions. Deleting past the end is a no-op."""
    name, variant = col("named.name"), col("rest")

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, lit(1))

    return (
        members.withColumn("first", explode(sequence(lit(1), F.length(name) + 1)))
        .withColumn("rest", delete_char(name, col("first")))
        .withColumn("second", explode(sequence("first", F.length(variant) + 1)))
        .select(
            xxhash64("group", delete_char(variant, col("second"))).alias("key"), "id"
        )
        .distinct()
    )
