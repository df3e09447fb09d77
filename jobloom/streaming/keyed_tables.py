"""Keyed tables maintained by idempotent upserts from streaming micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.operators.joins import null_safe_join
from jobloom.operators.layers import merge_layers
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import empty_table, table_location, write_table
from jobloom.sources.versions import Version, VersionedFolder


def has_batch(spark: SparkSession, location: str, batch_id: int) -> bool:
    """Return whether the batch is already committed, as happens when a restarted stream replays its last batch."""
    batch_ids = (
        version.facts.get("batch")
        for version in VersionedFolder(spark, location).history()
    )
    latest_id = next(
        (committed_id for committed_id in batch_ids if committed_id is not None), -1
    )
    if latest_id > batch_id:
        raise RuntimeError(
            f"{location} holds batch {latest_id} but the stream is at {batch_id}; its checkpoint was reset"
        )
    return latest_id == batch_id


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Each batch writes a delta layer, and small layers are compacted on write."""

    location: str
    key: str
    columns: str

    def read(self, spark: SparkSession) -> DataFrame:
        layers = self._rows_of(spark, VersionedFolder(spark, self.location).layers())
        return (
            merge_layers(layers, self.key)
            if layers
            else empty_table(spark, StructType.fromDDL(self.columns))
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key. Replaying a committed batch leaves the table unchanged."""
        spark = rows.sparkSession
        if has_batch(spark, self.location, batch_id):
            # A stateful query commits its state only when the batch is consumed, so write it to the noop sink.
            rows.write.format("noop").mode("append").save()
            return
        versioned_folder = VersionedFolder(spark, self.location)
        plan = versioned_folder.next_layer()
        layers_to_compact = self._rows_of(spark, plan.absorbs)
        with versioned_folder.publish(batch=batch_id, **plan.facts) as version, Scratch(
            spark
        ) as scratch:
            if layers_to_compact:
                # Materialize the batch first because the merge reads it twice.
                rows = merge_layers([*layers_to_compact, scratch.keep(rows)], self.key)
            write_table(version.folder, "rows", rows)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to a table of counters, writing only the affected keys."""
        existing_rows = null_safe_join(
            self.read(deltas.sparkSession),
            deltas.select(self.key).distinct(),
            [self.key],
            "left_semi",
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in existing_rows.columns
            if name != self.key
        ]
        self.upsert(
            existing_rows.unionByName(deltas).groupBy(self.key).agg(*sum_exprs),
            batch_id,
        )

    def _rows_of(self, spark: SparkSession, versions: list[Version]) -> list[DataFrame]:
        return [
            spark.read.schema(self.columns).parquet(
                table_location(version.folder, "rows")
            )
            for version in versions
        ]
