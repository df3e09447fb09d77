"""Atomic publishing of multi-table outputs.

Each run writes to a new numbered folder and commits by writing a manifest to it::

    warehouse/v000001/_MANIFEST.json, jobs.parquet, ...
    warehouse/v000002/jobs.parquet          an interrupted run: no manifest, so readers never see it
    warehouse/v000003/_MANIFEST.json, ...   the current version
    warehouse/CURRENT                       "v000003", for BI tools and web servers

A rerun therefore replaces an output atomically, can read the version it replaces, and deletes nothing.

A version may be an *increment*: a delta on top of an earlier version referenced in its manifest. A layer is
compacted with the newer layers once their combined size reaches its own. This keeps both the layer count and the
number of rewrites per row logarithmic, and small batches do not rewrite a large base.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.files import FileStore, join_path
from jobloom.sources.tables import write_tables

log = logging.getLogger(__name__)

MANIFEST_FILE = "_MANIFEST.json"
POINTER_FILE = "CURRENT"

# Minimum number of layers worth compacting, regardless of their sizes.
FEWEST_MERGED = 4


class ConcurrentPublishError(RuntimeError):
    """Another run published a version while this one was being written."""


@dataclass(frozen=True)
class Version:
    """A run's output folder and its manifest metadata."""

    number: int
    folder: str
    facts: dict[str, Any]

    @property
    def is_increment(self) -> bool:
        """Whether this version contains only the changes to an earlier version."""
        return self.facts.get("increment", False)


@dataclass(frozen=True)
class CompactionPlan:
    """The layers to retain (``beneath``) and to compact into the next version (``absorbs``), oldest first."""

    beneath: list[Version]
    absorbs: list[Version]

    @property
    def facts(self) -> dict[str, Any]:
        return (
            {"increment": True, "over": self.beneath[-1].number}
            if self.beneath
            else {"increment": False}
        )


class VersionedFolder:
    """A versioned output location that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self._store = FileStore(spark, self.root)

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(None, map(self._published, sorted(self._numbers(), reverse=True)))

    def current(self) -> Version | None:
        return next(self.history(), None)

    def current_folder(self) -> str:
        """Return the folder of the latest published version, or the root if there is none."""
        current = self.current()
        return current.folder if current else self.root

    def layers(self) -> list[Version]:
        """Return the versions that make up the current state: a full snapshot followed by its increments."""
        active_layers = []
        for number in sorted(self._numbers(), reverse=True):
            is_compacted = active_layers and number > active_layers[-1].facts.get(
                "over", number
            )
            if not is_compacted and (version := self._published(number)):
                active_layers.append(version)
                if not version.is_increment:
                    break
        return active_layers[::-1]

    def next_layer(self) -> CompactionPlan:
        """Return the compaction plan for the next write."""
        layers = self.layers()
        if len(layers) >= FEWEST_MERGED:
            sizes = [
                layer.facts.get("bytes") or self._store.folder_size(layer.folder)
                for layer in layers
            ]
            for start in range(len(layers) - FEWEST_MERGED + 1):
                if sum(sizes[start + 1 :]) >= sizes[start]:
                    return CompactionPlan(layers[:start], layers[start:])
        return CompactionPlan(layers, [])

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield an empty version to write to, and commit it only if the block exits without an error."""
        previous_version = self.current()
        if previous_version:
            # The previous run may have failed after committing its manifest but before updating the pointer.
            self.announce(previous_version)
        number = max(self._numbers(), default=0) + 1
        new_version = Version(number, self._folder(number), metadata)
        self._store.make_folder(new_version.folder)
        yield new_version
        if self.current() != previous_version:
            raise ConcurrentPublishError(self.root)
        if "increment" in metadata:
            new_version.facts["bytes"] = self._store.folder_size(new_version.folder)
        temp_manifest_path = join_path(
            new_version.folder, f"{MANIFEST_FILE}.unfinished"
        )
        self._store.write_text(
            temp_manifest_path, json.dumps(new_version.facts, indent=2, default=str)
        )
        self._store.rename(
            temp_manifest_path, join_path(new_version.folder, MANIFEST_FILE)
        )
        self.announce(new_version)
        log.info("published %s: %s", new_version.folder, new_version.facts)

    def announce(self, version: Version) -> None:
        """Update the pointer file so that external readers use the given published version."""
        self._store.swap_text(
            join_path(self.root, POINTER_FILE), _format_version_name(version.number)
        )

    def _published(self, number: int) -> Version | None:
        manifest_path = join_path(self._folder(number), MANIFEST_FILE)
        if not self._store.exists(manifest_path):
            return None
        return Version(
            number,
            self._folder(number),
            json.loads(self._store.read_text(manifest_path)),
        )

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._store.names(self.root)
            if re.fullmatch(r"v\d{6,}", name)
        ]

    def _folder(self, number: int) -> str:
        return join_path(self.root, _format_version_name(number))


def publish_tables(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables as a new version of ``output`` and return the written tables."""
    with VersionedFolder(spark, output).publish() as version:
        return write_tables(spark, version.folder, tables)


def publish_table(output: str, name: str, df: DataFrame) -> DataFrame:
    return publish_tables(df.sparkSession, output, {name: df})[name]


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"
