"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a DataFrame to Parquet truncates its lineage. The resulting table survives executor loss, supports column
pruning and gives the optimizer accurate size statistics for deciding whether to broadcast it.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.files import FileStore, join_path
from jobloom.sources.tables import write_table, write_tables


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="jobloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary folder for one job's intermediate results.

    It is deleted at the end of a ``with`` block. Otherwise, cleanup is deferred until the process exits so that
    DataFrames that read from it remain usable for the whole session.
    """

    def __init__(self, spark: SparkSession):
        self.folder = join_path(
            get_checkpoint_dir(spark), f"jobloom-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self._store = FileStore(spark, self.folder)
        atexit.register(self._remove)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def location(self, name: str) -> str:
        return join_path(self.folder, name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        return write_table(self.folder, uuid.uuid4().hex, df)

    def keep_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize independent DataFrames concurrently and return the results by name."""
        return write_tables(self._spark, self.location(uuid.uuid4().hex), dfs)

    def _remove(self) -> None:
        with suppress(Py4JError, ConnectionError):
            self._store.remove_own_folder(self.folder)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the rest of the session."""
    return Scratch(df.sparkSession).keep(df)
