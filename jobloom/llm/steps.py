"""Materialization of intermediate results for jobs whose shuffles are about as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobloom.session import overridden
from jobloom.sources.scratch import Scratch

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class StepScratch(Scratch):
    """Scratch storage that forces skew join optimization and cleans up shuffle files once a step is materialized.

    Spark cannot split a skewed join with an aggregate on the same key, so materialize such aggregates first.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        with overridden(df.sparkSession, STEP_SETTINGS):
            return super().keep(df)
