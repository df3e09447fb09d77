"""Registry of named queries. Each takes a SparkSession and a directory of tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.analytics import queries as analytics
from jobloom.plans.cleaning import queries as cleaning
from jobloom.plans.crawl import queries as crawl
from jobloom.plans.matching import queries as matching
from jobloom.plans.models import queries as models
from jobloom.plans.publishing import queries as publishing
from jobloom.plans.warehouse import queries as warehouse
from jobloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        crawl,
        cleaning,
        warehouse,
        analytics,
        matching,
        models,
        publishing,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
