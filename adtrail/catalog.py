"""Catalog of built-in queries: the public batch and streaming functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtrail import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Discover all built-in queries and return them keyed and sorted by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_query_params = list(signature.parameters) == ["spark", "data_dir"]
                if (
                    has_query_params
                    and signature.return_annotation is DataFrame
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
