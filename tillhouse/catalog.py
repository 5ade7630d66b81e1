"""Discovery of the library's queries by their signature: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import analytics, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def find_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries: dict[str, Query] = {}
    for package in (plans, analytics, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries
