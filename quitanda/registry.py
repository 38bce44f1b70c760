"""Query registry: discover the library's query functions by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("plans", "analytics", "incremental", "streaming", "models")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions that take ``(spark, source)`` and return a DataFrame."""
    queries = {}
    for package in (
        importlib.import_module(f"quitanda.{name}") for name in _QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module.__name__
                ):
                    if not name.startswith("_") and _is_query(
                        inspect.signature(function)
                    ):
                        queries[name] = function
    return queries


def _is_query(signature: inspect.Signature) -> bool:
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation == "DataFrame"
