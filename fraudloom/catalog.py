"""Query registry: public functions whose only required parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from fraudloom import plans, streaming

Query = Callable[..., DataFrame]


def _is_query_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


@cache
def all_queries() -> dict[str, Query]:
    """Discover all batch and streaming queries, keyed by function name."""
    queries = {}
    for package in (plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            queries.update(
                {
                    name: function
                    for name, function in functions
                    if _is_query_function(function)
                }
            )
    return queries


def accepts_target_dir(query: Query) -> bool:
    """Return whether the query takes a third argument, the directory it writes its tables to."""
    return len(inspect.signature(query).parameters) > 2


def summary(query: Query) -> str:
    return inspect.getdoc(query).partition("\n")[0]
