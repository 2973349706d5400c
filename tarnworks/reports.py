"""Discover the built-in queries by name. Each takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tarnworks.catalog import queries as catalog
from tarnworks.design import queries as design
from tarnworks.ledger import queries as ledger
from tarnworks.loading import queries as loading
from tarnworks.maintenance import queries as maintenance
from tarnworks.migration import queries as migration
from tarnworks.reads import queries as reads
from tarnworks.runs import queries as runs


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    modules = (loading, ledger, maintenance, catalog, migration, reads, design, runs)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
