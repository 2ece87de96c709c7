"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lodgelens.queries import (
    estimates,
    geography,
    incremental,
    intake,
    layers,
    market,
    marts,
    models,
    quality,
    streams,
)

QUERY_MODULES = (
    intake,
    layers,
    incremental,
    streams,
    marts,
    quality,
    geography,
    market,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
