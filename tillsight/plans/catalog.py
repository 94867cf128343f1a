"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    audits,
    credit,
    estimates,
    incremental,
    markets,
    predictions,
    preparation,
    profiles,
    reports,
)

QUERY_MODULES = (
    preparation,
    reports,
    profiles,
    audits,
    markets,
    credit,
    estimates,
    predictions,
    incremental,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
