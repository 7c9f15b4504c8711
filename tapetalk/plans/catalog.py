"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapetalk.plans import (
    audits,
    dashboard,
    discussion,
    ingestion,
    live,
    market,
    models,
    text,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingestion,
        upkeep,
        dashboard,
        text,
        live,
        audits,
        discussion,
        market,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
