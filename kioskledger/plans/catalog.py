"""Catalog of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kioskledger.plans import (
    controls,
    costs,
    exports,
    ledgers,
    registry,
    streams,
    usage,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ledgers, exports, registry, costs, controls, usage, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
