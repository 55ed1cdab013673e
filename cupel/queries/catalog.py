"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cupel.queries import (
    analytics,
    cleaning,
    dashboards,
    end_to_end,
    exports,
    gold_tables,
    increments,
    ingestion,
    predictions,
    quality,
    streams,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB statement, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


_MODULES = (
    end_to_end,
    ingestion,
    cleaning,
    quality,
    gold_tables,
    dashboards,
    exports,
    analytics,
    increments,
    streams,
    predictions,
)

# Every public function defined in these modules is a query; its SQL is the constant <NAME>_SQL.
QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
