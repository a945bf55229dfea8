"""Commands that list and run the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commentmill.plans import (
    changes,
    datasets,
    evaluation,
    ingest,
    lake,
    metrics,
    model,
    staging,
    tokens,
)
from commentmill.runtime.sizing import create_local_df


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name, in pipeline order."""
    return {
        name: query
        for module in (
            ingest,
            lake,
            tokens,
            changes,
            staging,
            datasets,
            model,
            evaluation,
            metrics,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries(spark: SparkSession) -> DataFrame:
    """List the named queries and what each returns."""
    summaries = [
        (name, inspect.getdoc(query).splitlines()[0])
        for name, query in discover_queries().items()
    ]
    return create_local_df(spark, summaries, "name string, summary string")


def run_query(
    spark: SparkSession, name: str, data_dir: str, parameters: dict | None = None
) -> DataFrame:
    """Run a named query on a folder of Parquet tables. --parameters is a JSON object of its further arguments."""
    queries = discover_queries()
    if name not in queries:
        raise LookupError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    return queries[name](spark, data_dir, **(parameters or {}))
