"""Built-in queries: each takes a session and a directory of Parquet inputs and returns a DataFrame.

The input directory is never modified (see ``sources.dataset`` for its tables). Queries that write
use a temporary store under the session's checkpoint directory and read their results back from it,
which makes them an end-to-end dry run of the job on real data.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hireledger.queries import (
    audits,
    backups,
    exports,
    feed,
    models,
    reports,
    requests,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in (
            reports,
            exports,
            requests,
            feed,
            backups,
            audits,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
