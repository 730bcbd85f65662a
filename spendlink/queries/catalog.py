"""Registry of predefined queries and the reference SQL that defines their expected results.

The SQL targets DuckDB and favors clarity and correctness over speed; the tests compare every query against it.
The spelling score cannot be expressed in SQL, so statements that need it call ``spelling_score``, a test-supplied UDF.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from spendlink.queries import (
    accounts,
    dashboards,
    jobs,
    marts,
    matching,
    merchants,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files("spendlink.queries") / "sql"
_USES_PREFIX = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            jobs,
            marts,
            dashboards,
            matching,
            accounts,
            merchants,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_steps(name: str) -> dict[str, str]:
    """Load the SELECT statements for a relation and its ``-- uses:`` dependencies, in dependency order."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    steps = {}
    for dependency in (
        first_line.removeprefix(_USES_PREFIX).split()
        if first_line.startswith(_USES_PREFIX)
        else []
    ):
        steps |= load_sql_steps(dependency)
    return steps | {name: sql}


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement over the source tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in load_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
