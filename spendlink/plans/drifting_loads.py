"""Append numbered loads to a single table, handling schema drift."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spendlink.sources.evolution import LossyChange, TypeConflict
from spendlink.sources.warehouse import Update, Warehouse

_REJECTED_LOADS_SCHEMA = (
    "load_no int, column_name string, stored_type string, offered_type string"
)

_log = logging.getLogger(__name__)


def rejected_loads_table_name(table: str) -> str:
    """Return the name of the table that logs rejected loads for ``table``, with each column and both its types."""
    return f"{table}_refused"


def append_load(
    warehouse: Warehouse, table: str, load_no: int, df: DataFrame
) -> list[TypeConflict]:
    """Append a load tagged with its ``load_no``, and return any type conflicts that caused it to be rejected.

    The first load creates the table. Columns are matched by name, ignoring case and order. New columns are added,
    missing ones are null, and numeric types are widened losslessly, all without rewriting existing files. An
    incompatible load leaves the data and schema unchanged and can be resubmitted once fixed. A previously accepted
    load is skipped.
    """
    with warehouse.update() as update:
        accepted_loads = update.before.notes.get(f"{table}.loads", [])
        if load_no in accepted_loads:
            # The run that accepted this load may have failed before updating the catalog.
            warehouse.register()
            return []
        try:
            update.append(table, df.withColumn("load_no", lit(load_no)))
        except LossyChange as error:
            _log.warning("Load %d of %s is refused. %s", load_no, table, error)
            _record_rejected_load(
                update,
                rejected_loads_table_name(table),
                [(load_no, *conflict) for conflict in error.conflicts],
            )
            return error.conflicts
        update.notes[f"{table}.loads"] = [*accepted_loads, load_no]
    return []


def _record_rejected_load(update: Update, table: str, rejections: list[tuple]) -> None:
    rejections_df = update.before.spark.createDataFrame(
        rejections, _REJECTED_LOADS_SCHEMA
    ).coalesce(1)
    if table in update.before.tables:
        rejections_df = rejections_df.union(update.before.read(table)).distinct()
    update.replace(table, rejections_df)
