"""Backfill matches for a range of months after CRM changes, leaving closed months untouched."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spendlink.matching.resolve import resolve_entities
from spendlink.matching.semantic import PairScorer
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.plans.refresh import MATCHED_TABLE, is_partitioned_by_month
from spendlink.sources.warehouse import Warehouse


def backfill_months(
    warehouse: Warehouse,
    accounts: DataFrame,
    first: date,
    last: date,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> int:
    """Rematch stored transactions in the months ``first`` through ``last`` to ``accounts`` and return the row count.

    Rows may gain, lose or change their ``crm_id``, and are flagged as ``backfilled``. Partitions for other months and
    for undated rows are neither read nor rewritten. An interrupted backfill is safe to retry, and the result is the
    same whether the months are processed together or individually.
    """
    start = first.replace(day=1).isoformat()
    end = last.isoformat()
    if start > end:
        raise ValueError("The first month must not come after the last.")
    with warehouse.update() as update:
        if not is_partitioned_by_month(update.before):
            raise ValueError(
                f"{MATCHED_TABLE} is not stored by month. Match with by_month first."
            )
        months = [
            month
            for month in update.before.tables[MATCHED_TABLE].folders
            if start <= month <= end
        ]
        if not months:
            return 0
        matched = resolve_entities(
            update.before.read(MATCHED_TABLE, months),
            accounts,
            vectors,
            settings,
            scorer,
        )
        return update.replace_partitions(
            MATCHED_TABLE, matched.withColumn("backfilled", lit(True)), months
        )
