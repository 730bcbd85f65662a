"""Inputs, default report date and warehouse helpers shared by the predefined queries."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.matching.resolve import match_sides
from spendlink.matching.vectors import get_latest_valid_vectors
from spendlink.operators.accounts import clean_accounts
from spendlink.operators.enrichment import enrich_transactions, stage_transactions
from spendlink.operators.marts import (
    MARTS,
    build_all_marts,
    roll_up_by_merchant,
    roll_up_by_month,
)
from spendlink.sources.checkpoints import make_scratch_path
from spendlink.sources.tables import SourceTables
from spendlink.sources.warehouse import Warehouse, get_persistent_root

REPORT_DATE = date(2025, 12, 31)


class Inputs(SourceTables):
    """Provides the source tables and the derived DataFrames that many queries use as input."""

    def transactions(self) -> DataFrame:
        return self.read("merchant_transactions")

    def raw_accounts(self) -> DataFrame:
        return self.read("raw_crm_accounts")

    def accounts(self) -> DataFrame:
        return clean_accounts(self.raw_accounts())

    def vectors(self) -> DataFrame:
        return get_latest_valid_vectors(self.read("name_vectors"))

    def match_sides(self) -> tuple[DataFrame, DataFrame]:
        return match_sides(self.transactions(), self.accounts())

    def staged(self) -> DataFrame:
        return stage_transactions(self.transactions())

    def enriched(self, *detail_columns: str) -> DataFrame:
        """Join transactions to accounts on normalized name, adding ``crm_id``, ``ownership_status`` and ``detail_columns``."""
        return enrich_transactions(
            self.staged(),
            self.accounts(),
            list(dict.fromkeys(["crm_id", *detail_columns])),
        )

    def merchants(self, *detail_columns: str) -> DataFrame:
        """Aggregate transactions by merchant, then join to accounts as in ``enriched``."""
        return enrich_transactions(
            roll_up_by_merchant(self.staged()),
            self.accounts(),
            ["crm_id", *detail_columns],
        )

    def months(self, *detail_columns: str) -> DataFrame:
        """Aggregate transactions by name and month, then join to accounts as in ``enriched``."""
        return enrich_transactions(
            roll_up_by_month(self.staged()),
            self.accounts(),
            detail_columns or ["crm_id"],
            saved=True,
        )

    def marts(self, as_of: date, names: Sequence[str] = MARTS) -> dict[str, DataFrame]:
        return build_all_marts(self.staged(), self.accounts(), as_of, names)

    def new_warehouse(self, purpose: str) -> Warehouse:
        """Create an empty persistent warehouse whose tables are registered in a catalog schema specific to this folder."""
        database = self.own_name(purpose)
        return Warehouse(
            self.spark,
            get_persistent_root(self.spark, f"{database}/{uuid.uuid4().hex}"),
            database,
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))
