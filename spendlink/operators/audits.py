"""Data quality audits for sources and marts: missing values, records dropped by cleaning, and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from spendlink.functions.dates import month_start
from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.operators.accounts import (
    most_complete_record_expr,
    clean_accounts,
    with_completeness_score,
)
from spendlink.operators.enrichment import IS_MANAGED, IS_UNMANAGED
from spendlink.operators.marts import MERCHANT_KEYS
from spendlink.operators.presentation import stack
from spendlink.schemas import ACCOUNT_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts for every column in one scan. Supports empty tables."""
    # Unpivot to one row per cell, with one slot column per data type to avoid casting values to strings.
    dtypes = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    slots = [f"slot{index}" for index in range(len(dtypes))]

    def slot_expr(dtype) -> str:
        cases = [
            f"WHEN {n} THEN {quoted(f.name)}"
            for n, f in enumerate(df.schema)
            if f.dataType == dtype
        ]
        return f"CASE column_no {' '.join(cases)} END" if cases else "string(NULL)"

    is_null = " AND ".join(f"{slot} IS NULL" for slot in slots)
    metrics = {
        "row_count": "sum(count)",
        "null_count": f"sum(IF({is_null}, count, 0))",
        "blank_count": r"sum(IF(slot0 RLIKE r'(?U)\A\s*+\z', count, 0))",
        "distinct_count": f"count_if(NOT ({is_null}))",
    }
    counts = (
        df.selectExpr("*", f"explode(sequence(0, {len(df.columns) - 1})) AS column_no")
        .groupBy(
            "column_no",
            *aliased_columns(
                **{slot: slot_expr(dtype) for slot, dtype in zip(slots, dtypes)}
            ),
        )
        .count()
        .groupBy("column_no")
        .agg(*aliased_columns(**metrics))
    )
    name_literals = ", ".join(map(text_literal, df.columns))
    columns = df.sparkSession.sql(
        f"SELECT posexplode(array({name_literals})) AS (column_no, column_name)"
    )
    return columns.join(counts, "column_no", "left").drop("column_no").fillna(0)


def source_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each named table and union the results."""
    return stack(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def crm_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Report what deduplication discards per company: stub rows, records tied on completeness, and other markets."""
    records = with_completeness_score(raw.groupBy(*ACCOUNT_COLUMNS).count())
    counts_by_score = ", ".join(
        f"count_if(completeness = {score})" for score in range(len(ACCOUNT_COLUMNS) + 1)
    )
    return records.groupBy("company_name").agg(
        *aliased_columns(
            raw_rows="sum(count)",
            stub_rows="sum(IF(completeness = int(company_name IS NOT NULL), count, 0))",
            best_completeness="max(completeness)",
            tied_records=f"array({counts_by_score})[max(completeness)]",
            lost_markets=f"count(DISTINCT upper(market)) - int({most_complete_record_expr()}.market IS NOT NULL)",
        )
    )


def account_key_conflicts(raw: DataFrame) -> DataFrame:
    """Report source and hashed ids shared by multiple companies. Companies without an id appear under a null key."""
    columns = "string(id) AS key_value", "company_name"
    keys_by_kind = {
        "source": raw.selectExpr(*columns),
        "hashed": clean_accounts(raw).selectExpr(*columns),
    }
    return (
        stack(keys_by_kind, "key_kind")
        .filter("company_name IS NOT NULL")
        .distinct()
        .groupBy("key_kind", "key_value")
        .agg(
            *aliased_columns(
                companies="count(*)",
                first_company="min(company_name)",
                last_company="max(company_name)",
            )
        )
        .filter("companies > 1 OR key_value IS NULL")
    )


def mart_reconciliation(enriched: DataFrame) -> DataFrame:
    """Reconcile monthly managed spend between the lifecycle mart and the other marts.

    The lifecycle mart excludes spend without a domain, treats merchants without an owner as unmanaged, and counts all
    of a merchant's spend as managed if any of its rows has an owner.
    """

    def sum_spend_if(condition: str) -> str:
        return f"coalesce(sum(spend) FILTER (WHERE {condition}), 0)"

    return (
        enriched.groupBy(
            *MERCHANT_KEYS,
            "ownership_status",
            *aliased_columns(transaction_month=month_start("txn_date")),
        )
        .agg(
            *aliased_columns(
                spend="sum(spend)", has_owner="bool_or(account_owner IS NOT NULL)"
            )
        )
        .selectExpr(
            "*",
            f"bool_or(has_owner) OVER (PARTITION BY {', '.join(MERCHANT_KEYS)}) AS owned",
        )
        .groupBy("transaction_month")
        .agg(
            *aliased_columns(
                total_spend=sum_spend_if("true"),
                managed_spend=sum_spend_if(IS_MANAGED),
                no_domain_spend=sum_spend_if(
                    f"{IS_MANAGED} AND merchant_domain IS NULL"
                ),
                ownerless_spend=sum_spend_if(
                    f"{IS_MANAGED} AND merchant_domain IS NOT NULL AND NOT owned"
                ),
                absorbed_spend=sum_spend_if(
                    f"{IS_UNMANAGED} AND merchant_domain IS NOT NULL AND owned"
                ),
            )
        )
        .selectExpr(
            "*",
            "managed_spend - no_domain_spend - ownerless_spend + absorbed_spend AS lifecycle_managed_spend",
        )
    )
