"""Sales lead KPIs and call lists for unmanaged merchants."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from spendlink.functions.dates import date_literal
from spendlink.functions.expressions import aliased_columns
from spendlink.functions.names import clean_name
from spendlink.operators.enrichment import (
    IS_MANAGED,
    NAME_KEYS,
    IS_UNMANAGED,
    enrich_transactions,
    roll_up,
)
from spendlink.operators.filters import filter_dimensions
from spendlink.operators.joins import lookup_join
from spendlink.operators.ordering import top_k_per_group, with_global_row_number
from spendlink.operators.presentation import unpivot_measures, stack

_CALL_LIST_KEYS = ("merchant_name", "merchant_category")

# Call list measure columns mapped to their dashboard labels.
_CALL_LIST_MEASURES = {
    "days_since_last_transaction": "Days Since Last Transaction",
    "total_lifetime_spend": "Total Lifetime Spend",
}


def lead_kpis(lifecycle: DataFrame) -> DataFrame:
    """Return the distinct domain count and lifetime spend of unmanaged merchants, including inactive ones."""
    return lifecycle.filter(IS_UNMANAGED).agg(
        *aliased_columns(
            unmanaged_merchants="count(DISTINCT merchant_domain)",
            unmanaged_lifetime_spend="sum(total_lifetime_spend)",
        )
    )


def unmanaged_merchant_count(lifecycle: DataFrame) -> DataFrame:
    """Count the domains with at least one unmanaged merchant name."""
    return lead_kpis(lifecycle).select("unmanaged_merchants")


def unmanaged_lifetime_spend(lifecycle: DataFrame) -> DataFrame:
    """Return the total lifetime spend of unmanaged merchants, or null if there is none."""
    return lead_kpis(lifecycle).select("unmanaged_lifetime_spend")


def _aggregate_call_list(merchants: DataFrame) -> DataFrame:
    """Sum both measures by name and category. Days since last transaction are also summed across a name's domains."""
    return merchants.groupBy(*_CALL_LIST_KEYS).agg(
        *aliased_columns(**{column: f"sum({column})" for column in _CALL_LIST_MEASURES})
    )


def _build_target_list(lifecycle: DataFrame) -> DataFrame:
    return _aggregate_call_list(
        lifecycle.filter(f"{IS_UNMANAGED} AND merchant_name IS NOT NULL")
    )


def _build_at_risk_list(lifecycle: DataFrame) -> DataFrame:
    return _aggregate_call_list(
        lifecycle.filter(f"{IS_UNMANAGED} AND merchant_status = 'At Risk'")
    )


def _rank_call_list(call_list: DataFrame) -> DataFrame:
    totals = call_list.selectExpr(
        "*", "sum(total_lifetime_spend) OVER (PARTITION BY merchant_name) AS name_spend"
    )
    return with_global_row_number(
        totals, [desc_nulls_last("name_spend"), *map(asc_nulls_last, _CALL_LIST_KEYS)]
    )


def top_unmanaged_targets(
    lifecycle: DataFrame, names: Collection[str] | DataFrame | None = None
) -> DataFrame:
    """Rank unmanaged name and category pairs by the name's lifetime spend, optionally filtered to ``names``."""
    return _rank_call_list(
        _build_target_list(filter_dimensions(lifecycle, {"merchant_name": names}))
    )


def unmanaged_churn_risk(lifecycle: DataFrame) -> DataFrame:
    """Rank At Risk unmanaged merchants, with the same schema as ``top_unmanaged_targets``."""
    return _rank_call_list(_build_at_risk_list(lifecycle))


def lead_measure_rows(lifecycle: DataFrame) -> DataFrame:
    """Union both call lists and unpivot them to one row per measure for the dashboard tables."""
    call_lists = {
        "top_unmanaged_targets": _build_target_list(lifecycle),
        "unmanaged_churn_risk": _build_at_risk_list(lifecycle),
    }
    return unpivot_measures(
        stack(call_lists, "call_list"),
        ["call_list", *_CALL_LIST_KEYS],
        _CALL_LIST_MEASURES,
    )


def top_targets_per_market(
    staged: DataFrame, accounts: DataFrame, since: date, until: date, k: int = 10
) -> DataFrame:
    """Return each market's top ``k`` domains by spend in a period, excluding domains ever managed in any market.

    Each domain is labeled with its most frequent merchant name in that market and period.
    """
    in_period = aliased_columns(
        recent=f"txn_date BETWEEN {date_literal(since)} AND {date_literal(until)}"
    )
    totals = roll_up(
        staged.filter("merchant_domain != ''"), "merchant_domain", *in_period
    )
    leads = (
        enrich_transactions(totals, accounts, ["crm_id"])
        .groupBy("merchant_domain", "transaction_market")
        .agg(
            *aliased_columns(
                managed=f"bool_or({IS_MANAGED})",
                recent_spend="sum(spend) FILTER (WHERE recent)",
                usual="min(IF(recent AND merchant_name IS NOT NULL, struct(-transaction_rows, merchant_name), NULL))",
            )
        )
        .selectExpr(
            "*",
            "bool_or(managed) OVER (PARTITION BY merchant_domain) AS managed_anywhere",
        )
        .filter(
            "NOT managed_anywhere AND transaction_market IS NOT NULL AND recent_spend > 0"
        )
    )
    top_leads = top_k_per_group(
        leads,
        ["transaction_market"],
        [desc("recent_spend"), "merchant_domain"],
        k,
        "position",
    )
    return top_leads.select(
        "transaction_market",
        "position",
        "merchant_domain",
        "usual.merchant_name",
        "recent_spend",
    )


def cross_market_leads(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find unmanaged names whose company has an account in another market, including the account owner for referrals."""
    account_lookup = (
        accounts.filter("id IS NOT NULL")
        .groupBy(*aliased_columns(clean_name=clean_name("company_name")))
        .agg(
            *aliased_columns(
                account="min(struct(company_name, market AS crm_market, account_owner))",
                home_markets="collect_set(upper(market))",
            )
        )
    )
    merchant_totals = (
        staged.dropna(subset=list(NAME_KEYS))
        .groupBy(*NAME_KEYS)
        .agg(
            *aliased_columns(transaction_rows="count(*)", unmanaged_spend="sum(spend)")
        )
        .withColumn("clean_name", expr(clean_name("merchant_name")))
    )
    return (
        lookup_join(merchant_totals, account_lookup, ["clean_name"])
        .filter(
            "IF(clean_name = '', false, NOT array_contains(home_markets, transaction_market))"
        )
        .select(*NAME_KEYS, "account.*", "transaction_rows", "unmanaged_spend")
    )
