"""Account owner reports: books of business, dormant accounts, spend movements and ownership history."""

from datetime import date

from pyspark.sql import DataFrame

from spendlink.functions.dates import date_literal, month_start
from spendlink.functions.expressions import aliased_columns, ratio
from spendlink.operators.enrichment import (
    IS_MANAGED,
    ensure_rollup_measures,
    enrich_transactions,
    roll_up,
)
from spendlink.operators.marts import with_recency_status, with_month
from spendlink.operators.ordering import with_adjacent_value
from spendlink.operators.presentation import union_all

# Categories of month-over-month change in an account's spend.
SPEND_MOVEMENT_TYPES = ("new", "returned", "growth", "decline", "lapsed")

# Account state after a change event. A deleted account has no owner.
_OWNER_STATE_EXPR = "struct(change_type != 'delete' AS present, IF(change_type != 'delete', account_owner, NULL) AS owner)"


def _with_transaction_totals(accounts: DataFrame, enriched: DataFrame) -> DataFrame:
    transaction_totals = (
        ensure_rollup_measures(enriched.filter(IS_MANAGED))
        .groupBy("company_name")
        .agg(
            *aliased_columns(
                purchases="sum(transaction_rows)",
                spend="sum(spend)",
                last_transaction_date="max(last_date)",
            )
        )
    )
    return accounts.filter("id IS NOT NULL").join(
        transaction_totals, "company_name", "left"
    )


def owner_book_of_business(accounts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Aggregate accounts, contract value and spend per owner. Each contract counts once, even without transactions."""
    return (
        _with_transaction_totals(accounts, enriched)
        .groupBy("account_owner")
        .agg(
            *aliased_columns(
                accounts="count(*)",
                trading_accounts="count(purchases)",
                total_acv="sum(acv)",
                managed_spend="sum(spend)",
                spend_multiplier=ratio("sum(spend)", "sum(acv)"),
            )
        )
    )


def dormant_accounts(
    accounts: DataFrame, enriched: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return accounts that have no transactions or are no longer Active, with their contract value."""
    return (
        with_recency_status(_with_transaction_totals(accounts, enriched), as_of)
        .selectExpr(
            "company_name",
            "id AS crm_id",
            "account_owner",
            "acv",
            "last_transaction_date",
            "days_since_last_transaction",
            "spend AS lifetime_spend",
            "IF(purchases IS NULL, 'Never Traded', merchant_status) AS trading_status",
        )
        .filter("trading_status != 'Active'")
    )


def managed_spend_bridge(
    staged: DataFrame, accounts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Break down each owner's month-over-month change in managed spend by ``SPEND_MOVEMENT_TYPES``.

    An account is "new" in its first month with a transaction, "returned" after a gap of at least one month, and
    "lapsed" in the first month without a transaction. Other months are "growth" or "decline". Opening spend plus the
    five movements equals closing spend. Transactions with a null date or after ``as_of`` are excluded. Transactions
    are aggregated by month before linking, so each account's window has at most one row per month.
    """
    totals = roll_up(
        with_month(staged.filter(f"txn_date <= {date_literal(as_of)}")),
        "transaction_month",
    )
    account_window = "OVER (PARTITION BY company_name ORDER BY month)"
    monthly_spend = (
        enrich_transactions(
            totals, accounts, ["crm_id", "company_name", "account_owner"]
        )
        .filter(IS_MANAGED)
        .groupBy(
            "company_name", "account_owner", *aliased_columns(month="transaction_month")
        )
        .agg(*aliased_columns(spend="coalesce(sum(spend), 0)"))
        .select(
            "*",
            *aliased_columns(
                continues=f"lag(month) {account_window} = add_months(month, -1)",
                last_spend=f"lag(spend) {account_window}",
                goes_on=f"lead(month) {account_window} <=> add_months(month, 1)",
            ),
        )
    )
    movement_expr = """CASE WHEN continues IS NULL THEN 'new' WHEN NOT continues THEN 'returned'
                       WHEN spend > last_spend THEN 'growth' ELSE 'decline' END"""
    row_template = "named_struct('transaction_month', {}, 'movement', {}, 'opening', {}, 'closing', {})"
    current_month_row = row_template.format(
        "month", movement_expr, "IF(continues, last_spend, 0)", "spend"
    )
    next_month_row = row_template.format(
        "add_months(month, 1)", "IF(goes_on, NULL, 'lapsed')", "spend", "0"
    )
    movement_aggs = {
        f"{name}_spend": f"sum(IF(movement = '{name}', closing - opening, 0))"
        for name in SPEND_MOVEMENT_TYPES
    }
    return (
        monthly_spend.selectExpr(
            "account_owner", f"inline(array({current_month_row}, {next_month_row}))"
        )
        .filter(f"movement IS NOT NULL AND transaction_month <= {date_literal(as_of)}")
        .groupBy("account_owner", "transaction_month")
        .agg(
            *aliased_columns(
                opening_spend="sum(opening)",
                **movement_aggs,
                closing_spend="sum(closing)",
            )
        )
    )


def account_owner_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per account and ownership period; ``valid_to`` is exclusive.

    A delete closes the current period without opening a new one. Timestamp ties resolve to the highest ``change_id``.
    """
    states = (
        changes.filter("company_name IS NOT NULL")
        .groupBy("company_name", "changed_at")
        .agg(*aliased_columns(state=f"max_by({_OWNER_STATE_EXPR}, change_id)"))
    )
    transitions = with_adjacent_value(
        states, "company_name", "changed_at", "state", "previous"
    ).filter("NOT state <=> previous")
    periods = with_adjacent_value(
        transitions, "company_name", "changed_at", "changed_at", "valid_to", later=True
    )
    return periods.filter("state.present").selectExpr(
        "company_name",
        "state.owner AS account_owner",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def spend_by_owner_at_time(enriched: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum managed spend per month, attributed to the account's owner as of the end of each transaction date.

    Transactions with a null date or before the account's first change fall back to the owner on the enriched row. Both
    inputs are pre-aggregated to one row per account and day, so the as-of window is bounded by the number of days.
    """
    daily_spend = (
        enriched.filter(IS_MANAGED)
        .groupBy("company_name", "account_owner", *aliased_columns(day="txn_date"))
        .agg(*aliased_columns(transaction_rows="count(*)", spend="sum(spend)"))
    )
    daily_state = (
        changes.filter("company_name IS NOT NULL")
        .groupBy("company_name", *aliased_columns(day="date(changed_at)"))
        .agg(
            *aliased_columns(
                state=f"max_by({_OWNER_STATE_EXPR}, struct(changed_at, change_id))"
            )
        )
    )
    as_of_state_expr = """last(state, true) OVER (
        PARTITION BY company_name ORDER BY day NULLS FIRST, state IS NULL ROWS UNBOUNDED PRECEDING)"""
    return (
        union_all([daily_spend, daily_state])
        .selectExpr("*", f"{as_of_state_expr} AS state_then")
        .filter("transaction_rows IS NOT NULL")
        .groupBy(
            *aliased_columns(
                transaction_month=month_start("day"),
                account_owner="IF(state_then IS NULL, account_owner, state_then.owner)",
            )
        )
        .agg(
            *aliased_columns(
                transaction_rows="sum(transaction_rows)", managed_spend="sum(spend)"
            )
        )
    )
