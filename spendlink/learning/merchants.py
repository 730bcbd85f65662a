"""Predict whether a merchant domain will churn or convert to a managed account.

Both models train on the history in their own input. Features come from point-in-time snapshots of each domain on
several earlier dates, and labels from the period after each snapshot, so no data after the cutoff leaks into training
or features.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spendlink.functions.dates import RISK_DAYS, date_literal
from spendlink.functions.expressions import aliased_columns
from spendlink.learning import logistic
from spendlink.operators.enrichment import IS_MANAGED
from spendlink.operators.trends import HAS_DOMAIN_AND_DATE
from spendlink.sources.checkpoints import checkpoint

_DAYS_PER_YEAR = 365

# ``age`` is the number of days from the transaction date to the snapshot date.
_HISTORY_AGGREGATES = {
    "quiet_days": "min(age) FILTER (WHERE age >= 0)",
    "known_days": "max(age) + 1",
    "days_in_month": "count_if(age BETWEEN 0 AND 30)",
    "days_in_quarter": "count_if(age BETWEEN 0 AND 90)",
    "days_in_year": f"count_if(age BETWEEN 0 AND {_DAYS_PER_YEAR})",
    "days_ever": "count_if(age >= 0)",
    "purchases": "sum(purchases) FILTER (WHERE age >= 0)",
    "spend": "greatest(sum(spend) FILTER (WHERE age >= 0), 0)",
}

_CHURN_FEATURES = (
    "log1p(quiet_days)",
    "log1p(known_days)",
    "log1p(days_in_month)",
    "log1p(days_in_quarter)",
    "log1p(days_in_year)",
    "log1p(days_ever)",
    f"log1p(quiet_days * days_in_year / least(known_days, {_DAYS_PER_YEAR}))",
)

_LEAD_FEATURES = (
    "log1p(quiet_days)",
    "log1p(days_in_quarter)",
    f"log1p(days_ever * {_DAYS_PER_YEAR} / (known_days + 60))",
    "log1p(quiet_days * days_ever / known_days)",
    "log1p(spend / purchases)",
)


def _build_history_snapshots(
    daily_df: DataFrame,
    cutoff: date,
    day_offsets: Sequence[int],
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    """Aggregate each domain's history as of the cutoff and as of each of the ``day_offsets`` before it."""
    snapshot_dates = ", ".join(
        date_literal(cutoff - timedelta(days)) for days in (0, *day_offsets)
    )
    return (
        daily_df.selectExpr("*", f"explode(array({snapshot_dates})) AS seen_on")
        .selectExpr("*", "datediff(seen_on, txn_date) AS age")
        .groupBy("merchant_domain", "seen_on")
        .agg(*aliased_columns(**_HISTORY_AGGREGATES, **extra_aggs))
    )


def _aggregate_daily(df: DataFrame, **extra_aggs: str) -> DataFrame:
    grouped = df.filter(HAS_DOMAIN_AND_DATE).groupBy("merchant_domain", "txn_date")
    return grouped.agg(
        *aliased_columns(purchases="count(*)", spend="sum(spend)", **extra_aggs)
    )


def _train_and_score(
    snapshots: DataFrame, cutoff: date, features: Sequence[str], path: str
) -> DataFrame:
    features_df = snapshots.select(
        "merchant_domain",
        "seen_on",
        "quiet_days",
        "label",
        logistic.feature_array(features),
    )
    snapshots = checkpoint(features_df)
    model = logistic.train(
        snapshots.filter(f"seen_on < {date_literal(cutoff)}").selectExpr(
            "*", "1 AS weight"
        ),
        len(features),
        path,
    )
    return logistic.with_probability(
        snapshots.filter(f"seen_on = {date_literal(cutoff)}"), model, "probability"
    )


def predict_merchant_churn(
    transactions: DataFrame, cutoff: date, model_path: str, days: int = RISK_DAYS
) -> DataFrame:
    """Predict the churn probability of each domain that was active in the ``days`` up to the cutoff.

    A domain churns if it has no transactions in the ``days`` after the cutoff. ``churned`` holds the observed outcome,
    for evaluation.
    """
    label_aggs = {"label": f"NOT bool_or(age BETWEEN {-days} AND -1)"}
    snapshots = _build_history_snapshots(
        _aggregate_daily(transactions),
        cutoff,
        [days * n for n in (1, 2, 3, 4)],
        label_aggs,
    )
    return _train_and_score(
        snapshots.filter(f"quiet_days <= {days}"), cutoff, _CHURN_FEATURES, model_path
    ).selectExpr(
        "merchant_domain",
        "quiet_days AS days_since_last_transaction",
        "probability AS churn_probability",
        "label AS churned",
    )


def score_conversion_leads(
    enriched: DataFrame, cutoff: date, model_path: str, days: int = _DAYS_PER_YEAR
) -> DataFrame:
    """Predict the probability that each domain never managed up to the cutoff becomes managed in the next ``days``.

    Features use transaction behavior only. ``converted`` holds the observed outcome after the cutoff, for evaluation.
    """
    label_aggs = {
        "label": f"bool_or(managed AND age BETWEEN {-days} AND -1)",
        "was_managed": "bool_or(managed AND age >= 0)",
    }
    snapshots = _build_history_snapshots(
        _aggregate_daily(enriched, managed=f"bool_or({IS_MANAGED})"),
        cutoff,
        [days, days + 90, days + 180],
        label_aggs,
    )
    leads = snapshots.filter("days_ever > 0 AND NOT was_managed")
    return _train_and_score(leads, cutoff, _LEAD_FEATURES, model_path).selectExpr(
        "merchant_domain", "probability AS conversion_probability", "label AS converted"
    )
