"""SQL expressions for date arithmetic and recency labels."""

from datetime import date, datetime

# A merchant is Active up to ACTIVE_DAYS of inactivity, At Risk up to RISK_DAYS, and Churned after that.
ACTIVE_DAYS = 30
RISK_DAYS = 90


def date_literal(value: date | None) -> str:
    """Return a SQL date literal, or ``current_date()`` if ``value`` is None."""
    return "current_date()" if value is None else f"DATE '{value.isoformat()}'"


def timestamp_literal(value: datetime) -> str:
    """Return a SQL timestamp literal without a time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def month_diff(start: str, end: str) -> str:
    """Count the month boundaries from ``start`` to ``end``. For example, January 31 to February 1 is one."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def recency_label(
    days_inactive: str, active_days: int = ACTIVE_DAYS, risk_days: int = RISK_DAYS
) -> str:
    """Classify days of inactivity as Active, At Risk or Churned. Negative values are Active and nulls are Churned."""
    return (
        f"CASE WHEN {days_inactive} <= {active_days} THEN 'Active' "
        f"WHEN {days_inactive} <= {risk_days} THEN 'At Risk' ELSE 'Churned' END"
    )
