"""Publish CSV exports and dashboard tables for downstream teams."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from spendlink.operators import executive
from spendlink.operators.leads import (
    lead_kpis,
    top_unmanaged_targets,
    unmanaged_churn_risk,
)
from spendlink.operators.marts import MARTS
from spendlink.operators.presentation import stack
from spendlink.operators.team import team_dashboard
from spendlink.session import run_concurrently
from spendlink.sources.checkpoints import checkpoint
from spendlink.sources.csv import CSV_OPTIONS, format_csv_columns
from spendlink.sources.warehouse import Snapshot, Warehouse

DASHBOARDS = ("executive_dashboard", "team_dashboard", "lead_dashboard")


def export_csv(warehouse: Warehouse, datasets: Mapping[str, DataFrame]) -> Snapshot:
    """Write each dataset as one folder of UTF-8 CSV files with headers, replacing its previous export.

    Call ``paths(name)`` on the returned snapshot to get the output folder.
    """
    with warehouse.update() as update:
        update.replace_all(
            {name: format_csv_columns(df) for name, df in datasets.items()},
            data_format="csv",
            **CSV_OPTIONS,
        )
    return update.preview()


def export_csv_to(output_dir: str, datasets: Mapping[str, DataFrame]) -> None:
    """Write each dataset as CSV to ``<output_dir>/<name>``, for consumers that need a fixed path.

    Existing files are never deleted, so the job fails if a dataset's folder already exists.
    """
    for name, df in datasets.items():
        format_csv_columns(df).write.options(**CSV_OPTIONS).csv(f"{output_dir}/{name}")


def publish_dashboards(warehouse: Warehouse, as_of: date | None = None) -> Snapshot:
    """Publish the data for all eighteen sheets of the three dashboards from a single snapshot of the marts.

    The eight KPIs and the three team charts are columns of the ``DASHBOARDS`` tables. The five other charts
    and the two call lists each have their own table.
    """
    with warehouse.update() as update:
        performance, penetration, lifecycle, lift = map(update.before.read, MARTS)
        row_counts = update.replace_all(
            {
                "executive_dashboard": executive.executive_dashboard(
                    performance, penetration, lift, as_of
                ),
                "managed_vs_unmanaged": executive.managed_vs_unmanaged(penetration),
                "penetration_by_month": executive.penetration_by_month(penetration),
                "unmanaged_by_category": executive.unmanaged_by_category(penetration),
                "lift_curve": executive.lift_curve(lift),
                "conversion_velocity": executive.conversion_velocity(lift),
                "team_dashboard": team_dashboard(performance),
                "top_unmanaged_targets": top_unmanaged_targets(lifecycle),
                "unmanaged_churn_risk": unmanaged_churn_risk(lifecycle),
            }
        )
        call_list_counts = (
            row_counts["top_unmanaged_targets"],
            row_counts["unmanaged_churn_risk"],
        )
        update.replace(
            "lead_dashboard", _build_lead_dashboard(lifecycle, *call_list_counts)
        )
    return update.preview()


def unpivot_dashboard_metrics(snapshot: Snapshot) -> DataFrame:
    """Unpivot the stored ``DASHBOARDS`` to one row per metric value, with ``account_owner`` set for team metrics."""

    def unpivot_metrics(dashboard: DataFrame) -> DataFrame:
        id_columns = [
            column for column in dashboard.columns if column == "account_owner"
        ]
        metric_columns = [
            dashboard[column].cast("double")
            for column in dashboard.columns
            if column not in id_columns
        ]
        return dashboard.select(*id_columns, *metric_columns).unpivot(
            id_columns, None, "figure", "figure_value"
        )

    metrics_df = stack(
        {name: unpivot_metrics(snapshot.read(name)) for name in DASHBOARDS}, "dashboard"
    )
    return metrics_df.select("dashboard", "account_owner", "figure", "figure_value")


def publish_lead_dashboard(warehouse: Warehouse, lifecycle: DataFrame) -> DataFrame:
    """Publish both ranked call lists in full and return the dashboard metrics, all from the same lifecycle mart."""
    lifecycle = checkpoint(lifecycle)
    with warehouse.update() as update:
        target_count, churn_risk_count = run_concurrently(
            warehouse.spark,
            lambda: update.replace(
                "top_unmanaged_targets", top_unmanaged_targets(lifecycle)
            ),
            lambda: update.replace(
                "unmanaged_churn_risk", unmanaged_churn_risk(lifecycle)
            ),
        )
    return _build_lead_dashboard(lifecycle, target_count, churn_risk_count)


def _build_lead_dashboard(
    lifecycle: DataFrame, target_count: int, churn_risk_count: int
) -> DataFrame:
    return lead_kpis(lifecycle).selectExpr(
        "*",
        f"{target_count}L AS target_rows",
        f"{churn_risk_count}L AS churn_risk_rows",
    )
