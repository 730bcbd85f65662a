"""Tests for cleaning, marts and dashboards on a dataset small enough to verify by hand."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from spendlink.operators import (
    accounts,
    enrichment,
    executive,
    filters,
    leads,
    marts,
    ordering,
    presentation,
    team,
)
from spendlink.schemas import ACCOUNTS, PURCHASES, RAW_ACCOUNTS
from tests.helpers import assert_df_equal, create_df, collect_sorted

AS_OF = date(2024, 6, 30)


@pytest.fixture(scope="module")
def crm(spark):
    rows = [
        {
            "id": "c1",
            "company_name": "Acme",
            "account_owner": "Ann",
            "acv": 1000,
            "tenure_months": 10,
        },
        {"id": "c2", "company_name": "Bolt", "acv": 400, "tenure_months": 4},
    ]
    return create_df(spark, ACCOUNTS, rows)


def create_matched_df(spark, columns: list[str], rows: list[tuple]):
    return create_df(
        spark,
        f"{PURCHASES.toDDL()}, crm_id string",
        [dict(zip(columns, row)) for row in rows],
    )


@pytest.fixture(scope="module")
def staged(spark):
    rows = [
        (date(2024, 1, 15), "Acme", "acme.example", 100, None),
        (date(2024, 2, 29), "Acme", "acme.example", 200, "c1"),
        (date(2024, 3, 1), "Acme", "acme.example", 300, "c1"),
        (date(2024, 3, 20), "ACME Inc", "acme.example", 50, "c1"),
        (date(2024, 5, 31), "Bolt", "bolt.example", 80, "c2"),
        (date(2024, 5, 30), "Cove", "cove.example", 20, None),
        (date(2024, 4, 1), "Dune", "dune.example", -10, None),
        (date(2024, 3, 31), "Elm", "elm.example", 150, "no such account"),
        (date(2024, 6, 2), "Fern", None, 40, None),
    ]
    columns = ["txn_date", "merchant_name", "merchant_domain", "spend", "crm_id"]
    return enrichment.stage_transactions(create_matched_df(spark, columns, rows))


@pytest.fixture(scope="module")
def built(staged, crm):
    return marts.build_all_marts(staged, crm, AS_OF)


def only(df):
    (row,) = df.collect()
    return row[-1]


def test_deduplication_keeps_most_complete_record_without_merging(spark):
    raw_rows = [
        {"company_name": "Acme", "junk_col_1": "x", "id": 5},
        {"company_name": "Acme", "market": "SOUTH", "notes": ""},
        {"company_name": "Acme", "market": "NORTH", "acv": 7},
        {"company_name": "Acme", "status": "Signed", "acv": 1},
        {"company_name": "ACME"},
    ]
    clean_df = accounts.clean_accounts(create_df(spark, RAW_ACCOUNTS, raw_rows))
    key = hashlib.sha256(b"AcmeNORTH").hexdigest()[:16]
    assert collect_sorted(clean_df, "company_name", "id", "notes", "acv") == [
        ("ACME", None, None, None),
        ("Acme", key, None, 7),
    ]
    assert_df_equal(accounts.clean_accounts(clean_df), clean_df)


def test_separator_prevents_surrogate_key_collisions(spark):
    df = create_df(
        spark, "company_name string, market string", [("ab", "c"), ("a", "bc")]
    )
    assert accounts.with_surrogate_key(df).select("id").distinct().count() == 1
    assert accounts.with_surrogate_key(df, sep="|").select("id").distinct().count() == 2


def test_duplicate_id_resolves_to_account_in_same_market(spark):
    duplicate_ids_df = create_df(
        spark,
        ACCOUNTS,
        [
            {"id": "k", "company_name": n, "market": m}
            for n, m in [("ab", "c"), ("a", "bc")]
        ],
    )
    staged_df = enrichment.stage_transactions(
        create_matched_df(
            spark, ["market", "crm_id"], [("C", "k"), ("bc", "k"), (None, "k")]
        )
    )
    enriched_df = enrichment.enrich_transactions(staged_df, duplicate_ids_df)
    assert collect_sorted(enriched_df, "transaction_market", "company_name") == [
        ("BC", "a"),
        ("C", "ab"),
        (None, "a"),
    ]


def test_duplicate_company_in_market_does_not_fan_out_join(spark):
    duplicates_df = create_df(
        spark,
        ACCOUNTS,
        [{"id": m, "company_name": "Acme", "market": m} for m in ("north", "NORTH")],
    )
    purchases = create_matched_df(
        spark, ["merchant_name", "market"], [("Acme", "North")]
    ).drop("crm_id")
    enriched_df = enrichment.enrich_transactions(
        enrichment.stage_transactions(purchases), duplicates_df
    )
    assert collect_sorted(enriched_df, "crm_id") == [("NORTH",)]


def test_staging_accepts_date_column_and_missing_transaction_id(spark):
    df = (
        create_matched_df(spark, ["txn_date"], [(AS_OF,)])
        .drop("txn_id")
        .withColumnRenamed("txn_date", "date")
    )
    assert collect_sorted(enrichment.stage_transactions(df), "txn_date") == [(AS_OF,)]


def test_contract_value_counts_once_per_transaction(built):
    performance = built["owner_performance"]
    march_df = performance.filter(
        "account_owner = 'Ann' AND transaction_month = '2024-03-01'"
    )
    assert performance.count() == 8
    assert collect_sorted(
        march_df, "total_spend", "unique_managed_merchants", "total_acv_managed"
    ) == [(350, 1, 2000)]


def test_penetration_is_zero_unless_total_spend_is_positive(built):
    rates = collect_sorted(
        built["ownership_penetration"], "transaction_month", "managed_penetration_rate"
    )
    assert [rate for _, rate in rates] == [0, 1, 1, 0, 0.8, 0]


def test_penetration_works_without_accounts_and_supports_decimal_spend(staged, built):
    assert_df_equal(
        marts.ownership_penetration(enrichment.flag_ownership(staged)),
        built["ownership_penetration"],
    )
    decimal_spend_df = enrichment.flag_ownership(
        staged.withColumn("spend", (staged.spend / 100).cast("decimal(12, 2)"))
    )
    assert only(
        marts.ownership_penetration(decimal_spend_df).selectExpr("sum(managed_spend)")
    ) == Decimal("7.80")


def test_lifecycle_status_changes_after_30_and_90_days(built):
    columns = (
        "merchant_name",
        "days_since_last_transaction",
        "merchant_status",
        "ownership_status",
    )
    assert collect_sorted(built["merchant_lifecycle"], *columns) == [
        ("ACME Inc", 102, "Churned", "Managed"),
        ("Acme", 121, "Churned", "Managed"),
        ("Bolt", 30, "Active", "Unmanaged"),
        ("Cove", 31, "At Risk", "Unmanaged"),
        ("Dune", 90, "At Risk", "Unmanaged"),
        ("Elm", 91, "Churned", "Unmanaged"),
    ]


def test_conversion_lift_repeats_domain_spend_for_each_converted_name_variant(built):
    assert collect_sorted(
        built["conversion_lift"],
        "merchant_name",
        "months_from_conversion",
        "total_monthly_spend",
    ) == [
        ("ACME Inc", -2, 100),
        ("ACME Inc", -1, 200),
        ("ACME Inc", 0, 350),
        ("Acme", -1, 100),
        ("Acme", 0, 200),
        ("Acme", 1, 350),
        ("Bolt", 0, 80),
        ("Elm", 0, 150),
    ]


def test_scalar_kpis(built):
    performance, penetration, lifecycle, lift = built.values()
    assert only(executive.unmanaged_opportunity(penetration, AS_OF)) == 150
    assert only(executive.unmanaged_opportunity(penetration, date(2025, 1, 2))) == 50
    assert only(executive.avg_managed_acv(performance)) == 850
    assert only(executive.total_penetration(penetration)) == pytest.approx(2.8)
    assert only(
        executive.total_penetration(penetration, weighted=True)
    ) == pytest.approx(780 / 930)
    assert only(executive.merchants_converted(lift, AS_OF)) == 4
    assert only(executive.six_month_lift(lift)) == pytest.approx(1.625)
    assert only(executive.avg_days_to_convert(lift)) == 16.875
    assert only(leads.unmanaged_merchant_count(lifecycle)) == 4
    assert only(leads.unmanaged_lifetime_spend(lifecycle)) == 240


def test_team_charts_support_legacy_labels(built):
    performance = built["owner_performance"].replace(
        {"Managed": "Owned"}, subset=["ownership_status"]
    )
    assert [tuple(row) for row in team.spend_per_owner(performance).collect()] == [
        ("Ann", 550),
        (None, 230),
    ]
    assert [tuple(row) for row in team.tenure_per_owner(performance).collect()] == [
        ("Ann", 10),
        (None, 4),
    ]
    assert collect_sorted(team.spend_vs_acv(performance)) == [
        ("Ann", 550, 3000),
        (None, 380, 400),
    ]


def test_chart_options(built):
    _, penetration, lifecycle, lift = built.values()
    assert collect_sorted(
        executive.managed_vs_unmanaged(penetration, "calendar_month")
    )[0] == (date(2024, 1, 1), 0, 100)
    assert collect_sorted(
        executive.lift_curve(lift, offset_sum_limit=1), "months_from_conversion"
    ) == [(0,), (1,)]
    assert collect_sorted(
        executive.conversion_velocity(lift, ["Ann"], bin_days=20)
    ) == [(0, 1), (20, 0), (40, 1)]
    assert executive.conversion_velocity(lift, ["Bo"]).isEmpty()
    targets_df = leads.top_unmanaged_targets(lifecycle, ["Dune", "Elm", "Acme"])
    assert collect_sorted(targets_df, "position", "merchant_name") == [
        (1, "Elm"),
        (2, "Dune"),
    ]
    assert collect_sorted(
        leads.unmanaged_churn_risk(lifecycle), "position", "merchant_name"
    ) == [(1, "Cove"), (2, "Dune")]


def test_dimension_and_measure_filters(spark, built):
    def collect_initials(df) -> str:
        return "".join(name[0] for (name,) in collect_sorted(df, "merchant_name"))

    lifecycle = built["merchant_lifecycle"]
    allowlist_df = create_df(spark, "name string", [("Elm",), ("Elm",), ("Cove",)])
    assert (
        collect_initials(
            filters.filter_dimensions(lifecycle, {"account_owner": [None]})
        )
        == "BCDE"
    )
    assert (
        collect_initials(filters.filter_dimensions(lifecycle, {"account_owner": []}))
        == ""
    )
    assert (
        collect_initials(
            filters.filter_dimensions(lifecycle, {"merchant_name": allowlist_df})
        )
        == "CE"
    )
    assert (
        collect_initials(
            filters.filter_dimensions(
                lifecycle, ranges={"days_since_last_transaction": (31, 90)}
            )
        )
        == "CD"
    )
    assert (
        collect_initials(
            filters.filter_measures(
                lifecycle, ["account_owner"], {"total_lifetime_spend": (None, 50)}
            )
        )
        == "A"
    )


def test_display_sort_orders(built):
    by_spend_df = presentation.order_mart(
        built["merchant_lifecycle"], "merchant_lifecycle"
    )
    assert [row.total_lifetime_spend for row in by_spend_df.collect()] == [
        600,
        150,
        80,
        50,
        20,
        -10,
    ]
    periods = built["conversion_lift"].select("conversion_period").distinct()
    sorted_periods = ordering.order_by_labels(
        periods, "conversion_period", marts.CONVERSION_PERIODS
    )
    assert (
        tuple(row.conversion_period for row in sorted_periods.collect())
        == marts.CONVERSION_PERIODS
    )
