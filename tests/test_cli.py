"""End-to-end CLI tests, from CSV ingestion to dashboards."""

from datetime import datetime

import pytest

from spendlink import cli
from spendlink.schemas import PURCHASES, RAW_ACCOUNTS
from spendlink.sources.tables import SourceTables
from spendlink.streaming import jobs
from tests.helpers import collect_sorted, write_sources


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_builds_dashboards_and_exports_from_csv_files(run, warehouse, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "crm.csv").write_text(
        ",".join(RAW_ACCOUNTS.names)
        + "\n1,Velmo Air,,x,,,,,,,,,,\n1,Velmo Air,WEST,,NORTH,Ann,,,,,900,,12,1/2/25\n"
    )
    purchases_path = tmp_path / "purchases.csv"
    purchases_path.write_text(
        "channel,date,merchant_category,merchant_subcategory,merchant_name,merchant_domain,"
        "currency,spend,market,region\n"
        "web,3/7/25,Travel,,Velmo Air Inc,velmo.test,X,100,north,WEST\n"
        "web,3/8/25,Travel,,VELMO-AIR,velmo.test,X,200,NORTH,WEST\n"
        "web,3/9/25,Travel,,Korrin Bay,korrin.test,X,700,NORTH,WEST\n"
    )
    run("load", "accounts", input_dir)
    run("refresh", "--transactions", purchases_path, "--as-of", "2025-04-30")
    run("dashboards", "--as-of", "2025-04-30")
    dashboard_df = warehouse.read("executive_dashboard")
    assert collect_sorted(
        dashboard_df, "unmanaged_opportunity", "weighted_penetration"
    ) == [(700, 0.3)]
    assert collect_sorted(warehouse.read("unmanaged_churn_risk"), "merchant_name") == [
        ("Korrin Bay",)
    ]

    run("match", "--transactions", purchases_path, "--hybrid-threshold", "9")
    run("marts", "--only", "ownership_penetration")
    assert collect_sorted(warehouse.read("ownership_penetration"), "managed_spend") == [
        (100,)
    ]

    capsys.readouterr()
    run("export")
    assert (
        capsys.readouterr().out.split()[0]
        == warehouse.snapshot().paths("clean_accounts_csv")[0]
    )
    run("export", "clean_accounts", "--to", tmp_path / "agreed")
    assert (
        "Velmo Air"
        in next((tmp_path / "agreed" / "clean_accounts").glob("*.csv")).read_text()
    )
    run("show", "team_dashboard")
    assert "Ann" in capsys.readouterr().out


def test_run_command_builds_dashboards_and_months_can_be_backfilled(
    spark, run, warehouse, tmp_path
):
    lines_by_folder = {
        "crm": [
            ",".join(RAW_ACCOUNTS.names),
            "1,Velmo Air,WEST,,NORTH,Ann,,,,,900,,12,1/2/25",
        ],
        "purchases": [
            ",".join(PURCHASES.names),
            *(f"{n},,{n}/7/25,,,Velmo Air,v.test,,100,north," for n in (3, 4)),
        ],
    }
    for folder, lines in lines_by_folder.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "first.csv").write_text("\n".join(lines))
    run("run", tmp_path / "crm", tmp_path / "purchases", "--as-of", "2025-04-30")
    assert collect_sorted(
        warehouse.read("team_dashboard"), "account_owner", "managed_spend"
    ) == [("Ann", 200)]

    run("match", "--by-month")
    run("backfill", "2025-04", "2025-09")
    run("register", "--database", "from_command_line")
    assert collect_sorted(
        spark.table("from_command_line.match_transactions"), "txn_id", "backfilled"
    ) == [(3, 0), (4, 1)]


def test_append_exits_on_incompatible_schema(spark, run, warehouse, tmp_path):
    for name, value in (("whole", "1L"), ("rough", "0.1D")):
        spark.sql(f"SELECT {value} AS spend").write.parquet(str(tmp_path / name))
    run("append", "purchases", 1, tmp_path / "whole")
    with pytest.raises(
        SystemExit, match="spend is stored as bigint and offered as double"
    ):
        run("append", "purchases", 2, tmp_path / "rough")
    assert collect_sorted(warehouse.read("purchases")) == [(1, 1)]


def test_streams_use_published_accounts(run, warehouse, awkward):
    run("clean", "--accounts", f"{awkward}/raw_crm_accounts.parquet")
    run("stream", "penetration", f"{awkward}/merchant_transactions.parquet")
    assert (
        not warehouse.read(jobs.PENETRATION.name).filter("managed_spend > 0").isEmpty()
    )


def test_matching_uses_upserted_accounts_and_accepts_table_names(
    spark, run, warehouse, tmp_path
):
    timestamp = datetime(2025, 1, 1)
    change = {
        "change_id": 1,
        "change_type": "upsert",
        "changed_at": timestamp,
        "loaded_at": timestamp,
    }
    folder = write_sources(
        tmp_path / "tables",
        merchant_transactions=[
            {
                "txn_id": 1,
                "loaded_at": timestamp,
                "market": "M",
                "merchant_name": "Velmo Air",
            }
        ],
        crm_account_changes=[change | {"market": "M", "company_name": "Velmo Air"}],
    )
    tables = SourceTables(spark, folder)
    run("clean", "--accounts", tables.register("raw_crm_accounts"))
    run("upsert", tables.path("crm_account_changes"))
    run(
        "review",
        tables.path("match_reviews"),
        "--transactions",
        tables.register("merchant_transactions"),
    )
    assert (
        warehouse.read("match_transactions").filter("crm_id IS NOT NULL").count() == 1
    )


def test_query_writes_result_to_output_path(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["query", "market_blocks", awkward, "--output", str(tmp_path / "blocks")])
    assert "is_shared" in spark.read.parquet(str(tmp_path / "blocks")).columns
