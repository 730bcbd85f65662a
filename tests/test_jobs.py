"""Tests for batch job failure recovery, reruns and input formats."""

from datetime import date, datetime
from pathlib import Path

import pytest

from spendlink.matching.blocks import get_linkable_accounts
from spendlink.matching.settings import MatchSettings
from spendlink.plans import deliveries, loads, refresh
from spendlink.queries import jobs
from spendlink.queries.inputs import Inputs
from spendlink.schemas import PURCHASES, RAW_ACCOUNTS
from spendlink.sources.csv import read_csv
from spendlink.sources.tables import fingerprint_input_files, read_parquet
from spendlink.sources.warehouse import Warehouse
from tests.helpers import (
    assert_df_equal,
    failing_call,
    create_df,
    collect_sorted,
    session_settings,
    get_sql_model,
    write_sources,
)

CUTOFFS = [datetime(2024, 1, 1), datetime(2025, 4, 1), datetime(2025, 9, 1)]


@pytest.fixture
def inputs(spark, awkward) -> Inputs:
    return Inputs(spark, awkward)


def write_purchases(file: Path, ids: range) -> None:
    # The last line is intentionally malformed.
    lines = [
        ",".join(PURCHASES.names),
        *(f'{n},web,3/7/25,,,"Velmo, Inc.",,,5.0,NORTH,' for n in ids),
        "cut,short",
    ]
    file.write_bytes("\r\n".join(lines).encode("utf-8-sig"))


def test_interrupted_folder_load_resumes_with_remaining_files(
    spark, warehouse, tmp_path
):
    feed = loads.TRANSACTION_FEED
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_names = ["a 1+%.csv", "b[1].csv", "c.csv"]
    for index, name in enumerate(file_names):
        write_purchases(input_dir / name, range(index * 1_000, index * 1_000 + 300))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        with failing_call(loads, "parse_lines", number=2):
            loads.load_folder(warehouse, feed, str(input_dir), files_per_batch=1)
        assert warehouse.read(feed.table).count() == 300
        for _ in range(2):
            loads.load_folder(Warehouse(spark, warehouse.root), feed, str(input_dir))

    expected = [
        (name, line + 2, index * 1_000 + line)
        for index, name in enumerate(file_names)
        for line in range(300)
    ]
    assert (
        collect_sorted(warehouse.read(feed.table), "file_name", "line_no", "txn_id")
        == expected
    )
    quarantined_df = warehouse.read(feed.quarantine).drop("line_id")
    assert collect_sorted(quarantined_df) == [
        (name, 302, "cut,short", "shape") for name in file_names
    ]


def test_reloading_export_lines_appends_only_new_files(warehouse, inputs):
    feed = loads.ACCOUNT_FEED
    lines = inputs.read("crm_export_lines")
    for batch_df in (lines.filter("file_name = 'part1.csv'"), lines, lines):
        loads.load_lines(warehouse, feed, batch_df)
    outcomes = loads.read_load_outcomes(warehouse.snapshot(), feed).drop(
        "file_name", "line_no"
    )
    assert_df_equal(outcomes, get_sql_model(inputs.folder).table("load_crm_csv"))


def test_csv_reader_maps_columns_by_header_and_rejects_lossy_casts(spark, tmp_path):
    valid_path = tmp_path / "sound.csv"
    invalid_path = tmp_path / "damaged.csv"
    valid_path.write_text(
        'SPEND,Date,merchant_name,till\n12.0,3/7/25,"Velmo, ""The""",7\n"",,,\n'
    )
    purchases = read_csv(spark, str(valid_path), PURCHASES)
    assert purchases.columns == ["spend", "txn_date", "merchant_name", "till"]
    assert collect_sorted(purchases) == [
        (12, date(2025, 3, 7), 'Velmo, "The"', "7"),
        (None, None, None, None),
    ]
    invalid_path.write_text("spend\n12.50\n")
    with pytest.raises(Exception, match="Unreadable spend: 12.50"):
        read_csv(spark, str(invalid_path), PURCHASES).collect()


def test_parquet_reader_preserves_decimals_and_extra_columns(spark, tmp_path):
    path = str(tmp_path / "purchases")
    spark.sql("SELECT 7 AS till, 12.50 AS SPEND, 1 AS txn_id").write.parquet(path)
    dtypes = read_parquet(spark, path, PURCHASES, extra_columns=True).dtypes
    assert dtypes == [("txn_id", "bigint"), ("spend", "decimal(4,2)"), ("till", "int")]


def test_matching_preserves_columns_from_merged_parquet_schemas(spark, tmp_path):
    folder = write_sources(
        tmp_path / "tables", raw_crm_accounts=[{"company_name": "Velmo", "market": "M"}]
    )
    path = Path(folder, "merchant_transactions.parquet")
    path.unlink()
    for txn_id, column in enumerate(["channel", "till"]):
        query = f"SELECT {txn_id}L AS txn_id, 'Velmo' AS merchant_name, 'M' AS market, 'x' AS {column}"
        spark.sql(query).write.parquet(str(path), mode="append")
    matched_df = jobs.match_transactions(spark, folder).filter("crm_id IS NOT NULL")
    assert collect_sorted(matched_df, "txn_id", "channel", "till") == [
        (0, "x", None),
        (1, None, "x"),
    ]


def test_csv_export_round_trips_multiline_values(spark, warehouse):
    notes = ['line one\nline two", and\r\nthree ', " plain", None]
    accounts = create_df(
        spark,
        "notes string, acv long, last_contacted date",
        [(n, 5, date(2025, 3, 7)) for n in notes],
    )
    (folder,) = deliveries.export_csv(warehouse, {"accounts": accounts}).paths(
        "accounts"
    )
    assert_df_equal(read_csv(spark, folder, RAW_ACCOUNTS), accounts)


@pytest.mark.parametrize("header", ["company_name,acv", '"company_name","acv"'])
def test_csv_reader_accepts_byte_order_mark(spark, tmp_path, header):
    for encoding in ("utf-8", "utf-8-sig"):
        (tmp_path / f"{encoding}.csv").write_bytes(
            f"{header}\r\nVelmo,7\r\n".encode(encoding)
        )
    assert (
        collect_sorted(
            read_csv(spark, str(tmp_path), RAW_ACCOUNTS), "company_name", "acv"
        )
        == [("Velmo", 7)] * 2
    )
    (tmp_path / "swapped.csv").write_text("acv,company_name\n7,8\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), PURCHASES).collect()


@pytest.mark.parametrize("ragged", ["Velmo", "Velmo,5,surplus"])
def test_csv_reader_fails_on_wrong_field_count(spark, tmp_path, ragged):
    (tmp_path / "crm.csv").write_text(f"company_name,acv\r\nKorrin,7\r\n{ragged}\r\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "crm.csv"), RAW_ACCOUNTS).select(
            "company_name"
        ).collect()


def test_csv_export_writes_headers_and_overwrites_previous_export(spark, warehouse):
    deliveries.export_csv(warehouse, {"days": spark.range(9)})
    days = create_df(
        spark, "day date, n int", [(date(2025, 3, 7), n) for n in range(4)]
    ).repartition(2)
    (folder,) = deliveries.export_csv(warehouse, {"days": days}).paths("days")
    file_lines = [
        file.read_text().splitlines()
        for file in Path(folder.removeprefix("file:")).glob("*.csv")
    ]
    assert {lines[0] for lines in file_lines} == {'"day","n"'}
    assert sorted(line for lines in file_lines for line in lines[1:]) == [
        f'"3/7/25","{n}"' for n in range(4)
    ]


def test_refresh_restarts_after_completion_or_settings_change(
    warehouse, inputs, monkeypatch
):
    calls = []
    for stage in ("write_accounts", "write_matches", "write_marts"):
        monkeypatch.setattr(
            refresh, stage, lambda *args, stage=stage: calls.append(stage)
        )
    with warehouse.update() as update:
        for table in (refresh.ACCOUNTS_TABLE, refresh.MATCHED_TABLE):
            update.clear(table, PURCHASES)

    refresh_args = warehouse, inputs.raw_accounts(), inputs.transactions()
    with failing_call(refresh, "write_marts"):
        refresh.full_refresh(*refresh_args, settings=MatchSettings(neighbors=3))
    refresh.full_refresh(*refresh_args)
    refresh.full_refresh(*refresh_args)
    assert (calls.count("write_accounts"), calls.count("write_marts")) == (3, 2)


def test_fingerprint_changes_when_input_file_is_rewritten(spark, tmp_path):
    file = tmp_path / "day [1].csv"

    def get_fingerprint() -> int:
        return fingerprint_input_files(
            [read_csv(spark, f"{tmp_path}/*.csv", PURCHASES)]
        )

    write_purchases(file, range(2))
    original_fingerprint = get_fingerprint()
    assert get_fingerprint() == original_fingerprint
    write_purchases(file, range(3))
    assert get_fingerprint() != original_fingerprint
