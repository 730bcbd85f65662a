"""Schema evolution widens types losslessly without rewriting files, and rejects incompatible changes."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from spendlink.plans import publication, refresh
from spendlink.plans.drifting_loads import append_load, rejected_loads_table_name
from spendlink.schemas import ACCOUNTS, TRANSACTIONS
from spendlink.sources.evolution import LossyChange, find_wider_type
from spendlink.sources.sinks import publish_table, overwrite_table
from spendlink.sources.warehouse import Warehouse
from tests.helpers import failing_call, create_df, collect_sorted, session_settings

# Each case is (stored boundary value, incoming value, expected widened type).
WIDENING_CASES = [
    ("-128Y", "32767S", "smallint"),
    ("2147483647", "-9223372036854775808L", "bigint"),
    ("127Y", "0.5BD", "decimal(11,1)"),
    ("-2147483648", "0.25BD", "decimal(12,2)"),
    ("9223372036854775807L", "12.75BD", "decimal(22,2)"),
    ("99.99BD", "-9223372036854775808L", "decimal(22,2)"),
    ("99999.9BD", "0.0001BD", "decimal(9,4)"),
    ("2147483647", "0.5F", "double"),
    ("0.1F", "0.1D", "double"),
    ("7L", "7", "bigint"),
    ("'text'", "NULL", "string"),
    ("array(2147483647)", "array(9223372036854775807L)", "array<bigint>"),
    ("map('a', 1L)", "map('b', 0.5BD)", "map<string,decimal(21,1)>"),
]


@pytest.mark.parametrize("vectorized", ["true", "false"])
def test_existing_files_read_losslessly_after_type_widening(
    spark, warehouse, vectorized
):
    stored, incoming, expected_types = zip(*WIDENING_CASES)
    loads = [
        spark.range(1).selectExpr(*(f"{sql} AS c{n}" for n, sql in enumerate(literals)))
        for literals in (stored, incoming)
    ]
    assert append_load(warehouse, "mixed", 1, loads[0]) == []
    original_files = warehouse.read("mixed").inputFiles()
    assert append_load(warehouse, "mixed", 2, loads[1]) == []
    with session_settings(
        spark, {"spark.sql.parquet.enableVectorizedReader": vectorized}
    ):
        table = warehouse.read("mixed")
        assert [dtype for _, dtype in table.dtypes] == [*expected_types, "int"]
        assert [row[:-1] for row in table.orderBy("load_no").collect()] == [
            tuple(load.first()) for load in loads
        ]
    assert set(original_files) < set(table.inputFiles())


@pytest.mark.parametrize(
    "types",
    [
        ("bigint", "double"),
        ("decimal(22,2)", "double"),
        ("decimal(38,0)", "decimal(2,1)"),
        ("bigint", "decimal(19,19)"),
        ("string", "int"),
        ("date", "timestamp"),
        ("array<bigint>", "array<float>"),
        ("struct<a:int>", "struct<a:string>"),
    ],
)
def test_incompatible_types_have_no_wider_type(spark, types):
    left, right = map(DataType.fromDDL, types)
    assert find_wider_type(left, right) is None and find_wider_type(right, left) is None


def test_columns_resolve_by_name_and_rejected_failed_or_repeated_loads_leave_table_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "drifting")
    first_df = spark.sql(
        "SELECT 1 AS id, 5L AS spend, named_struct('till', 1) AS place"
    )
    second_df = spark.sql(
        "SELECT named_struct('floor', 'b', 'TILL', 2L) Place, 'web' channel, 0.75 SPEND, 2 ID"
    )
    incompatible_df = spark.sql("SELECT 'x' AS id, 0.1D AS spend, 'new' AS extra")
    append_load(warehouse, "purchases", 1, first_df)
    with failing_call(Warehouse, "_publish"):
        append_load(warehouse, "purchases", 2, second_df)
    assert spark.table("drifting.purchases").collect() == [(1, 5, (1,), 1)]

    append_load(warehouse, "purchases", 2, second_df)
    committed_state = warehouse.snapshot().tables["purchases"]
    conflicts = [("id", "int", "string"), ("spend", "decimal(22,2)", "double")]
    for _ in range(2):
        assert append_load(warehouse, "purchases", 2, second_df) == []
        assert append_load(warehouse, "purchases", 3, incompatible_df) == conflicts
    assert warehouse.snapshot().tables["purchases"] == committed_state
    assert collect_sorted(warehouse.read(rejected_loads_table_name("purchases"))) == [
        (3, *conflict) for conflict in conflicts
    ]

    append_load(warehouse, "purchases", 3, spark.sql("SELECT 7 AS spend"))
    assert spark.table("drifting.purchases").orderBy("load_no").collect() == [
        (1, Decimal(5), (1, None), 1, None),
        (2, Decimal("0.75"), (2, "b"), 2, "web"),
        (None, Decimal(7), None, 3, None),
    ]


def test_overwrite_widens_types_and_never_narrows_or_rounds(spark, warehouse):
    publish_table(warehouse, "amounts", spark.sql("SELECT 12L AS spend"))
    for value in ("12.75", "3"):
        with warehouse.update() as update:
            overwrite_table(update, "amounts", spark.sql(f"SELECT {value} AS SPEND"))
        assert warehouse.read("amounts").dtypes == [("spend", "decimal(22,2)")]
        assert collect_sorted(warehouse.read("amounts")) == [(Decimal(value),)]
    with pytest.raises(
        LossyChange, match="spend is stored as decimal"
    ), warehouse.update() as update:
        overwrite_table(update, "amounts", spark.sql("SELECT 0.125D AS spend"))


def test_rematching_preserves_decimal_spend_in_table_staging_view_and_marts(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "with_cents")
    account = {"id": "a", "company_name": "Velmo", "market": "M"}
    accounts = publish_table(
        warehouse, refresh.ACCOUNTS_TABLE, create_df(spark, ACCOUNTS, [account])
    )
    integer_spend_df = create_df(
        spark,
        TRANSACTIONS,
        [
            {"merchant_name": name, "market": "M", "spend": 12}
            for name in ("Velmo", "X")
        ],
    )
    with warehouse.update() as update:
        refresh.write_matches(update, integer_spend_df, accounts)
    publication.publish_staging_views(warehouse)
    with warehouse.update() as update:
        refresh.write_matches(
            update,
            integer_spend_df.withColumn("spend", lit(Decimal("12.75"))),
            accounts,
        )
        refresh.write_marts(
            update, update.preview().read(refresh.MATCHED_TABLE), accounts
        )
    staged_df = spark.table("with_cents.stg_transactions")
    assert dict(staged_df.dtypes)["spend"] == "decimal(22,2)"
    assert collect_sorted(staged_df, "crm_id", "spend") == [
        ("a", Decimal("12.75")),
        (None, Decimal("12.75")),
    ]
    assert collect_sorted(
        spark.table("with_cents.ownership_penetration"), "total_spend"
    ) == [(Decimal("25.50"),)]
    with pytest.raises(LossyChange), warehouse.update() as update:
        refresh.write_matches(
            update, integer_spend_df.withColumn("spend", lit(0.1)), accounts
        )


def test_all_null_column_adopts_first_concrete_type(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "untyped")

    def append_note(load_no: int, note: str) -> list:
        return append_load(
            warehouse,
            "notes",
            load_no,
            spark.sql(f"SELECT {load_no} AS id, {note} AS note"),
        )

    assert append_note(1, "NULL") == []
    assert collect_sorted(warehouse.read("notes"), "id", "note") == [(1, None)]
    assert append_note(2, "'paid'") == append_note(3, "NULL") == []
    assert append_note(4, "7") == [("note", "string", "int")]
    for table in (warehouse.read("notes"), spark.table("untyped.notes")):
        assert table.dtypes[:2] == [("id", "int"), ("note", "string")]
        assert collect_sorted(table, "id", "note") == [
            (1, None),
            (2, "paid"),
            (3, None),
        ]
