"""Published tables are registered in the catalog with partitions and statistics, and survive the loss of the catalog."""

import re

import pytest
from spendlink.plans import refresh
from spendlink.sources import catalog_tables
from spendlink.sources.sinks import materialize, publish_table
from spendlink.sources.warehouse import (
    ROOT_CONFIG_KEY,
    View,
    Warehouse,
    get_persistent_root,
)
from tests.helpers import failing_call, create_df, collect_sorted, session_settings


def get_table_stats(spark, table: str) -> tuple[int, int]:
    """Return the table's size in bytes and row count from the catalog statistics."""
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    return tuple(map(int, re.findall(r"\d+", metadata["Statistics"])))


def test_syncs_catalog_partitions_and_recovers_from_interrupted_sync(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "parted")
    table_name = "parted.sales"

    def publish(*rows: tuple) -> list[tuple]:
        with warehouse.update() as update:
            update.replace(
                "sales", create_df(spark, "n int, place string", rows), "place"
            )
        return collect_sorted(spark.table(table_name))

    for rows in (
        [],
        [(1, "a"), (2, "b/c=d'"), (3, None)],
        [(4, "b/c=d'"), (5, "new"), (6, None)],
        [(7, "new")],
    ):
        assert publish(*rows) == rows
        assert (
            get_table_stats(spark, table_name)[1]
            == spark.sql(f"SHOW PARTITIONS {table_name}").count()
            == len(rows)
        )
    with failing_call(catalog_tables, "_add_partitions", after_running=True):
        publish((8, "new"), (9, "newer"))
    Warehouse(spark, str(tmp_path), "parted").register()
    assert collect_sorted(spark.table(table_name)) == [(8, "new"), (9, "newer")]
    assert [
        (table.name, table.tableType)
        for table in spark.catalog.listTables("parted", "sales*")
    ] == [("sales", "EXTERNAL")]


def test_register_restores_tables_and_persistent_views_in_empty_catalog(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "forgotten")
    publish_table(warehouse, "numbers", spark.range(3))
    materialize(
        View("numbers", ["2 * id AS twice"], "id > 0"),
        "doubles",
        "lasting_view",
        warehouse,
    )
    assert collect_sorted(
        materialize(
            View("doubles", condition="twice > 2"), "large", "lasting_view", warehouse
        )
    ) == [(4,)]
    spark.sql("DROP SCHEMA forgotten CASCADE")

    reopened = Warehouse(spark, str(tmp_path), "remembered")
    reopened.register()
    assert collect_sorted(spark.newSession().table("remembered.large")) == [(4,)]
    publish_table(reopened, "numbers", spark.sql("SELECT 1.25D AS id"))
    assert (
        collect_sorted(spark.table("remembered.large"))
        == collect_sorted(reopened.read("large"))
        == [(2.5,)]
    )
    with pytest.raises(Exception, match="missing"):
        materialize(View("numbers", ["missing"]), "broken", "lasting_view", reopened)
    with pytest.raises(TypeError):
        materialize(spark.range(1), "broken", "lasting_view", reopened)
    assert "broken" not in reopened.snapshot().tables


def test_publish_does_not_overwrite_table_not_owned_by_spendlink(spark, tmp_path):
    spark.sql("CREATE SCHEMA shared")
    spark.range(2).write.saveAsTable("shared.numbers")
    with pytest.raises(ValueError, match="not published by spendlink"):
        publish_table(
            Warehouse(spark, str(tmp_path), "shared"), "numbers", spark.range(5)
        )
    assert spark.table("shared.numbers").count() == 2


@pytest.mark.parametrize("taken", ["numbers", "doubles"])
def test_view_name_conflict_aborts_entire_update_before_publish(spark, tmp_path, taken):
    database = f"shared_{taken}"
    warehouse = Warehouse(spark, str(tmp_path), database)
    publish_table(warehouse, "first", spark.range(1))
    spark.sql(f"CREATE VIEW {database}.{taken} AS SELECT 'theirs' AS owner")

    def publish(target: Warehouse) -> None:
        with target.update() as update:
            update.replace("first", spark.range(2))
            update.replace("numbers", spark.range(5))
            update.define("doubles", View("numbers", ["2 * id AS twice"]))

    with pytest.raises(ValueError, match=f"{taken} was not published by spendlink"):
        publish(warehouse)
    assert (
        collect_sorted(warehouse.read("first"))
        == collect_sorted(spark.table(f"{database}.first"))
        == [(0,)]
    )
    assert (
        list(warehouse.snapshot().tables) == ["first"]
        and warehouse.unused_folders() == []
    )

    publish(Warehouse(spark, str(tmp_path)))
    with pytest.raises(ValueError, match=f"{taken} was not published by spendlink"):
        warehouse.register()
    assert collect_sorted(spark.table(f"{database}.{taken}")) == [("theirs",)]


def test_glob_characters_in_warehouse_path_are_treated_literally(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "sales [eu]"), "bracketed")
    for load_no in range(2):
        with warehouse.update() as update:
            update.append("flat", spark.range(load_no, load_no + 1))
            update.append(
                "parted",
                spark.range(load_no, load_no + 1).selectExpr("id", "id AS day"),
                "day",
            )
        for name in ("flat", "parted"):
            expected = [(n,) for n in range(load_no + 1)]
            assert (
                collect_sorted(warehouse.read(name), "id")
                == collect_sorted(spark.table(f"bracketed.{name}"), "id")
                == expected
            )


def test_multi_directory_partition_values_allow_commas_and_braces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "punctuated")
    rows = [(1, "Velmo, East"), (2, "{west}")]
    for _ in range(2):
        with warehouse.update() as update:
            update.append(
                "sales", create_df(spark, "n int, place string", rows), "place"
            )
    assert (
        collect_sorted(warehouse.read("sales"))
        == collect_sorted(spark.table("punctuated.sales"))
        == sorted(2 * rows)
    )


def test_persistent_root_is_configurable_and_defaults_to_spark_warehouse_dir(spark):
    assert (
        get_persistent_root(spark, "shop")
        == spark.conf.get("spark.sql.warehouse.dir") + "/spendlink/shop"
    )
    with session_settings(spark, {ROOT_CONFIG_KEY: "hdfs:///analytics/"}):
        assert get_persistent_root(spark, "shop") == "hdfs:///analytics/shop"
