"""Tests that table publishing is atomic and never deletes data written by another run."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StringType

from spendlink.sources import sinks
from spendlink.sources.checkpoints import make_scratch_path, get_checkpoint_dir
from spendlink.sources.tables import read_table
from spendlink.sources.warehouse import Warehouse
from tests.helpers import create_df, collect_sorted


def list_table_dirs(warehouse: Warehouse, table: str) -> set[str]:
    return {
        f"file:{path}"
        for path in Path(warehouse.root.removeprefix("file:"), table).iterdir()
    }


def test_failed_update_rolls_back_and_removes_staged_files(spark, warehouse):
    sinks.publish_table(warehouse, "numbers", spark.range(2))
    with pytest.raises(Exception, match="broken"), warehouse.update() as update:
        update.replace("numbers", spark.range(5))
        update.notes["done"] = True
        update.replace(
            "others", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
    snapshot = warehouse.snapshot()
    assert (list(snapshot.tables), snapshot.notes) == (["numbers"], {})
    assert collect_sorted(snapshot.read("numbers")) == [(0,), (1,)]
    assert list_table_dirs(warehouse, "numbers") == set(snapshot.paths("numbers"))


def test_previous_version_stays_readable_until_next_publish(spark, warehouse):
    original_df = sinks.publish_table(warehouse, "numbers", spark.range(1))
    original_dirs = list_table_dirs(warehouse, "numbers")
    sinks.publish_table(warehouse, "numbers", spark.range(2))
    assert (original_df.count(), warehouse.read("numbers").count()) == (1, 2)
    sinks.publish_table(warehouse, "numbers", spark.range(3))
    assert not original_dirs & list_table_dirs(warehouse, "numbers")


def test_previous_run_dirs_are_reported_as_unused_but_not_deleted(spark, warehouse):
    sinks.publish_table(warehouse, "numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.update() as update:
        update.replace("numbers", spark.range(9))
        raise KeyboardInterrupt
    previous_run_dirs = list_table_dirs(warehouse, "numbers")

    rerun_warehouse = Warehouse(spark, warehouse.root)
    assert rerun_warehouse.read("numbers").count() == 1
    for row_count in (2, 3, 4):
        assert (
            sinks.publish_table(
                rerun_warehouse, "numbers", spark.range(row_count)
            ).count()
            == row_count
        )
    assert len(previous_run_dirs) == 2
    assert (
        previous_run_dirs
        <= set(rerun_warehouse.unused_folders())
        < list_table_dirs(rerun_warehouse, "numbers")
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with pytest.raises(RuntimeError, match="numbers"), warehouse.update() as update:
        update.append("numbers", spark.range(1))
        sinks.publish_table(warehouse, "numbers", spark.range(2))
    with warehouse.update() as update:
        update.append("numbers", spark.range(1))
        sinks.publish_table(warehouse, "others", spark.range(7))
    assert (warehouse.read("numbers").count(), warehouse.read("others").count()) == (
        3,
        7,
    )


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError):
        sinks.publish_table(warehouse, "../outside", spark.range(1))


def test_catalog_tables_reflect_latest_commit(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS reporting")
    warehouse = Warehouse(spark, str(tmp_path), "reporting")
    with warehouse.update() as update:
        sinks.ensure_table(update, "numbers", spark.range(1).schema, {})
    assert read_table(spark, "reporting.numbers").isEmpty()
    sinks.publish_table(warehouse, "numbers", spark.range(2))
    with warehouse.update() as update:
        update.append("numbers", spark.range(1))
        update.replace("parted", spark.range(4), "id % 2")
    assert collect_sorted(read_table(spark, "reporting.numbers", ["id"])) == [
        (0,),
        (0,),
        (1,),
    ]
    assert collect_sorted(read_table(spark, "reporting.parted")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert (
        read_table(
            spark, warehouse.snapshot().paths("numbers")[0], data_format="parquet"
        ).count()
        == 2
    )


def test_overwrite_resolves_columns_by_name_and_preserves_target_schema(
    spark, warehouse
):
    source_df = create_df(spark, "a int, b string", [(1, "old")])
    sinks.publish_table(warehouse, "matched", source_df)
    for _ in range(2):
        with warehouse.update() as update:
            sinks.ensure_table(
                update, "matched", source_df.schema, {"crm_id": StringType()}
            )
    assert collect_sorted(warehouse.read("matched")) == [(1, "old", None)]
    with warehouse.update() as update:
        assert (
            sinks.overwrite_table(
                update,
                "matched",
                create_df(spark, "CRM_ID string, a int", [("x", 2), ("y", 3)]),
            )
            == 2
        )
        with pytest.raises(ValueError, match="id"):
            sinks.overwrite_table(update, "matched", spark.range(1))
    assert collect_sorted(warehouse.read("matched")) == [(2, None, "x"), (3, None, "y")]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    snapshots = []
    for batch_df in (spark.range(6), spark.range(9, 10)):
        with warehouse.update() as update:
            sinks.merge_into(
                update,
                "numbers",
                batch_df,
                lambda target_df, source_df: target_df.union(source_df),
                "id % 3",
            )
        snapshots.append(warehouse.snapshot())
    before, after = snapshots
    assert after.read("numbers").count() == 7
    assert after.paths("numbers", ["1", "2"]) == before.paths("numbers", ["1", "2"])
    assert collect_sorted(after.read("numbers", ["0"])) == [(0,), (3,), (9,)]


def test_materialize_supports_view_inline_and_table_modes(spark, warehouse):
    for mode in ("view", "inline", "table"):
        assert (
            sinks.materialize(spark.range(3), f"as_{mode}", mode, warehouse).count()
            == 3
        )
    assert spark.catalog.tableExists("as_view") and not spark.catalog.tableExists(
        "as_inline"
    )
    assert list(warehouse.snapshot().tables) == ["as_table"]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert make_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)
