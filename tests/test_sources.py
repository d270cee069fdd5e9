from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderloom import Tables, Warehouse
from orderloom.reports.prices import price_periods
from orderloom.session import run_concurrently
from orderloom.sources import warehouse as warehouse_module
from orderloom.sources.scratch import materialize, scratch_block, get_scratch_root
from orderloom.sources.tables import SchemaMismatch, validate_schema
from orderloom.sources.warehouse import ConcurrentWrite
from tests.support import (
    feed,
    make_df,
    collect_sorted_rows,
    settings,
    stopped_after_writing,
)


def types(spark, *rows):
    return feed(spark, "product_types", rows)


def test_schema_error_lists_every_mismatched_column(spark):
    df = make_df(spark, [], order_num="int", order_date="date")
    with pytest.raises(SchemaMismatch) as exc_info:
        validate_schema(df, "sales_orders")
    assert "sales_orders.order_num should be bigint but is int" in str(exc_info.value)
    assert "sales_orders.customer_num should be bigint but is missing" in str(
        exc_info.value
    )


def test_missing_log_is_empty_but_missing_input_raises(spark, tmp_path):
    tables = Tables(spark, tmp_path)
    assert collect_sorted_rows(tables["customer_audit"]) == []
    with pytest.raises(AnalysisException, match="customers.parquet"):
        tables["customers"]
    with pytest.raises(AnalysisException, match="price_history.parquet"):
        price_periods(tables)


def test_append_does_not_modify_source(spark, make_warehouse):
    warehouse = make_warehouse(product_types=[(1, "oar")])
    warehouse.append("product_types", make_df(spark, [(2,)], stock_num="int"))
    assert collect_sorted_rows(Warehouse(spark, warehouse.root)["product_types"]) == [
        (1, "oar"),
        (2, None),
    ]
    assert collect_sorted_rows(Tables(spark, warehouse.folder)["product_types"]) == [
        (1, "oar")
    ]


def test_append_by_position_ignores_names_but_requires_all_columns(
    spark, make_warehouse
):
    warehouse = make_warehouse()
    warehouse.append_by_position(
        "product_types", make_df(spark, [(1, "oar")], a="int", b="string")
    )
    assert collect_sorted_rows(warehouse["product_types"]) == [(1, "oar")]
    with pytest.raises(ValueError, match="1 columns cannot fill the 2"):
        warehouse.append_by_position(
            "product_types", make_df(spark, [(2,)], stock_num="int")
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_append_by_position_fails_on_invalid_cast(spark, make_warehouse, ansi):
    warehouse = make_warehouse()
    swapped_df = make_df(spark, [("oar", 1)], description="string", stock_num="bigint")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="oar does not fit stock_num"):
            warehouse.append_by_position("product_types", swapped_df)
    assert warehouse.latest().version == 0


def test_warehouse_rejects_different_source_dir(spark, make_warehouse, tmp_path):
    warehouse = make_warehouse()
    warehouse.mark("step", 0)
    with pytest.raises(ValueError, match="started from"):
        Warehouse(spark, warehouse.root, tmp_path / "elsewhere")


def test_writes_are_visible_only_within_transaction_until_commit(spark, make_warehouse):
    warehouse = make_warehouse()
    with warehouse.atomic():
        warehouse.append("product_types", types(spark, (1, "oar")))
        assert collect_sorted_rows(warehouse["product_types"]) == [(1, "oar")]
        assert collect_sorted_rows(warehouse.latest()["product_types"]) == []
    assert collect_sorted_rows(warehouse.latest()["product_types"]) == [(1, "oar")]


def test_crash_during_transaction_rolls_back_all_tables(spark, make_warehouse):
    warehouse = make_warehouse(product_types=[(1, "oar")])
    with stopped_after_writing("manufacturers"), warehouse.atomic():
        warehouse.replace("product_types", types(spark))
        warehouse.append("manufacturers", feed(spark, "manufacturers", [("AAA",)]))
    for reader in (warehouse, warehouse.latest()):
        assert collect_sorted_rows(reader["product_types"]) == [(1, "oar")]
        assert collect_sorted_rows(reader["manufacturers"]) == []


def test_caught_nested_failure_aborts_outer_transaction(spark, make_warehouse):
    warehouse = make_warehouse()
    with pytest.raises(
        RuntimeError, match="none of it is published"
    ), warehouse.atomic():
        with stopped_after_writing("manufacturers"), warehouse.atomic():
            warehouse.append("product_types", types(spark, (1, "oar")))
            warehouse.append("manufacturers", feed(spark, "manufacturers", [("AAA",)]))
    assert warehouse.latest().version == 0


def test_second_concurrent_commit_is_rejected(spark, make_warehouse):
    warehouse = make_warehouse()
    with pytest.raises(ConcurrentWrite), warehouse.atomic():
        warehouse.append("product_types", types(spark, (1, "slow")))
        warehouse.latest().append("product_types", types(spark, (2, "quick")))
    assert collect_sorted_rows(warehouse.latest()["product_types"]) == [(2, "quick")]


def test_earlier_version_remains_readable(spark, make_warehouse):
    warehouse = make_warehouse()
    warehouse.replace("product_types", types(spark, (1, "old")))
    warehouse.replace("product_types", types(spark, (1, "new")))
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root, version=1)["product_types"]
    ) == [(1, "old")]


def test_step_runs_only_when_position_advances(make_warehouse):
    warehouse = make_warehouse()
    executed = [
        warehouse.latest().once("step", lambda: None, position)
        for position in (0, 0, 2, 1)
    ]
    assert executed == [True, False, True, False]


@pytest.mark.parametrize("partition_bytes", [300, warehouse_module.PARTITION_BYTES])
def test_upsert_keeps_latest_value_per_key(
    spark, make_warehouse, monkeypatch, capsys, partition_bytes
):
    monkeypatch.setattr(warehouse_module, "PARTITION_BYTES", partition_bytes)
    expected = {1: "kept", 2: "first"}
    warehouse = make_warehouse(product_types=list(expected.items()))
    for changes in ({2: "z", 3: "new"}, {2: None}, {}, {3: "a"}, {4: "last"}):
        warehouse.upsert("product_types", types(spark, *changes.items()))
        expected |= changes
        assert collect_sorted_rows(warehouse.latest()["product_types"]) == list(
            expected.items()
        )
    warehouse["product_types"].explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_upsert_rewrites_only_affected_partitions(spark, make_warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "PARTITION_BYTES", 200)
    warehouse = make_warehouse(
        product_types=[(stock_num, "old") for stock_num in range(100)]
    )
    warehouse.upsert("product_types", types(spark, (0, "new")))
    dirs_before = warehouse.folders_in_use()
    warehouse.upsert("product_types", types(spark, (1, None)), removed=F.lit(True))
    assert len(dirs_before) > 4 and len(dirs_before - warehouse.folders_in_use()) == 1

    warehouse.append("product_types", types(spark, (100, "old"), (101, "old")))
    warehouse.upsert("product_types", types(spark, (101, "new")))
    expected = [
        (0, "new"),
        *((stock_num, "old") for stock_num in range(2, 101)),
        (101, "new"),
    ]
    assert collect_sorted_rows(warehouse["product_types"]) == expected


def test_upsert_requires_key_and_matches_normalized_codes(spark, make_warehouse):
    warehouse = make_warehouse(manufacturers=[("aaa ", "Old")])
    warehouse.upsert("manufacturers", feed(spark, "manufacturers", [("Aaa", "New")]))
    assert collect_sorted_rows(warehouse["manufacturers"]) == [("AAA", "New", None)]
    with pytest.raises(ValueError, match="no declared key"):
        warehouse.upsert("order_lines", warehouse["order_lines"])


def test_rows_appended_after_upsert_are_visible(spark, make_warehouse):
    warehouse = make_warehouse(product_types=[(1, "a")])
    warehouse.upsert("product_types", types(spark, (1, "b")))
    warehouse.append("product_types", types(spark, (1, "c")))
    assert collect_sorted_rows(warehouse["product_types"]) == [(1, "b"), (1, "c")]


def test_added_column_is_null_in_existing_rows(spark, make_warehouse):
    warehouse = make_warehouse(product_types=[(1, "oar")])
    warehouse.add_column("product_types", "weight", "int")
    warehouse.append(
        "product_types", make_df(spark, [(7, 2)], weight="int", stock_num="bigint")
    )
    assert collect_sorted_rows(warehouse.latest()["product_types"]) == [
        (1, "oar", None),
        (2, None, 7),
    ]
    with pytest.raises(ValueError, match="already has"):
        warehouse.add_column("product_types", "weight", "string")


def test_added_column_does_not_expose_values_from_wider_table(spark, make_warehouse):
    warehouse = make_warehouse()
    admitted_df = feed(spark, "admitted_lines", [(1, 70, 5)])
    warehouse.append("admitted_lines", admitted_df, also_to="order_lines")
    warehouse.add_column("order_lines", "batch_id", "bigint")
    assert collect_sorted_rows(warehouse["order_lines"], "order_num", "batch_id") == [
        (5, None)
    ]


def test_route_writes_each_row_to_one_table(spark, make_warehouse):
    warehouse = make_warehouse()
    targets = {"high": "price_list_high", "low": "price_list_low"}
    for stock_num in (1, 2):
        df = make_df(spark, [(stock_num, "low")], stock_num="bigint", tier="string")
        warehouse.route(df, "tier", targets)
    routed_df = warehouse.routed("tier", targets)
    assert collect_sorted_rows(routed_df, "stock_num", "tier") == [
        (1, "low"),
        (2, "low"),
    ]
    with pytest.raises(Exception, match="tier must be one of"):
        warehouse.route(
            make_df(spark, [(3,)], stock_num="bigint", tier="string"), "tier", targets
        )


def test_append_rejects_disallowed_code(spark, make_warehouse):
    warehouse = make_warehouse()
    with pytest.raises(Exception, match="operation must be one of"):
        warehouse.append("customer_audit", feed(spark, "customer_audit", [(1, 1, "D")]))
    assert warehouse.latest().version == 0


def test_scratch_block_materializes_to_checkpoint_dir_and_cleans_up(spark, tmp_path):
    (tmp_path / "other_file").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_block(
            spark
        ):
            (materialized_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3))
            )
            assert Path(urlparse(materialized_df.inputFiles()[0]).path).is_relative_to(
                tmp_path
            )
            assert materialized_df.agg(F.sum("id")).first()[0] == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other_file"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
