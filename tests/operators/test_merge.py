from pyspark.sql import functions as F

from orderloom.operators import merge
from tests.support import make_df, collect_sorted_rows


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, key="int", value="int")


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    source_df = make_key_value_df(spark, (None, 7), (1, None), (3, 30))
    upserted_df = merge.upsert(
        make_key_value_df(spark, (None, 0), (1, 10), (2, 20)), source_df, ["key"]
    )
    assert collect_sorted_rows(upserted_df) == [(None, 7), (1, None), (2, 20), (3, 30)]
    assert collect_sorted_rows(
        merge.upsert(upserted_df, source_df, ["key"])
    ) == collect_sorted_rows(upserted_df)


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_key_value_df(spark, (1, 10), (2, None), (3, 0))
    swapped_df = merge.update_where(
        df, F.col("value") > 0, key=F.col("value"), value=F.col("key")
    )
    assert collect_sorted_rows(swapped_df) == [(2, None), (3, 0), (10, 1)]


def test_replace_where_keeps_rows_whose_condition_is_null(spark):
    target_df = make_key_value_df(spark, (None, 0), (1, 10), (2, 20))
    replaced_df = merge.replace_where(
        target_df, F.col("key") > 1, make_key_value_df(spark, (5, 50))
    )
    assert collect_sorted_rows(replaced_df) == [(None, 0), (1, 10), (5, 50)]


def test_apply_defaults_fills_only_missing_columns(spark):
    filled_df = merge.apply_defaults(
        make_key_value_df(spark, (1, None)), {"value": F.lit(5), "flag": F.lit("A")}
    )
    assert collect_sorted_rows(filled_df) == [(1, None, "A")]


def test_conform_to_schema_matches_columns_by_name(spark):
    conformed_df = merge.conform_to_schema(
        make_key_value_df(spark, (1, 10)), {"value": "bigint", "note": "string"}
    )
    assert conformed_df.dtypes == [("value", "bigint"), ("note", "string")]
    assert collect_sorted_rows(conformed_df) == [(10, None)]


def test_deduplicate_by_key_keeps_whole_rows(spark):
    rows = [(1, None, 4), (1, 2, 9), (1, 3, None), (1, 3, None), (None, 1, 1)]
    df = make_df(spark, rows, key="int", step="int", value="int")
    assert collect_sorted_rows(merge.deduplicate_by_key(df, ["key"], ["step"])) == [
        (None, 1, 1),
        (1, None, 4),
    ]
    latest_df = merge.deduplicate_by_key(df, ["key"], ["step"], last=True)
    assert collect_sorted_rows(latest_df) == [(None, 1, 1), (1, 3, None)]


def test_diff_snapshots_distinguishes_missing_rows_from_null_values(spark):
    before_df = make_key_value_df(
        spark, (1, None), (2, None), (3, None), (4, 4), (6, 6)
    )
    after_df = make_key_value_df(spark, (1, None), (2, 2), (4, None), (5, None), (6, 6))
    changes_df = merge.diff_snapshots(before_df, after_df, ["key"])
    assert collect_sorted_rows(changes_df) == [
        (2, "update", {"value": None}, {"value": 2}),
        (3, "delete", {"value": None}, None),
        (4, "update", {"value": 4}, {"value": None}),
        (5, "insert", None, {"value": None}),
    ]
