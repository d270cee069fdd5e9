import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.operators import admission, constraints
from tests.support import make_df, collect_sorted_rows


def test_null_key_violation_takes_precedence_over_duplicate_key(spark):
    df = make_df(
        spark,
        [(1, 1), (1, 2), (1, 2), (None, 1), (None, 1), (2, None)],
        a="int",
        b="int",
    )
    assert collect_sorted_rows(constraints.key_violations(df, ["a", "b"])) == [
        (None, 1, "null_key", 2),
        (1, 2, "duplicate_key", 2),
        (2, None, "null_key", 1),
    ]


def test_size_check_counts_code_points_and_ignores_trailing_spaces(spark):
    rows = [
        (1, "ab   ", 9),
        (2, "🙂🙂", None),
        (3, "ab\t", 10),
        (4, " ab", -9),
        (5, None, -10),
    ]
    df = make_df(spark, rows, id="int", text="string", number="int")
    assert collect_sorted_rows(
        constraints.find_size_violations(df, ["id"], {"text": 2}, {"number": (-9, 9)})
    ) == [
        (3, "number", 10),
        (3, "text", 3),
        (4, "text", 3),
        (5, "number", -10),
    ]


def test_enforce_allowed_values_accepts_nulls_and_unnormalized_codes(spark):
    allowed = {"code": ("I", "M")}
    valid_df = make_df(spark, [(None,), ("I",), ("m ",)], code="string")
    assert collect_sorted_rows(
        constraints.enforce_allowed_values(valid_df, allowed)
    ) == collect_sorted_rows(valid_df)
    with pytest.raises(PySparkException, match="code must be one of .* not X"):
        constraints.enforce_allowed_values(
            make_df(spark, [("X",)], code="string"), allowed
        ).collect()


def test_validate_rows_rejects_with_first_failed_rule(spark):
    df = make_df(spark, [(None,), (1,), (7,), (20,)], n="int")
    result = admission.validate_rows(
        df, {"huge": F.col("n") > 9, "large": F.col("n") > 5}
    )
    assert collect_sorted_rows(result.accepted) == [(None,), (1,)]
    assert collect_sorted_rows(result.refused) == [(7, "large"), (20, "huge")]


def test_validate_groups_rejects_only_groups_with_violations(spark):
    df = make_df(
        spark, [("a", 1), ("a", -1), ("a", -2), ("b", 1)], unit="string", n="int"
    )
    result = admission.validate_groups(df, df.filter(F.col("n") < 0), ["unit"])
    assert collect_sorted_rows(result.accepted) == [("b", 1)]
    assert collect_sorted_rows(result.refused) == [("a", -2), ("a", -1), ("a", 1)]


def test_rejection_error_reports_total_count_and_first_violations(spark):
    violations_df = make_df(spark, [("c",), ("a",), ("b",)], message="string")
    assert (
        str(admission.build_rejection_error(violations_df, named=2))
        == "3 violation(s): a; b"
    )
    assert admission.build_rejection_error(violations_df.limit(0)) is None
