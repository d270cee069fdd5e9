from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import money, rules, stamps, text
from orderloom.sources.tables import filter_by_maker_range, filter_by_makers
from tests.support import make_df, collect_rows, collect_sorted_rows, settings

PRICES = st.decimals("-9999.99", "9999.99", places=2)
RATES = st.decimals("-0.999", "9.999", places=3)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(cases=st.lists(st.tuples(PRICES, RATES), min_size=1, max_size=50))
@example(
    cases=[(Decimal("10.05"), Decimal("0.100")), (Decimal("-10.05"), Decimal("0.100"))]
)
def test_price_increase_rounds_half_away_from_zero(spark, cases):
    df = make_df(spark, cases, price="decimal(6,2)", rate="decimal(5,3)")
    result_df = df.select(money.apply_price_increase(F.col("price"), F.col("rate")))
    cent = Decimal("0.01")
    expected = [
        ((price * (1 + rate)).quantize(cent, ROUND_HALF_UP),) for price, rate in cases
    ]
    assert collect_rows(result_df) == expected


def test_price_overflow_check_uses_absolute_value(spark):
    prices_df = make_df(
        spark, [(None,), ("9999.99",), ("10000",), ("-10000",)], price="decimal(8,2)"
    )
    overflow_df = prices_df.select(money.exceeds_max_catalog_price(F.col("price")))
    assert collect_rows(overflow_df) == [(False,), (False,), (True,), (True,)]


def test_text_functions(spark):
    df = make_df(spark, [(" Éa1-B ", None)], text="string", number="bigint")
    result_df = df.select(
        text.normalize_code("text"),
        text.text_width("text"),
        text.normalize_text("text"),
        text.digits_only("text"),
        text.format_composite_key("number", "text"),
        text.concat_message("No. ", F.col("number")),
    )
    assert collect_rows(result_df) == [
        (" ÉA1-B", 6, "Éa1-b", "1", "null| Éa1-B ", None)
    ]


def test_in_range_bounds_are_inclusive_and_optional(spark):
    numbers_df = spark.range(5)
    assert collect_sorted_rows(numbers_df.filter(rules.in_range("id", 1, 3))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(numbers_df.filter(rules.in_range("id", None, 0))) == [
        (0,)
    ]
    assert collect_sorted_rows(numbers_df.filter(rules.in_range("id", 4, None))) == [
        (4,)
    ]


def test_explicit_timestamp_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result_df = spark.range(1).select(
            stamps.timestamp_ntz_or_now(dst_gap_timestamp)
        )
        assert collect_rows(result_df) == [(dst_gap_timestamp,)]


def test_line_cents_matches_decimal_multiplication(spark):
    cents_df = spark.range(-99_999_999, 100_000_000, 101).union(
        spark.range(99_990_000, 100_000_000)
    )
    lines_df = cents_df.select(
        F.lit(40_000).alias("quantity"),
        (F.col("id") * money.CENT).cast(money.LINE_PRICE_TYPE).alias("unit_price"),
    )
    expected_amount = F.col("quantity") * F.col("unit_price")
    assert lines_df.filter(
        ~money.cents_to_amount(money.line_cents()).eqNullSafe(expected_amount)
    ).isEmpty()


def test_pad_number_pads_without_truncating(spark):
    numbers_df = make_df(
        spark, [(7,), (-42,), (12345,), (2**40,), (None,)], number="bigint"
    )
    padded_rows = collect_rows(numbers_df.select(text.pad_number("number", 5)))
    assert padded_rows == [("7    ",), ("-42  ",), ("12345",), (str(2**40),), (None,)]


def test_parquet_pushdown_filters_match_unnormalized_codes(spark):
    raw_codes = [
        "hsk ",
        "HſK",
        "ßt",
        "ﬆ",
        "zéd",
        "",
        " ",
        "\t",
        "_a",
        "~",
        "Abcde",
        "n",
        None,
    ]
    raw_df = make_df(spark, [(code,) for code in raw_codes], manu_code="string")
    normalized_df = raw_df.select(text.normalize_code("manu_code").alias("manu_code"))
    for maker_codes in (["HSK", "SST"], ["ST", "ZÉD", "ABCDE"], [""], []):
        assert collect_sorted_rows(
            filter_by_makers(raw_df, maker_codes)
        ) == collect_sorted_rows(
            normalized_df[normalized_df.manu_code.isin(maker_codes)]
        )
    for bounds in [
        ("HSK", "NRG"),
        ("S", None),
        (None, "B"),
        ("", ""),
        ("Z", "~"),
        ("É", "É"),
    ]:
        expected = collect_sorted_rows(
            normalized_df.filter(rules.in_range("manu_code", *bounds))
        )
        assert collect_sorted_rows(filter_by_maker_range(raw_df, *bounds)) == expected
