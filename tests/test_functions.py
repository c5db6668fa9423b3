"""Column functions: parsers, text normalisation and value rendering."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelwise.functions.parse import (
    parse_date,
    parse_decimal,
    parse_dmy_hm,
    parse_money_lenient,
    yes_flag,
)
from channelwise.functions.render import fixed2, py_str, with_py_float_repr
from channelwise.functions.text import canonical_key, strip_whitespace, title_case


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_day_first_timestamps(spark):
    values = [
        "1/5/2026 9:05",
        "01/05/2026 09:05",
        "31/02/2026 09:05",
        " 01/05/2026 09:05",
        "01/05/2026 09:05:00",
        "2026-05-01 09:05",
        "01/05/2026 24:00",
        "1/5/26 9:05",
        "not a date",
        "",
        None,
    ]
    got = [r[0] for r in _one_col(spark, values).select(parse_dmy_hm("v")).collect()]
    assert got[:2] == [dt.datetime(2026, 5, 1, 9, 5)] * 2
    assert got[2:] == [None] * 9


def test_dates_try_day_first_then_iso(spark):
    values = [" 1/5/2026 ", "2026-05-01", "01/05/2026", "2026-5-1", "31/04/2026", "TBC", "2026-05-01T09:00:00", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_date("v")).collect()]
    assert got == [dt.date(2026, 5, 1)] * 3 + [None] * 5


def test_plain_decimals_round_half_up_and_bound(spark):
    values = ["1.005", " 84.10 ", "-1.005", "5.", "+3", "99999999.994", "99999999.995", "100000000", "$5", "1e3", ".5", "", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_decimal("v")).collect()]
    D = decimal.Decimal
    assert got == [D("1.01"), D("84.10"), D("-1.01"), D("5.00"), D("3.00"), D("99999999.99")] + [None] * 7


def test_lenient_money_keeps_digits_points_and_minus(spark):
    values = ["$1,234.50", "(5.00)", "USD 45.00", "1.234,56", "1e3", "N/A", "", "-", "--5", "-12.3", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_money_lenient("v")).collect()]
    assert got == [1234.5, 5.0, 45.0, 1.23456, 13.0, None, None, None, None, -12.3, None]


def test_yes_flag(spark):
    values = ["Yes", " yes ", "YES", "Y", "TRUE", "No", "", None]
    got = [r[0] for r in _one_col(spark, values).select(yes_flag("v")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0]


def test_strip_and_title_case_follow_python(spark):
    values = ["gOOGLE_ads x3d", "\t Meta\xa0Ads 　", "café-crème", "ÉCOLE_école", "\x1cEmail\x1f", "", None]
    rows = _one_col(spark, values).select(strip_whitespace("v").alias("s"), title_case(strip_whitespace("v")).alias("t")).collect()
    for v, r in zip(values, rows):
        if v is None:
            assert r.s is None and r.t is None
        else:
            assert r.s == v.strip()
            assert r.t == v.strip().title()


def test_channel_keys(spark):
    df = _one_col(spark, [" google_ads ", "META ADS", "\tEmail"])
    plain = [r[0] for r in df.select(canonical_key("v")).collect()]
    folded = [r[0] for r in df.select(canonical_key("v", underscores_as_spaces=True)).collect()]
    assert plain == ["GOOGLE_ADS", "META ADS", "\tEMAIL"]
    assert folded == ["GOOGLE ADS", "META ADS", "\tEMAIL"]


def test_python_style_text_and_statistics(spark):
    df = spark.createDataFrame([(None, 0.125), ("x", 75.5449)], "s string, d double")
    rows = df.select(py_str("s"), fixed2("d")).collect()
    assert [tuple(r) for r in rows] == [("None", "0.13"), ("x", "75.54")]


def test_float_rendering_edge_values(spark):
    values = [0.0, -0.0, 84.1, 1234.5, 123456789.0, 964566471.0, 1e16, 1.5e16, 1e-5, 0.0001, -23.1,
              8.41e21, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, float("inf"), float("-inf"), None]
    df = with_py_float_repr(_one_col(spark, values, "double"), "v", "r")
    got = [r.r for r in df.collect()]
    assert got == [None if v is None else repr(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=60))
def test_float_rendering_matches_repr(spark, values):
    df = with_py_float_repr(_one_col(spark, values, "double"), "v", "r")
    assert [r.r for r in df.collect()] == [repr(v) for v in values]


def test_float_rendering_only_where_asked(spark):
    df = _one_col(spark, [1.5, -2.0], "double")
    out = with_py_float_repr(df, "v", "r", F.col("v") < 0)
    assert [r.r for r in out.collect()] == [None, "-2.0"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé_ -3\tÉ\u00a0xǆ")), max_size=12), min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    got = [r[0] for r in _one_col(spark, values).select(title_case("v")).collect()]
    assert got == [v.title() for v in values]


def test_values_with_a_line_break_do_not_parse(spark):
    row = spark.range(1).select(
        parse_dmy_hm(F.lit("1/5/2026 9:05\n")), parse_date(F.lit("2026-05-01\n")),
        parse_date(F.lit("1/5/2026\r")), parse_decimal(F.lit("12.50\n")), parse_decimal(F.lit("12.50 ")).cast("string"))
    assert list(row.first()) == [None, None, None, None, "12.50"]
