import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.functions import (int_div, missing_as_null, month_label, padded_weekday, parse_short_date, pct, ratio,
                               strip_units, weekday_name)
from bizlens.plans import ledger


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 200), (-1, 200), (5, 1000), (200, 201), (2, 3), (7, 0), (None, 3)]
    got = _one(spark, ratio("a", "b", 2), "a long, b long", rows)
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.01"), Decimal("1.00"), Decimal("0.67"), None, None]


def test_ratio_keeps_precision_for_large_sums(spark):
    big = 9_000_000_000_000_000_000
    got = _one(spark, ratio("a", "b", 4), "a long, b long", [(big, 3), (big + 1, 2)])
    assert got == [Decimal("3000000000000000000.0000"), Decimal("4500000000000000000.5000")]


def test_ratio_of_two_place_decimals(spark):
    got = _one(spark, ratio(F.col("a"), F.col("b"), 2, num_scale=2), "a decimal(20,2), b long",
               [(Decimal("50.83"), 3), (Decimal("0.01"), 2)])
    assert got == [Decimal("16.94"), Decimal("0.01")]


def test_pct(spark):
    got = _one(spark, pct("a", "b"), "a long, b long", [(1, 3), (2, 3), (1, 8), (0, 5), (3, 0)])
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00"), None]


def test_int_div_truncates_toward_zero(spark):
    got = _one(spark, int_div("a", "b"), "a long, b long", [(7, 2), (-7, 2), (7, -2), (1, 0)])
    assert got == [3, -3, -3, None]


def test_missing_spellings(spark):
    rows = [(None,), ("",), ("null",), ("NULL",), ("Null",), (" null",), ("4, 5",), ("0",)]
    assert _one(spark, missing_as_null("s"), "s string", rows) == [None, None, None, None, None, " null", "4, 5",
                                                                     "0"]
    assert _one(spark, missing_as_null("s", empty_is_missing=False), "s string", rows)[:2] == [None, ""]


def test_strip_units(spark):
    rows = [("13.4km",), ("8 km",), ("12",), ("5.5KM",), ("25 minutes",), ("25mins",), ("1 minute",),
            ("40 Minutes",), ("null",), ("",), ("km",), (None,)]
    assert _one(spark, strip_units("s"), "s string", rows) == [13.4, 8.0, 12.0, 5.5, 25.0, 25.0, 1.0, 40.0, None,
                                                                 None, None, None]


def test_short_dates(spark):
    rows = [("3/5/21",), ("03/05/21",), ("28/12/20",), ("31/1/69",), ("1/1/70",), ("29/2/96",), (None,)]
    got = _one(spark, parse_short_date("s"), "s string", rows)
    assert got == [dt.date(2021, 5, 3), dt.date(2021, 5, 3), dt.date(2020, 12, 28), dt.date(2069, 1, 31),
                   dt.date(1970, 1, 1), dt.date(1996, 2, 29), None]


@pytest.mark.parametrize("bad", ["2021-05-03", "3/5/2021", "32/1/21", "3-5-21", "003/5/21"])
def test_short_date_errors(spark, bad):
    with pytest.raises(Exception):
        _one(spark, parse_short_date("s"), "s string", [(bad,)])


def test_calendar_labels(spark):
    rows = [(dt.date(2020, 1, 6),), (dt.date(2021, 12, 31),)]
    assert _one(spark, month_label("d"), "d date", rows) == ["2020-01-01", "2021-12-01"]
    assert _one(spark, weekday_name("d"), "d date", rows) == ["Monday", "Friday"]
    assert _one(spark, padded_weekday("d"), "d date", rows) == ["monday   ", "friday   "]


def test_growth_needs_a_positive_previous_balance(spark):
    """Made-up ledgers: growth from zero, from a negative balance, by exactly 5%
    and by just over 5%; only the last qualifies."""
    d = dt.date
    rows = [(1, d(2020, 1, 5), "purchase", 0), (1, d(2020, 2, 5), "deposit", 500),
            (2, d(2020, 1, 5), "withdrawal", 100), (2, d(2020, 2, 5), "deposit", 500),
            (3, d(2020, 1, 5), "deposit", 100), (3, d(2020, 2, 5), "deposit", 5),
            (4, d(2020, 1, 5), "deposit", 100), (4, d(2020, 3, 5), "deposit", 6)]
    t = {"customer_transactions": spark.createDataFrame(
        rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")}
    assert ledger.growth_share(spark, t).first()[0] == Decimal("25.0000")


def test_ratio_matches_decimal_half_up(spark):
    """Random numerators and divisors, both signs, up to 18 digits."""
    from decimal import ROUND_HALF_UP, localcontext

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(-10**18, 10**18), st.integers(-10**12, 10**12).filter(bool)),
                     min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None)
    @given(pairs, st.integers(0, 4))
    def check(rows, scale):
        got = _one(spark, ratio("a", "b", scale), "a long, b long", rows)
        quantum = Decimal(1).scaleb(-scale)
        with localcontext() as ctx:
            ctx.prec = 80
            want = [(Decimal(a) / Decimal(b)).quantize(quantum, rounding=ROUND_HALF_UP) for a, b in rows]
        assert got == want

    check()
