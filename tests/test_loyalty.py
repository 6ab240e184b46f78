import datetime as dt

import pytest

from bizlens.plans import loyalty
from tests.compare import assert_same

CASES = [
    (loyalty.customer_spend, loyalty.CUSTOMER_SPEND_SQL),
    (loyalty.visit_days, loyalty.VISIT_DAYS_SQL),
    (loyalty.first_purchase, loyalty.FIRST_PURCHASE_SQL),
    (loyalty.top_product, loyalty.TOP_PRODUCT_SQL),
    (loyalty.favorite_product, loyalty.FAVORITE_PRODUCT_SQL),
    (loyalty.first_after_join, loyalty.FIRST_AFTER_JOIN_SQL),
    (loyalty.last_before_join, loyalty.LAST_BEFORE_JOIN_SQL),
    (loyalty.last_before_join_one, loyalty.LAST_BEFORE_JOIN_ONE_SQL),
    (loyalty.pre_join_spend, loyalty.PRE_JOIN_SPEND_SQL),
    (loyalty.points, loyalty.POINTS_SQL),
    (loyalty.promo_points, loyalty.PROMO_POINTS_SQL),
    (loyalty.promo_window_points, loyalty.PROMO_WINDOW_POINTS_SQL),
    (loyalty.member_flags, loyalty.MEMBER_FLAGS_SQL),
    (loyalty.member_ranking, loyalty.MEMBER_RANKING_SQL),
    (loyalty.bought_together, loyalty.BOUGHT_TOGETHER_SQL),
    (loyalty.customer_scores, loyalty.CUSTOMER_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _d(day, month=1):
    return dt.date(2021, month, day)


@pytest.fixture
def small_diner(spark):
    """Two members and a guest, made up for the test: repeated items on one day,
    a purchase on the day of joining, one exactly a week later and one after the promotion."""
    menu = spark.createDataFrame([(1, "sushi", 8), (2, "udon", 11), (3, "mochi", 5)],
                                 "product_id bigint, product_name string, price int")
    rows = [("K1", _d(3), 2), ("K1", _d(3), 3), ("K1", _d(9), 3), ("K1", _d(9), 3), ("K1", _d(12), 1),
            ("K1", _d(15), 2), ("K1", _d(19), 3), ("K1", _d(2, 2), 1),
            ("K2", _d(5), 1), ("K2", _d(18), 2), ("K2", _d(18), 2), ("K2", _d(25), 1),
            ("K3", _d(6), 3), ("K3", _d(6), 3), ("K3", _d(8), 2), ("K3", _d(8), 1)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id bigint")
    members = spark.createDataFrame([("K1", _d(12)), ("K2", _d(20)), ("K2", _d(20))],
                                    "customer_id string, join_date date")
    return {"purchases": purchases, "menu": menu, "members": members}


def _as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def _sorted(df, columns=None):
    return sorted(tuple(r)[:columns] for r in df.collect())


def test_known_answers(spark, small_diner):
    assert _as_dict(loyalty.customer_spend(spark, small_diner)) == {"K1": 58, "K2": 38, "K3": 29}
    assert _as_dict(loyalty.visit_days(spark, small_diner)) == {"K1": 6, "K2": 3, "K3": 2}
    assert _sorted(loyalty.first_purchase(spark, small_diner)) == [
        ("K1", "mochi"), ("K1", "udon"), ("K2", "sushi"), ("K3", "mochi"), ("K3", "mochi")]
    assert _sorted(loyalty.favorite_product(spark, small_diner)) == [
        ("K1", "mochi", 4), ("K2", "sushi", 2), ("K2", "udon", 2), ("K3", "mochi", 2)]
    assert _sorted(loyalty.first_after_join(spark, small_diner), 2) == [("K1", "udon"), ("K2", "sushi")]
    assert _sorted(loyalty.last_before_join(spark, small_diner), 2) == [
        ("K1", "mochi"), ("K1", "mochi"), ("K2", "udon"), ("K2", "udon")]
    assert _sorted(loyalty.last_before_join_one(spark, small_diner), 2) == [("K1", "mochi"), ("K2", "udon")]
    assert _sorted(loyalty.pre_join_spend(spark, small_diner)) == [("K1", 4, 26), ("K2", 3, 30)]
    # K1: 42 spent on other items, 16 on sushi, which counts double
    assert _as_dict(loyalty.points(spark, small_diner)) == {"K1": 740, "K2": 540, "K3": 370}
    # K1's mochi on the eighth day is outside the double week but inside the eight-day window
    assert _as_dict(loyalty.promo_points(spark, small_diner)) == {"K1": 430, "K2": 160}
    assert _as_dict(loyalty.promo_window_points(spark, small_diner)) == {"K1": 480, "K2": 160}


def test_top_k_ties_by_name(spark, small_diner):
    out = [tuple(r) for r in loyalty.top_product(spark, small_diner, k=3).collect()]
    assert out == [("mochi", 6), ("sushi", 5), ("udon", 5)]


def test_member_ranking_by_hand(spark, small_diner):
    rows = sorted((r["customer_id"], r["order_date"], r["member"], r["ranking"])
                  for r in loyalty.member_ranking(spark, small_diner).collect())
    assert [r[2:] for r in rows if r[0] == "K1"] == [("N", None)] * 4 + [("Y", 1), ("Y", 2), ("Y", 3), ("Y", 4)]
    assert all(r[2:] == ("N", None) for r in rows if r[0] == "K3")


def test_bought_together_by_hand(spark):
    day = dt.date(2021, 1, 1)
    rows = [("A", day, 1), ("A", day, 1), ("A", day, 2), ("a", day, 2), ("a", day, 3), ("A", dt.date(2021, 1, 2), 1), ("B", day, 99)]
    tables = {"purchases": spark.createDataFrame(rows, "customer_id string, order_date date, product_id bigint"),
              "menu": spark.createDataFrame([(1, "tea", 2), (2, "soup", 3), (3, "pie", 4)], "product_id bigint, product_name string, price int")}
    got = sorted((r[0], r[1], r[2], r[3], r[4], float(r[5])) for r in loyalty.bought_together(spark, tables).collect())
    assert got == [(1, "tea", 2, "soup", 1, 0.75), (2, "soup", 3, "pie", 1, 1.5)]


def test_scores_in_wide_value_ranges(spark):
    """Spend from 1 to far beyond one range of values, with ties."""
    prices = [1, 1, 5, 70_000, 70_000, 70_001, 200_000, 1_000_000, 1_000_000, 2_000_000, 2_000_000]
    tables = {"purchases": spark.createDataFrame([(f"D{k}", dt.date(2021, 1, 1 + k), k) for k in range(len(prices))],
                                                 "customer_id string, order_date date, product_id bigint"),
              "menu": spark.createDataFrame([(k, "x", p) for k, p in enumerate(prices)], "product_id bigint, product_name string, price int")}
    got = {r["customer_id"]: (r["recency_score"], r["frequency_score"], r["spend_score"]) for r in loyalty.customer_scores(spark, tables).collect()}
    n = len(prices)
    assert got == {f"D{k}": (1 + 5 * k // n, 1, 1 + 5 * sum(q < p for q in prices) // n) for k, p in enumerate(prices)}
