import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bizlens.plans import ledger
from tests.compare import assert_same

CASES = [
    (ledger.type_summary, ledger.TYPE_SUMMARY_SQL),
    (ledger.deposit_profile, ledger.DEPOSIT_PROFILE_SQL),
    (ledger.active_customers, ledger.ACTIVE_CUSTOMERS_SQL),
    (ledger.monthly_closing, ledger.MONTHLY_CLOSING_SQL),
    (ledger.growth_share, ledger.GROWTH_SHARE_SQL),
    (ledger.running_balance, ledger.RUNNING_BALANCE_SQL),
    (ledger.month_end_balance, ledger.MONTH_END_BALANCE_SQL),
    (ledger.balance_stats, ledger.BALANCE_STATS_SQL),
    (ledger.balance_stats_daily, ledger.BALANCE_STATS_DAILY_SQL),
    (ledger.monthly_closing_filled, ledger.MONTHLY_CLOSING_FILLED_SQL),
    (ledger.month_end_balance_filled, ledger.MONTH_END_BALANCE_FILLED_SQL),
    (ledger.prev_month_balance, ledger.PREV_MONTH_BALANCE_SQL),
    (ledger.rolling_30day_avg_balance, ledger.ROLLING_30DAY_AVG_BALANCE_SQL),
    (ledger.running_balance_per_txn, ledger.RUNNING_BALANCE_PER_TXN_SQL),
    (ledger.overdraft_periods, ledger.OVERDRAFT_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _d(m, d):
    return dt.date(2020, m, d)


@pytest.fixture
def two_customers(spark):
    # Two customers' transactions, made up for the test.
    rows = [(7, _d(1, 4), "deposit", 120), (7, _d(1, 5), "deposit", 80), (7, _d(1, 20), "withdrawal", 50),
            (7, _d(2, 11), "purchase", 20), (8, _d(2, 1), "deposit", 100), (8, _d(3, 2), "deposit", 50),
            (8, _d(3, 9), "purchase", 35)]
    return {"customer_transactions": spark.createDataFrame(
        rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")}


def _rows(df):
    return sorted(tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in df.collect())


def test_known_answers(spark, two_customers):
    t = two_customers
    assert _rows(ledger.type_summary(spark, t)) == [("deposit", 4, 350), ("purchase", 2, 55), ("withdrawal", 1, 50)]
    assert _rows(ledger.deposit_profile(spark, t)) == [(2.0, 175.0)]
    # only customer 7 in January has two deposits and a debit
    assert [r[-1] for r in _rows(ledger.active_customers(spark, t))] == [1]
    closing = _rows(ledger.monthly_closing(spark, t))
    assert [(r[0], r[1], r[3]) for r in closing] == [(7, "2020-01-01", 150), (7, "2020-02-01", 130),
                                                     (8, "2020-02-01", 100), (8, "2020-03-01", 115)]
    assert _rows(ledger.growth_share(spark, t)) == [(50.0,)]
    assert [r[3] for r in _rows(ledger.running_balance(spark, t))] == [120, 200, 150, 130, 100, 150, 115]
    assert _rows(ledger.balance_stats(spark, t)) == [(7, 130, 140.0, 150), (8, 100, 107.5, 115)]


def test_unknown_and_null_types(spark):
    """Made-up rows with unknown and NULL types (debits by default, nothing
    under the strict rule) and NULL amounts (add nothing)."""
    rows = [(1, _d(1, 1), "deposit", 100), (1, _d(1, 2), "transfer", 30), (1, _d(1, 3), None, 20),
            (1, _d(2, 1), "deposit", None), (1, _d(4, 1), "withdrawal", 0)]
    t = {"customer_transactions": spark.createDataFrame(
        rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")}
    closing = _rows(ledger.monthly_closing(spark, t))
    assert closing == [(1, "2020-01-01", 100, 100), (1, "2020-02-01", None, 100), (1, "2020-04-01", 0, 100)]
    eom = _rows(ledger.month_end_balance(spark, t))
    assert [r[2] for r in eom] == [50, 50, 50]
    filled = _rows(ledger.month_end_balance_filled(spark, t))
    assert [(r[1].month, r[2]) for r in filled] == [(1, 50), (2, 50), (3, 50), (4, 50)]
    prev = _rows(ledger.prev_month_balance(spark, t))
    assert [(r[1].month, r[2]) for r in prev] == [(1, 0), (2, 50), (3, 50), (4, 50), (5, 50)]
    summary = [tuple(r) for r in ledger.type_summary(spark, t).collect()]
    assert (None, 0, 20) in summary


def test_allocation_options(spark, two_customers):
    out = {r["month_start"].month: r for r in ledger.allocation_by_option(spark, two_customers).collect()}
    assert sorted(out) == [1, 2, 3]
    # option 1 in March: end-of-February balances 130 and 100
    assert out[3]["option_1_prev_month_end"] == 230
    # option 3 in January: customer 7's highest end-of-day balance
    assert out[1]["option_3_real_time"] == 200
    assert out[1]["option_1_prev_month_end"] == 0


def test_allocation_options_write_months_out_in_one_step(spark, two_customers):
    plan = ledger.allocation_by_option(spark, two_customers)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Generate explode(sequence(") == 1 and "lambda" not in plan


def _options_by_days(spark, data, days=30):
    """Brute force: the three options read off the full day-by-day balances."""
    from pyspark.sql import functions as F
    daily = ledger.rolling_30day_avg_balance(spark, data, days)
    month = F.trunc("balance_date", "month")
    peak = daily.groupBy("customer_id", month.alias("month_start")).agg(F.max("eod_balance").alias("o3"))
    ends = daily.where(F.col("balance_date") == F.last_day("balance_date")).select(
        "customer_id", F.add_months(month, 1).alias("month_start"), F.col("eod_balance").alias("o1"),
        F.col("avg_30d").alias("o2"))
    joined = peak.join(ends, ["customer_id", "month_start"], "left")
    zero = F.lit(0)
    return joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.greatest(F.coalesce("o1", zero), zero)).alias("option_1_prev_month_end"),
        F.sum(F.greatest(F.coalesce("o2", zero), zero)).cast("decimal(38,4)").alias("option_2_rolling_avg"),
        F.sum(F.greatest("o3", zero)).alias("option_3_real_time"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_allocation_options_match_day_by_day(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fast = sorted(tuple(r) for r in ledger.allocation_by_option(spark, data_dir).collect())
    slow = sorted(tuple(r) for r in _options_by_days(spark, data_dir).collect())
    assert fast == slow


@pytest.mark.parametrize("days", [1, 3, 30])
def test_rolling_mean_sorts_no_calendar_days(spark, days):
    """Transactions made up for the test: busy weeks, long gaps and a customer with one day."""
    first = dt.date(2020, 1, 1)
    active = {1: [0, 1, 2, 3, 5, 8, 40, 41, 71, 72, 150], 2: [10, 39, 40, 41, 69, 70], 3: [90], 4: list(range(60, 120))}
    rows = [(c, first + dt.timedelta(days=n), "deposit" if n % 3 else "purchase", 7 * n + c) for c, ns in active.items() for n in ns]
    txns = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    means = ledger.rolling_30day_avg_balance(spark, {"customer_transactions": txns}, days)
    expected = []
    for c, ns in active.items():
        balances = []
        for n in range(ns[0], 151):
            moved = (7 * n + c) * (1 if n % 3 else -1) if n in ns else 0
            balances.append((balances[-1] if balances else 0) + moved)
            last = balances[-days:]
            mean = (Decimal(sum(last)) / len(last)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            expected.append((c, first + dt.timedelta(days=n), balances[-1], mean))
    assert sorted(map(tuple, means.collect())) == expected
    # in the plan, printed from its last step down, the days are written out before any sort is met
    plan = means._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate posexplode(sequence(") < plan.index("Window")


def test_overdrafts_by_hand(spark):
    """Made up for the test: back to zero for a day, deeper within a period, and one that is still open."""
    rows = [(1, _d(1, 2), "purchase", 5), (1, _d(1, 4), "purchase", 5), (1, _d(1, 6), "deposit", 10), (1, _d(1, 7), None, 1),
            (1, _d(1, 9), "deposit", 3), (2, _d(1, 5), "deposit", 5), (2, _d(1, 5), "purchase", 9), (2, _d(1, 6), "deposit", None),
            (3, _d(1, 1), "purchase", 2), (3, _d(1, 1), "deposit", 2)]
    txns = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    assert sorted(map(tuple, ledger.overdraft_periods(spark, {"customer_transactions": txns}).collect())) == [
        (1, _d(1, 2), _d(1, 5), 4, -10, False), (1, _d(1, 7), _d(1, 8), 2, -1, False), (2, _d(1, 5), _d(1, 9), 5, -4, True)]
