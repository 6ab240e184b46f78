import datetime as dt

import pytest

from bizlens.plans import subscription as sub
from tests.compare import assert_same

CASES = [
    (sub.journeys, sub.JOURNEYS_SQL),
    (sub.customer_count, sub.CUSTOMER_COUNT_SQL),
    (sub.trials_by_month, sub.TRIALS_BY_MONTH_SQL),
    (sub.trials_by_month_calendar, sub.TRIALS_BY_MONTH_CALENDAR_SQL),
    (sub.starts_after, sub.STARTS_AFTER_SQL),
    (sub.churn_rate, sub.CHURN_RATE_SQL),
    (sub.churn_rate_rounded, sub.CHURN_RATE_ROUNDED_SQL),
    (sub.trial_churn, sub.TRIAL_CHURN_SQL),
    (sub.trial_churn_rounded, sub.TRIAL_CHURN_ROUNDED_SQL),
    (sub.post_trial_mix, sub.POST_TRIAL_MIX_SQL),
    (sub.snapshot, sub.SNAPSHOT_SQL),
    (sub.snapshot_as_of_base, sub.SNAPSHOT_AS_OF_BASE_SQL),
    (sub.upgrades, sub.UPGRADES_SQL),
    (sub.days_to_convert, sub.DAYS_TO_CONVERT_SQL),
    (sub.conversion_histogram, sub.CONVERSION_HISTOGRAM_SQL),
    (sub.conversion_histogram_from_trial, sub.CONVERSION_HISTOGRAM_FROM_TRIAL_SQL),
    (sub.downgrades, sub.DOWNGRADES_SQL),
    (sub.downgrades_by_event_date, sub.DOWNGRADES_BY_EVENT_DATE_SQL),
    (sub.cohort_retention, sub.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_count_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = sub.customer_count(spark, data_dir).first()[0]
    approx = sub.customer_count_approx(spark, data_dir).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def _d(y, m, d):
    return dt.date(y, m, d)


@pytest.fixture
def four_customers(spark):
    """Four histories made up for the test, plus a repeated row and an unknown plan."""
    plans = spark.createDataFrame(
        [(0, "trial", 0.0), (1, "basic monthly", 9.9), (2, "pro monthly", 19.9), (3, "pro annual", 199.0),
         (4, "churn", None)], "plan_id bigint, plan_name string, price double")
    rows = [(5, 0, _d(2020, 2, 3)), (5, 1, _d(2020, 2, 10)), (5, 3, _d(2020, 5, 10)), (5, 3, _d(2020, 5, 10)),
            (6, 0, _d(2020, 2, 20)), (6, 4, _d(2020, 2, 27)),
            (7, 0, _d(2020, 7, 1)), (7, 2, _d(2020, 7, 8)), (7, 1, _d(2020, 10, 1)), (7, 7, _d(2020, 11, 1)),
            (8, 0, _d(2020, 12, 28)), (8, 2, _d(2021, 1, 4))]
    subs = spark.createDataFrame(rows, "customer_id bigint, plan_id bigint, start_date date")
    return {"plans": plans, "subscriptions": subs}


def _rows(df):
    return sorted(tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in df.collect())


def test_known_answers(spark, four_customers):
    t = four_customers
    assert _rows(sub.customer_count(spark, t)) == [(4,)]
    assert _rows(sub.trials_by_month(spark, t)) == [(2, 2), (7, 1), (12, 1)]
    assert _rows(sub.starts_after(spark, t)) == [(2, "pro monthly", 1)]
    assert _rows(sub.churn_rate(spark, t)) == [("churn", 1, 25.0)]
    assert _rows(sub.trial_churn(spark, t)) == [(0, 1, 25.0)]
    assert _rows(sub.post_trial_mix(spark, t)) == [(1, 1, 25.0), (2, 2, 50.0), (4, 1, 25.0)]
    assert _rows(sub.snapshot(spark, t)) == [(0, "trial", 1, 25.0), (1, "basic monthly", 1, 25.0),
                                             (3, "pro annual", 1, 25.0), (4, "churn", 1, 25.0)]
    assert _rows(sub.upgrades(spark, t)) == [(3, 1)]
    # customer 5 took the annual plan 97 days after the trial and 90 after the monthly plan
    assert _rows(sub.days_to_convert(spark, t)) == [(97.0,)]
    assert _rows(sub.conversion_histogram(spark, t)) == [(3, 1)]
    assert _rows(sub.conversion_histogram_from_trial(spark, t)) == [(3, 1)]
    assert _rows(sub.downgrades(spark, t)) == [(1,)]


def test_downgrade_year_tests_differ(spark, four_customers):
    """A premium-to-standard move that starts in one year and lands in the next."""
    extra = spark.createDataFrame([(20, 0, _d(2020, 12, 1)), (20, 2, _d(2020, 12, 8)), (20, 1, _d(2021, 1, 5))],
                                  "customer_id bigint, plan_id bigint, start_date date")
    t = dict(four_customers, subscriptions=four_customers["subscriptions"].unionByName(extra))
    assert _rows(sub.downgrades(spark, t)) == [(2,)]
    assert _rows(sub.downgrades_by_event_date(spark, t)) == [(1,)]
    assert _rows(sub.downgrades_by_event_date(spark, t, year=2021)) == [(1,)]


def test_pair_histogram_counts_every_pair(spark, four_customers):
    """Two trials and two annual entries of one customer give four pairs."""
    extra = spark.createDataFrame([(30, 0, _d(2020, 1, 1)), (30, 0, _d(2020, 3, 1)), (30, 3, _d(2020, 1, 20)),
                                   (30, 3, _d(2020, 5, 1))], "customer_id bigint, plan_id bigint, start_date date")
    t = {"plans": four_customers["plans"], "subscriptions": extra}
    # pairs: 19 days -> 0, 121 -> 4, -41 -> 0, 61 -> 2
    assert _rows(sub.conversion_histogram_from_trial(spark, t)) == [(0, 2), (2, 1), (4, 1)]
    assert _rows(sub.days_to_convert(spark, t)) == [(40.0,)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_jobs_match_brute_force(spark, four_customers, seed):
    """Random histories with several trials and annual entries per customer,
    same-day events and annual entries before trials."""
    import math
    import random

    rng = random.Random(seed)
    base = dt.date(2020, 1, 1)
    rows = set()
    for cust in range(1, 25):
        for _ in range(rng.randint(1, 6)):
            rows.add((cust, rng.choice([0, 0, 1, 3, 3, 4]), base + dt.timedelta(days=rng.randint(0, 400))))
    subs = spark.createDataFrame(sorted(rows), "customer_id bigint, plan_id bigint, start_date date")
    t = {"plans": four_customers["plans"], "subscriptions": subs}
    buckets, total, n = {}, 0, 0
    for c1, p1, d1 in rows:
        for c2, p2, d2 in rows:
            if c1 == c2 and p1 == 0 and p2 == 3:
                days = (d2 - d1).days
                b = max(math.ceil(days / 30) - 1, 0)
                buckets[b] = buckets.get(b, 0) + 1
                total, n = total + days, n + 1
    assert _rows(sub.conversion_histogram_from_trial(spark, t)) == sorted(buckets.items())
    from decimal import ROUND_HALF_UP, Decimal
    expected = None if n == 0 else float((Decimal(total) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert _rows(sub.days_to_convert(spark, t)) == [(expected,)]


def _payments_by_hand(rows, prices, year):
    """Straightforward day-by-day reading of the billing rules."""
    import calendar

    def add_months(d, n):
        m = d.month - 1 + n
        y, m = d.year + m // 12, m % 12 + 1
        return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))

    out = []
    by_customer = {}
    for c, p, d in sorted(set(rows)):
        if p in prices:
            by_customer.setdefault(c, []).append((d, p))
    for c, evs in by_customer.items():
        evs.sort()
        eff = []
        for i, (d, p) in enumerate(evs):
            e = d
            if i and evs[i - 1][1] == 2 and p == 3:
                k = 1
                while add_months(evs[i - 1][0], k) < d:
                    k += 1
                e = add_months(evs[i - 1][0], k)
            eff.append(e)
        for i, (d, p) in enumerate(evs):
            if not prices[p]:
                continue
            until = eff[i + 1] - dt.timedelta(days=1) if i + 1 < len(evs) else dt.date(year, 12, 31)
            step = 12 if p == 3 else 1
            k = 0
            while True:
                pay = add_months(eff[i], k * step)
                if pay > until or pay > dt.date(year, 12, 31):
                    break
                if pay.year == year:
                    amount = prices[p]
                    if (k == 0 and i and evs[i - 1][1] == 1 and evs[i - 1][0] < d
                            and prices[p] > prices[1]):
                        amount = prices[p] - prices[1]
                    out.append((c, p, pay, round(amount, 2)))
                k += 1
    return sorted(out)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_payments_match_hand_reading(spark, seed):
    import random

    rng = random.Random(seed)
    prices = {0: 0.0, 1: 9.9, 2: 19.9, 3: 199.0, 4: None}
    plans = spark.createDataFrame([(k, f"plan {k}", v) for k, v in prices.items()],
                                  "plan_id bigint, plan_name string, price double")
    rows = []
    for cust in range(1, 40):
        d = dt.date(2019, 11, 1) + dt.timedelta(days=rng.randint(0, 300))
        rows.append((cust, 0, d))
        plan = 0
        for _ in range(rng.randint(0, 4)):
            d = d + dt.timedelta(days=rng.choice([0, 7, 15, 31, 45, 120, 200]))
            plan = rng.choice([p for p in (1, 2, 3, 4) if p != plan])
            rows.append((cust, plan, d))
            if plan == 4:
                break
        if rng.random() < 0.2:
            rows.append(rows[-1])
    subs = spark.createDataFrame(rows, "customer_id bigint, plan_id bigint, start_date date")
    got = sorted((r["customer_id"], r["plan_id"], r["payment_date"], float(r["amount"]))
                 for r in sub.payments(spark, {"plans": plans, "subscriptions": subs}).collect())
    assert got == _payments_by_hand(rows, prices, 2020)


def test_monthly_revenue_adds_up_the_payments(spark, sf001):
    """A whole year's revenue is that year's payments; nothing is billed after the log's last day."""
    revenue = sub.monthly_revenue(spark, sf001).collect()
    for year in (2020, 2021):
        paid = {}
        for r in sub.payments(spark, sf001, year).collect():
            key = r["payment_date"].replace(day=1), r["plan_id"], r["plan_name"]
            n, total = paid.get(key, (0, 0))
            paid[key] = n + 1, total + r["amount"]
        assert {tuple(r[:3]): tuple(r[3:]) for r in revenue if r["month_start"].year == year} == paid


def test_monthly_revenue_stops_at_the_last_day(spark, four_customers):
    subs = spark.createDataFrame([(1, 1, _d(2021, 1, 10)), (1, 3, _d(2021, 3, 9)), (2, 0, _d(2021, 3, 10))],
                                 "customer_id bigint, plan_id bigint, start_date date")
    plans = spark.createDataFrame([(0, "trial", 0.0), (1, "standard", 10.0), (3, "yearly", 100.0)],
                                  "plan_id bigint, plan_name string, price double")
    rows = sub.monthly_revenue(spark, {"plans": plans, "subscriptions": subs}).collect()
    assert sorted((r[0], r[1], r[3], float(r[4])) for r in rows) == [
        (_d(2021, 1, 1), 1, 1, 10.0), (_d(2021, 2, 1), 1, 1, 10.0), (_d(2021, 3, 1), 3, 1, 90.0)]


def test_retention_by_hand(spark, four_customers):
    """Made up for the test: one returns after churn, one leaves on the day of joining, one plan is unknown."""
    rows = [(1, 0, _d(2020, 1, 30)), (1, 4, _d(2020, 2, 3)), (1, 1, _d(2020, 4, 1)), (2, 0, _d(2020, 1, 5)), (2, 4, _d(2020, 1, 5)),
            (3, 1, _d(2020, 3, 31)), (3, 1, _d(2020, 3, 31)), (4, 77, _d(2020, 6, 1)), (5, 77, _d(2020, 1, 1)), (5, 2, _d(2020, 3, 2))]
    subs = spark.createDataFrame(rows, "customer_id bigint, plan_id bigint, start_date date")
    got = sub.cohort_retention(spark, {"plans": four_customers["plans"], "subscriptions": subs}).collect()
    assert sorted((r[0].month, r[1].month, r[2], r[3], float(r[4])) for r in got) == [
        (1, 1, 2, 1, 50.0), (1, 2, 2, 0, 0.0), (1, 3, 2, 0, 0.0), (1, 4, 2, 1, 50.0), (3, 3, 2, 2, 100.0), (3, 4, 2, 2, 100.0)]
