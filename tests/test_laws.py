"""Relations that must hold between the answers of related jobs."""

from decimal import Decimal

import pytest

from bizlens.plans import delivery, ledger, loyalty, retail, subscription


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def _map(df, key=0, value=1):
    return {r[key]: r[value] for r in df.collect()}


def test_points_between_one_and_two_times_spend(spark, data):
    spend = _map(loyalty.customer_spend(spark, data))
    points = _map(loyalty.points(spark, data))
    assert spend.keys() == points.keys()
    for c, p in points.items():
        assert 10 * spend[c] <= p <= 20 * spend[c]


def test_visits_bounded_by_rows(spark, data):
    rows = _map(spark.read.parquet(f"{data}/purchases.parquet").groupBy("customer_id").count())
    for c, v in _map(loyalty.visit_days(spark, data)).items():
        assert 1 <= v <= rows[c]


def test_change_split_adds_up(spark, data):
    split = {r[0]: r[1] + r[2] for r in delivery.change_split(spark, data).collect()}
    delivered = _map(delivery.delivered_items(spark, data).groupBy("customer_id").count())
    assert split == delivered
    total = delivery.both_changes_total(spark, data).first()[0]
    assert total == sum(_map(delivery.both_changes(spark, data)).values())


@pytest.mark.parametrize("job,col", [(delivery.hourly_volume, "volume"), (delivery.weekday_volume, "volume"),
                                     (subscription.snapshot_as_of_base, "percentage"),
                                     (retail.segment_contribution, "retail_sales_contribution")],
                         ids=lambda x: getattr(x, "__name__", x))
def test_shares_sum_to_100(spark, data, job, col):
    values = [r[col] for r in job(spark, data).collect()]
    assert abs(sum(values) - Decimal(100)) <= Decimal("0.005") * len(values)


def test_weekday_orders_sum_to_order_count(spark, data):
    orders = delivery.order_count(spark, data).first()[0]
    assert sum(r["pizza_ct"] for r in delivery.weekday_volume_orders(spark, data).collect()) == orders


def test_last_running_balance_is_signed_total(spark, data):
    daily = ledger.running_balance(spark, data)
    last = {r[0]: r[1] for r in daily.groupBy("customer_id").agg({"txn_date": "max"}).collect()}
    final = {r["customer_id"]: r["running_balance"] for r in daily.collect()
             if r["txn_date"] == last[r["customer_id"]]}
    txns = spark.read.parquet(f"{data}/customer_transactions.parquet").collect()
    totals = {}
    for t in txns:
        if t["txn_amount"] is None:
            totals.setdefault(t["customer_id"], None)
            continue
        signed = t["txn_amount"] if t["txn_type"] == "deposit" else -t["txn_amount"]
        totals[t["customer_id"]] = (totals.get(t["customer_id"]) or 0) + signed
    assert final == totals


def test_filled_months_repeat_idle_balances(spark, data):
    rows = sorted(ledger.monthly_closing_filled(spark, data).collect())
    prev = {}
    for r in rows:
        if r["customer_id"] in prev and r["net_change"] == 0:
            assert r["closing_balance"] == prev[r["customer_id"]]
        prev[r["customer_id"]] = r["closing_balance"]


def test_monthly_region_sales_sum_to_region_sales(spark, data):
    monthly = retail.sales_by_region_monthly(spark, data).groupBy("region").sum("total_sales")
    assert _map(monthly) == _map(retail.sales_by_region(spark, data))


def test_exact_average_truncates_to_reported_average(spark, data):
    # The truncated average is the exact one without its fraction; rounding the
    # exact one to 2 places can carry it up to the next whole number (x.995 and up).
    exact = {(r[0], r[1]): r[2] for r in retail.avg_transaction_exact(spark, data).collect()}
    for r in retail.avg_transaction(spark, data).collect():
        e = exact[(r[0], r[1])]
        assert (e is None and r[2] is None) or r[2] <= e <= r[2] + 1


def test_trials_calendar_months_cover_month_numbers(spark, data):
    merged = _map(subscription.trials_by_month(spark, data))
    by_number = {}
    for r in subscription.trials_by_month_calendar(spark, data).collect():
        by_number[r[0].month] = by_number.get(r[0].month, 0) + r[1]
    for month, ct in merged.items():
        assert by_number[month] >= ct
