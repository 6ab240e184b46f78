import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from bizlens.plans import kitchen
from tests.compare import assert_same

CASES = [
    (kitchen.ingredient_usage, kitchen.INGREDIENT_USAGE_SQL),
    (kitchen.topping_changes, kitchen.TOPPING_CHANGES_SQL),
    (kitchen.kitchen_tickets, kitchen.KITCHEN_TICKETS_SQL),
    (kitchen.orders_with_dispatch, kitchen.ORDER_FACTS_SQL),
    (kitchen.monthly_margin, kitchen.MONTHLY_MARGIN_SQL),
    (kitchen.courier_signups, kitchen.COURIER_SIGNUPS_SQL),
    (kitchen.peak_load, kitchen.PEAK_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _t(day, hour, minute=0):
    return dt.datetime(2021, 3, day, hour, minute)


@pytest.fixture
def tables(spark):
    """A small kitchen made up for the test: lists with spaces, repeats and unknown ids, a pizza
    without recipe, price or name, repeated lines and records, and an order without dispatch."""
    orders = [(1, 7, 1, "2, 2", " 3 ,3", _t(31, 23, 50)), (1, 7, 1, "2, 2", " 3 ,3", _t(31, 23, 50)),
              (2, 8, 1, None, "1,99", _t(2, 12)), (3, 8, 9, "1", "NULL", _t(2, 13)), (3, 6, 9, "", "2,1", _t(2, 12)),
              (4, 5, 2, "1,3", "x", _t(9, 9)), (5, 5, 2, "4", "4", _t(9, 9))]
    dispatch = [(1, 1, "2021-04-01 00:10:00", "10km", "20 minutes", ""), (1, 1, "2021-04-01 00:10:00", "10km", "20 minutes", ""),
                (2, 1, "2021-03-02 12:30:00", "2.5 km", "90", None), (3, 2, "null", "NULL", "null", "No driver"),
                (5, 2, "2021-03-02 13:59:59", None, "1 minute", "null"), (6, 2, "2021-03-02 14:00:59", "1", "1 minute", "null")]
    make = spark.createDataFrame
    return {
        "customer_orders": make(orders, "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                                        "extras string, order_time timestamp_ntz"),
        "runner_orders": make(dispatch, "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                                        "duration string, cancellation string"),
        "pizza_names": make([(1, "Rustica"), (2, "Verde")], "pizza_id bigint, pizza_name string"),
        "pizza_recipes": make([(1, "3, 1,2 ,2"), (2, "1,3")], "pizza_id bigint, toppings string"),
        "pizza_toppings": make([(1, "Basil"), (2, "Corn"), (3, "Olives"), (4, "Leek"), (5, "Tuna")],
                               "topping_id bigint, topping_name string"),
        "pizza_prices": make([(1, Decimal("12.50")), (2, Decimal("9.00"))], "pizza_id bigint, price decimal(5,2)"),
        "runners": make([(1, dt.date(2020, 12, 31)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 4))],
                        "runner_id bigint, registration_date date"),
    }


def test_tickets_by_hand(spark, tables):
    rows = kitchen.kitchen_tickets(spark, tables).collect()
    assert Counter((r["order_id"], r["pizza_name"], r["ingredients"]) for r in rows) == {
        (1, "Rustica", "Basil, 2x Olives"): 2, (2, "Rustica", "2x Basil, Corn, Olives"): 1, (3, None, ""): 1,
        (3, None, "Basil, Corn"): 1, (4, "Verde", ""): 1, (5, "Verde", "Basil, Olives, Leek"): 1}


def test_ingredients_by_hand(spark, tables):
    used = {r[0]: r[2] for r in kitchen.ingredient_usage(spark, tables).collect()}
    assert used == {1: 2 + 2 + 1, 2: 1, 3: 4 + 1 + 1, 4: 1, 5: 0}  # orders 1, 2 and 5 are delivered
    changes = {r[0]: tuple(r[2:]) for r in kitchen.topping_changes(spark, tables).collect()}
    assert changes == {1: (2, 2), 2: (1, 2), 3: (2, 1), 4: (1, 1), 5: (0, 0)}


def test_facts_and_margin_by_hand(spark, tables, scratch_dir):
    facts = {r["order_id"]: r.asDict() for r in kitchen.order_facts(spark, tables, f"{scratch_dir}/facts").collect()}
    assert {k: (v["status"], v["pizzas"], float(v["order_value"]), v["customer_id"]) for k, v in facts.items()} == {
        1: ("delivered", 2, 25.0, 7), 2: ("delivered", 1, 12.5, 8), 3: ("cancelled", 2, 0.0, 6), 4: ("waiting", 1, 9.0, 5),
        5: ("delivered", 1, 9.0, 5)}
    assert facts[1]["wait_min"] == 20 and facts[4]["wait_min"] is None and facts[5]["wait_min"] < 0
    assert kitchen.order_facts(spark, tables, f"{scratch_dir}/facts").count() == 5
    (row,) = kitchen.monthly_margin(spark, tables, Decimal("0.50")).collect()
    assert (row["month_start"], row["delivered_orders"], float(row["revenue"]), row["courier_pay"], row["margin"]) == (
        dt.date(2021, 3, 1), 3, 46.5, 6.25, 40.25)


def test_a_week_across_new_year_is_one(spark, tables):
    assert sorted(map(tuple, kitchen.courier_signups(spark, tables).collect())) == [
        (dt.date(2020, 12, 28), 2), (dt.date(2021, 1, 4), 1)]


def test_peak_load_by_hand(spark, tables):
    """The trip of order 6 begins at the second when that of order 5 ends."""
    assert sorted(map(tuple, kitchen.peak_load(spark, tables).collect())) == [
        (_t(2, 12), 1, 1), (_t(2, 13), 2, 2), (_t(2, 14), 2, 1), (dt.datetime(2021, 4, 1, 0), 1, 1)]


def test_peak_load_matches_second_by_second(spark, tables):
    draw = random.Random(2)
    base = dt.datetime(2021, 5, 1)
    trips = [(k, 1, str(base + dt.timedelta(seconds=draw.randrange(9000))), "1", f"{draw.choice([0.5, 1, 7, 45, 130])}", None)
             for k in range(120)]
    seconds = Counter()
    hours = {}
    for k, _, start, _, minutes, _ in trips:
        first = int((dt.datetime.fromisoformat(start) - base).total_seconds())
        for s in range(first, first + round(float(minutes) * 60)):
            seconds[s] += 1
            hours.setdefault(s // 3600, set()).add(k)
    runner_orders = spark.createDataFrame(trips, tables["runner_orders"].schema)
    got = {(r["hour_start"] - base).total_seconds() // 3600: (r["deliveries"], r["peak_deliveries"])
           for r in kitchen.peak_load(spark, {"runner_orders": runner_orders}).collect()}
    assert got == {h: (len(ids), max(seconds[s] for s in range(h * 3600, h * 3600 + 3600))) for h, ids in hours.items()}
