import datetime as dt
import os

import pytest

from bizlens.plans import delivery
from tests.compare import assert_same

CASES = [
    (delivery.item_count, delivery.ITEM_COUNT_SQL),
    (delivery.order_count, delivery.ORDER_COUNT_SQL),
    (delivery.success_by_courier, delivery.SUCCESS_BY_COURIER_SQL),
    (delivery.delivered_by_product, delivery.DELIVERED_BY_PRODUCT_SQL),
    (delivery.customer_product_mix, delivery.CUSTOMER_PRODUCT_MIX_SQL),
    (delivery.largest_order, delivery.LARGEST_ORDER_SQL),
    (delivery.change_split, delivery.CHANGE_SPLIT_SQL),
    (delivery.both_changes, delivery.BOTH_CHANGES_SQL),
    (delivery.both_changes_total, delivery.BOTH_CHANGES_TOTAL_SQL),
    (delivery.hourly_volume, delivery.HOURLY_VOLUME_SQL),
    (delivery.weekday_volume, delivery.WEEKDAY_VOLUME_SQL),
    (delivery.weekday_volume_orders, delivery.WEEKDAY_VOLUME_ORDERS_SQL),
    (delivery.courier_speed, delivery.COURIER_SPEED_SQL),
    (delivery.pickup_minutes, delivery.PICKUP_MINUTES_SQL),
    (delivery.success_rate_by_courier, delivery.SUCCESS_RATE_BY_COURIER_SQL),
    (delivery.prep_by_order_size, delivery.PREP_BY_ORDER_SIZE_SQL),
    (delivery.customer_avg_distance, delivery.CUSTOMER_AVG_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cleaning_jobs_write_and_match(spark, request, which, scratch_dir):
    data_dir = request.getfixturevalue(which)
    items_path = os.path.join(scratch_dir, "items")
    dispatch_path = os.path.join(scratch_dir, "dispatch")
    items = delivery.clean_items(spark, data_dir, items_path)
    assert_same(items, data_dir, delivery.CLEAN_ITEMS_SQL)
    first_count = items.count()
    again = delivery.clean_items(spark, data_dir, items_path)
    assert again.count() == first_count
    assert_same(delivery.clean_dispatch(spark, data_dir, dispatch_path), data_dir, delivery.CLEAN_DISPATCH_SQL)


def _t(day, hour):
    return dt.datetime(2021, 3, day, hour, 0, 0)


@pytest.fixture
def small_kitchen(spark):
    """Five orders, made up for the test, with every spelling of missing
    values, a repeated item, several unit suffixes and a cancellation."""
    items = [
        (21, 7, 1, None, "NULL", _t(1, 12)), (21, 7, 2, "3", "", _t(1, 12)), (22, 8, 2, "", "2, 4", _t(2, 12)),
        (23, 7, 1, "5", "6", _t(7, 20)), (23, 7, 1, "5", "6", _t(7, 20)), (23, 7, 2, "null", None, _t(7, 20)),
        (24, 9, 1, "", "", _t(7, 20)), (25, 8, 2, None, "null", _t(8, 17)),
    ]
    dispatch = [
        (21, 4, "2021-03-01 12:20:30", "6.5km", "18 mins", "NULL"),
        (22, 4, "2021-03-02 12:10:00", "8 km", "24minutes", ""),
        (23, 5, "2021-03-07 20:30:45", "12", "36", None),
        (24, 5, "null", "null", "null", "Kitchen closed early"),
        (25, 4, "2021-03-08 17:05:00", "3KM", "9 minute", "null"),
        (25, 4, "2021-03-08 17:05:00", "3KM", "9 minute", "null"),
    ]
    return {
        "customer_orders": spark.createDataFrame(
            items, "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
                   "order_time timestamp_ntz"),
        "runner_orders": spark.createDataFrame(
            dispatch, "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                      "duration string, cancellation string"),
        "pizza_names": spark.createDataFrame([(1, "Tomato"), (2, "Cheese")],
                                             "pizza_id bigint, pizza_name string"),
    }


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_known_answers(spark, small_kitchen):
    k = small_kitchen
    assert _rows(delivery.item_count(spark, k)) == [(8,)]
    assert _rows(delivery.order_count(spark, k)) == [(5,)]
    assert _rows(delivery.success_by_courier(spark, k)) == [(4, 3), (5, 1)]
    assert _rows(delivery.delivered_by_product(spark, k)) == [(1, "Tomato", 3), (2, "Cheese", 4)]
    assert _rows(delivery.largest_order(spark, k)) == [(23, 3)]
    assert _rows(delivery.change_split(spark, k)) == [(7, 3, 2), (8, 1, 1)]
    assert _rows(delivery.both_changes(spark, k)) == [(7, 2), (8, 0)]
    assert _rows(delivery.both_changes_total(spark, k)) == [(2,)]
    hours = {r[0]: (r[1], float(r[2])) for r in delivery.hourly_volume(spark, k).collect()}
    assert hours == {12: (3, 37.5), 17: (1, 12.5), 20: (4, 50.0)}
    days = {r[0]: (r[1], float(r[2])) for r in delivery.weekday_volume(spark, k).collect()}
    assert days == {"Monday": (3, 37.5), "Tuesday": (1, 12.5), "Sunday": (4, 50.0)}


def test_dispatch_cleaning_rules(spark, small_kitchen):
    rows = {r["order_id"]: r for r in delivery.cleaned_dispatch(spark, small_kitchen).collect()}
    assert len(rows) == 5
    assert rows[21]["distance"] == 6.5 and rows[21]["duration"] == 18.0
    assert rows[24]["pickup_time"] is None and rows[24]["distance"] is None
    assert rows[24]["cancellation"] == "Kitchen closed early"
    assert all(rows[k]["cancellation"] is None for k in (21, 22, 23, 25))
    assert rows[25]["distance"] == 3.0 and rows[25]["duration"] == 9.0


def test_empty_input_gives_zero_total(spark, small_kitchen):
    k = dict(small_kitchen)
    k["customer_orders"] = small_kitchen["customer_orders"].limit(0)
    assert _rows(delivery.both_changes_total(spark, k)) == [(0,)]
    assert _rows(delivery.largest_order(spark, k)) == []


def test_courier_performance(spark, small_kitchen):
    speed = {r["runner_id"]: r for r in delivery.courier_speed(spark, small_kitchen).collect()}
    # courier 5: one delivery of 12 km in 36 minutes
    assert speed[5]["deliveries"] == 1 and float(speed[5]["avg_speed_kmh"]) == 20.0
    pick = {r["runner_id"]: r for r in delivery.pickup_minutes(spark, small_kitchen).collect()}
    # and picked up 30 minutes 45 seconds after the order
    assert pick[5]["pickups"] == 1 and float(pick[5]["avg_pickup_minutes"]) == 30.75


def test_pickup_times_keep_wall_clock_in_any_session_zone(spark, small_kitchen):
    """A made-up pickup at 02:30 on a day clocks spring forward in New York."""
    k = dict(small_kitchen)
    k["customer_orders"] = spark.createDataFrame(
        [(1, 101, 1, None, None, dt.datetime(2020, 3, 8, 2, 0))],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
        "order_time timestamp_ntz")
    k["runner_orders"] = spark.createDataFrame(
        [(1, 7, "2020-03-08 02:30:00", "5km", "10", None), (2, 7, "not a time", "5km", "10", None)],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
        "cancellation string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = delivery.pickup_minutes(spark, k).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["pickups"], float(row["avg_pickup_minutes"])) == (1, 30.0)
