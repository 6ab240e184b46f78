import json

import pytest

from bizlens.plans import audit, delivery, retail, views
from bizlens.sources import SCHEMAS
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, which, scratch_dir):
    data_dir = request.getfixturevalue(which)
    found = audit.data_quality_audit(spark, data_dir, f"{scratch_dir}/bad")
    assert_same(found, data_dir, audit.DATA_QUALITY_AUDIT_SQL)


def test_audit_by_hand(spark, scratch_dir):
    """Rows made up for the test, several of them broken in more than one way."""
    rows = {
        "purchases": [("A", None, 1), ("A", None, 9), ("A", None, 9), ("B", None, None)],
        "menu": [(1, "tea", 3)],
        "runner_orders": [(5, 1, None, "far", "soon", None), (6, 1, None, "", "NULL", None), (6, 1, None, "3 km", "4 min", None)],
        "customer_orders": [(6, 1, 2, None, None, None)],
        "pizza_names": [(2, "Verde")],
        "customer_transactions": [(1, None, "deposit", 5), (1, None, "Deposit", None), (1, None, None, 3)],
        "weekly_sales": [(d, "N", "Retail", "C1", 1, 1) for d in ("3/5/21", "31/2/21", "2021-05-03", "03/05/2021", None, "")],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    got = {r["rule"]: (r["table_name"], r["checked_rows"], r["failed_rows"])
           for r in audit.data_quality_audit(spark, tables, f"{scratch_dir}/bad").collect()}
    assert got == {
        "purchase_product": ("purchases", 4, 3), "order_pizza": ("customer_orders", 1, 0), "dispatch_order": ("runner_orders", 3, 1),
        "dispatch_distance": ("runner_orders", 3, 2), "dispatch_duration": ("runner_orders", 3, 1),
        "subscription_plan": ("subscriptions", 0, 0), "stay_region": ("customer_nodes", 0, 0),
        "transaction_type": ("customer_transactions", 3, 2), "transaction_amount": ("customer_transactions", 3, 1),
        "sales_week": ("weekly_sales", 6, 4)}
    saved = spark.read.parquet(f"{scratch_dir}/bad").collect()
    assert len(saved) == sum(bad for _, _, bad in got.values())
    weeks = {json.loads(r["row"])["week_date"] for r in saved if r["rule"] == "sales_week"}
    assert weeks == {"31/2/21", "2021-05-03", "03/05/2021", ""}
    (order,) = [json.loads(r["row"]) for r in saved if r["rule"] == "dispatch_order"]
    assert order == {"order_id": 5, "runner_id": 1, "pickup_time": None, "distance": "far", "duration": "soon", "cancellation": None}


def test_views_can_be_queried_and_replaced(spark, sf001, scratch_dir):
    for _ in range(2):
        assert_same(views.cleaned_table_views(spark, sf001, scratch_dir), sf001, views.CLEANED_TABLE_VIEWS_SQL)
        assert_same(spark.sql("SELECT * FROM customer_orders_temp"), sf001, delivery.CLEAN_ITEMS_SQL)
        assert_same(spark.sql("SELECT * FROM runner_orders_temp"), sf001, delivery.CLEAN_DISPATCH_SQL)
        assert_same(spark.sql("SELECT * FROM clean_weekly_sales"), sf001, retail.WEEKLY_CLEAN_SQL)


def test_views_fail_on_a_bad_date(spark, scratch_dir):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    assert {r[1] for r in views.cleaned_table_views(spark, tables, scratch_dir).collect()} == {0}
    tables["weekly_sales"] = spark.createDataFrame([("2021-05-03", "N", "Retail", "C1", 1, 1)], SCHEMAS["weekly_sales"])
    with pytest.raises(Exception, match="unparseable week_date"):
        views.cleaned_table_views(spark, tables, scratch_dir)
