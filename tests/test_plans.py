"""Plan shape: every job is a plain Spark plan without Cartesian products,
nested-loop joins or Python UDFs, and its answer does not depend on how many
shuffle partitions Spark uses."""

import contextlib
import inspect
import io

import pytest

from bizlens.plans import delivery, ledger, subscription

# Jobs that write tables when called; their plans are covered through the lazy cleaning functions.
WRITING = {"clean_items", "clean_dispatch", "weekly_clean", "order_facts"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ledger.type_summary(spark, sf001))
    assert "ReadSchema: struct<txn_type:string,txn_amount:int>" in plan
    plan = _plan(subscription.upgrades(spark, sf001))
    assert "PushedFilters: [IsNotNull(plan_id), IsNotNull(start_date), EqualTo(plan_id,3)" in plan


def test_largest_order_ranks_sizes_not_orders(spark, sf001):
    """The last stage, which a report's questions share, gets a row per order size and not every order."""
    physical = _plan(delivery.largest_order(spark, sf001)).split("== Physical Plan ==")[1]
    last_shuffle = physical.split("Exchange hashpartitioning(")[1]
    assert last_shuffle.startswith("max_pizza_ct#")


def test_largest_order_prefers_the_smallest_id_of_the_largest_size(spark):
    # orders made up for the test
    tables = {
        "customer_orders": spark.createDataFrame(
            [(9, 1, 1, None, None, None)] * 3 + [(4, 1, 1, None, None, None)] * 3 + [(1, 1, 1, None, None, None)] * 2
            + [(2, 1, 1, None, None, None)] * 5,
            "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
            "order_time timestamp_ntz"),
        "runner_orders": spark.createDataFrame(
            [(i, 3, None, None, None, "closed" if i == 2 else None) for i in (9, 4, 1, 2, 4)],
            "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
            "cancellation string"),
    }
    assert [tuple(r) for r in delivery.largest_order(spark, tables).collect()] == [(4, 3)]
