"""Tables maintained by merging batches: month-end balances and current plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import month_label
from bizlens.operators.ranking import last_by
from bizlens.plans.ledger import debit_signed
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import fresh_dir, load
from bizlens.streaming.running_balance import running_totals
from bizlens.streaming.snapshots import BucketedTable, Fold, arrivals, touched_only

Batch = tuple[str, DataFrame | str]


def _batch_frame(spark: SparkSession, batch: DataFrame | str, table: str) -> DataFrame:
    if isinstance(batch, str):
        return spark.read.schema(SCHEMAS[table]).parquet(batch)
    return load(spark, {table: batch}, table)


def merge_batches(spark: SparkSession, table_root: str, batches: Iterable[Batch], source_table: str,
                  prepare: Callable[[DataFrame], DataFrame], fold: Fold) -> DataFrame | None:
    """Apply each ``(batch_id, rows)`` not yet in the table's log, in order, and return the table.

    ``prepare`` reduces a batch to one row per customer and period; ``fold``
    merges these into the buckets that hold the customers.
    """
    table = BucketedTable(spark, table_root, "customer_id")
    done = table.applied_batches()
    for batch_id, rows in batches:
        if batch_id not in done:
            table.merge(prepare(_batch_frame(spark, rows, source_table)), fold, batch_id)
            done.add(batch_id)
    return table.read()


# ---------------------------------------------------------------- month-end balances

MONTH_END_COLUMNS = ["customer_id", "month_beginning", "eom_balance"]


def monthly_deltas(txns: DataFrame) -> DataFrame:
    """Per customer and month: signed sum (debit by default) and how many rows had an amount."""
    signed = debit_signed()
    return txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.coalesce(F.sum(signed), F.lit(0).cast("long")).alias("net"), F.count(signed).alias("amounts"))


def month_end_balances(rows: DataFrame, customer: list[str]) -> DataFrame:
    """Month-end balances of customers from all their monthly sums; a late row moves its month and all later ones."""
    months = running_totals(rows, customer, "month").withColumnRenamed("running", "eom_balance")
    return months.withColumn("month_beginning", month_label("month"))


def merge_month_end(spark: SparkSession, table_root: str, batches: Iterable[Batch]) -> DataFrame:
    """Merge transaction batches into the month-end balance table at ``table_root``."""
    fold = touched_only(month_end_balances, "customer_id", ["customer_id", "month", "net", "amounts"])
    out = merge_batches(spark, table_root, batches, "customer_transactions", monthly_deltas, fold)
    if out is None:
        return spark.createDataFrame([], "customer_id bigint, month_beginning string, eom_balance bigint")
    return out.select(*MONTH_END_COLUMNS)


def month_end_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the ``customer_transactions`` table in its order of arrival, in some ``batches``, into a fresh month-end table."""
    path = f"{data_dir.rstrip('/')}/customer_transactions.parquet"
    return merge_month_end(spark, fresh_dir(spark, "tables", "month_end_upsert"),
                           arrivals(spark, path, SCHEMAS["customer_transactions"], batches))


# ---------------------------------------------------------------- current plans

CURRENT_PLAN_COLUMNS = ["customer_id", "plan_id", "plan_name", "start_date"]


def latest_plans(events: DataFrame, customer: Sequence[str] = ("customer_id",)) -> DataFrame:
    """The latest event by (start_date, plan_id) of each customer, told apart by the columns ``customer``."""
    return last_by(events, customer, ["start_date", "plan_id"], ["plan_id", "plan_name", "start_date"])


def merge_current_plan(spark: SparkSession, table_root: str, batches: Iterable[Batch], plans: DataFrame) -> DataFrame:
    """Merge subscription-event batches into the current-plan table at ``table_root``.

    An older event arriving late never replaces a newer one, and merging a
    batch twice changes nothing.
    """
    names = plans.select("plan_id", "plan_name")
    out = merge_batches(spark, table_root, batches, "subscriptions", lambda events: latest_plans(events.join(names, "plan_id")),
                        touched_only(latest_plans, "customer_id", CURRENT_PLAN_COLUMNS))
    if out is None:
        return spark.createDataFrame([], "customer_id bigint, plan_id bigint, plan_name string, start_date date")
    return out.select(*CURRENT_PLAN_COLUMNS)


def current_plan_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the ``subscriptions`` table in its order of arrival, in some ``batches``, into a fresh current-plan table."""
    path = f"{data_dir.rstrip('/')}/subscriptions.parquet"
    plans = load(spark, data_dir, "plans")
    return merge_current_plan(spark, fresh_dir(spark, "tables", "current_plan_upsert"),
                              arrivals(spark, path, SCHEMAS["subscriptions"], batches), plans)


CURRENT_PLAN_SQL = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, p.plan_name, s.start_date
           FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM e)
SELECT customer_id, plan_id, plan_name, start_date FROM r WHERE rn = 1
"""
