"""Daily running balances per customer, maintained as transactions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.ledger import debit_signed
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import fresh_dir, stream_source
from bizlens.streaming.snapshots import BucketedTable, stream_into, touched_only

BALANCE_COLUMNS = ["customer_id", "txn_date", "balance", "running_balance"]


def daily_deltas(txns: DataFrame) -> DataFrame:
    """Per customer and day: signed sum (debit by default) and how many rows had an amount."""
    signed = debit_signed()
    return txns.groupBy("customer_id", "txn_date").agg(
        F.coalesce(F.sum(signed), F.lit(0).cast("long")).alias("net"), F.count(signed).alias("amounts"))


def running_totals(rows: DataFrame, customer: list[str], period: str) -> DataFrame:
    """One row per customer and ``period``: its sums of ``net`` and ``amounts``, and the ``running`` sum up to its end.

    A customer is told apart by the columns ``customer`` and may have several
    rows for a period. They are added up in the order that the running sum
    needs anyway, so a task holds its rows once and not also in hash tables.
    """
    w = Window.partitionBy(*customer).orderBy(period)
    same, until = w.rangeBetween(Window.currentRow, 0), w.rangeBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumns({
        "net": F.sum("net").over(same), "amounts": F.sum("amounts").over(same),
        "running": F.sum(F.when(F.col("amounts") > 0, F.col("net"))).over(until),
        "_row": F.row_number().over(w), "_first_row": F.rank().over(w),
    })
    return totals.where("_row = _first_row").drop("_row", "_first_row")


def daily_balances(rows: DataFrame, customer: list[str]) -> DataFrame:
    """Balances of customers from all their daily sums; a day may have several.

    A late row changes its own day and, through the running sum, every later
    day. A day's balance is NULL while none of its rows has an amount.
    """
    days = running_totals(rows, customer, "txn_date").withColumnRenamed("running", "running_balance")
    return days.withColumn("balance", F.when(F.col("amounts") > 0, F.col("net")))


def run_running_balance(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every transaction file that has arrived under ``source`` to the
    daily-balance table at ``table_root`` and return it.

    Each micro-batch is reduced to sums per customer and day before it touches
    the table, and only the buckets of its customers are rewritten. A table
    belongs to its checkpoint; continuing it from another raises a ValueError.
    """
    table = BucketedTable(spark, table_root, "customer_id")
    reader = spark.readStream.schema(SCHEMAS["customer_transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fold = touched_only(daily_balances, "customer_id", ["customer_id", "txn_date", "net", "amounts"])
    stream_into(table, reader.parquet(source), daily_deltas, fold, checkpoint)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "customer_id bigint, txn_date date, balance bigint, running_balance bigint")
    return current.select(*BALANCE_COLUMNS)


def running_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``customer_transactions`` from ``data_dir`` into a fresh daily-balance table."""
    root = fresh_dir(spark, "streams", "running_balance")
    base = data_dir.rstrip("/")
    return run_running_balance(spark, stream_source(base, "customer_transactions"), f"{root}/table",
                               f"{root}/checkpoint")
