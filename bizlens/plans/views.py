"""The cleaned tables as named views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans import delivery, retail
from bizlens.sources.tables import TableInput

# Each view and the job that saves its table.
CLEANED = {
    "customer_orders_temp": delivery.clean_items,
    "runner_orders_temp": delivery.clean_dispatch,
    "clean_weekly_sales": retail.weekly_clean,
}


def cleaned_table_views(spark: SparkSession, data: TableInput, out_dir: str | None = None) -> DataFrame:
    """Save the three cleaned tables, name a view after each and return the views' row counts.

    The views read the saved tables, so SQL that uses them doesn't clean
    anything again. They last as long as the session. Running this again
    replaces tables and views. A week date that can't be parsed fails the job
    before any view changes.
    """
    tables = {view: clean(spark, data, f"{out_dir.rstrip('/')}/{view}" if out_dir else None) for view, clean in CLEANED.items()}
    counts = None
    for view, table in tables.items():
        table.createOrReplaceTempView(view)
        count = spark.table(view).agg(F.lit(view).alias("view_name"), F.count("*").alias("row_count"))
        counts = count if counts is None else counts.union(count)
    return counts


CLEANED_TABLE_VIEWS_SQL = """
SELECT 'customer_orders_temp' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_orders
UNION ALL SELECT 'runner_orders_temp', count(*) FROM (SELECT DISTINCT * FROM runner_orders)
UNION ALL SELECT 'clean_weekly_sales', count(*) FROM (SELECT DISTINCT * FROM weekly_sales)
"""
