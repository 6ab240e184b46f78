"""Data quality: rows that the reports would silently drop or fail on.

The audit only reads raw values, so no row can make it fail. Rows that break a
rule are saved as they are, for someone to mend them at their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import is_short_date
from bizlens.functions.text import missing_as_null, strip_units
from bizlens.plans.ledger import DEPOSIT, PURCHASE, WITHDRAWAL
from bizlens.sources.tables import TableInput, load, shared_dir, write_table

# Rules by table: references name the table that must hold the column's value.
REFERENCES = {
    "purchases": {"purchase_product": ("product_id", "menu")},
    "customer_orders": {"order_pizza": ("pizza_id", "pizza_names")},
    "runner_orders": {"dispatch_order": ("order_id", "customer_orders")},
    "subscriptions": {"subscription_plan": ("plan_id", "plans")},
    "customer_nodes": {"stay_region": ("region_id", "regions")},
}


def _unreadable(column: str) -> Column:
    """A quantity that is given but can't be read as a number."""
    return missing_as_null(column, empty_is_missing=False).isNotNull() & strip_units(column).isNull()


def value_rules() -> dict[str, dict[str, Column]]:
    """Rules by table that look at a row alone, as conditions that failing rows meet."""
    known_type = F.coalesce(F.col("txn_type").isin(DEPOSIT, PURCHASE, WITHDRAWAL), F.lit(False))
    return {
        "runner_orders": {"dispatch_distance": _unreadable("distance"), "dispatch_duration": _unreadable("duration")},
        "customer_transactions": {"transaction_type": ~known_type, "transaction_amount": F.col("txn_amount").isNull()},
        "weekly_sales": {"sales_week": F.col("week_date").isNotNull() & ~is_short_date("week_date")},
    }


def _as_saved(rows: DataFrame, table: str, rule: Column, columns: list[str]) -> DataFrame:
    return rows.select(rule.alias("rule"), F.lit(table).alias("table_name"),
                       F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))


def failing_rows(spark: SparkSession, data: TableInput) -> DataFrame:
    """Every row that breaks a rule, once for each rule: ``rule``, ``table_name`` and the ``row`` as JSON."""
    found = []
    for table, rules in REFERENCES.items():
        for rule, (column, other) in rules.items():
            rows = load(spark, data, table)
            known = load(spark, data, other).select(column)
            found.append(_as_saved(rows.join(known, column, "left_anti"), table, F.lit(rule), rows.columns))
    for table, rules in value_rules().items():
        rows = load(spark, data, table)
        broken = F.array_compact(F.array(*[F.when(condition, rule) for rule, condition in rules.items()]))
        found.append(_as_saved(rows.withColumn("_rule", F.explode(broken)), table, F.col("_rule"), rows.columns))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def data_quality_audit(spark: SparkSession, data: TableInput, quarantine: str | None = None) -> DataFrame:
    """Save the failing rows of all ten rules at ``quarantine`` (replacing earlier ones) and count them.

    Returns one row per rule, also for rules that no row breaks: ``rule``,
    ``table_name``, the table's rows and the failing ones. Repeated rows each
    count. A NULL never matches a reference; a NULL quantity or date breaks no rule.
    """
    saved = write_table(failing_rows(spark, data), quarantine or shared_dir(spark, "tables", "data_quality_quarantine"))
    failed = saved.groupBy("rule").agg(F.count("*").alias("failed_rows"))
    rules: dict[str, list[str]] = {}
    for group in (REFERENCES, value_rules()):
        for table, names in group.items():
            rules.setdefault(table, []).extend(names)
    checked = None
    for table, names in rules.items():
        rows = load(spark, data, table).agg(F.count("*").alias("checked_rows")).select(
            F.explode(F.array(*map(F.lit, names))).alias("rule"), F.lit(table).alias("table_name"), "checked_rows")
        checked = rows if checked is None else checked.union(rows)
    return checked.join(failed, "rule", "left").select(
        "rule", "table_name", "checked_rows", F.coalesce("failed_rows", F.lit(0).cast("long")).alias("failed_rows"))


_NUMBER = "TRY_CAST(trim(regexp_replace({0}, '[A-Za-z]', '', 'g')) AS DOUBLE)"

DATA_QUALITY_AUDIT_SQL = f"""
WITH r AS (
SELECT 'purchase_product' AS rule, 'purchases' AS table_name, count(*) AS n,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM menu)) AS bad FROM purchases
UNION ALL SELECT 'order_pizza', 'customer_orders', count(*),
       count(*) FILTER (WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) FROM customer_orders
UNION ALL SELECT 'dispatch_order', 'runner_orders', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)) FROM runner_orders
UNION ALL SELECT 'dispatch_distance', 'runner_orders', count(*),
       count(*) FILTER (WHERE lower(distance) <> 'null' AND {_NUMBER.format("distance")} IS NULL) FROM runner_orders
UNION ALL SELECT 'dispatch_duration', 'runner_orders', count(*),
       count(*) FILTER (WHERE lower(duration) <> 'null' AND {_NUMBER.format("duration")} IS NULL) FROM runner_orders
UNION ALL SELECT 'subscription_plan', 'subscriptions', count(*),
       count(*) FILTER (WHERE plan_id NOT IN (SELECT plan_id FROM plans)) FROM subscriptions
UNION ALL SELECT 'stay_region', 'customer_nodes', count(*),
       count(*) FILTER (WHERE region_id NOT IN (SELECT region_id FROM regions)) FROM customer_nodes
UNION ALL SELECT 'transaction_type', 'customer_transactions', count(*),
       count(*) FILTER (WHERE txn_type IS NULL OR txn_type NOT IN ('deposit', 'purchase', 'withdrawal')) FROM customer_transactions
UNION ALL SELECT 'transaction_amount', 'customer_transactions', count(*),
       count(*) FILTER (WHERE txn_amount IS NULL) FROM customer_transactions
UNION ALL SELECT 'sales_week', 'weekly_sales', count(*),
       count(*) FILTER (WHERE NOT regexp_matches(week_date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$')
                        OR try_strptime(week_date, '%d/%m/%y') IS NULL) FROM weekly_sales)
SELECT rule, table_name, CAST(n AS BIGINT) AS checked_rows, CAST(bad AS BIGINT) AS failed_rows FROM r
"""
