"""Declared schemas of the raw tables.

Tables are bags: no key is declared and identical rows are separate facts, so
nothing here deduplicates. Reading with a declared schema (instead of
inferring one) keeps the column types fixed whatever files arrive.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


STR, DATE, LONG, INT = StringType(), DateType(), LongType(), IntegerType()

SCHEMAS: dict[str, StructType] = {
    # diner loyalty
    "purchases": _schema(("customer_id", STR), ("order_date", DATE), ("product_id", LONG)),
    "menu": _schema(("product_id", LONG), ("product_name", STR), ("price", INT)),
    "members": _schema(("customer_id", STR), ("join_date", DATE)),
    # delivery kitchen
    "customer_orders": _schema(("order_id", LONG), ("customer_id", LONG), ("pizza_id", LONG),
                               ("exclusions", STR), ("extras", STR), ("order_time", TimestampNTZType())),
    "runner_orders": _schema(("order_id", LONG), ("runner_id", LONG), ("pickup_time", STR),
                             ("distance", STR), ("duration", STR), ("cancellation", STR)),
    "pizza_names": _schema(("pizza_id", LONG), ("pizza_name", STR)),
    "pizza_recipes": _schema(("pizza_id", LONG), ("toppings", STR)),
    "pizza_toppings": _schema(("topping_id", LONG), ("topping_name", STR)),
    "pizza_prices": _schema(("pizza_id", LONG), ("price", DecimalType(5, 2))),
    "runners": _schema(("runner_id", LONG), ("registration_date", DATE)),
    # subscriptions
    "plans": _schema(("plan_id", LONG), ("plan_name", STR), ("price", DecimalType(5, 2))),
    "subscriptions": _schema(("customer_id", LONG), ("plan_id", LONG), ("start_date", DATE)),
    # bank nodes and ledger
    "regions": _schema(("region_id", LONG), ("region_name", STR)),
    "customer_nodes": _schema(("customer_id", LONG), ("region_id", LONG), ("node_id", LONG),
                              ("start_date", DATE), ("end_date", DATE)),
    "customer_transactions": _schema(("customer_id", LONG), ("txn_date", DATE), ("txn_type", STR),
                                     ("txn_amount", INT)),
    # weekly retail
    "weekly_sales": _schema(("week_date", STR), ("region", STR), ("platform", STR), ("segment", STR),
                            ("transactions", INT), ("sales", INT)),
}
