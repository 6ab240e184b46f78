"""Delivery kitchen: cleaning raw order lines and dispatch records, then
counting pizzas, orders, deliveries and changes.

Inputs are ``customer_orders`` (one row per pizza; identical rows are
separate pizzas), ``runner_orders`` (one dispatch record per order, all text,
sometimes repeated as exact copies) and the ``pizza_names`` dimension.

"Missing" is spelled four ways in the raw text (NULL, ``''``, ``'null'``,
``'NULL'``); the cleaning jobs turn every spelling into NULL. An order is
delivered when its cleaned cancellation is NULL. Deliveries are matched to
pizzas with a semi-join on the order id, so repeated dispatch records can
never multiply pizzas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import weekday_name
from bizlens.functions.numeric import pct
from bizlens.functions.text import missing_as_null, strip_units
from bizlens.operators.ranking import top_k
from bizlens.operators.share import with_share
from bizlens.sources.tables import TableInput, load, shared_dir, write_table


# ---------------------------------------------------------------- cleaning

def cleaned_items(spark: SparkSession, data: TableInput) -> DataFrame:
    """Order lines with every missing spelling of exclusions and extras as NULL.

    Row count is unchanged; other values are kept exactly as stored.
    """
    items = load(spark, data, "customer_orders")
    return items.withColumns({
        "exclusions": missing_as_null("exclusions"),
        "extras": missing_as_null("extras"),
    })


def cleaned_dispatch(spark: SparkSession, data: TableInput) -> DataFrame:
    """One cleaned dispatch record per order.

    Repeated records are exact copies and collapse to one. ``pickup_time``
    stays text; distance (km) and duration (minutes) lose their unit letters
    and become doubles; an empty or null-spelled cancellation becomes NULL.
    Tables that already hold the cleaned records, as ``clean_dispatch``, give
    those: cleaning a number's text again could change it.
    """
    if not isinstance(data, str) and "clean_dispatch" in data:
        return data["clean_dispatch"]
    return clean_records(load(spark, data, "runner_orders").dropDuplicates())


def clean_records(dispatch: DataFrame) -> DataFrame:
    """Each dispatch record with missing values as NULL and quantities as numbers."""
    return dispatch.select(
        "order_id", "runner_id",
        missing_as_null("pickup_time", empty_is_missing=False).alias("pickup_time"),
        strip_units("distance").alias("distance"),
        strip_units("duration").alias("duration"),
        missing_as_null("cancellation").alias("cancellation"),
    )


def clean_items(spark: SparkSession, data: TableInput, out_path: str | None = None) -> DataFrame:
    """Write the cleaned order-lines table (replacing any earlier version) and return it."""
    path = out_path or shared_dir(spark, "tables", "delivery_clean_items")
    return write_table(cleaned_items(spark, data), path)


CLEAN_ITEMS_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN lower(exclusions) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN lower(extras) IN ('', 'null') THEN NULL ELSE extras END AS extras,
       order_time
FROM customer_orders
"""


def clean_dispatch(spark: SparkSession, data: TableInput, out_path: str | None = None) -> DataFrame:
    """Write the cleaned dispatch table (replacing any earlier version) and return it."""
    path = out_path or shared_dir(spark, "tables", "delivery_clean_dispatch")
    return write_table(cleaned_dispatch(spark, data), path)


CLEAN_DISPATCH_SQL = """
SELECT order_id, runner_id,
       CASE WHEN lower(pickup_time) = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
       CASE WHEN lower(distance) = 'null' THEN NULL
            ELSE TRY_CAST(trim(regexp_replace(distance, '[A-Za-z]', '', 'g')) AS DOUBLE) END AS distance,
       CASE WHEN lower(duration) = 'null' THEN NULL
            ELSE TRY_CAST(trim(regexp_replace(duration, '[A-Za-z]', '', 'g')) AS DOUBLE) END AS duration,
       CASE WHEN lower(cancellation) IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders)
"""


def delivered_order_ids(spark: SparkSession, data: TableInput) -> DataFrame:
    """Ids of orders whose dispatch record has no cancellation (may repeat)."""
    return dispatch_outcomes(spark, data).where(F.col("cancellation").isNull()).select("order_id")


def dispatch_outcomes(spark: SparkSession, data: TableInput) -> DataFrame:
    """Each dispatch record's order, courier and cleaned cancellation, without
    deduplication: repeated records are copies, so semi-joins and distinct
    counts over these rows give the same answers without the extra shuffle."""
    dispatch = load(spark, data, "runner_orders")
    return dispatch.select("order_id", "runner_id", missing_as_null("cancellation").alias("cancellation"))


def delivered_items(spark: SparkSession, data: TableInput) -> DataFrame:
    """Cleaned order lines of delivered orders (every line counts, copies included)."""
    return cleaned_items(spark, data).join(delivered_order_ids(spark, data), on="order_id", how="left_semi")


DELIVERED_ITEMS_CTE = """
WITH delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null')),
items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN lower(exclusions) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN lower(extras) IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time
  FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered))
"""


# ---------------------------------------------------------------- counts

def item_count(spark: SparkSession, data: TableInput) -> DataFrame:
    """Total number of pizzas ordered, whatever happened to the order."""
    return load(spark, data, "customer_orders").agg(F.count(F.lit(1)).alias("pizza_count"))


ITEM_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS pizza_count FROM customer_orders"


def order_count(spark: SparkSession, data: TableInput) -> DataFrame:
    """Number of distinct orders placed."""
    return load(spark, data, "customer_orders").agg(F.count_distinct("order_id").alias("unique_order_count"))


ORDER_COUNT_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_order_count FROM customer_orders"


def success_by_courier(spark: SparkSession, data: TableInput) -> DataFrame:
    """Number of delivered orders per courier."""
    delivered = dispatch_outcomes(spark, data).where(F.col("cancellation").isNull())
    return delivered.groupBy("runner_id").agg(F.count_distinct("order_id").alias("successful_count"))


SUCCESS_BY_COURIER_SQL = """
SELECT runner_id, CAST(count(DISTINCT order_id) AS BIGINT) AS successful_count
FROM runner_orders
WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null')
GROUP BY runner_id
"""


def delivered_by_product(spark: SparkSession, data: TableInput) -> DataFrame:
    """Delivered pizzas per product (products missing from the dimension are ignored)."""
    names = load(spark, data, "pizza_names")
    return (delivered_items(spark, data).join(names, on="pizza_id", how="inner")
            .groupBy("pizza_id", "pizza_name").agg(F.count(F.lit(1)).alias("pizza_count")))


DELIVERED_BY_PRODUCT_SQL = DELIVERED_ITEMS_CTE + """
SELECT i.pizza_id, n.pizza_name, CAST(count(*) AS BIGINT) AS pizza_count
FROM items i JOIN pizza_names n ON i.pizza_id = n.pizza_id
GROUP BY i.pizza_id, n.pizza_name
"""


def customer_product_mix(spark: SparkSession, data: TableInput) -> DataFrame:
    """Pizzas of each product ordered by each customer, delivered or not."""
    names = load(spark, data, "pizza_names")
    return (load(spark, data, "customer_orders").join(names, on="pizza_id", how="inner")
            .groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("pizza_count")))


CUSTOMER_PRODUCT_MIX_SQL = """
SELECT c.customer_id, n.pizza_name, CAST(count(*) AS BIGINT) AS pizza_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name
"""


def largest_order(spark: SparkSession, data: TableInput) -> DataFrame:
    """The delivered order with the most pizzas (smallest order id on a tie).

    Only the smallest order id of each size can win, so the top-k gets one row
    per size. Orders are matched and counted in a stage before it: in the last
    stage of a report, where all questions share the tasks, few tasks would
    hold every order.
    """
    sizes = delivered_items(spark, data).groupBy("order_id").agg(F.count(F.lit(1)).alias("max_pizza_ct"))
    firsts = sizes.groupBy("max_pizza_ct").agg(F.min("order_id").alias("order_id")).select("order_id", "max_pizza_ct")
    return top_k(firsts, [F.desc("max_pizza_ct"), F.asc("order_id")], 1)


LARGEST_ORDER_SQL = DELIVERED_ITEMS_CTE + """
SELECT order_id, CAST(count(*) AS BIGINT) AS max_pizza_ct
FROM items GROUP BY order_id
ORDER BY max_pizza_ct DESC, order_id ASC LIMIT 1
"""


def _any_change():
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def _both_changes():
    return F.col("exclusions").isNotNull() & F.col("extras").isNotNull()


def change_split(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per customer, delivered pizzas with at least one change and with none."""
    return delivered_items(spark, data).groupBy("customer_id").agg(
        F.count_if(_any_change()).alias("one_change"),
        F.count_if(~_any_change()).alias("no_change"))


CHANGE_SPLIT_SQL = DELIVERED_ITEMS_CTE + """
SELECT customer_id,
       CAST(count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS BIGINT) AS one_change,
       CAST(count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS BIGINT) AS no_change
FROM items GROUP BY customer_id
"""


def both_changes(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per customer with a delivery, delivered pizzas with both an exclusion and an extra (zeros kept)."""
    return delivered_items(spark, data).groupBy("customer_id").agg(F.count_if(_both_changes()).alias("both_changes"))


BOTH_CHANGES_SQL = DELIVERED_ITEMS_CTE + """
SELECT customer_id,
       CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT) AS both_changes
FROM items GROUP BY customer_id
"""


def both_changes_total(spark: SparkSession, data: TableInput) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra, over all customers (one row)."""
    return delivered_items(spark, data).agg(F.count_if(_both_changes()).alias("both_changes"))


BOTH_CHANGES_TOTAL_SQL = DELIVERED_ITEMS_CTE + """
SELECT CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT) AS both_changes
FROM items
"""


# ---------------------------------------------------------------- volume by time

def hourly_volume(spark: SparkSession, data: TableInput) -> DataFrame:
    """Pizzas ordered in each hour of the day and each hour's percentage of all pizzas."""
    counts = (load(spark, data, "customer_orders")
              .groupBy(F.hour("order_time").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("pizza_ct")))
    return with_share(counts, "pizza_ct", "volume")


HOURLY_VOLUME_SQL = """
WITH h AS (SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS n
           FROM customer_orders GROUP BY 1),
t AS (SELECT sum(n) AS total FROM h)
SELECT hour_of_day, CAST(n AS BIGINT) AS pizza_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS volume
FROM h, t
"""


def weekday_volume(spark: SparkSession, data: TableInput) -> DataFrame:
    """Pizzas ordered on each weekday and each day's percentage of all pizzas."""
    counts = (load(spark, data, "customer_orders")
              .groupBy(weekday_name("order_time").alias("day_of_week"))
              .agg(F.count(F.lit(1)).alias("pizza_ct")))
    return with_share(counts, "pizza_ct", "volume")


WEEKDAY_VOLUME_SQL = """
WITH h AS (SELECT dayname(order_time) AS day_of_week, count(*) AS n FROM customer_orders GROUP BY 1),
t AS (SELECT sum(n) AS total FROM h)
SELECT day_of_week, CAST(n AS BIGINT) AS pizza_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS volume
FROM h, t
"""


def weekday_volume_orders(spark: SparkSession, data: TableInput) -> DataFrame:
    """Distinct orders placed on each weekday and each day's percentage of all orders.

    An order's lines normally share one order time; should they not, the order
    counts once, on the weekday of its earliest line, so the weekday counts
    always add up to the number of orders. The count column keeps the name
    ``pizza_ct`` of the per-pizza report.
    """
    orders = load(spark, data, "customer_orders").groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    counts = (orders.groupBy(weekday_name("order_time").alias("day_of_week"))
              .agg(F.count(F.lit(1)).alias("pizza_ct")))
    return with_share(counts, "pizza_ct", "volume")


WEEKDAY_VOLUME_ORDERS_SQL = """
WITH o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
h AS (SELECT dayname(order_time) AS day_of_week, count(*) AS n FROM o GROUP BY 1),
t AS (SELECT sum(n) AS total FROM h)
SELECT day_of_week, CAST(n AS BIGINT) AS pizza_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS volume
FROM h, t
"""


# ---------------------------------------------------------------- courier performance

def _decimal_ratio(num, den, scale: int):
    """``num / den`` for decimal sums, rounded half away from zero; NULL on a zero divisor."""
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(38,{scale})")


KM = "decimal(18,6)"
PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def pickup_timestamp():
    """The pickup text as a wall-clock timestamp, like ``order_time``; NULL when
    it does not parse. The parse is checked first, so bad text never raises."""
    text = F.col("pickup_time")
    return F.when(F.try_to_timestamp(text, F.lit(PICKUP_FORMAT)).isNotNull(),
                  F.to_timestamp_ntz(text, F.lit(PICKUP_FORMAT)))


def courier_speed(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per courier, delivered orders with a known distance and positive duration,
    their total kilometres and minutes, and the overall speed in km/h (total
    distance over total time, so long trips weigh more). Sums are exact
    decimals, so the answer does not depend on how the rows are partitioned."""
    trips = (cleaned_dispatch(spark, data)
             .where(F.col("cancellation").isNull() & F.col("distance").isNotNull() & (F.col("duration") > 0)))
    per = trips.groupBy("runner_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                         F.sum(F.col("distance").cast(KM)).alias("total_km"),
                                         F.sum(F.col("duration").cast(KM)).alias("total_minutes"))
    return per.withColumn("avg_speed_kmh", _decimal_ratio(F.col("total_km") * 60, F.col("total_minutes"), 2))


COURIER_SPEED_SQL = """
WITH d AS (SELECT DISTINCT * FROM runner_orders),
c AS (SELECT runner_id,
             CASE WHEN lower(distance) = 'null' THEN NULL
                  ELSE TRY_CAST(trim(regexp_replace(distance, '[A-Za-z]', '', 'g')) AS DOUBLE) END AS distance,
             CASE WHEN lower(duration) = 'null' THEN NULL
                  ELSE TRY_CAST(trim(regexp_replace(duration, '[A-Za-z]', '', 'g')) AS DOUBLE) END AS duration
      FROM d WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null'))
SELECT runner_id, CAST(count(*) AS BIGINT) AS deliveries, sum(CAST(distance AS DECIMAL(18,6))) AS total_km,
       sum(CAST(duration AS DECIMAL(18,6))) AS total_minutes,
       CAST(round(sum(CAST(distance AS DECIMAL(18,6))) * 60 / sum(CAST(duration AS DECIMAL(18,6))), 2)
            AS DECIMAL(38,2)) AS avg_speed_kmh
FROM c WHERE distance IS NOT NULL AND duration > 0 GROUP BY runner_id
"""


def pickup_minutes(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per courier, the average minutes from an order being placed to its pickup,
    over delivered orders with a pickup time."""
    placed = load(spark, data, "customer_orders").groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    picked = cleaned_dispatch(spark, data).where(F.col("cancellation").isNull()).select(
        "order_id", "runner_id",
        pickup_timestamp().alias("pickup"))
    trips = picked.where(F.col("pickup").isNotNull()).join(placed, on="order_id", how="inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup"))
    per = trips.groupBy("runner_id").agg(F.count(F.lit(1)).alias("pickups"),
                                         F.sum(micros).cast("decimal(38,0)").alias("_micros"))
    return per.select("runner_id", "pickups", _decimal_ratio(
        F.col("_micros"), F.col("pickups").cast("decimal(20,0)") * 60_000_000, 2).alias("avg_pickup_minutes"))


PICKUP_MINUTES_SQL = """
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
d AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders
      WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null')),
p AS (SELECT order_id, runner_id, TRY_CAST(pickup_time AS TIMESTAMP) AS pickup FROM d
      WHERE pickup_time IS NOT NULL AND lower(pickup_time) <> 'null')
SELECT runner_id, CAST(count(*) AS BIGINT) AS pickups,
       CAST(round(sum(epoch_us(pickup) - epoch_us(placed.order_time)) / (count(*) * 60000000), 2)
            AS DECIMAL(38,2)) AS avg_pickup_minutes
FROM p JOIN placed ON p.order_id = placed.order_id
WHERE pickup IS NOT NULL GROUP BY runner_id
"""


def success_rate_by_courier(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per courier, dispatched orders, delivered orders and the delivered percentage."""
    dispatch = dispatch_outcomes(spark, data)
    per = dispatch.groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched_orders"),
        F.count_distinct(F.when(F.col("cancellation").isNull(), F.col("order_id"))).alias("delivered_orders"))
    return per.withColumn("success_pct", pct("delivered_orders", "dispatched_orders"))


SUCCESS_RATE_BY_COURIER_SQL = """
WITH d AS (SELECT DISTINCT order_id, runner_id,
                  CASE WHEN lower(cancellation) IN ('', 'null') THEN NULL ELSE cancellation END AS c
           FROM runner_orders),
g AS (SELECT runner_id, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (WHERE c IS NULL) AS k
      FROM d GROUP BY runner_id)
SELECT runner_id, CAST(n AS BIGINT) AS dispatched_orders, CAST(k AS BIGINT) AS delivered_orders,
       CAST(((2 * k * 10000 + n) // (2 * n)) / 100 AS DECIMAL(38,2)) AS success_pct
FROM g
"""


def prep_by_order_size(spark: SparkSession, data: TableInput) -> DataFrame:
    """For delivered orders with a pickup time, grouped by the number of pizzas
    in the order: how many orders and the average minutes from placing the
    order to its pickup (does a bigger order take longer to prepare?)."""
    orders = load(spark, data, "customer_orders").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time"))
    picked = cleaned_dispatch(spark, data).where(F.col("cancellation").isNull()).select(
        "order_id", pickup_timestamp()
        .alias("pickup"))
    trips = picked.where(F.col("pickup").isNotNull()).join(orders, on="order_id", how="inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup"))
    per = trips.groupBy("pizzas").agg(F.count(F.lit(1)).alias("orders"),
                                      F.sum(micros).cast("decimal(38,0)").alias("_micros"))
    return per.select("pizzas", "orders", _decimal_ratio(
        F.col("_micros"), F.col("orders").cast("decimal(20,0)") * 60_000_000, 2).alias("avg_prep_minutes"))


PREP_BY_ORDER_SIZE_SQL = """
WITH o AS (SELECT order_id, count(*) AS pizzas, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
d AS (SELECT DISTINCT order_id, pickup_time FROM runner_orders
      WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null')),
p AS (SELECT order_id, TRY_CAST(pickup_time AS TIMESTAMP) AS pickup FROM d
      WHERE pickup_time IS NOT NULL AND lower(pickup_time) <> 'null')
SELECT CAST(pizzas AS BIGINT) AS pizzas, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(sum(epoch_us(pickup) - epoch_us(o.order_time)) / (count(*) * 60000000), 2)
            AS DECIMAL(38,2)) AS avg_prep_minutes
FROM p JOIN o ON p.order_id = o.order_id WHERE pickup IS NOT NULL GROUP BY pizzas
"""


def customer_avg_distance(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per customer, delivered orders with a known distance and their average distance in km."""
    customers = load(spark, data, "customer_orders").select("order_id", "customer_id").dropDuplicates()
    trips = (cleaned_dispatch(spark, data).where(F.col("cancellation").isNull() & F.col("distance").isNotNull())
             .select("order_id", "distance"))
    per = (trips.join(customers, on="order_id", how="inner").groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("distance").cast(KM)).alias("_km")))
    return per.select("customer_id", "orders",
                      _decimal_ratio(F.col("_km"), F.col("orders").cast("decimal(20,0)"), 3).alias("avg_distance_km"))


CUSTOMER_AVG_DISTANCE_SQL = """
WITH c AS (SELECT DISTINCT order_id, customer_id FROM customer_orders),
d AS (SELECT order_id,
             TRY_CAST(trim(regexp_replace(distance, '[A-Za-z]', '', 'g')) AS DOUBLE) AS distance
      FROM (SELECT DISTINCT * FROM runner_orders)
      WHERE (cancellation IS NULL OR lower(cancellation) IN ('', 'null'))
        AND distance IS NOT NULL AND lower(distance) <> 'null')
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(sum(CAST(distance AS DECIMAL(18,6))) / count(*), 3) AS DECIMAL(38,3)) AS avg_distance_km
FROM d JOIN c ON d.order_id = c.order_id WHERE distance IS NOT NULL GROUP BY customer_id
"""
