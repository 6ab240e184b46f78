"""Delivery kitchen: ingredients, earnings, couriers and one table of order facts.

Besides the raw order lines and dispatch records these jobs read the small
dimension tables ``pizza_names``, ``pizza_recipes``, ``pizza_toppings`` and
``pizza_prices``, and ``runners``.

Recipes, exclusions and extras are lists of topping ids as text. Spaces around
an id don't matter, an id counts once in a list, and every spelling of
"missing" is an empty list. Pizzas with equal lists are counted before the
lists are taken apart, so the work follows the number of different wishes, not
of pizzas.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.text import missing_as_null
from bizlens.plans.delivery import clean_records, delivered_order_ids, pickup_timestamp
from bizlens.sources.tables import TableInput, load, shared_dir, write_table

# What a courier earns for each kilometre.
RATE_PER_KM = Decimal("0.40")


# ---------------------------------------------------------------- ingredients

def topping_ids(c: Column | str) -> Column:
    """The distinct ids of a comma-separated list; an empty array for a missing one. Text that is no id is ignored."""
    ids = F.transform(F.split(missing_as_null(c), ","), lambda part: F.trim(part).try_cast("bigint"))
    return F.coalesce(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())), F.array().cast("array<bigint>"))


def _with_recipe(spark: SparkSession, data: TableInput, pizzas: DataFrame) -> DataFrame:
    """Add what each pizza uses: ``base`` (its recipe without the exclusions) and ``added`` (its extras)."""
    recipes = load(spark, data, "pizza_recipes").select("pizza_id", topping_ids("toppings").alias("_recipe"))
    recipe = F.coalesce("_recipe", F.array().cast("array<bigint>"))
    return (pizzas.join(recipes, on="pizza_id", how="left")
            .withColumns({"base": F.array_except(recipe, topping_ids("exclusions")), "added": topping_ids("extras")})
            .drop("_recipe"))


def _per_topping(spark: SparkSession, data: TableInput, counts: DataFrame, names: list[str]) -> DataFrame:
    """One row for each known topping with its ``names`` from ``counts``, 0 where it has none."""
    return (load(spark, data, "pizza_toppings").join(counts, on="topping_id", how="left")
            .select("topping_id", "topping_name", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in names]))


def ingredient_usage(spark: SparkSession, data: TableInput) -> DataFrame:
    """Units of each topping in all delivered pizzas: one for a recipe topping that isn't
    excluded, one more for an extra. Toppings that are never used show 0."""
    delivered = load(spark, data, "customer_orders").join(delivered_order_ids(spark, data), on="order_id", how="left_semi")
    wishes = delivered.groupBy("pizza_id", "exclusions", "extras").agg(F.count("*").alias("pizzas"))
    units = (_with_recipe(spark, data, wishes)
             .select(F.explode(F.concat("base", "added")).alias("topping_id"), "pizzas")
             .groupBy("topping_id").agg(F.sum("pizzas").alias("units_used")))
    return _per_topping(spark, data, units, ["units_used"])


_IDS = """list_distinct([TRY_CAST(trim(x) AS BIGINT) FOR x IN string_split(
    CASE WHEN {0} IS NULL OR lower({0}) IN ('', 'null') THEN '' ELSE {0} END, ',')])"""

INGREDIENT_USAGE_SQL = f"""
WITH d AS (SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR lower(cancellation) IN ('', 'null')),
p AS (SELECT row_number() OVER () AS n, pizza_id, {_IDS.format("exclusions")} AS less, {_IDS.format("extras")} AS more
      FROM customer_orders WHERE order_id IN (SELECT order_id FROM d)),
r AS (SELECT pizza_id, unnest({_IDS.format("toppings")}) AS topping_id FROM pizza_recipes),
u AS (SELECT topping_id FROM p JOIN r ON p.pizza_id = r.pizza_id WHERE NOT list_contains(less, topping_id)
      UNION ALL SELECT unnest(more) FROM p)
SELECT t.topping_id, t.topping_name, CAST(count(u.topping_id) AS BIGINT) AS units_used
FROM pizza_toppings t LEFT JOIN u ON t.topping_id = u.topping_id GROUP BY 1, 2
"""


def topping_changes(spark: SparkSession, data: TableInput) -> DataFrame:
    """For each topping, the ordered pizzas that name it as an extra and as an exclusion."""
    wishes = load(spark, data, "customer_orders").groupBy("exclusions", "extras").agg(F.count("*").alias("pizzas"))
    added = F.transform(topping_ids("extras"), lambda i: F.struct(i.alias("topping_id"), F.lit(True).alias("added")))
    excluded = F.transform(topping_ids("exclusions"), lambda i: F.struct(i.alias("topping_id"), F.lit(False).alias("added")))
    counts = (wishes.select(F.explode(F.concat(added, excluded)).alias("_t"), "pizzas").groupBy("_t.topping_id")
              .agg(F.sum(F.when(F.col("_t.added"), F.col("pizzas"))).alias("times_added"),
                   F.sum(F.when(~F.col("_t.added"), F.col("pizzas"))).alias("times_excluded")))
    return _per_topping(spark, data, counts, ["times_added", "times_excluded"])


TOPPING_CHANGES_SQL = f"""
WITH a AS (SELECT unnest({_IDS.format("extras")}) AS id FROM customer_orders),
e AS (SELECT unnest({_IDS.format("exclusions")}) AS id FROM customer_orders)
SELECT topping_id, topping_name, CAST((SELECT count(*) FROM a WHERE id = topping_id) AS BIGINT) AS times_added,
       CAST((SELECT count(*) FROM e WHERE id = topping_id) AS BIGINT) AS times_excluded
FROM pizza_toppings
"""


def kitchen_tickets(spark: SparkSession, data: TableInput) -> DataFrame:
    """The full ingredient list of every ordered pizza, delivered or not.

    ``ingredients`` names the toppings in the order of their ids, with ``2x``
    before one that the recipe has and the customer adds again; it is empty for
    a pizza without toppings. The order lines aren't shuffled: the few toppings
    come to them as one map.
    """
    toppings = load(spark, data, "pizza_toppings").where("topping_id IS NOT NULL")
    names = toppings.groupBy("topping_id").agg(F.min("topping_name").alias("topping_name")).agg(
        F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()
    pizzas = load(spark, data, "customer_orders").join(load(spark, data, "pizza_names"), on="pizza_id", how="left")
    used = F.array_sort(F.array_union("base", "added"))
    lines = F.transform(used, lambda i: F.concat(
        F.when(F.array_contains("base", i) & F.array_contains("added", i), "2x ").otherwise(""), F.col("_names")[i]))
    return (_with_recipe(spark, data, pizzas).withColumn("_names", names)
            .select("order_id", "customer_id", "pizza_id", "order_time", "pizza_name",
                    F.array_join(lines, ", ").alias("ingredients")))


KITCHEN_TICKETS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, *, {_IDS.format("exclusions")} AS less, {_IDS.format("extras")} AS more
           FROM customer_orders),
r AS (SELECT pizza_id, unnest({_IDS.format("toppings")}) AS topping_id FROM pizza_recipes),
u AS (SELECT n, topping_id FROM p JOIN r ON p.pizza_id = r.pizza_id WHERE NOT list_contains(less, topping_id)
      UNION ALL SELECT n, unnest(more) FROM p),
g AS (SELECT n, u.topping_id, CASE WHEN count(*) = 2 THEN '2x ' ELSE '' END || topping_name AS line
      FROM u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY n, u.topping_id, topping_name),
l AS (SELECT n, string_agg(line, ', ' ORDER BY topping_id) AS ingredients FROM g GROUP BY n)
SELECT order_id, customer_id, p.pizza_id, order_time, pizza_name, coalesce(ingredients, '') AS ingredients
FROM p LEFT JOIN pizza_names m ON p.pizza_id = m.pizza_id LEFT JOIN l ON p.n = l.n
"""


# ---------------------------------------------------------------- orders and earnings

def dispatch_by_order(spark: SparkSession, data: TableInput) -> DataFrame:
    """One cleaned dispatch record for each order. Records of an order are copies; should they
    differ, a delivered one goes before a cancelled one, then the lowest values."""
    records = clean_records(load(spark, data, "runner_orders"))
    record = F.struct("cancellation", "runner_id", "pickup_time", "distance", "duration")
    return records.groupBy("order_id").agg(F.min(record).alias("_r")).select("order_id", "_r.*")


def priced_orders(spark: SparkSession, data: TableInput) -> DataFrame:
    """Each order's time, customer, number of pizzas and value; a pizza without a price adds 0."""
    prices = load(spark, data, "pizza_prices").select("pizza_id", "price")
    return (load(spark, data, "customer_orders").join(prices, on="pizza_id", how="left").groupBy("order_id")
            .agg(F.min(F.struct("order_time", "customer_id")).alias("_first"), F.count("*").alias("pizzas"),
                 F.sum(F.coalesce("price", F.lit(0).cast("decimal(5,2)"))).cast("decimal(38,2)").alias("order_value"))
            .select("order_id", "_first.customer_id", "_first.order_time", "pizzas", "order_value"))


def orders_with_dispatch(spark: SparkSession, data: TableInput) -> DataFrame:
    """One row per order with its value, its status (``waiting``, ``delivered`` or ``cancelled``) and its delivery."""
    dispatch = dispatch_by_order(spark, data).select(
        "order_id", "runner_id", pickup_timestamp().alias("pickup_time"), F.col("distance").alias("distance_km"),
        F.col("duration").alias("duration_min"), F.when(F.col("cancellation").isNull(), "delivered")
        .otherwise("cancelled").alias("_outcome"))
    wait = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup_time")) / F.lit(60_000_000)
    return priced_orders(spark, data).join(dispatch, on="order_id", how="left").select(
        "order_id", "customer_id", "order_time", "pizzas", "order_value",
        F.coalesce("_outcome", F.lit("waiting")).alias("status"), "runner_id", "pickup_time",
        wait.alias("wait_min"), "distance_km", "duration_min")


def order_facts(spark: SparkSession, data: TableInput, out_path: str | None = None) -> DataFrame:
    """Write the table of all orders (replacing any earlier version) and return it."""
    return write_table(orders_with_dispatch(spark, data), out_path or shared_dir(spark, "tables", "delivery_order_facts"))


_CLEAN_NUMBER = """CASE WHEN lower({0}) = 'null' THEN NULL
    ELSE TRY_CAST(trim(regexp_replace({0}, '[A-Za-z]', '', 'g')) AS DOUBLE) END"""

_ORDERS_CTE = f"""
WITH d AS (SELECT DISTINCT order_id, runner_id,
                  CASE WHEN lower(pickup_time) = 'null' THEN NULL ELSE pickup_time END AS pickup,
                  {_CLEAN_NUMBER.format("distance")} AS distance_km, {_CLEAN_NUMBER.format("duration")} AS duration_min,
                  CASE WHEN lower(cancellation) IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
           FROM runner_orders),
one AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY cancellation NULLS FIRST,
        runner_id NULLS FIRST, pickup NULLS FIRST, distance_km NULLS FIRST, duration_min NULLS FIRST) = 1),
o AS (SELECT order_id, min(order_time) AS order_time, count(*) AS pizzas, sum(coalesce(price, 0)) AS order_value
      FROM customer_orders c LEFT JOIN pizza_prices p ON c.pizza_id = p.pizza_id GROUP BY order_id)
"""

ORDER_FACTS_SQL = _ORDERS_CTE + f"""
SELECT o.order_id, (SELECT min(customer_id) FROM customer_orders c
                    WHERE c.order_id = o.order_id AND c.order_time = o.order_time) AS customer_id,
       order_time, CAST(pizzas AS BIGINT) AS pizzas, CAST(order_value AS DECIMAL(38,2)) AS order_value,
       CASE WHEN one.order_id IS NULL THEN 'waiting' WHEN cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END
         AS status, runner_id, try_strptime(pickup, '%Y-%m-%d %H:%M:%S') AS pickup_time,
       (epoch_us(try_strptime(pickup, '%Y-%m-%d %H:%M:%S')) - epoch_us(order_time)) / 60000000 AS wait_min,
       distance_km, duration_min
FROM o LEFT JOIN one ON o.order_id = one.order_id
"""


def monthly_margin(spark: SparkSession, data: TableInput, rate_per_km: Decimal = RATE_PER_KM) -> DataFrame:
    """Per month of ordering: delivered orders, what their pizzas earned, what their couriers
    cost at ``rate_per_km`` and what is left. Prices add up by pizza and distances by order."""
    months = (orders_with_dispatch(spark, data).where("status = 'delivered'")
              .groupBy(F.trunc("order_time", "month").alias("month_start"))
              .agg(F.count("*").alias("delivered_orders"), F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
                   (F.coalesce(F.sum("distance_km"), F.lit(0.0)) * float(rate_per_km)).alias("courier_pay")))
    return months.withColumn("margin", F.col("revenue").cast("double") - F.col("courier_pay"))


MONTHLY_MARGIN_SQL = _ORDERS_CTE + """
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue, coalesce(sum(distance_km), 0) * 0.4::DOUBLE AS courier_pay,
       CAST(sum(order_value) AS DOUBLE) - coalesce(sum(distance_km), 0) * 0.4::DOUBLE AS margin
FROM o JOIN one ON o.order_id = one.order_id WHERE cancellation IS NULL GROUP BY 1
"""


# ---------------------------------------------------------------- couriers

def courier_signups(spark: SparkSession, data: TableInput) -> DataFrame:
    """Couriers who signed up in each week, named by its Monday."""
    return (load(spark, data, "runners").groupBy(F.trunc("registration_date", "week").alias("week_start"))
            .agg(F.count_distinct("runner_id").alias("signups")))


COURIER_SIGNUPS_SQL = """
SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, CAST(count(DISTINCT runner_id) AS BIGINT) AS signups
FROM runners GROUP BY 1
"""


def peak_load(spark: SparkSession, data: TableInput) -> DataFrame:
    """For each clock hour, the deliveries under way in it and the most at one moment.

    A delivery is under way from its pickup for its duration, in whole seconds,
    without the last moment. It is cut at the hours, and its starts and ends
    are added up by second, so an hour's running count has at most 3,601 rows
    however many deliveries it sees.
    """
    start, seconds = F.col("start"), F.round(F.col("duration") * 60).cast("bigint")
    trips = (dispatch_by_order(spark, data).where(F.col("cancellation").isNull() & (F.col("duration") > 0))
             .select(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), pickup_timestamp()).alias("start"),
                     seconds.alias("seconds")).where(start.isNotNull() & (F.col("seconds") > 0))
             .select("start", (start + F.col("seconds")).alias("end")))
    hour = F.col("hour")
    cut = trips.withColumn("hour", F.explode(F.sequence(F.floor(start / 3600), F.floor((F.col("end") - 1) / 3600))))
    steps = F.explode(F.array(
        F.struct(F.greatest(start, hour * 3600).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trip")),
        F.struct(F.least(F.col("end"), (hour + 1) * 3600).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trip"))))
    moments = (cut.select("hour", steps.alias("s")).groupBy("hour", "s.at")
               .agg(F.sum("s.change").alias("change"), F.sum("s.trip").alias("trips")))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return (moments.withColumn("load", running).groupBy("hour")
            .agg(F.sum("trips").alias("deliveries"), F.max("load").alias("peak_deliveries"))
            .select(F.timestamp_add("HOUR", hour, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("hour_start"),
                    "deliveries", "peak_deliveries"))


PEAK_LOAD_SQL = _ORDERS_CTE + """
, t AS (SELECT row_number() OVER () AS n, epoch_us(try_strptime(pickup, '%Y-%m-%d %H:%M:%S')) // 1000000 AS a,
               CAST(round(duration_min * 60) AS BIGINT) AS s
        FROM one WHERE cancellation IS NULL AND duration_min > 0),
u AS (SELECT n, a, a + s AS b FROM t WHERE a IS NOT NULL AND s > 0),
h AS (SELECT n, a, b, unnest(generate_series(a // 3600, (b - 1) // 3600)) AS hour FROM u),
m AS (SELECT x.hour, x.n, count(*) AS load
      FROM h x JOIN h y ON x.hour = y.hour AND greatest(x.a, x.hour * 3600) >= y.a AND greatest(x.a, x.hour * 3600) < y.b
      GROUP BY x.hour, x.n)
SELECT make_timestamp(hour * 3600000000) AS hour_start, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(max(load) AS BIGINT) AS peak_deliveries
FROM m GROUP BY hour
"""
