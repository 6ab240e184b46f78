"""Diner loyalty: spend, visits, favourite items and loyalty points.

Inputs are ``purchases`` (one row per item bought; identical rows are separate
items), the ``menu`` dimension and ``members`` (loyalty enrolments; repeated
rows are copies). A purchase counts only when its product is on the menu.

Every job takes ``(spark, data)`` where ``data`` is a folder of Parquet tables
or a mapping of table name to DataFrame, and returns a lazy DataFrame.

The menu is a small fixed dimension; joins against it are left to Spark,
which broadcasts it from its file-size statistics (and adaptive execution
re-checks the real size at run time). ``members`` grows with the customer
base and is never forced into a broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.ranking import rows_at_extreme, top_k, top_per_group_with_ties
from bizlens.sources.tables import TableInput, load

# The bonus product and rates of the points scheme.
BONUS_PRODUCT = "sushi"
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
# The January promotion: double points in the first week after enrolling.
PROMO_START = dt.date(2021, 1, 1)
PROMO_END = dt.date(2021, 1, 31)
PROMO_DAYS = 7


def counted_purchases(spark: SparkSession, data: TableInput) -> DataFrame:
    """Purchases whose product is on the menu, with product name and price."""
    purchases = load(spark, data, "purchases")
    menu = load(spark, data, "menu")
    return purchases.join(menu, on="product_id", how="inner")


def distinct_members(spark: SparkSession, data: TableInput) -> DataFrame:
    """One enrolment per member; repeated enrolment rows are copies."""
    return load(spark, data, "members").dropDuplicates(["customer_id"])


def member_purchases(spark: SparkSession, data: TableInput, how: str = "inner") -> DataFrame:
    """Counted purchases of members (of everyone with ``how="left"``), with each member's join date.

    Equal purchases are counted before the join and written out again after
    it, so a customer with very many purchases sends few rows to one task.
    """
    purchases, menu = load(spark, data, "purchases"), load(spark, data, "menu")
    counted = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("_times"))
    joined = counted.join(menu, on="product_id").join(distinct_members(spark, data), on="customer_id", how=how)
    return joined.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).drop("_times")


def customer_spend(spark: SparkSession, data: TableInput) -> DataFrame:
    """Total amount each customer spent, every item valued at its menu price."""
    return (counted_purchases(spark, data)
            .groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("long")).alias("total_sales")))


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_sales
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def visit_days(spark: SparkSession, data: TableInput) -> DataFrame:
    """Number of distinct days on which each customer bought anything (any product)."""
    return (load(spark, data, "purchases")
            .groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("total_visits")))


VISIT_DAYS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS total_visits
FROM purchases GROUP BY customer_id
"""


def first_purchase(spark: SparkSession, data: TableInput) -> DataFrame:
    """Every item each customer bought on their first purchase day (ties and repeats kept)."""
    firsts = rows_at_extreme(counted_purchases(spark, data), ["customer_id"], "order_date")
    return firsts.select("customer_id", "product_name")


FIRST_PURCHASE_SQL = """
WITH c AS (SELECT p.customer_id, p.order_date, m.product_name
           FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT customer_id, product_name FROM c
WHERE order_date = (SELECT min(order_date) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


def top_product(spark: SparkSession, data: TableInput, k: int = 1) -> DataFrame:
    """The ``k`` most purchased menu items; ties broken by name in binary order."""
    counts = counted_purchases(spark, data).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchase_count"))
    return top_k(counts, [F.desc("purchase_count"), F.asc("product_name")], k)


TOP_PRODUCT_SQL = """
SELECT m.product_name, CAST(count(*) AS BIGINT) AS purchase_count
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY purchase_count DESC, m.product_name ASC
LIMIT 1
"""


def favorite_product(spark: SparkSession, data: TableInput) -> DataFrame:
    """Each customer's most often bought items, every tie kept."""
    counts = (counted_purchases(spark, data)
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("purchase_count")))
    return top_per_group_with_ties(counts, ["customer_id"], "purchase_count")


FAVORITE_PRODUCT_SQL = """
WITH c AS (SELECT p.customer_id, m.product_name, count(*) AS n
           FROM purchases p JOIN menu m ON p.product_id = m.product_id
           GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, CAST(n AS BIGINT) AS purchase_count FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


def first_after_join(spark: SparkSession, data: TableInput) -> DataFrame:
    """Items each member bought on their first purchase day strictly after enrolling."""
    after = member_purchases(spark, data).where(F.col("order_date") > F.col("join_date"))
    firsts = rows_at_extreme(after, ["customer_id"], "order_date")
    return firsts.select("customer_id", "product_name", "join_date", "order_date")


FIRST_AFTER_JOIN_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members),
a AS (SELECT p.customer_id, m.product_name, mem.join_date, p.order_date
      FROM purchases p JOIN menu m ON p.product_id = m.product_id
      JOIN mem ON p.customer_id = mem.customer_id
      WHERE p.order_date > mem.join_date)
SELECT * FROM a
WHERE order_date = (SELECT min(order_date) FROM a a2 WHERE a2.customer_id = a.customer_id)
"""


def last_before_join(spark: SparkSession, data: TableInput) -> DataFrame:
    """All items each member bought on their last purchase day strictly before enrolling."""
    before = member_purchases(spark, data).where(F.col("order_date") < F.col("join_date"))
    lasts = rows_at_extreme(before, ["customer_id"], "order_date", largest=True)
    return lasts.select("customer_id", "product_name")


LAST_BEFORE_JOIN_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members),
b AS (SELECT p.customer_id, m.product_name, p.order_date
      FROM purchases p JOIN menu m ON p.product_id = m.product_id
      JOIN mem ON p.customer_id = mem.customer_id
      WHERE p.order_date < mem.join_date)
SELECT customer_id, product_name FROM b
WHERE order_date = (SELECT max(order_date) FROM b b2 WHERE b2.customer_id = b.customer_id)
"""


def last_before_join_one(spark: SparkSession, data: TableInput) -> DataFrame:
    """One item per member from their last purchase day before enrolling: the
    smallest product name (binary order) bought that day.

    A single aggregation does it: the minimum of (-day number, name) picks the
    latest day and then the smallest name, and aggregates partially per task.
    """
    before = member_purchases(spark, data).where(F.col("order_date") < F.col("join_date"))
    pick = F.min(F.struct((-F.unix_date("order_date")).alias("neg_day"), F.col("product_name"),
                          F.col("order_date")))
    return (before.groupBy("customer_id", "join_date").agg(pick.alias("_p"))
            .select("customer_id", F.col("_p.product_name").alias("product_name"), "join_date",
                    F.col("_p.order_date").alias("order_date")))


LAST_BEFORE_JOIN_ONE_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members),
b AS (SELECT p.customer_id, m.product_name, mem.join_date, p.order_date
      FROM purchases p JOIN menu m ON p.product_id = m.product_id
      JOIN mem ON p.customer_id = mem.customer_id
      WHERE p.order_date < mem.join_date),
l AS (SELECT customer_id, max(order_date) AS d FROM b GROUP BY customer_id)
SELECT b.customer_id, min(b.product_name) AS product_name, b.join_date, b.order_date
FROM b JOIN l ON b.customer_id = l.customer_id AND b.order_date = l.d
GROUP BY b.customer_id, b.join_date, b.order_date
"""


def pre_join_spend(spark: SparkSession, data: TableInput) -> DataFrame:
    """Items bought and money spent by each member before enrolling."""
    before = member_purchases(spark, data).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(F.col("price").cast("long")).alias("total_spent"))


PRE_JOIN_SPEND_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT p.customer_id, CAST(count(*) AS BIGINT) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date < mem.join_date
GROUP BY p.customer_id
"""


def points(spark: SparkSession, data: TableInput, rate: int = POINTS_PER_UNIT,
           bonus_product: str = BONUS_PRODUCT, bonus_multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points of every customer: ``rate`` per currency unit, multiplied on the bonus product."""
    mult = F.when(F.col("product_name") == bonus_product, bonus_multiplier).otherwise(1)
    earned = F.col("price").cast("long") * rate * mult
    return counted_purchases(spark, data).groupBy("customer_id").agg(F.sum(earned).alias("total_points"))


POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def promo_points(spark: SparkSession, data: TableInput, start: dt.date = PROMO_START,
                 end: dt.date = PROMO_END, days: int = PROMO_DAYS, rate: int = POINTS_PER_UNIT,
                 bonus_product: str = BONUS_PRODUCT, bonus_multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Members' points inside a promotion period: everything earns double during
    the first ``days`` days from enrolment (join day included), otherwise the
    usual rule applies; bonuses never stack."""
    rows = member_purchases(spark, data).where(
        F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("order_date") >= F.col("join_date")))
    in_week = F.col("order_date") < F.date_add("join_date", days)
    mult = (F.when(in_week, bonus_multiplier)
            .when(F.col("product_name") == bonus_product, bonus_multiplier)
            .otherwise(1))
    earned = F.col("price").cast("long") * rate * mult
    return rows.groupBy("customer_id").agg(F.sum(earned).alias("total_points"))


PROMO_POINTS_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN p.order_date < mem.join_date + INTERVAL 7 DAY THEN 20
                               WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31' AND p.order_date >= mem.join_date
GROUP BY p.customer_id
"""


def promo_window_points(spark: SparkSession, data: TableInput, customers: Sequence[str] | None = None,
                        start: dt.date = PROMO_START, end: dt.date = PROMO_END, days: int = PROMO_DAYS,
                        rate: int = POINTS_PER_UNIT, bonus_multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points of listed members (default: all) for purchases from enrolment up to
    ``days`` days after it (both ends included), inside the promotion period;
    every such purchase earns the doubled rate whatever the product."""
    rows = member_purchases(spark, data)
    if customers is not None:
        rows = rows.where(F.col("customer_id").isin(list(customers)))
    rows = rows.where(
        F.col("order_date").between(F.col("join_date"), F.date_add("join_date", days))
        & F.col("order_date").between(F.lit(start), F.lit(end)))
    earned = F.col("price").cast("long") * (rate * bonus_multiplier)
    return rows.groupBy("customer_id").agg(F.sum(earned).alias("total_points"))


PROMO_WINDOW_POINTS_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT p.customer_id, CAST(sum(m.price * 20) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date BETWEEN mem.join_date AND mem.join_date + INTERVAL 7 DAY
  AND p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY p.customer_id
"""


def member_flags(spark: SparkSession, data: TableInput) -> DataFrame:
    """Every counted purchase with its product, price and whether the customer
    was a member on that day (``Y`` from the join date on, else ``N``)."""
    rows = member_purchases(spark, data, how="left")
    member = F.when(F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), "Y").otherwise("N")
    return rows.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


MEMBER_FLAGS_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN mem.join_date IS NOT NULL AND p.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN mem ON p.customer_id = mem.customer_id
"""


def member_ranking(spark: SparkSession, data: TableInput) -> DataFrame:
    """As :func:`member_flags`, plus ``ranking``: the position of the purchase
    day among the customer's member days (1 for the first day as a member,
    same-day purchases share it); NULL for purchases made before joining.

    Days are ranked over distinct (customer, day) pairs, which are bounded by
    the calendar, and joined back, so no window holds a customer's raw rows.
    """
    flags = member_flags(spark, data)
    days = flags.where(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranked = days.withColumn("ranking", F.dense_rank().over(
        Window.partitionBy("customer_id").orderBy("order_date")).cast("int"))
    return flags.join(ranked, on=["customer_id", "order_date"], how="left").select(
        "customer_id", "order_date", "product_name", "price", "member", "ranking")


MEMBER_RANKING_SQL = """
WITH mem AS (SELECT DISTINCT customer_id, join_date FROM members),
f AS (SELECT p.customer_id, p.order_date, m.product_name, m.price,
             CASE WHEN mem.join_date IS NOT NULL AND p.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS member
      FROM purchases p JOIN menu m ON p.product_id = m.product_id
      LEFT JOIN mem ON p.customer_id = mem.customer_id)
SELECT *, CAST(CASE WHEN member = 'Y'
                    THEN dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER)
          AS ranking
FROM f
"""


def bought_together(spark: SparkSession, data: TableInput) -> DataFrame:
    """Pairs of menu items that diners buy on one visit, and how much more often than chance.

    A visit is one customer on one day, with each product once. Visits with
    equal baskets are counted first; pairs are then formed within a basket,
    which holds no more products than the menu.
    """
    bought = load(spark, data, "purchases").join(load(spark, data, "menu").select("product_id").distinct(), "product_id", "left_semi")
    baskets = (bought.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("visits")))
    # a pair of a product with itself counts the product's visits, and the pair of NULLs all visits
    firsts = baskets.select("basket", "visits", F.explode(F.array_append("basket", F.lit(None).cast("bigint"))).alias("a"))
    counts = (firsts.select("a", "visits", F.explode(F.filter(F.array_append("basket", F.lit(None).cast("bigint")),
                                                              lambda b: b.isNull() & F.col("a").isNull() | (b >= F.col("a")))).alias("b"))
              .groupBy("a", "b").agg(F.sum("visits").alias("n")))
    names = load(spark, data, "menu").groupBy("product_id").agg(F.min("product_name").alias("name"))
    single = counts.where("a = b").join(names, F.col("a") == F.col("product_id")).select("product_id", "name", F.col("n").alias("alone"))
    whole = Window.partitionBy()  # at most one row for each pair of menu items
    pairs = (counts.withColumn("_all", F.max(F.when(F.col("a").isNull(), F.col("n"))).over(whole)).where("a < b")
             .join(single.select(F.col("product_id").alias("a"), F.col("name").alias("name_a"), F.col("alone").alias("_a")), "a")
             .join(single.select(F.col("product_id").alias("b"), F.col("name").alias("name_b"), F.col("alone").alias("_b")), "b"))
    together, everyone, a, b = (F.col(c).cast("decimal(16,0)") for c in ("n", "_all", "_a", "_b"))
    # rounded half up in whole ten-thousandths, without loss
    lift = F.call_function("div", together * everyone * F.lit(20000).cast("decimal(5,0)") + a * b, a * b * F.lit(2).cast("decimal(1,0)"))
    return pairs.select(F.col("a").alias("product_a"), "name_a", F.col("b").alias("product_b"), "name_b",
                        F.col("n").alias("visits_together"),
                        (lift.cast("decimal(20,0)") * F.lit("0.0001").cast("decimal(5,4)")).cast("decimal(38,4)").alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date, p.product_id FROM purchases p JOIN menu m ON p.product_id = m.product_id),
s AS (SELECT product_id, CAST(count(*) AS HUGEINT) AS n FROM v GROUP BY 1),
al AS (SELECT CAST(count(*) AS HUGEINT) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v)),
c AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
      FROM v x JOIN v y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT a AS product_a, ma.product_name AS name_a, b AS product_b, mb.product_name AS name_b,
       CAST(c.n AS BIGINT) AS visits_together,
       CAST(((2 * c.n * (SELECT n FROM al) * 10000 + sa.n * sb.n) // (2 * sa.n * sb.n)) / 10000 AS DECIMAL(38,4)) AS lift
FROM c JOIN s sa ON a = sa.product_id JOIN s sb ON b = sb.product_id
JOIN menu ma ON a = ma.product_id JOIN menu mb ON b = mb.product_id
"""

# Scores run from 1 to this number.
SCORES = 5
# Values up to this distance apart are ranked within one task.
_RANGE = 1 << 16


def customer_scores(spark: SparkSession, data: TableInput) -> DataFrame:
    """Every customer's last visit, visits and spend, each with a score from 1 to 5 (best).

    A score is 1 plus the fifths of all customers that have a strictly worse
    value, rounded down. The values where scores change are found from counts
    per value: first over ranges of values, then within the ranges, so no task
    ranks all customers.
    """
    visits = counted_purchases(spark, data).groupBy("customer_id", "order_date").agg(F.sum(F.col("price").cast("long")).alias("spend"))
    people = visits.groupBy("customer_id").agg(F.max("order_date").alias("last_visit"), F.count("*").alias("visits"),
                                               F.sum("spend").alias("spend"))
    measures = {"recency": F.unix_date("last_visit").cast("long"), "frequency": F.col("visits"), "spend": F.col("spend")}
    values = people.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value"))
                                               for m, v in measures.items()])).alias("_m")).select("_m.*")
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col("value") / _RANGE))
    upto = Window.partitionBy("measure").orderBy("range")
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("_n")).withColumns({
        "_before": F.sum("_n").over(upto.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"),
        "_all": F.sum("_n").over(Window.partitionBy("measure"))})
    inside = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(ranges, ["measure", "range"]).withColumn("_upto", F.col("_before") + F.sum("n").over(inside))
    # above this value, at least k fifths of the customers are worse
    bounds = reached.agg(F.struct(*[
        F.min(F.when((F.col("measure") == m) & (SCORES * F.col("_upto") >= k * F.col("_all")), F.col("value"))).alias(f"{m}_{k}")
        for m in measures for k in range(1, SCORES)])).scalar()
    scored = people.withColumn("_bounds", bounds)
    return scored.select("customer_id", "last_visit", "visits", "spend", *[
        sum(((v > F.col(f"_bounds.{m}_{k}")).cast("int") for k in range(1, SCORES)), F.lit(1)).alias(f"{m}_score")
        for m, v in measures.items()])


CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_visit, CAST(count(DISTINCT order_date) AS BIGINT) AS visits,
                  CAST(sum(price) AS BIGINT) AS spend
           FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
