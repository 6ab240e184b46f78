"""Subscription lifecycle: journeys, trials, churn, conversion and snapshots.

Input is ``subscriptions`` (one row per customer entering a plan) and the
``plans`` dimension (0 free trial, 1 standard monthly, 2 premium monthly,
3 premium yearly, 4 churn). Identical subscription rows are one event.

"All customers" is always the number of distinct customers in the whole,
unfiltered log; it is computed once as a scalar subquery. A customer's events
are ordered by (start_date, plan_id), which is a total order on distinct
events. Histories are deduplicated before any per-customer shuffle; after
deduplication a customer holds at most one event per plan and day, which
bounds every window partition by the calendar rather than by data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import pct, ratio
from bizlens.operators.ranking import last_by
from bizlens.operators.sequence import distinct_events, with_neighbours
from bizlens.operators.share import with_share
from bizlens.sources.tables import TableInput, load

# Plan ids of the product catalogue.
TRIAL, STANDARD_MONTHLY, PREMIUM_MONTHLY, PREMIUM_YEARLY, CHURN = 0, 1, 2, 3, 4
CHURN_NAME = "churn"
# Customers whose journeys the onboarding review looks at.
JOURNEY_CUSTOMERS = (1, 2, 11, 13, 15, 16, 18, 19)
REPORT_YEAR = 2020
SNAPSHOT_DATE = dt.date(2020, 12, 31)
BUCKET_DAYS = 30
ORDER = ["start_date", "plan_id"]


def events(spark: SparkSession, data: TableInput) -> DataFrame:
    """Distinct subscription events; unknown plans kept."""
    return distinct_events(load(spark, data, "subscriptions"))


def known_events(spark: SparkSession, data: TableInput) -> DataFrame:
    """Distinct events whose plan exists, with the plan's name."""
    plans = load(spark, data, "plans").select("plan_id", "plan_name")
    return events(spark, data).join(plans, on="plan_id", how="inner")


def all_customers(spark: SparkSession, data: TableInput) -> Column:
    """Distinct customers of the whole log, as a scalar subquery column."""
    return load(spark, data, "subscriptions").agg(F.count_distinct("customer_id")).scalar()


ALL_CUSTOMERS_SQL = "(SELECT count(DISTINCT customer_id) FROM subscriptions)"


def _year_range(col: str, year: int) -> Column:
    # A half-open date range (rather than year(col) = y) is pushed down to the Parquet scan.
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def journeys(spark: SparkSession, data: TableInput, customers: Sequence[int] = JOURNEY_CUSTOMERS) -> DataFrame:
    """The named plan history of the chosen customers."""
    return (known_events(spark, data).where(F.col("customer_id").isin(list(customers)))
            .select("customer_id", "plan_id", "plan_name", "start_date"))


JOURNEYS_SQL = """
SELECT DISTINCT s.customer_id, s.plan_id, p.plan_name, s.start_date
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.customer_id IN (1, 2, 11, 13, 15, 16, 18, 19)
"""


def customer_count(spark: SparkSession, data: TableInput) -> DataFrame:
    """Number of customers that ever appear in the log (unknown plans included)."""
    return load(spark, data, "subscriptions").agg(F.count_distinct("customer_id").alias("customer_ct"))


CUSTOMER_COUNT_SQL = "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_ct FROM subscriptions"


def customer_count_approx(spark: SparkSession, data: TableInput, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++, relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch, so memory does not grow with the log.
    """
    return load(spark, data, "subscriptions").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customer_ct"))


def _trial_starts(spark: SparkSession, data: TableInput, trial: int) -> DataFrame:
    plans = load(spark, data, "plans").select("plan_id")
    subs = load(spark, data, "subscriptions").where(F.col("plan_id") == trial)
    return subs.join(plans, on="plan_id", how="left_semi")


def trials_by_month(spark: SparkSession, data: TableInput, trial: int = TRIAL) -> DataFrame:
    """Distinct customers starting a trial in each month number, years merged."""
    return (_trial_starts(spark, data, trial)
            .groupBy(F.month("start_date").alias("start_date_month"))
            .agg(F.count_distinct("customer_id").alias("ct")))


TRIALS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS start_date_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS ct
FROM subscriptions WHERE plan_id = 0 AND plan_id IN (SELECT plan_id FROM plans)
GROUP BY 1
"""


def trials_by_month_calendar(spark: SparkSession, data: TableInput, trial: int = TRIAL) -> DataFrame:
    """Distinct customers starting a trial in each calendar month, years kept apart."""
    return (_trial_starts(spark, data, trial)
            .groupBy(F.trunc("start_date", "month").alias("start_date_month"))
            .agg(F.count_distinct("customer_id").alias("ct")))


TRIALS_BY_MONTH_CALENDAR_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_date_month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS ct
FROM subscriptions WHERE plan_id = 0 AND plan_id IN (SELECT plan_id FROM plans)
GROUP BY 1
"""


def starts_after(spark: SparkSession, data: TableInput, year: int = REPORT_YEAR) -> DataFrame:
    """Plan entries per plan dated after the given year."""
    return (known_events(spark, data).where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
            .groupBy("plan_id", "plan_name").agg(F.count(F.lit(1)).alias("ct")))


STARTS_AFTER_SQL = """
SELECT s.plan_id, p.plan_name, CAST(count(*) AS BIGINT) AS ct
FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2021-01-01'
GROUP BY s.plan_id, p.plan_name
"""


def churn_rate(spark: SparkSession, data: TableInput, churn_name: str = CHURN_NAME, scale: int = 2) -> DataFrame:
    """Churn events, and distinct churners as a percentage of all customers (always one row)."""
    plans = load(spark, data, "plans").where(F.col("plan_name") == churn_name).select("plan_id")
    churns = events(spark, data).join(plans, on="plan_id", how="left_semi")
    return churns.agg(
        F.count(F.lit(1)).alias("customer_ct"),
        F.count_distinct("customer_id").alias("_churners"),
    ).select(F.lit(churn_name).alias("plan_name"), "customer_ct",
             pct("_churners", all_customers(spark, data), scale).alias("churn_percentage"))


def churn_rate_rounded(spark: SparkSession, data: TableInput, churn_name: str = CHURN_NAME) -> DataFrame:
    """As :func:`churn_rate`, with the percentage to one decimal place."""
    return churn_rate(spark, data, churn_name, scale=1)


CHURN_RATE_SQL = """
WITH c AS (SELECT DISTINCT s.* FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
           WHERE p.plan_name = 'churn'),
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions)
SELECT 'churn' AS plan_name, CAST((SELECT count(*) FROM c) AS BIGINT) AS customer_ct,
       CAST(((2 * (SELECT count(DISTINCT customer_id) FROM c) * 10000 + total) // (2 * total)) / 100
            AS DECIMAL(38,2)) AS churn_percentage
FROM t
"""

CHURN_RATE_ROUNDED_SQL = """
WITH c AS (SELECT DISTINCT s.* FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
           WHERE p.plan_name = 'churn'),
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions)
SELECT 'churn' AS plan_name, CAST((SELECT count(*) FROM c) AS BIGINT) AS customer_ct,
       CAST(((2 * (SELECT count(DISTINCT customer_id) FROM c) * 1000 + total) // (2 * total)) / 10
            AS DECIMAL(38,1)) AS churn_percentage
FROM t
"""


def _history(spark: SparkSession, data: TableInput, known: bool) -> DataFrame:
    return known_events(spark, data) if known else events(spark, data)


def trial_churn(spark: SparkSession, data: TableInput, trial: int = TRIAL, churn: int = CHURN,
                scale: int = 2) -> DataFrame:
    """Customers whose first event is a trial directly followed by churn, with
    their percentage of all customers; no row when there are none."""
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    hist = _history(spark, data, known=True).withColumns({
        "next_plan_id": F.lead("plan_id").over(w),
        "first_date": F.min("start_date").over(w),
    })
    hit = ((F.col("start_date") == F.col("first_date")) & (F.col("plan_id") == trial)
           & (F.col("next_plan_id") == churn))
    counted = hist.agg(F.count_if(hit).alias("churner_ct")).where(F.col("churner_ct") > 0)
    return counted.select(F.lit(trial).cast("long").alias("plan_id"), "churner_ct",
                          pct("churner_ct", all_customers(spark, data), scale).alias("churner_percentage"))


def trial_churn_rounded(spark: SparkSession, data: TableInput, trial: int = TRIAL, churn: int = CHURN) -> DataFrame:
    """As :func:`trial_churn`, with the percentage rounded to a whole number."""
    return trial_churn(spark, data, trial, churn, scale=0)


_ORDERED_KNOWN_CTE = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date
           FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
o AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan,
             lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan,
             min(start_date) OVER (PARTITION BY customer_id) AS first_date
      FROM e),
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions)
"""

TRIAL_CHURN_SQL = _ORDERED_KNOWN_CTE + """
SELECT CAST(0 AS BIGINT) AS plan_id, CAST(n AS BIGINT) AS churner_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS churner_percentage
FROM (SELECT count(*) AS n FROM o WHERE start_date = first_date AND plan_id = 0 AND next_plan = 4), t
WHERE n > 0
"""

TRIAL_CHURN_ROUNDED_SQL = _ORDERED_KNOWN_CTE + """
SELECT CAST(0 AS BIGINT) AS plan_id, CAST(n AS BIGINT) AS churner_ct,
       CAST((2 * n * 100 + total) // (2 * total) AS DECIMAL(38,0)) AS churner_percentage
FROM (SELECT count(*) AS n FROM o WHERE start_date = first_date AND plan_id = 0 AND next_plan = 4), t
WHERE n > 0
"""


def post_trial_mix(spark: SparkSession, data: TableInput, trial: int = TRIAL) -> DataFrame:
    """The plan entered directly after a trial (churn included), with each plan's
    share of all customers."""
    hist = with_neighbours(_history(spark, data, known=True), "customer_id", ORDER, ["plan_id"],
                           following=False, preceding=True)
    counts = (hist.where(F.col("prev_plan_id") == trial)
              .groupBy("plan_id").agg(F.count(F.lit(1)).alias("retention_ct")))
    return counts.withColumn("retention_percentage", pct("retention_ct", all_customers(spark, data)))


POST_TRIAL_MIX_SQL = _ORDERED_KNOWN_CTE + """
SELECT plan_id, CAST(n AS BIGINT) AS retention_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS retention_percentage
FROM (SELECT plan_id, count(*) AS n FROM o WHERE prev_plan = 0 GROUP BY plan_id), t
"""


def current_plans(spark: SparkSession, data: TableInput, as_of: dt.date) -> DataFrame:
    """Each customer's latest known-plan event on or before ``as_of``.

    ``max`` over (start_date, plan_id) aggregates partially on the map side,
    so no customer's history is ever sorted in one task.
    """
    hist = known_events(spark, data).where(F.col("start_date") <= F.lit(as_of))
    return last_by(hist, ["customer_id"], ORDER, ["plan_id", "plan_name", "start_date"])


def snapshot(spark: SparkSession, data: TableInput, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Customers by current plan on ``as_of``, as a percentage of all customers ever."""
    counts = (current_plans(spark, data, as_of).groupBy("plan_id", "plan_name")
              .agg(F.count(F.lit(1)).alias("customer_ct")))
    return counts.withColumn("percentage", pct("customer_ct", all_customers(spark, data)))


def snapshot_as_of_base(spark: SparkSession, data: TableInput, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Customers by current plan on ``as_of``, as a percentage of customers known then."""
    counts = (current_plans(spark, data, as_of).groupBy("plan_id", "plan_name")
              .agg(F.count(F.lit(1)).alias("customer_ct")))
    return with_share(counts, "customer_ct", "percentage")


_SNAPSHOT_CTE = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, p.plan_name, s.start_date
           FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
           WHERE s.start_date <= DATE '2020-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
      FROM e),
c AS (SELECT plan_id, plan_name, count(*) AS n FROM r WHERE rn = 1 GROUP BY plan_id, plan_name)
"""

SNAPSHOT_SQL = _SNAPSHOT_CTE + """
SELECT plan_id, plan_name, CAST(n AS BIGINT) AS customer_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS percentage
FROM c, (SELECT count(DISTINCT customer_id) AS total FROM subscriptions) t
"""

SNAPSHOT_AS_OF_BASE_SQL = _SNAPSHOT_CTE + """
SELECT plan_id, plan_name, CAST(n AS BIGINT) AS customer_ct,
       CAST(((2 * n * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) AS percentage
FROM c, (SELECT sum(n) AS total FROM c) t
"""


def upgrades(spark: SparkSession, data: TableInput, plan: int = PREMIUM_YEARLY, year: int = REPORT_YEAR) -> DataFrame:
    """Distinct customers who entered ``plan`` during ``year`` (always one row)."""
    subs = load(spark, data, "subscriptions")
    hits = subs.where((F.col("plan_id") == plan) & _year_range("start_date", year))
    return hits.agg(F.count_distinct("customer_id").alias("upgrade_ct")).select(
        F.lit(plan).cast("long").alias("plan_id"), "upgrade_ct")


UPGRADES_SQL = """
SELECT CAST(3 AS BIGINT) AS plan_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS upgrade_ct
FROM subscriptions WHERE plan_id = 3 AND year(start_date) = 2020
"""


def _pair_inputs(spark: SparkSession, data: TableInput, source: int, target: int) -> DataFrame:
    return (known_events(spark, data).where(F.col("plan_id").isin(source, target))
            .select("customer_id", F.unix_date("start_date").alias("day"),
                    (F.col("plan_id") == source).cast("long").alias("is_source"),
                    (F.col("plan_id") == target).cast("long").alias("is_target")))


def days_to_convert(spark: SparkSession, data: TableInput, source: int = TRIAL,
                    target: int = PREMIUM_YEARLY) -> DataFrame:
    """Average days from a source-plan event to a target-plan event of the same
    customer, over every such pair.

    The mean over pairs needs no pairs: per customer, with n_s source events
    summing to S_s days and n_t target events summing to S_t, the pairs
    contribute n_s * S_t - n_t * S_s days over n_s * n_t pairs.
    """
    per_customer = _pair_inputs(spark, data, source, target).groupBy("customer_id").agg(
        F.sum("is_source").alias("ns"), F.sum(F.col("is_source") * F.col("day")).alias("ss"),
        F.sum("is_target").alias("nt"), F.sum(F.col("is_target") * F.col("day")).alias("st"))
    dec = "decimal(38,0)"
    days = F.col("ns").cast(dec) * F.col("st").cast(dec) - F.col("nt").cast(dec) * F.col("ss").cast(dec)
    pairs = F.col("ns").cast(dec) * F.col("nt").cast(dec)
    return per_customer.agg(F.sum(days).alias("_days"), F.sum(pairs).alias("_pairs")).select(
        ratio("_days", "_pairs", 2).alias("avg_days"))


DAYS_TO_CONVERT_SQL = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date
           FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
pairs AS (SELECT b.start_date - a.start_date AS d
          FROM e a JOIN e b ON a.customer_id = b.customer_id AND a.plan_id = 0 AND b.plan_id = 3),
agg AS (SELECT CAST(sum(d) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n FROM pairs)
SELECT CAST(CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) / 100 END AS DECIMAL(38,2)) AS avg_days
FROM agg
"""


def conversion_histogram(spark: SparkSession, data: TableInput, target: int = PREMIUM_YEARLY,
                         width: int = BUCKET_DAYS) -> DataFrame:
    """Transitions into ``target``, bucketed by days since the preceding event to
    the nearest ``width`` days (half away from zero)."""
    hist = with_neighbours(events(spark, data), "customer_id", ORDER, ["plan_id", "start_date"])
    moves = hist.where(F.col("next_plan_id") == target)
    days = F.datediff("next_start_date", "start_date")
    return (moves.groupBy(ratio(days, F.lit(width), 0).cast("int").alias("window_30_days"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


CONVERSION_HISTOGRAM_SQL = """
WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
o AS (SELECT *, lead(plan_id) OVER w AS next_plan, lead(start_date) OVER w AS next_start
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
SELECT CAST((2 * (next_start - start_date) + 30) // 60 AS INTEGER) AS window_30_days,
       CAST(count(*) AS BIGINT) AS customer_count
FROM o WHERE next_plan = 3 GROUP BY 1
"""


def conversion_histogram_from_trial(spark: SparkSession, data: TableInput, source: int = TRIAL,
                                    target: int = PREMIUM_YEARLY, width: int = BUCKET_DAYS) -> DataFrame:
    """Source-to-target pairs of one customer bucketed into ``width``-day periods
    since the source event: 0 to ``width`` days is bucket 0 (earlier targets
    too), the next ``width`` days bucket 1, and so on.

    No pairs are formed. With C(x) the number of the customer's source events
    on or before day x, a target on day t has C(t - w*k - 1) - C(t - w*(k+1) - 1)
    sources in bucket k >= 1 and all others in bucket 0. Each target therefore
    adds boundary rows t - w*k - 1 (only up to the customer's earliest source),
    one running count over sources and boundaries evaluates C at each, and the
    bucket counts are sums of those values with signs.
    """
    rows = _pair_inputs(spark, data, source, target)
    per_customer = Window.partitionBy("customer_id")
    events = rows.withColumns({
        "_min_source": F.min(F.when(F.col("is_source") == 1, F.col("day"))).over(per_customer),
        "_sources": F.sum("is_source").over(per_customer),
    })
    targets = events.where((F.col("is_target") == 1) & F.col("_min_source").isNotNull())
    last_bucket = F.greatest(F.ceil((F.col("day") - F.col("_min_source")) / width) - 1, F.lit(0))
    boundaries = targets.select(
        "customer_id", F.explode(F.when(last_bucket >= 1, F.sequence(F.lit(1).cast("long"), last_bucket)))
        .alias("k"), "day").select(
        "customer_id", (F.col("day") - F.col("k") * width - 1).alias("day"), F.lit(1).alias("kind"), "k",
        F.lit(0).cast("long").alias("is_source"))
    sources = events.where(F.col("is_source") == 1).select(
        "customer_id", "day", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("k"), "is_source")
    ordered = Window.partitionBy("customer_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = boundaries.unionByName(sources).withColumn("_at_or_before", F.sum("is_source").over(ordered))
    at_bounds = counted.where(F.col("kind") == 1).select(F.explode(F.array(
        F.struct(F.col("k").alias("b"), F.col("_at_or_before").alias("n")),
        F.struct((F.col("k") - 1).alias("b"), (-F.col("_at_or_before")).alias("n")))).alias("c")).select("c.*")
    bucket_zero = targets.select(F.lit(0).cast("long").alias("b"), F.col("_sources").alias("n"))
    return (at_bounds.unionByName(bucket_zero)
            .groupBy(F.col("b").cast("int").alias("window_30_days"))
            .agg(F.sum("n").cast("long").alias("customer_count"))
            .where(F.col("customer_count") > 0))


CONVERSION_HISTOGRAM_FROM_TRIAL_SQL = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date
           FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
pairs AS (SELECT b.start_date - a.start_date AS d
          FROM e a JOIN e b ON a.customer_id = b.customer_id AND a.plan_id = 0 AND b.plan_id = 3)
SELECT CAST(greatest(ceil(d / 30) - 1, 0) AS INTEGER) AS window_30_days, CAST(count(*) AS BIGINT) AS customer_count
FROM pairs GROUP BY 1
"""


def downgrades(spark: SparkSession, data: TableInput, source: int = PREMIUM_MONTHLY,
               target: int = STANDARD_MONTHLY, year: int = REPORT_YEAR, *, by_event_date: bool = False) -> DataFrame:
    """Direct moves from ``source`` to ``target``, counted when the source event
    began in ``year`` (or, with ``by_event_date``, when the move itself did)."""
    hist = with_neighbours(events(spark, data), "customer_id", ORDER, ["plan_id", "start_date"])
    when_col = "next_start_date" if by_event_date else "start_date"
    hits = hist.where((F.col("plan_id") == source) & (F.col("next_plan_id") == target) & _year_range(when_col, year))
    return hits.agg(F.count(F.lit(1)).alias("downgrade_ct"))


def downgrades_by_event_date(spark: SparkSession, data: TableInput, source: int = PREMIUM_MONTHLY,
                             target: int = STANDARD_MONTHLY, year: int = REPORT_YEAR) -> DataFrame:
    """Direct moves from ``source`` to ``target`` that happened in ``year``."""
    return downgrades(spark, data, source, target, year, by_event_date=True)


_DOWNGRADE_CTE = """
WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
o AS (SELECT *, lead(plan_id) OVER w AS next_plan, lead(start_date) OVER w AS next_start
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""

DOWNGRADES_SQL = _DOWNGRADE_CTE + """
SELECT CAST(count(*) AS BIGINT) AS downgrade_ct FROM o
WHERE plan_id = 2 AND next_plan = 1 AND year(start_date) = 2020
"""

DOWNGRADES_BY_EVENT_DATE_SQL = _DOWNGRADE_CTE + """
SELECT CAST(count(*) AS BIGINT) AS downgrade_ct FROM o
WHERE plan_id = 2 AND next_plan = 1 AND year(next_start) = 2020
"""


def payments_until(spark: SparkSession, data: TableInput, last_day: Column) -> DataFrame:
    """Every payment made up to and including ``last_day``, under these billing rules:

    * the free trial and churn are never paid; churn stops payments at once;
    * monthly plans are paid on their start day and then monthly on the same
      day of the month (the 31st becomes the month's last day), the yearly
      plan on its start day and then yearly;
    * a move up from the standard monthly plan starts at once, and its first
      payment is reduced by the standard price already paid that month;
    * a move from premium monthly to premium yearly starts at the end of the
      paid month: on the first monthly billing day on or after the move;
    * every other move (downgrades included) starts at once.

    Events are the distinct known-plan events ordered by (start_date,
    plan_id). Each paid event's billing days are generated with ``sequence``
    up to the day the next event takes effect, so a customer's payments are
    bounded by the calendar.
    """
    prices = load(spark, data, "plans").select("plan_id", "plan_name", "price")
    hist = events(spark, data).join(prices, on="plan_id", how="inner")
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    hist = hist.withColumns({"_prev_plan": F.lag("plan_id").over(w), "_prev_start": F.lag("start_date").over(w),
                             "_prev_price": F.lag("price").over(w)})
    # First monthly billing day of the previous plan on or after this event's day.
    base = F.greatest(F.floor(F.months_between("start_date", "_prev_start")), F.lit(1)).cast("int")
    billing = [F.add_months("_prev_start", base + i) for i in range(3)]
    next_billing = F.when(billing[0] >= F.col("start_date"), billing[0]).when(
        billing[1] >= F.col("start_date"), billing[1]).otherwise(billing[2])
    deferred = (F.col("_prev_plan") == PREMIUM_MONTHLY) & (F.col("plan_id") == PREMIUM_YEARLY)
    hist = hist.withColumn("_effective", F.when(deferred, next_billing).otherwise(F.col("start_date")))
    hist = hist.withColumn("_last_day", last_day)
    hist = hist.withColumn("_until", F.coalesce(F.date_sub(F.lead("_effective").over(w), 1), F.col("_last_day")))
    paid = hist.where((F.col("price") > 0) & (F.col("_until") >= F.col("_effective")))
    step = F.when(F.col("plan_id") == PREMIUM_YEARLY, 12).otherwise(1)
    last = F.least("_until", "_last_day")
    count = F.floor(F.months_between(last, "_effective") / step).cast("int") + 1
    paid = paid.withColumns({"_step": step, "_count": count})
    dates = paid.select(
        "customer_id", "plan_id", "plan_name", "price", "start_date", "_prev_plan", "_prev_start", "_prev_price",
        "_effective", "_until", "_last_day",
        F.posexplode(F.sequence(F.lit(0), F.greatest(F.col("_count"), F.lit(0)))).alias("_k", "_unused"), "_step")
    dates = dates.withColumn("payment_date", F.add_months("_effective", F.col("_k") * F.col("_step")))
    dates = dates.where((F.col("payment_date") <= F.col("_until")) & (F.col("payment_date") <= F.col("_last_day")))
    reduced = ((F.col("_k") == 0) & (F.col("_prev_plan") == STANDARD_MONTHLY) & (F.col("plan_id") != CHURN)
               & (F.col("_prev_start") < F.col("start_date")) & (F.col("price") > F.col("_prev_price")))
    amount = F.when(reduced, F.col("price") - F.col("_prev_price")).otherwise(F.col("price")).cast("decimal(10,2)")
    return dates.select("customer_id", "plan_id", "plan_name", "payment_date", amount.alias("amount"))


def payments(spark: SparkSession, data: TableInput, year: int = REPORT_YEAR) -> DataFrame:
    """Every payment made in ``year``, numbered for each customer, by the rules of :func:`payments_until`."""
    out = payments_until(spark, data, F.lit(dt.date(year, 12, 31))).where(F.col("payment_date") >= F.lit(dt.date(year, 1, 1)))
    order = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    return out.withColumn("payment_order", F.row_number().over(order))


def monthly_revenue(spark: SparkSession, data: TableInput) -> DataFrame:
    """Payments and money received per month and plan, up to the latest day in the log."""
    last_day = load(spark, data, "subscriptions").agg(F.max("start_date")).scalar()
    return (payments_until(spark, data, last_day)
            .groupBy(F.trunc("payment_date", "month").alias("month_start"), "plan_id", "plan_name")
            .agg(F.count("*").alias("payment_ct"), F.sum("amount").cast("decimal(38,2)").alias("revenue")))


# ---------------------------------------------------------------- retention

def cohort_retention(spark: SparkSession, data: TableInput, churn: int = CHURN) -> DataFrame:
    """Customers of each monthly intake and how many of them are still subscribed in every later month.

    A customer's state at the end of a month is that of the last event up to
    then. Only changes of state are counted, per intake and month, and added up
    over the months; customers are never spread over a calendar.
    """
    known = known_events(spark, data).withColumn("month", F.trunc("start_date", "month"))
    monthly = last_by(known, ["customer_id", "month"], ORDER, ["plan_id"])
    w = Window.partitionBy("customer_id").orderBy("month")
    active = (F.col("plan_id") != churn).cast("long")
    changes = monthly.withColumns({"change": active - F.coalesce(F.lag(active).over(w), F.lit(0)),
                                   "cohort_month": F.min("month").over(Window.partitionBy("customer_id"))})
    counted = changes.groupBy("cohort_month", "month").agg(
        F.sum("change").alias("change"), F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"))
    # from here on there is at most one row for each pair of months
    end = F.max("month").over(Window.partitionBy())
    by_month = Window.partitionBy("cohort_month").orderBy("month")
    filled = counted.withColumn("_end", end).withColumn(
        "_until", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("_end")))
    totals = filled.withColumns({"active_customers": F.sum("change").over(by_month), "customers": F.sum("joined").over(by_month)})
    months = F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("activity_month")
    return totals.select("cohort_month", months, "customers", "active_customers").withColumn(
        "retention_pct", pct("active_customers", "customers"))


COHORT_RETENTION_SQL = """
WITH e AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
c AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month FROM e GROUP BY 1),
g AS (SELECT customer_id, cohort_month, CAST(unnest(generate_series(cohort_month, (SELECT max(start_date) FROM e),
             INTERVAL 1 MONTH)) AS DATE) AS activity_month FROM c),
l AS (SELECT g.customer_id, cohort_month, activity_month, arg_max(plan_id, (start_date, plan_id)) AS plan_id
      FROM g JOIN e ON g.customer_id = e.customer_id AND start_date <= last_day(activity_month) GROUP BY 1, 2, 3),
n AS (SELECT cohort_month, activity_month, count(*) AS n, count(*) FILTER (WHERE plan_id <> 4) AS k FROM l GROUP BY 1, 2)
SELECT cohort_month, activity_month, CAST(n AS BIGINT) AS customers, CAST(k AS BIGINT) AS active_customers,
       CAST(((2 * k * 10000 + n) // (2 * n)) / 100 AS DECIMAL(38,2)) AS retention_pct
FROM n
"""
