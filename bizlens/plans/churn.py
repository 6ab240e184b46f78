"""Churn risk: how likely each current subscriber is to leave soon.

The estimate comes from the log's own past. At regular earlier days, every
customer then subscribed is looked at with the plan and the days spent on it,
and whether churn followed within the horizon. The shares of those groups are
the risk of today's customers in the same situation. A group with few customers
leans towards its plan's share, and a plan with few towards the overall share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.subscription import CHURN, ORDER, known_events
from bizlens.sources.tables import TableInput

AS_OF = dt.date(2021, 12, 31)
HORIZON_DAYS = 30
# How many earlier days to learn from, one horizon apart.
LOOKS = 18
# Customers that a group's parent counts for in the group's own share.
PRIOR_CUSTOMERS = 50


def _days_on_plan(days: Column) -> Column:
    """Single days in the first two weeks, then 30-day periods up to a year."""
    return F.when(days < 14, days).otherwise(100 + F.least(F.floor(days / 30), F.lit(12)))


def churn_risk(spark: SparkSession, data: TableInput, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer subscribed on ``as_of``, with the plan and the probability of churn in the 30 days after.

    Trials count as subscribed. Events after ``as_of`` are never looked at. The
    probability always lies strictly between 0 and 1; without any history it is 0.5.
    """
    w = Window.partitionBy("customer_id").orderBy(*ORDER)
    history = known_events(spark, data).where(F.col("start_date") <= F.lit(as_of)).withColumns({
        "_next": F.lead("start_date").over(w),
        "_churn": F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(w.rowsBetween(1, Window.unboundedFollowing)),
    }).where(F.col("plan_id") != CHURN)

    # the k-th look is k horizons before as_of; an event is a customer's latest from its start until the next one
    first = F.greatest(F.lit(1), F.ceil((F.datediff(F.lit(as_of), F.coalesce("_next", F.lit(as_of))) + 1) / HORIZON_DAYS))
    last = F.least(F.lit(LOOKS), F.floor(F.datediff(F.lit(as_of), "start_date") / HORIZON_DAYS))
    looks = (history.withColumns({"_first": first.cast("int"), "_last": last.cast("int")}).where("_first <= _last")
             .withColumn("_day", F.explode(F.transform(F.sequence("_first", "_last"), lambda k: F.date_sub(F.lit(as_of), k * HORIZON_DAYS)))))
    churned = (F.datediff("_churn", "_day") <= HORIZON_DAYS).cast("int")
    groups = looks.groupBy("plan_id", _days_on_plan(F.datediff("_day", "start_date")).alias("age")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(churned), F.lit(0)).alias("churned"))

    # groups are few: one for each plan and number of days or months
    everyone, plan = Window.partitionBy(), Window.partitionBy("plan_id")
    overall = (F.sum("churned").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    groups = groups.withColumn("_overall", overall).withColumn(
        "_plan", (F.sum("churned").over(plan) + PRIOR_CUSTOMERS * F.col("_overall")) / (F.sum("n").over(plan) + PRIOR_CUSTOMERS))
    risks = groups.withColumn("risk", (F.col("churned") + PRIOR_CUSTOMERS * F.col("_plan")) / (F.col("n") + PRIOR_CUSTOMERS))

    current = history.where(F.col("_next").isNull()).select(
        "customer_id", "plan_id", _days_on_plan(F.datediff(F.lit(as_of), "start_date")).alias("age"))
    by_plan = risks.groupBy("plan_id").agg(F.max("_plan").alias("plan_risk"))
    any_risk = risks.agg(F.max("_overall")).scalar()
    return (current.join(risks.select("plan_id", "age", "risk"), ["plan_id", "age"], "left").join(by_plan, "plan_id", "left")
            .select("customer_id", "plan_id", F.coalesce("risk", "plan_risk", any_risk, F.lit(0.5)).alias("churn_risk")))
