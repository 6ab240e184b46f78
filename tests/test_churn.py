import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.plans import churn
from bizlens.sources import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("as_of", [dt.date(2021, 12, 31), dt.date(2021, 8, 31)])
def test_predicts_later_churn(spark, as_of):
    """Risks are held against what happened in the 30 days that the estimate hasn't seen."""
    folder = os.path.join(data_root(), "sf0.1")
    events = read_table(spark, folder, "subscriptions")
    left = {r[0] for r in events.where((F.col("plan_id") == 4) & (F.col("start_date") > F.lit(as_of))
                                       & (F.datediff("start_date", F.lit(as_of)) <= 30)).select("customer_id").collect()}
    rows = churn.churn_risk(spark, folder, as_of).collect()
    risk, happened = np.array([r["churn_risk"] for r in rows]), np.array([r["customer_id"] in left for r in rows])

    def loss(p):
        return -np.where(happened, np.log(p), np.log(1 - p)).mean()

    assert len(rows) > 10_000 and risk.min() > 0 and risk.max() < 1
    assert loss(risk) < 0.9 * loss(happened.mean())
    assert abs(risk.mean() / happened.mean() - 1) < 0.25


def test_ignores_the_future(spark, sf001):
    day = dt.date(2021, 5, 31)
    tables = {n: read_table(spark, sf001, n) for n in ("subscriptions", "plans")}
    known = tables | {"subscriptions": tables["subscriptions"].where(F.col("start_date") <= F.lit(day))}
    assert sorted(churn.churn_risk(spark, tables, day).collect()) == sorted(churn.churn_risk(spark, known, day).collect())


def test_shares_of_a_small_past(spark):
    """Made up for the test: 40 customers started on one day, and 10 of them left within the next look's horizon."""
    day = dt.date(2021, 12, 31)
    start = day - dt.timedelta(days=30)
    rows = [(k, 1, start) for k in range(40)] + [(k, 4, start + dt.timedelta(days=30)) for k in range(10)] + [(99, 1, day)]
    tables = {"subscriptions": spark.createDataFrame(rows, "customer_id bigint, plan_id bigint, start_date date"),
              "plans": spark.createDataFrame([(1, "m", 1.0), (4, "churn", None)], "plan_id bigint, plan_name string, price double")}
    got = {r["customer_id"]: r["churn_risk"] for r in churn.churn_risk(spark, tables, day).collect()}
    overall = 11 / 42
    plan = (10 + 50 * overall) / 90
    assert set(got) == {*range(10, 40), 99}
    assert got[99] == pytest.approx((10 + 50 * plan) / 90) and got[20] == pytest.approx(plan)
