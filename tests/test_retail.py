import datetime as dt
import os

import pytest

from bizlens.plans import retail
from tests.compare import assert_same

CASES = [
    (retail.week_start_days, retail.WEEK_START_DAYS_SQL),
    (retail.missing_weeks, retail.MISSING_WEEKS_SQL),
    (retail.transactions_by_year, retail.TRANSACTIONS_BY_YEAR_SQL),
    (retail.sales_by_region, retail.SALES_BY_REGION_SQL),
    (retail.sales_by_region_monthly, retail.SALES_BY_REGION_MONTHLY_SQL),
    (retail.transactions_by_platform, retail.TRANSACTIONS_BY_PLATFORM_SQL),
    (retail.platform_share, retail.PLATFORM_SHARE_SQL),
    (retail.platform_share_exact, retail.PLATFORM_SHARE_EXACT_SQL),
    (retail.demographic_share, retail.DEMOGRAPHIC_SHARE_SQL),
    (retail.top_segment, retail.TOP_SEGMENT_SQL),
    (retail.segment_contribution, retail.SEGMENT_CONTRIBUTION_SQL),
    (retail.avg_transaction, retail.AVG_TRANSACTION_SQL),
    (retail.avg_transaction_exact, retail.AVG_TRANSACTION_EXACT_SQL),
    (retail.before_after_sales, retail.BEFORE_AFTER_SALES_SQL),
    (retail.before_after_breakdown, retail.BEFORE_AFTER_BREAKDOWN_SQL),
    (retail.before_after_by_year, retail.BEFORE_AFTER_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_writes_and_matches(spark, request, which, scratch_dir):
    data_dir = request.getfixturevalue(which)
    out = retail.weekly_clean(spark, data_dir, os.path.join(scratch_dir, "weekly"))
    assert out.columns == retail.CLEAN_COLUMNS
    assert_same(out, data_dir, retail.WEEKLY_CLEAN_SQL)


@pytest.fixture
def small_weeks(spark):
    """Weekly rows made up for the test: padded and unpadded dates, a 19xx year,
    ISO week 53, every segment spelling, a zero-transaction row, a third
    platform and a repeated row."""
    rows = [("3/5/21", "ASIA", "Retail", "C1", 3, 100), ("03/05/21", "ASIA", "Retail", "F2", 4, 50),
            ("28/12/20", "ASIA", "Shopify", "C3", 2, 40), ("7/9/98", "ASIA", "Retail", "F4", 1, 10),
            ("3/5/21", "ASIA", "Retail", "null", 1, 5), ("3/5/21", "ASIA", "Marketplace", None, 0, 0),
            ("3/5/21", "ASIA", "Retail", "C1", 3, 100)]
    return {"weekly_sales": spark.createDataFrame(
        rows, "week_date string, region string, platform string, segment string, transactions int, sales int")}


def test_cleaning_rules(spark, small_weeks):
    rows = {(r["platform"], r["segment"]): r for r in retail.cleaned_weekly(spark, small_weeks).collect()}
    assert len(rows) == 6
    c1 = rows[("Retail", "C1")]
    assert (c1["week_number"], c1["month_number"], c1["calendar_year"]) == (18, 5, 2021)
    assert (c1["age_band"], c1["demographic"], float(c1["avg_transaction"])) == ("Young Adults", "Couples", 33.33)
    assert rows[("Shopify", "C3")]["week_number"] == 53
    assert rows[("Retail", "F4")]["calendar_year"] == 1998
    assert rows[("Retail", "null")]["age_band"] == "unknown"
    none = rows[("Marketplace", None)]
    assert (none["age_band"], none["demographic"], none["avg_transaction"]) == ("unknown", "unknown", None)


def test_known_averages(spark, small_weeks):
    out = {(r[0], r[1]): (r[2], r[3] and float(r[3])) for r in retail.avg_transaction(spark, small_weeks).collect()}
    # 2021 Retail: sales 155 over 8 transactions; weekly averages 33.33, 12.50 and 5.00
    assert out[(2021, "Retail")] == (19, 16.94)
    exact = {(r[0], r[1]): r[2] and float(r[2]) for r in retail.avg_transaction_exact(spark, small_weeks).collect()}
    assert exact[(2021, "Retail")] == 19.38


def test_unparseable_date_fails(spark, small_weeks):
    bad = small_weeks["weekly_sales"].sparkSession.createDataFrame(
        [("2021-05-03", "ASIA", "Retail", "C1", 1, 1)], small_weeks["weekly_sales"].schema)
    with pytest.raises(Exception):
        retail.cleaned_weekly(spark, {"weekly_sales": bad}).collect()


@pytest.mark.parametrize("job", [retail.top_segment, retail.segment_contribution])
def test_unparseable_date_on_another_platform_fails(spark, small_weeks, job):
    bad = small_weeks["weekly_sales"].unionByName(spark.createDataFrame(
        [("2021-05-03", "ASIA", "Shopify", "C1", 1, 1)], small_weeks["weekly_sales"].schema))
    with pytest.raises(Exception, match="unparseable week_date"):
        job(spark, {"weekly_sales": bad}).collect()


def _weeks(spark, rows):
    # weekly sales made up for the test
    return {"weekly_sales": spark.createDataFrame([(d, "NORTH 1", "Retail", "C1", 1, n) for d, n in rows],
                                                  "week_date string, region string, platform string, segment string, "
                                                  "transactions int, sales int")}


@pytest.mark.parametrize("job", [retail.top_segment, retail.segment_contribution])
def test_a_date_that_cannot_be_parsed_fails(spark, job):
    with pytest.raises(Exception, match="2021-05-03"):
        job(spark, _weeks(spark, [("3/5/21", 5), ("2021-05-03", 7)])).collect()


def test_weeks_before_a_january_change_lie_in_the_old_year(spark):
    data = _weeks(spark, [("21/12/20", 100), ("4/1/21", 7), ("11/1/21", 50), ("13/1/20", 3)])
    change = dt.date(2021, 1, 11)
    rows = {r["calendar_year"]: (r["before_sales"], r["after_sales"])
            for r in retail.before_after_by_year(spark, data, change, weeks=4).collect()}
    assert rows[2021] == (107, 50)
    assert rows[2021] == tuple(retail.before_after_sales(spark, data, change, weeks=4).first())[:2]
