"""Weekly retail sales: cleaning the raw weekly table and exploring sales by
calendar, region, platform and customer segment.

Input is ``weekly_sales``: pre-aggregated sales per week, region, platform
and segment, with the week's Monday as ``d/M/yy`` text. Identical rows are
one row. The cleaned table adds the parsed date, ISO week, calendar month and
year, decoded age band and demographic, and the average transaction value.

Every exploration job has two layers: a ``*_from`` function that takes an
already cleaned DataFrame (so a report can answer everything from one saved
table) and a job that cleans the raw table lazily first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bizlens.functions.dates import padded_weekday, parse_short_date
from bizlens.functions.numeric import int_div, pct, ratio
from bizlens.operators.ranking import top_k
from bizlens.operators.share import with_share
from bizlens.sources.tables import TableInput, load, shared_dir, write_table

# Segment codes: the last character is the age band, the first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"
RETAIL, SHOPIFY = "Retail", "Shopify"
# The packaging change whose effect the before/after comparison measures.
CHANGE_DATE = dt.date(2020, 6, 15)
CHANGE_WEEKS = 4

CLEAN_COLUMNS = ["week_date", "week_number", "month_number", "calendar_year", "region", "platform", "segment",
                 "age_band", "demographic", "transactions", "avg_transaction", "sales"]


def _decode(code, mapping: dict[str, str]):
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, label) if out is None else out.when(code == key, label))
    return out.otherwise(UNKNOWN)


def cleaned_weekly(spark: SparkSession, data: TableInput) -> DataFrame:
    """The cleaned weekly table (lazy). A week_date that does not parse fails the job."""
    raw = load(spark, data, "weekly_sales").dropDuplicates()
    parsed = raw.withColumn("week_date", parse_short_date("week_date"))
    return parsed.select(
        "week_date",
        F.weekofyear("week_date").alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("calendar_year"),
        "region", "platform", "segment",
        _decode(F.substring("segment", -1, 1), AGE_BANDS).alias("age_band"),
        _decode(F.substring("segment", 1, 1), DEMOGRAPHICS).alias("demographic"),
        "transactions",
        ratio("sales", "transactions", 2).alias("avg_transaction"),
        "sales",
    )


def weekly_clean(spark: SparkSession, data: TableInput, out_path: str | None = None) -> DataFrame:
    """Write the cleaned weekly table (replacing any earlier version) and return it."""
    path = out_path or shared_dir(spark, "tables", "retail_weekly_clean")
    return write_table(cleaned_weekly(spark, data), path)


_CLEAN_CTE = """
WITH raw AS (SELECT DISTINCT * FROM weekly_sales),
p AS (SELECT *, string_split(week_date, '/') AS parts FROM raw),
d AS (SELECT *, make_date(CASE WHEN CAST(parts[3] AS INTEGER) < 70 THEN 2000 ELSE 1900 END
                          + CAST(parts[3] AS INTEGER), CAST(parts[2] AS INTEGER), CAST(parts[1] AS INTEGER)) AS wd
      FROM p),
clean AS (
  SELECT wd AS week_date, CAST(week(wd) AS INTEGER) AS week_number, CAST(month(wd) AS INTEGER) AS month_number,
         CAST(year(wd) AS INTEGER) AS calendar_year, region, platform, segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         transactions,
         CAST(CASE WHEN transactions = 0 THEN NULL
              ELSE sign(sales) * sign(transactions) * ((2 * abs(CAST(sales AS HUGEINT)) * 100 + abs(transactions))
                   // (2 * abs(transactions))) / 100 END AS DECIMAL(38,2)) AS avg_transaction,
         sales
  FROM d)
"""

WEEKLY_CLEAN_SQL = _CLEAN_CTE + "SELECT * FROM clean"


def week_start_days_from(clean: DataFrame) -> DataFrame:
    return clean.select(padded_weekday("week_date").alias("weekday")).distinct()


def week_start_days(spark: SparkSession, data: TableInput) -> DataFrame:
    """The weekday names (lower case, padded to 9) on which the week dates fall."""
    dates = load(spark, data, "weekly_sales").select("week_date").distinct()
    return week_start_days_from(dates.select(parse_short_date("week_date").alias("week_date")))


WEEK_START_DAYS_SQL = _CLEAN_CTE + """
SELECT DISTINCT rpad(lower(dayname(week_date)), 9, ' ') AS weekday FROM clean
"""


def missing_weeks_from(clean: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    present = clean.select(F.col("week_number")).distinct()
    weeks = clean.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("week_number"))
    return weeks.join(present, on="week_number", how="left_anti")


def missing_weeks(spark: SparkSession, data: TableInput, first: int = 1, last: int = 52) -> DataFrame:
    """ISO week numbers from ``first`` to ``last`` with no sales row in any year."""
    return missing_weeks_from(cleaned_weekly(spark, data), first, last)


MISSING_WEEKS_SQL = _CLEAN_CTE + """
SELECT CAST(w AS INTEGER) AS week_number FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_number FROM clean)
"""


def transactions_by_year_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("calendar_year").agg(F.sum(F.col("transactions").cast("long")).alias("ct"))


def transactions_by_year(spark: SparkSession, data: TableInput) -> DataFrame:
    """Total transactions per calendar year."""
    return transactions_by_year_from(cleaned_weekly(spark, data))


TRANSACTIONS_BY_YEAR_SQL = _CLEAN_CTE + """
SELECT calendar_year, CAST(sum(transactions) AS BIGINT) AS ct FROM clean GROUP BY 1
"""


def sales_by_region_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region").agg(F.sum(F.col("sales").cast("long")).alias("total_sales"))


def sales_by_region(spark: SparkSession, data: TableInput) -> DataFrame:
    """All-time sales per region (no date parsing needed)."""
    return sales_by_region_from(load(spark, data, "weekly_sales").dropDuplicates())


SALES_BY_REGION_SQL = """
SELECT region, CAST(sum(sales) AS BIGINT) AS total_sales FROM (SELECT DISTINCT * FROM weekly_sales) GROUP BY 1
"""


def sales_by_region_monthly_from(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("region", "calendar_year", "month_number")
            .agg(F.sum(F.col("sales").cast("long")).alias("total_sales")))


def sales_by_region_monthly(spark: SparkSession, data: TableInput) -> DataFrame:
    """Sales per region and calendar month."""
    return sales_by_region_monthly_from(cleaned_weekly(spark, data))


SALES_BY_REGION_MONTHLY_SQL = _CLEAN_CTE + """
SELECT region, calendar_year, month_number, CAST(sum(sales) AS BIGINT) AS total_sales FROM clean GROUP BY 1, 2, 3
"""


def transactions_by_platform_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("platform").agg(F.sum(F.col("transactions").cast("long")).alias("total_transactions"))


def transactions_by_platform(spark: SparkSession, data: TableInput) -> DataFrame:
    """Total transactions per platform, including platforms beyond Retail and Shopify."""
    return transactions_by_platform_from(load(spark, data, "weekly_sales").dropDuplicates())


TRANSACTIONS_BY_PLATFORM_SQL = """
SELECT platform, CAST(sum(transactions) AS BIGINT) AS total_transactions
FROM (SELECT DISTINCT * FROM weekly_sales) GROUP BY 1
"""


def platform_share_from(clean: DataFrame, *, exact: bool = False) -> DataFrame:
    sales = F.col("sales").cast("long")
    monthly = clean.groupBy("calendar_year", "month_number").agg(
        F.sum(F.when(F.col("platform") == RETAIL, sales).otherwise(0)).alias("_r"),
        F.sum(F.when(F.col("platform") == SHOPIFY, sales).otherwise(0)).alias("_s"),
        F.sum(sales).alias("_t"))
    covered = F.col("_r") + F.col("_s")
    total = pct(covered, "_t") if exact else int_div(covered, "_t")
    # A zero monthly total gives NULL in every column.
    valid = F.col("_t") != 0
    five_two = DecimalType(5, 2)
    return monthly.select(
        "calendar_year", "month_number",
        F.when(valid, pct("_r", "_t")).cast(five_two).alias("retail_percentage"),
        F.when(valid, pct("_s", "_t")).cast(five_two).alias("sale_percentage"),
        F.when(valid, total).cast(five_two).alias("total_percentage"))


def platform_share(spark: SparkSession, data: TableInput) -> DataFrame:
    """Retail's and Shopify's percentage of each month's sales, and a coverage
    column that is 1.00 when the two make up all sales (integer quotient)."""
    return platform_share_from(cleaned_weekly(spark, data))


def platform_share_exact(spark: SparkSession, data: TableInput) -> DataFrame:
    """As :func:`platform_share`, with the two platforms' combined share as a true percentage."""
    return platform_share_from(cleaned_weekly(spark, data), exact=True)


_PLATFORM_CTE = _CLEAN_CTE + """
, m AS (SELECT calendar_year, month_number,
               CAST(sum(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END) AS HUGEINT) AS r,
               CAST(sum(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END) AS HUGEINT) AS s,
               CAST(sum(sales) AS HUGEINT) AS t
        FROM clean GROUP BY 1, 2)
"""

PLATFORM_SHARE_SQL = _PLATFORM_CTE + """
SELECT calendar_year, month_number,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(r) * ((2 * abs(r) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(5,2)) AS retail_percentage,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(5,2)) AS sale_percentage,
       CAST(CASE WHEN t = 0 THEN NULL ELSE trunc((r + s) / t) END AS DECIMAL(5,2)) AS total_percentage
FROM m
"""

PLATFORM_SHARE_EXACT_SQL = _PLATFORM_CTE + """
SELECT calendar_year, month_number,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(r) * ((2 * abs(r) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(5,2)) AS retail_percentage,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(5,2)) AS sale_percentage,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(r + s) * ((2 * abs(r + s) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(5,2)) AS total_percentage
FROM m
"""


def demographic_share_from(clean: DataFrame) -> DataFrame:
    per = (clean.groupBy("calendar_year", "demographic")
           .agg(F.sum(F.col("sales").cast("long")).alias("_sales")))
    return with_share(per, "_sales", "sales_percentage", within=["calendar_year"]).drop("_sales")


def demographic_share(spark: SparkSession, data: TableInput) -> DataFrame:
    """Each demographic's percentage of its year's sales (unknown included)."""
    return demographic_share_from(cleaned_weekly(spark, data))


DEMOGRAPHIC_SHARE_SQL = _CLEAN_CTE + """
, g AS (SELECT calendar_year, demographic, CAST(sum(sales) AS HUGEINT) AS s FROM clean GROUP BY 1, 2),
y AS (SELECT calendar_year, sum(s) AS t FROM g GROUP BY 1)
SELECT g.calendar_year, demographic,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(38,2)) AS sales_percentage
FROM g JOIN y ON g.calendar_year = y.calendar_year
"""


def _segment_sales(clean: DataFrame, platform: str) -> DataFrame:
    """Sales of one platform per age band and demographic.

    Every row's date is looked at before its platform, so a date that can't be
    parsed fails the job on whatever platform it stands, as in the cleaned table.
    """
    counted = F.col("week_date").isNotNull() & (F.col("platform") == platform)
    return (clean.groupBy("age_band", "demographic")
            .agg(F.sum(F.when(counted, F.col("sales").cast("long"))).alias("_sales"), F.count_if(counted).alias("_rows"))
            .where("_rows > 0").drop("_rows"))


def top_segment_from(clean: DataFrame, platform: str = RETAIL) -> DataFrame:
    per = _segment_sales(clean, platform).withColumnRenamed("_sales", "highest_sales")
    return top_k(per, [F.desc("highest_sales"), F.asc("age_band"), F.asc("demographic")], 1)


def top_segment(spark: SparkSession, data: TableInput, platform: str = RETAIL) -> DataFrame:
    """The age band and demographic pair with the highest sales on one platform."""
    return top_segment_from(cleaned_weekly(spark, data), platform)


TOP_SEGMENT_SQL = _CLEAN_CTE + """
SELECT age_band, demographic, CAST(sum(sales) AS BIGINT) AS highest_sales
FROM clean WHERE platform = 'Retail' GROUP BY 1, 2
ORDER BY highest_sales DESC, age_band, demographic LIMIT 1
"""


def segment_contribution_from(clean: DataFrame, platform: str = RETAIL) -> DataFrame:
    per = _segment_sales(clean, platform)
    return with_share(per, "_sales", "retail_sales_contribution").drop("_sales")


def segment_contribution(spark: SparkSession, data: TableInput, platform: str = RETAIL) -> DataFrame:
    """Each age band and demographic pair's percentage of one platform's sales."""
    return segment_contribution_from(cleaned_weekly(spark, data), platform)


SEGMENT_CONTRIBUTION_SQL = _CLEAN_CTE + """
, g AS (SELECT age_band, demographic, CAST(sum(sales) AS HUGEINT) AS s FROM clean WHERE platform = 'Retail'
        GROUP BY 1, 2),
y AS (SELECT sum(s) AS t FROM g)
SELECT age_band, demographic,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10000 + t) // (2 * t)) / 100 END
            AS DECIMAL(38,2)) AS retail_sales_contribution
FROM g, y
"""


def avg_transaction_from(clean: DataFrame, *, exact: bool = False) -> DataFrame:
    per = clean.groupBy("calendar_year", "platform").agg(
        F.sum(F.col("sales").cast("long")).alias("_s"), F.sum(F.col("transactions").cast("long")).alias("_t"),
        F.sum("avg_transaction").alias("_avg_sum"), F.count("avg_transaction").alias("_avg_n"))
    correct = ratio("_s", "_t", 2) if exact else int_div("_s", "_t")
    return per.select("calendar_year", "platform", correct.alias("correct_avg"),
                      ratio("_avg_sum", "_avg_n", 2, num_scale=2).alias("incorrect_avg"))


def avg_transaction(spark: SparkSession, data: TableInput) -> DataFrame:
    """Average transaction size per year and platform: total sales over total
    transactions with the fraction truncated, beside the mean of the weekly
    averages (which weights small weeks as much as large ones)."""
    return avg_transaction_from(cleaned_weekly(spark, data))


def avg_transaction_exact(spark: SparkSession, data: TableInput) -> DataFrame:
    """As :func:`avg_transaction`, with the true average rounded to 2 places."""
    return avg_transaction_from(cleaned_weekly(spark, data), exact=True)


_AVG_CTE = _CLEAN_CTE + """
, g AS (SELECT calendar_year, platform, CAST(sum(sales) AS HUGEINT) AS s, CAST(sum(transactions) AS HUGEINT) AS t,
               CAST(sum(avg_transaction) * 100 AS HUGEINT) AS a, CAST(count(avg_transaction) AS HUGEINT) AS n
        FROM clean GROUP BY 1, 2)
"""

_INCORRECT_AVG = """CAST(CASE WHEN n = 0 THEN NULL ELSE sign(a) * ((2 * abs(a) + n) // (2 * n)) / 100 END
            AS DECIMAL(38,2)) AS incorrect_avg"""

AVG_TRANSACTION_SQL = _AVG_CTE + f"""
SELECT calendar_year, platform,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * sign(t) * (abs(s) // abs(t)) END AS BIGINT) AS correct_avg,
       {_INCORRECT_AVG}
FROM g
"""

AVG_TRANSACTION_EXACT_SQL = _AVG_CTE + f"""
SELECT calendar_year, platform,
       CAST(CASE WHEN t = 0 THEN NULL ELSE sign(s) * sign(t) * ((2 * abs(s) * 100 + abs(t)) // (2 * abs(t))) / 100
            END AS DECIMAL(38,2)) AS correct_avg,
       {_INCORRECT_AVG}
FROM g
"""


def before_after_sales_from(clean: DataFrame, change_date: dt.date = CHANGE_DATE,
                            weeks: int = CHANGE_WEEKS) -> DataFrame:
    start = change_date - dt.timedelta(days=7 * weeks)
    end = change_date + dt.timedelta(days=7 * weeks)
    sales = F.col("sales").cast("long")
    window = clean.where((F.col("week_date") >= F.lit(start)) & (F.col("week_date") < F.lit(end)))
    totals = window.agg(
        F.coalesce(F.sum(F.when(F.col("week_date") < F.lit(change_date), sales)), F.lit(0).cast("long"))
        .alias("before_sales"),
        F.coalesce(F.sum(F.when(F.col("week_date") >= F.lit(change_date), sales)), F.lit(0).cast("long"))
        .alias("after_sales"))
    change = F.col("after_sales") - F.col("before_sales")
    return totals.select("before_sales", "after_sales", change.alias("sales_change"),
                         pct(change, "before_sales").alias("change_pct"))


def before_after_sales(spark: SparkSession, data: TableInput, change_date: dt.date = CHANGE_DATE,
                       weeks: int = CHANGE_WEEKS) -> DataFrame:
    """Sales in the ``weeks`` weeks before and after ``change_date``, with the
    absolute and percentage change."""
    return before_after_sales_from(cleaned_weekly(spark, data), change_date, weeks)


BEFORE_AFTER_SALES_SQL = _CLEAN_CTE + """
, g AS (SELECT CAST(coalesce(sum(sales) FILTER (WHERE week_date < DATE '2020-06-15'), 0) AS HUGEINT) AS b,
               CAST(coalesce(sum(sales) FILTER (WHERE week_date >= DATE '2020-06-15'), 0) AS HUGEINT) AS a
        FROM clean WHERE week_date >= DATE '2020-05-18' AND week_date < DATE '2020-07-13')
SELECT CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales, CAST(a - b AS BIGINT) AS sales_change,
       CAST(CASE WHEN b = 0 THEN NULL ELSE sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) / 100 END
            AS DECIMAL(38,2)) AS change_pct
FROM g
"""


# The dimensions along which the before/after change is broken down.
BREAKDOWN_DIMENSIONS = ("region", "platform", "age_band", "demographic")
BREAKDOWN_WEEKS = 12


def before_after_breakdown_from(clean: DataFrame, change_date: dt.date = CHANGE_DATE,
                                weeks: int = BREAKDOWN_WEEKS,
                                dimensions: tuple[str, ...] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    start = change_date - dt.timedelta(days=7 * weeks)
    end = change_date + dt.timedelta(days=7 * weeks)
    rows = clean.where((F.col("week_date") >= F.lit(start)) & (F.col("week_date") < F.lit(end)))
    # One row per (input row, dimension): every dimension is aggregated in the same pass.
    stacked = rows.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                            for d in dimensions])).alias("dim"),
        (F.col("week_date") < F.lit(change_date)).alias("_before"), F.col("sales").cast("long").alias("_sales"))
    zero = F.lit(0).cast("long")
    totals = stacked.groupBy(F.col("dim.dimension").alias("dimension"), F.col("dim.value").alias("value")).agg(
        F.coalesce(F.sum(F.when(F.col("_before"), F.col("_sales"))), zero).alias("before_sales"),
        F.coalesce(F.sum(F.when(~F.col("_before"), F.col("_sales"))), zero).alias("after_sales"))
    change = F.col("after_sales") - F.col("before_sales")
    return totals.select("dimension", "value", "before_sales", "after_sales", change.alias("sales_change"),
                         pct(change, "before_sales").alias("change_pct"))


def before_after_breakdown(spark: SparkSession, data: TableInput, change_date: dt.date = CHANGE_DATE,
                           weeks: int = BREAKDOWN_WEEKS) -> DataFrame:
    """Sales in the ``weeks`` weeks before and after ``change_date`` for every
    region, platform, age band and demographic, with the absolute and
    percentage change, to find the parts of the business the change hurt most."""
    return before_after_breakdown_from(cleaned_weekly(spark, data), change_date, weeks)


BEFORE_AFTER_BREAKDOWN_SQL = _CLEAN_CTE + """
, w AS (SELECT * FROM clean WHERE week_date >= DATE '2020-03-23' AND week_date < DATE '2020-09-07'),
s AS (SELECT 'region' AS dimension, region AS value, week_date, sales FROM w
      UNION ALL SELECT 'platform', platform, week_date, sales FROM w
      UNION ALL SELECT 'age_band', age_band, week_date, sales FROM w
      UNION ALL SELECT 'demographic', demographic, week_date, sales FROM w),
g AS (SELECT dimension, value,
             CAST(coalesce(sum(sales) FILTER (WHERE week_date < DATE '2020-06-15'), 0) AS HUGEINT) AS b,
             CAST(coalesce(sum(sales) FILTER (WHERE week_date >= DATE '2020-06-15'), 0) AS HUGEINT) AS a
      FROM s GROUP BY dimension, value)
SELECT dimension, value, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS sales_change,
       CAST(CASE WHEN b = 0 THEN NULL ELSE sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) / 100 END
            AS DECIMAL(38,2)) AS change_pct
FROM g
"""


def before_after_by_year_from(clean: DataFrame, change_date: dt.date = CHANGE_DATE,
                              weeks: int = CHANGE_WEEKS) -> DataFrame:
    # the change date's place in another year: same ISO week, same weekday
    _, week, weekday = change_date.isocalendar()
    year = F.explode(F.array(*[F.year("week_date") + k for k in (-1, 0, 1)]))
    monday = F.date_trunc("week", F.make_date("_year", F.lit(1), F.lit(4))).cast("date")
    rows = (clean.select("week_date", F.col("sales").cast("long").alias("_sales"), year.alias("_year"))
            .withColumn("_days", F.date_diff("week_date", F.date_add(monday, 7 * (week - 1) + weekday - 1)))
            .where((F.col("_days") >= -7 * weeks) & (F.col("_days") < 7 * weeks)))
    zero = F.lit(0).cast("long")
    totals = rows.groupBy(F.col("_year").alias("calendar_year")).agg(
        F.coalesce(F.sum(F.when(F.col("_days") < 0, F.col("_sales"))), zero).alias("before_sales"),
        F.coalesce(F.sum(F.when(F.col("_days") >= 0, F.col("_sales"))), zero).alias("after_sales"))
    change = F.col("after_sales") - F.col("before_sales")
    return totals.select("calendar_year", "before_sales", "after_sales", change.alias("sales_change"),
                         pct(change, "before_sales").alias("change_pct"))


def before_after_by_year(spark: SparkSession, data: TableInput, change_date: dt.date = CHANGE_DATE,
                         weeks: int = CHANGE_WEEKS) -> DataFrame:
    """For every year, sales in the ``weeks`` weeks before and after that year's
    counterpart of ``change_date`` (same ISO week and weekday), with the change,
    so the year of the change can be compared with others. The weeks may reach
    into the neighbouring year."""
    return before_after_by_year_from(cleaned_weekly(spark, data), change_date, weeks)


BEFORE_AFTER_BY_YEAR_SQL = _CLEAN_CTE + """
, g AS (SELECT calendar_year,
               CAST(coalesce(sum(sales) FILTER (WHERE week_number < 25), 0) AS HUGEINT) AS b,
               CAST(coalesce(sum(sales) FILTER (WHERE week_number >= 25), 0) AS HUGEINT) AS a
        FROM clean WHERE week_number >= 21 AND week_number < 29 GROUP BY calendar_year)
SELECT calendar_year, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS sales_change,
       CAST(CASE WHEN b = 0 THEN NULL ELSE sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) / 100 END
            AS DECIMAL(38,2)) AS change_pct
FROM g
"""
