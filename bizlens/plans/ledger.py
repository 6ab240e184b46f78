"""Bank ledger: transaction summaries, running balances, month-end balances and
the bases of the data-allocation options.

Input is ``customer_transactions`` (one row per transaction; identical rows
are separate transactions). Two sign rules exist:

* **debit by default**: a deposit adds its amount, every other type (unknown
  and NULL types included) subtracts it;
* **strict**: a deposit adds, a purchase or withdrawal subtracts, anything
  else adds nothing.

Balances are built in two steps. Rows are first reduced to one row per
customer and day (or month) with a partial aggregation; only then does a
window over each customer accumulate them. A customer's window therefore
holds at most one row per calendar day, however many transactions that
customer has. Calendars with idle days or months are filled by expanding each
active row up to the next active one, so no join against a calendar table is
needed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bizlens.functions.dates import month_label
from bizlens.functions.numeric import ratio
from bizlens.sources.tables import TableInput, load

DEPOSIT, PURCHASE, WITHDRAWAL = "deposit", "purchase", "withdrawal"
GROWTH_THRESHOLD = Decimal("1.05")
ROLLING_DAYS = 30


def transactions(spark: SparkSession, data: TableInput) -> DataFrame:
    return load(spark, data, "customer_transactions")


def debit_signed(amount_if_null: int | None = None) -> Column:
    """Signed amount under the debit-by-default rule."""
    amt = F.col("txn_amount").cast("long")
    if amount_if_null is not None:
        amt = F.coalesce(amt, F.lit(amount_if_null).cast("long"))
    return F.when(F.col("txn_type") == DEPOSIT, amt).otherwise(-amt)


def strict_signed(amount_if_null: int | None = None) -> Column:
    """Signed amount under the strict rule (other types add nothing: NULL, or
    ``amount_if_null`` when given)."""
    amt = F.col("txn_amount").cast("long")
    signed = (F.when(F.col("txn_type") == DEPOSIT, amt)
              .when(F.col("txn_type").isin(PURCHASE, WITHDRAWAL), -amt))
    if amount_if_null is not None:
        signed = F.coalesce(signed, F.lit(amount_if_null).cast("long"))
    return signed


def _running(col: str, entity: str = "customer_id", order: str = "period") -> Column:
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w)


def _last_day_in_data(spark: SparkSession, data: TableInput) -> Column:
    """Latest transaction date of the whole table, as a scalar subquery."""
    return transactions(spark, data).agg(F.max("txn_date")).scalar()


# ---------------------------------------------------------------- summaries

def type_summary(spark: SparkSession, data: TableInput) -> DataFrame:
    """Count and unsigned total amount per transaction type (NULL type as its own row)."""
    return transactions(spark, data).groupBy("txn_type").agg(
        F.count("txn_type").alias("ct"), F.sum(F.col("txn_amount").cast("long")).alias("total_amount"))


TYPE_SUMMARY_SQL = """
SELECT txn_type, CAST(count(txn_type) AS BIGINT) AS ct, CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type
"""


def deposit_profile(spark: SparkSession, data: TableInput, kind: str = DEPOSIT) -> DataFrame:
    """Across depositing customers, the mean number of deposits and the mean lifetime deposit total."""
    per_customer = (transactions(spark, data).where(F.col("txn_type") == kind)
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("txn_amount").cast("long")).alias("s")))
    return per_customer.agg(ratio(F.sum("n"), F.count("n"), 2).alias("avg_ct"),
                            ratio(F.sum("s"), F.count("s"), 2).alias("avg_amt"))


DEPOSIT_PROFILE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS s
           FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id),
a AS (SELECT CAST(sum(n) AS HUGEINT) AS sn, CAST(count(n) AS HUGEINT) AS cn,
             CAST(sum(s) AS HUGEINT) AS ss, CAST(count(s) AS HUGEINT) AS cs FROM c)
SELECT CAST(CASE WHEN cn = 0 THEN NULL ELSE sign(sn) * ((2 * abs(sn) * 100 + cn) // (2 * cn)) / 100 END
            AS DECIMAL(38,2)) AS avg_ct,
       CAST(CASE WHEN cs = 0 THEN NULL ELSE sign(ss) * ((2 * abs(ss) * 100 + cs) // (2 * cs)) / 100 END
            AS DECIMAL(38,2)) AS avg_amt
FROM a
"""


def active_customers(spark: SparkSession, data: TableInput, min_deposits: int = 2, min_debits: int = 1) -> DataFrame:
    """Per month, customers with at least ``min_deposits`` deposits and at least
    ``min_debits`` purchases or ``min_debits`` withdrawals."""
    t = F.col("txn_type")
    per_month = (transactions(spark, data)
                 .groupBy("customer_id", F.trunc("txn_date", "month").alias("month"))
                 .agg(F.count_if(t == DEPOSIT).alias("d"), F.count_if(t == PURCHASE).alias("p"),
                      F.count_if(t == WITHDRAWAL).alias("w")))
    active = per_month.where((F.col("d") >= min_deposits)
                             & ((F.col("p") >= min_debits) | (F.col("w") >= min_debits)))
    return (active.groupBy("month").agg(F.count(F.lit(1)).alias("customer_ct"))
            .select(month_label("month").alias("monthly"), "customer_ct"))


ACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, strftime(txn_date, '%Y-%m-01') AS monthly,
                  count(*) FILTER (WHERE txn_type = 'deposit') AS d,
                  count(*) FILTER (WHERE txn_type = 'purchase') AS p,
                  count(*) FILTER (WHERE txn_type = 'withdrawal') AS w
           FROM customer_transactions GROUP BY 1, 2)
SELECT monthly, CAST(count(*) AS BIGINT) AS customer_ct FROM c
WHERE d >= 2 AND (p >= 1 OR w >= 1) GROUP BY monthly
"""


# ---------------------------------------------------------------- balances per active period

def _period_totals(spark: SparkSession, data: TableInput, period: Column, signed: Column) -> DataFrame:
    """Signed total per customer and period (NULL when no row adds anything),
    with the running total over the customer's periods."""
    per_period = (transactions(spark, data)
                  .groupBy("customer_id", period.alias("period"))
                  .agg(F.sum(signed).alias("net")))
    return per_period.withColumn("running", _running("net"))


def monthly_closing(spark: SparkSession, data: TableInput) -> DataFrame:
    """Strict net change and closing balance for every month a customer transacted."""
    t = _period_totals(spark, data, F.trunc("txn_date", "month"), strict_signed())
    return t.select("customer_id", month_label("period").alias("month"),
                    F.col("net").alias("net_change"), F.col("running").alias("closing_balance"))


_STRICT = ("CASE WHEN txn_type = 'deposit' THEN txn_amount "
           "WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END")
_DEBIT = "CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END"

MONTHLY_CLOSING_SQL = f"""
WITH m AS (SELECT customer_id, strftime(txn_date, '%Y-%m-01') AS month, sum({_STRICT}) AS net
           FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, month, CAST(net AS BIGINT) AS net_change,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_balance
FROM m
"""


def growth_share(spark: SparkSession, data: TableInput, threshold: Decimal = GROWTH_THRESHOLD) -> DataFrame:
    """Percentage of all customers whose closing balance ever exceeded ``threshold``
    times a positive closing balance of their previous active month."""
    closing = _period_totals(spark, data, F.trunc("txn_date", "month"), strict_signed())
    w = Window.partitionBy("customer_id").orderBy("period")
    prev = F.lag("running").over(w)
    dec = DecimalType(20, 0)
    grew = (prev > 0) & (F.col("running").cast(dec) > prev.cast(dec) * F.lit(threshold))
    customers = closing.withColumn("_grew", grew).groupBy("customer_id").agg(F.max("_grew").alias("_grew"))
    counts = customers.agg(F.count(F.when(F.col("_grew"), F.col("customer_id"))).alias("q"),
                           F.count("customer_id").alias("everyone"))
    return counts.select(ratio(F.col("q").cast(dec) * 100, F.col("everyone"), 4).alias("qualify_pct"))


GROWTH_SHARE_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', txn_date) AS month, sum({_STRICT}) AS net
           FROM customer_transactions GROUP BY 1, 2),
c AS (SELECT customer_id, month, sum(net) OVER (PARTITION BY customer_id ORDER BY month) AS closing FROM m),
l AS (SELECT *, lag(closing) OVER (PARTITION BY customer_id ORDER BY month) AS prev FROM c),
q AS (SELECT count(DISTINCT customer_id) AS n FROM l WHERE prev > 0 AND closing * 100 > prev * 105),
t AS (SELECT count(DISTINCT customer_id) AS total FROM customer_transactions)
SELECT CAST(((2 * n * 1000000 + total) // (2 * total)) / 10000 AS DECIMAL(38,4)) AS qualify_pct FROM q, t
"""


def running_balance(spark: SparkSession, data: TableInput) -> DataFrame:
    """Daily net movement (debit by default) and running balance per customer and active day."""
    t = _period_totals(spark, data, F.col("txn_date"), debit_signed())
    return t.select("customer_id", F.col("period").alias("txn_date"), F.col("net").alias("balance"),
                    F.col("running").alias("running_balance"))


RUNNING_BALANCE_SQL = f"""
WITH d AS (SELECT customer_id, txn_date, sum({_DEBIT}) AS balance FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, txn_date, CAST(balance AS BIGINT) AS balance,
       CAST(sum(balance) OVER (PARTITION BY customer_id ORDER BY txn_date) AS BIGINT) AS running_balance
FROM d
"""


def month_end_balance(spark: SparkSession, data: TableInput) -> DataFrame:
    """Balance (debit by default) at the end of every month a customer transacted."""
    t = _period_totals(spark, data, F.trunc("txn_date", "month"), debit_signed())
    return t.select("customer_id", month_label("period").alias("month_beginning"),
                    F.col("running").alias("eom_balance"))


MONTH_END_BALANCE_SQL = f"""
WITH m AS (SELECT customer_id, strftime(txn_date, '%Y-%m-01') AS month_beginning, sum({_DEBIT}) AS net
           FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, month_beginning,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month_beginning) AS BIGINT) AS eom_balance
FROM m
"""


def _stats(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min(col).alias("min_balance"), ratio(F.sum(col), F.count(col), 4).alias("avg_balance"),
        F.max(col).alias("max_balance"))


def balance_stats(spark: SparkSession, data: TableInput) -> DataFrame:
    """Minimum, mean and maximum month-end balance of each customer."""
    return _stats(month_end_balance(spark, data), "eom_balance")


def balance_stats_daily(spark: SparkSession, data: TableInput) -> DataFrame:
    """Minimum, mean and maximum running balance over each customer's transaction days."""
    return _stats(running_balance(spark, data), "running_balance")


_STATS_SELECT = """
, a AS (SELECT customer_id, min(v) AS mn, max(v) AS mx, CAST(sum(v) AS HUGEINT) AS s,
               CAST(count(v) AS HUGEINT) AS n FROM b GROUP BY customer_id)
SELECT customer_id, CAST(mn AS BIGINT) AS min_balance,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) / 10000 END
            AS DECIMAL(38,4)) AS avg_balance,
       CAST(mx AS BIGINT) AS max_balance
FROM a
"""

BALANCE_STATS_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', txn_date) AS month, sum({_DEBIT}) AS net
           FROM customer_transactions GROUP BY 1, 2),
b AS (SELECT customer_id, sum(net) OVER (PARTITION BY customer_id ORDER BY month) AS v FROM m)
""" + _STATS_SELECT

BALANCE_STATS_DAILY_SQL = f"""
WITH m AS (SELECT customer_id, txn_date, sum({_DEBIT}) AS net FROM customer_transactions GROUP BY 1, 2),
b AS (SELECT customer_id, sum(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS v FROM m)
""" + _STATS_SELECT


# ---------------------------------------------------------------- balances over a full calendar

def _filled_months(spark: SparkSession, data: TableInput, signed: Column) -> DataFrame:
    """One row per customer and calendar month, from the customer's first month
    to the last month of the whole table: net change (0 when idle) and running
    balance. Each active month is expanded up to the month before the next
    active one, so idle months repeat the balance without a calendar join."""
    totals = _period_totals(spark, data, F.trunc("txn_date", "month"), F.coalesce(signed, F.lit(0).cast("long")))
    last_month = F.trunc(_last_day_in_data(spark, data), "month")
    w = Window.partitionBy("customer_id").orderBy("period")
    until = F.coalesce(F.add_months(F.lead("period").over(w), -1), last_month)
    spans = totals.withColumn("_until", until)
    months = F.sequence(F.col("period"), F.col("_until"), F.expr("INTERVAL 1 MONTH"))
    expanded = spans.select("customer_id", "net", "running", F.posexplode(months).alias("_pos", "month"))
    return expanded.select(
        "customer_id", F.last_day("month").alias("month_end"),
        F.when(F.col("_pos") == 0, F.col("net")).otherwise(F.lit(0).cast("long")).alias("net_change"),
        F.col("running").alias("balance"))


def monthly_closing_filled(spark: SparkSession, data: TableInput) -> DataFrame:
    """Strict net change and closing balance for every calendar month, idle months included."""
    f = _filled_months(spark, data, strict_signed())
    return f.select("customer_id", "month_end", "net_change", F.col("balance").alias("closing_balance"))


def month_end_balance_filled(spark: SparkSession, data: TableInput) -> DataFrame:
    """Balance (debit by default) at every calendar month end, idle months included."""
    f = _filled_months(spark, data, debit_signed())
    return f.select("customer_id", "month_end", F.col("balance").alias("eom_balance"))


_FILLED_MONTHS_CTE = """
WITH m AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  sum(coalesce({signed}, 0)) AS net
           FROM customer_transactions GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1),
cal AS (SELECT f.customer_id, CAST(g.month AS DATE) AS month
        FROM f, LATERAL (SELECT unnest(generate_series(f.first_month,
              (SELECT CAST(date_trunc('month', max(txn_date)) AS DATE) FROM customer_transactions),
              INTERVAL 1 MONTH)) AS month) g),
j AS (SELECT cal.customer_id, cal.month, coalesce(m.net, 0) AS net
      FROM cal LEFT JOIN m ON cal.customer_id = m.customer_id AND cal.month = m.month)
"""

MONTHLY_CLOSING_FILLED_SQL = _FILLED_MONTHS_CTE.format(signed=_STRICT) + """
SELECT customer_id, CAST(last_day(month) AS DATE) AS month_end, CAST(net AS BIGINT) AS net_change,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_balance
FROM j
"""

MONTH_END_BALANCE_FILLED_SQL = _FILLED_MONTHS_CTE.format(signed=_DEBIT) + """
SELECT customer_id, CAST(last_day(month) AS DATE) AS month_end,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS eom_balance
FROM j
"""


def prev_month_balance(spark: SparkSession, data: TableInput) -> DataFrame:
    """For every calendar month from each customer's first month to the month
    after the table's last one, the balance (debit by default, NULL amounts as
    0) at the end of the previous month; 0 in the customer's first month.

    This is the base of the first allocation option: provision what the
    customer held when the previous month closed.
    """
    totals = _period_totals(spark, data, F.trunc("txn_date", "month"), debit_signed(0))
    after_last = F.add_months(F.trunc(_last_day_in_data(spark, data), "month"), 1)
    w = Window.partitionBy("customer_id").orderBy("period")
    until = F.coalesce(F.add_months(F.lead("period").over(w), -1), after_last)
    months = F.sequence(F.col("period"), F.col("_until"), F.expr("INTERVAL 1 MONTH"))
    expanded = totals.withColumn("_until", until).select("customer_id", "net", "running", F.posexplode(months).alias("_pos", "month_start"))
    before = F.when(F.col("_pos") == 0, F.col("running") - F.col("net")).otherwise(F.col("running"))
    return expanded.select("customer_id", "month_start", before.alias("prev_month_end_balance"))


PREV_MONTH_BALANCE_SQL = f"""
WITH m AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  sum(coalesce({_DEBIT}, 0)) AS net
           FROM customer_transactions GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1),
cal AS (SELECT f.customer_id, CAST(g.month AS DATE) AS month
        FROM f, LATERAL (SELECT unnest(generate_series(f.first_month,
              (SELECT CAST(date_trunc('month', max(txn_date)) + INTERVAL 1 MONTH AS DATE)
               FROM customer_transactions),
              INTERVAL 1 MONTH)) AS month) g),
j AS (SELECT cal.customer_id, cal.month, coalesce(m.net, 0) AS net
      FROM cal LEFT JOIN m ON cal.customer_id = m.customer_id AND cal.month = m.month)
SELECT customer_id, month AS month_start,
       CAST(coalesce(sum(net) OVER (PARTITION BY customer_id ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS prev_month_end_balance
FROM j
"""


def _daily_blocks(spark: SparkSession, data: TableInput) -> DataFrame:
    """Per customer and active day: the end-of-day balance (debit by default,
    NULL amounts as 0), the last day it holds (the day before the next active
    day, or the table's last date), the customer's first day, and the running
    sum of end-of-day balances up to the end of that block of days."""
    # NULL turns to 0 after the totals, so that jobs planned together share those of running_balance
    totals = _period_totals(spark, data, F.col("txn_date"), debit_signed()).withColumn(
        "running", F.coalesce("running", F.lit(0).cast("long")))
    w = Window.partitionBy("customer_id").orderBy("period")
    blocks = totals.withColumns({
        "_until": F.coalesce(F.date_sub(F.lead("period").over(w), 1), _last_day_in_data(spark, data)),
        "_first": F.min("period").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    blocks = blocks.withColumn("_len", F.datediff("_until", "period") + 1)
    return blocks.withColumn(
        "_cum_end", F.sum(F.col("_len") * F.col("running")).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def daily_balances(spark: SparkSession, data: TableInput) -> DataFrame:
    """End-of-day balance (debit by default, NULL amounts as 0) for every calendar
    day from each customer's first transaction to the table's last date."""
    blocks = _daily_blocks(spark, data)
    return blocks.select("customer_id", F.explode(F.sequence("period", "_until")).alias("balance_date"),
                         F.col("running").alias("eod_balance"))


def rolling_30day_avg_balance(spark: SparkSession, data: TableInput, days: int = ROLLING_DAYS) -> DataFrame:
    """Each customer's end-of-day balance and its mean over the last ``days`` days
    (fewer at the start of the customer's history), to 4 places.

    This is the base of the second allocation option. Each day the sum over the
    last ``days`` days gains that day's balance and loses the one of ``days``
    days before. Both stay the same for whole runs of days, so a block of days
    with one balance is cut where the lost balance changes, and the sum follows
    from its value on the first day of each part. Only active days are sorted;
    the many calendar days are written out last and never sorted or shuffled.
    """
    blocks = _daily_blocks(spark, data).withColumn("_cum_start", F.col("_cum_end") - F.col("_len") * F.col("running"))
    block = "struct(period, _until, running, _cum_start)"
    nearby = "(PARTITION BY customer_id ORDER BY period RANGE BETWEEN"
    blocks = blocks.withColumns({
        "_before": F.expr(f"last({block}) OVER {nearby} UNBOUNDED PRECEDING AND {days} PRECEDING)"),
        "_recent": F.expr(f"collect_list({block}) OVER {nearby} {days - 1} PRECEDING AND CURRENT ROW)"),
    })
    nothing = F.struct(F.date_sub("_first", days).alias("period"), F.date_sub("_first", 1).alias("_until"),
                       F.lit(0).cast("long").alias("running"), F.lit(0).cast("long").alias("_cum_start"))
    lost = F.explode(F.concat(F.array(F.coalesce("_before", nothing)), "_recent")).alias("_lost")
    parts = (blocks.select("customer_id", "period", "_until", "running", "_first", "_cum_start", lost)
             .withColumns({"_from": F.greatest("period", F.date_add("_lost.period", days)),
                           "_to": F.least("_until", F.date_add("_lost._until", days))})
             .where("_from <= _to"))
    gained_sum = F.col("_cum_start") + (F.datediff("_from", "period") + 1) * F.col("running")
    lost_sum = (F.col("_lost._cum_start")
                + (F.datediff("_from", "_lost.period") - days + 1) * F.col("_lost.running"))
    daily = parts.select(
        "customer_id", F.col("running").alias("eod_balance"), "_first", (gained_sum - lost_sum).alias("_sum"),
        (F.col("running") - F.col("_lost.running")).alias("_change"),
        F.posexplode(F.sequence("_from", "_to")).alias("_pos", "balance_date"))
    window_len = F.least(F.datediff("balance_date", "_first") + 1, F.lit(days))
    return daily.select("customer_id", "balance_date", "eod_balance",
                        ratio(F.col("_sum") + F.col("_pos") * F.col("_change"), window_len, 4).alias("avg_30d"))


ROLLING_30DAY_AVG_BALANCE_SQL = f"""
WITH d AS (SELECT customer_id, txn_date AS day, sum(coalesce({_DEBIT}, 0)) AS net
           FROM customer_transactions GROUP BY 1, 2),
f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY 1),
cal AS (SELECT f.customer_id, CAST(g.day AS DATE) AS day
        FROM f, LATERAL (SELECT unnest(generate_series(f.first_day,
              (SELECT max(txn_date) FROM customer_transactions), INTERVAL 1 DAY)) AS day) g),
j AS (SELECT cal.customer_id, cal.day, coalesce(d.net, 0) AS net
      FROM cal LEFT JOIN d ON cal.customer_id = d.customer_id AND cal.day = d.day),
b AS (SELECT customer_id, day, sum(net) OVER (PARTITION BY customer_id ORDER BY day) AS eod FROM j),
r AS (SELECT customer_id, day, eod,
             CAST(sum(eod) OVER w AS HUGEINT) AS s, CAST(count(eod) OVER w AS HUGEINT) AS n
      FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT customer_id, day AS balance_date, CAST(eod AS BIGINT) AS eod_balance,
       CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) / 10000 AS DECIMAL(38,4)) AS avg_30d
FROM r
"""


def running_balance_per_txn(spark: SparkSession, data: TableInput) -> DataFrame:
    """Running balance (debit by default, NULL amounts as 0) after every single
    transaction of each customer.

    Transactions of one day are taken in a fixed order (type, then amount,
    NULLs first); ``txn_seq`` numbers them within the day. The balance is the
    opening balance of the day, from a window over per-day totals, plus the
    running sum within the day, from a window over (customer, day). That window
    sees equal transactions as one row with a count, which is expanded after it.
    """
    equal = (transactions(spark, data).groupBy("customer_id", "txn_date", "txn_type", "txn_amount")
             .agg(F.count(F.lit(1)).alias("_n")).withColumn("_signed", debit_signed(0)))
    opening = _period_totals(spark, data, F.col("txn_date"), debit_signed(0)).select(
        "customer_id", F.col("period").alias("txn_date"), (F.col("running") - F.col("net")).alias("_opening"))
    w_day = (Window.partitionBy("customer_id", "txn_date").orderBy("txn_type", "txn_amount")
             .rowsBetween(Window.unboundedPreceding, 0))
    # counts are expanded in two steps, so that no array grows with a large count
    step = 10_000
    expanded = (equal.withColumns({
        "_before": F.sum("_n").over(w_day) - F.col("_n"),
        "_sum_before": F.sum(F.col("_n") * F.col("_signed")).over(w_day) - F.col("_n") * F.col("_signed")})
        .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(step).cast("long"))))
        .withColumn("_k", F.explode(F.sequence("_from", F.least(F.col("_from") + (step - 1), F.col("_n"))))))
    intraday = expanded.withColumns({
        "txn_seq": (F.col("_before") + F.col("_k")).cast("int"),
        "_in_day": F.col("_sum_before") + F.col("_k") * F.col("_signed"),
    })
    joined = intraday.join(opening, on=["customer_id", "txn_date"], how="inner")
    return joined.select("customer_id", "txn_date", "txn_seq", "txn_type", "txn_amount",
                         (F.col("_opening") + F.col("_in_day")).alias("running_balance"))


RUNNING_BALANCE_PER_TXN_SQL = f"""
WITH t AS (SELECT customer_id, txn_date, txn_type, txn_amount, coalesce({_DEBIT}, 0) AS signed,
                  row_number() OVER (PARTITION BY customer_id, txn_date
                                     ORDER BY txn_type NULLS FIRST, txn_amount NULLS FIRST) AS txn_seq
           FROM customer_transactions)
SELECT customer_id, txn_date, CAST(txn_seq AS INTEGER) AS txn_seq, txn_type, txn_amount,
       CAST(sum(signed) OVER (PARTITION BY customer_id ORDER BY txn_date, txn_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_balance
FROM t
"""


def allocation_by_option(spark: SparkSession, data: TableInput, days: int = ROLLING_DAYS) -> DataFrame:
    """Data to provision per month under each allocation option, as the sum over
    customers of the non-negative balance each option allocates for:

    * option 1: the balance at the end of the previous month;
    * option 2: the mean end-of-day balance over the ``days`` days before the
      month (fewer at the start of a customer's history);
    * option 3 (real time): the highest end-of-day balance reached in the month.

    Months run from each customer's first month to the table's last month.
    The figures come from balance blocks (runs of days with one end-of-day
    balance) expanded to the months they touch, never to single days: option 1
    takes the block holding the previous month's last day, option 2 adds each
    block's balance times its overlap with the ``days`` days before the month,
    option 3 takes the highest block balance within the month. A block gives one
    row for each month that it counts for under any option, and one aggregation
    per (customer, month) needs no join and computes the per-customer windows once.
    """
    blocks = _daily_blocks(spark, data).select(
        "customer_id", F.col("period").alias("p"), F.col("_until").alias("u"), F.col("running").alias("r"),
        F.col("_first").alias("first"))
    dec = DecimalType(38, 4)
    p, u, r, m = F.col("p"), F.col("u"), F.col("r"), F.col("month_start")
    # the last month whose preceding window of days overlaps the block, or that follows its last day
    last_month = F.trunc(F.date_add(u, max(days, 1)), "month")
    months = F.explode(F.sequence(F.trunc(p, "month"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    overlap = F.datediff(F.least(u, F.date_sub(m, 1)), F.greatest(p, F.date_sub(m, days))) + 1
    stacked = blocks.select("*", months).select(
        "customer_id", "first", "month_start",
        F.when((m > p) & (m <= F.date_add(u, 1)), r).alias("o1"),
        F.when((m > p) & (overlap > 0), r * overlap).alias("o2_sum"),
        F.when(m <= u, r).alias("o3"))
    per_customer = (stacked.groupBy("customer_id", "month_start")
                    .agg(F.max("first").alias("first"), F.max("o1").alias("o1"), F.sum("o2_sum").alias("o2_sum"),
                         F.max("o3").alias("o3"))
                    .where(F.col("o3").isNotNull()))
    span = F.least(F.datediff("month_start", "first"), F.lit(days))
    o2 = F.when(span > 0, ratio(F.col("o2_sum"), span, 4))
    zero, zero_dec = F.lit(0).cast("long"), F.lit(0).cast(dec)
    return (per_customer.withColumn("o2", o2)
            .groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(F.greatest(F.coalesce("o1", zero), zero)).alias("option_1_prev_month_end"),
                 F.sum(F.greatest(F.coalesce("o2", zero_dec), zero_dec)).cast(dec).alias("option_2_rolling_avg"),
                 F.sum(F.greatest(F.col("o3"), zero)).alias("option_3_real_time")))


def overdraft_periods(spark: SparkSession, data: TableInput) -> DataFrame:
    """Every unbroken run of days on which a customer's balance was below 0 at the day's end.

    A day's balance lasts until the customer's next transaction day, the last
    one until the table's latest day; it is kept as one row, not one for each
    day. Consecutive rows below 0 form a period.
    """
    last = _last_day_in_data(spark, data)
    totals = _period_totals(spark, data, F.col("txn_date"), debit_signed(0))
    w = Window.partitionBy("customer_id").orderBy("period")
    blocks = totals.withColumns({
        "_until": F.coalesce(F.date_sub(F.lead("period").over(w), 1), last),
        "_above": F.sum((F.col("running") >= 0).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    periods = blocks.where("running < 0").groupBy("customer_id", "_above").agg(
        F.min("period").alias("first_day"), F.max("_until").alias("last_day"), F.min("running").alias("lowest_balance"))
    return periods.select("customer_id", "first_day", "last_day",
                          (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"), "lowest_balance",
                          (F.col("last_day") == last).alias("still_open"))


OVERDRAFT_PERIODS_SQL = f"""
WITH f AS (SELECT customer_id, min(txn_date) AS first_txn FROM customer_transactions GROUP BY 1),
l AS (SELECT max(txn_date) AS last_txn FROM customer_transactions),
cal AS (SELECT customer_id, CAST(unnest(generate_series(first_txn, last_txn, INTERVAL 1 DAY)) AS DATE) AS day FROM f, l),
t AS (SELECT customer_id, txn_date, sum(coalesce({_DEBIT}, 0)) AS net FROM customer_transactions GROUP BY 1, 2),
b AS (SELECT cal.customer_id, day, sum(coalesce(net, 0)) OVER (PARTITION BY cal.customer_id ORDER BY day) AS balance
      FROM cal LEFT JOIN t ON cal.customer_id = t.customer_id AND cal.day = t.txn_date),
n AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run FROM b WHERE balance < 0)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS days,
       CAST(min(balance) AS BIGINT) AS lowest_balance, max(day) = (SELECT last_txn FROM l) AS still_open
FROM n GROUP BY customer_id, run
"""
