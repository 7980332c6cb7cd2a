"""Monthly reports per merchant: chargeback limits, cohorts, restatements, statements and double returns.

Each report first reduces the postings to one row per transaction, or per
merchant and month, with aggregates that combine on the map side. Windows run
only over a merchant's months, so a merchant with a third of all postings costs
no task more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.codes import CHARGEBACK_TYPES, SALE_TYPES
from cardlake.functions.dates import add_months, as_date, in_period, month_start
from cardlake.operators.scope import is_settled, is_type, settled_sales
from cardlake.operators.sequence import months_in_a_row
from cardlake.operators.windows import latest_per_key
from cardlake.tables import distinct_postings

MONEY = "decimal(28,4)"
DISPUTED_TYPES = ("Chargeback", "Dispute")
REVERSAL_TYPES = ("Chargeback Reversal", "Dispute Reversal")


def _month(time: str = "postingtime") -> Column:
    return F.trunc(F.to_date(time), "month")


def _money(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def chargeback_monitoring(postings: DataFrame, min_chargebacks: int = 3, max_ratio: str = "0.01") -> DataFrame:
    """Merchants' monthly chargebacks per card scheme against a network's monitoring limit.

    A month is in breach when it has at least ``min_chargebacks`` chargebacks and
    more than ``max_ratio`` (decimal text) times its sales. ``months_in_breach`` counts the
    months in a row up to this one. Sales must be settled; a chargeback or dispute counts
    whatever its status. Both count a transaction once however often it was posted, a
    chargeback with the amount of its latest posting in the month.
    """
    sale = is_type(SALE_TYPES) & is_settled()
    disputed = is_type(DISPUTED_TYPES)
    keys = ["month", "businessid", "scheme"]
    rows = postings.filter(sale | disputed).select(
        _month().alias("month"), "businessid", F.lower(F.trim("scheme")).alias("scheme"), "transactionid",
        sale.alias("sale"), disputed.alias("disputed"),
        F.when(disputed, F.struct("postingtime", "datalakeid", F.abs("transactionamountgbp").alias("gbp"))).alias("posting"))
    transactions = rows.groupBy(*keys, "transactionid").agg(
        F.bool_or("sale").alias("sale"), F.bool_or("disputed").alias("disputed"), F.max("posting")["gbp"].alias("gbp"))
    months = transactions.groupBy(*keys).agg(
        F.count_if("sale").alias("sales"), F.count_if("disputed").alias("chargebacks"),
        _money(F.sum("gbp")).alias("chargeback_value_gbp"))
    limit = F.lit(max_ratio).cast("decimal(9,6)") * F.col("sales")
    months = months.withColumn("in_breach", (F.col("chargebacks") >= min_chargebacks) & (F.col("chargebacks") > limit))
    return months_in_a_row(months, ["businessid", "scheme"], "month", "in_breach", "months_in_breach")


def merchant_cohort_retention(postings: DataFrame) -> DataFrame:
    """How many merchants of each starting month still trade, and their turnover, month by month.

    A merchant starts in the month of its first settled sale above 0. Every month up
    to the latest with such a sale has a row, also when none of the cohort traded.
    """
    sales = distinct_postings(settled_sales(postings).filter(F.col("transactionamount") > 0)
                              .select("datalakeid", "businessid", "postingtime", "transactionamountgbp"))
    traded = sales.groupBy("businessid", _month().alias("month")).agg(_money(F.sum("transactionamountgbp")).alias("gbp"))
    own_months = Window.partitionBy("businessid")
    cells = traded.withColumn("cohort_month", F.min("month").over(own_months)).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("gbp").alias("gbp"))
    # From here on there is at most one row per pair of months.
    everything = Window.partitionBy(F.lit(0))
    last = cells.withColumn("last", F.max("month").over(everything))
    cohorts = last.filter("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"))
    grid = cohorts.join(cells, ["cohort_month", "month"], "left")
    active = F.coalesce("active", F.lit(0))
    return grid.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_start"), "cohort_size",
        active.alias("active_merchants"), _money(F.col("gbp")).alias("turnover_gbp"),
        (active / F.col("cohort_size")).cast("double").alias("retention"))


def closed_month_restatements(postings: DataFrame, close_days: int = 5) -> DataFrame:
    """How far merchants' monthly turnover has moved since the books of the month closed.

    A month closes ``close_days`` days after its end. Its turnover then and now
    differ where a transaction was posted again or arrived late. Either way a transaction
    counts with its latest known posting, if that is a settled sale in the month.
    """
    counts = is_type(SALE_TYPES) & is_settled()
    # Both aggregates and the join between them work on this one partitioning.
    rows = postings.select(
        "transactionid", "updated_at", F.struct(
            "postingtime", "datalakeid", _month().alias("month"), "businessid", counts.alias("counts"),
            F.coalesce("transactionamountgbp", F.lit(0)).alias("gbp")).alias("posting")).repartition("transactionid")
    months = rows.groupBy("transactionid").agg(
        F.collect_set("posting.month").alias("months"), F.max("posting").alias("current"))
    closed_at = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    known = rows.join(months, "transactionid").withColumn("month", F.explode("months")).groupBy("transactionid", "month").agg(
        F.max("current").alias("current"), F.max(F.when(F.col("updated_at") < closed_at, F.col("posting"))).alias("closed"))

    def side(name: str) -> Column:
        return F.when((F.col(f"{name}.month") == F.col("month")) & F.col(f"{name}.counts"),
                      F.struct(F.col(f"{name}.businessid").alias("businessid"), F.col(f"{name}.gbp").alias("gbp")))

    sides = known.select("month", side("closed").alias("closed"), side("current").alias("current"))
    changed = ~F.col("closed").eqNullSafe(F.col("current"))
    merchants = F.array_compact(F.array_distinct(F.array("closed.businessid", "current.businessid")))
    per_merchant = sides.select("month", "closed", "current", changed.alias("changed"), F.explode(merchants).alias("businessid"))

    def turnover(name: str) -> Column:
        return _money(F.sum(F.when(F.col(f"{name}.businessid") == F.col("businessid"), F.col(f"{name}.gbp"))))

    out = per_merchant.groupBy("month", "businessid").agg(
        turnover("closed").alias("closed_turnover_gbp"), turnover("current").alias("current_turnover_gbp"),
        F.count_if("changed").alias("changed_transactions")).filter("changed_transactions > 0")
    restated = (F.col("current_turnover_gbp") - F.col("closed_turnover_gbp")).cast(MONEY)
    return out.select("month", "businessid", "closed_turnover_gbp", "current_turnover_gbp", restated.alias("restated_gbp"),
                      "changed_transactions")


def merchant_statements(postings: DataFrame, month=dt.date(2024, 12, 1)) -> DataFrame:
    """A month's statement of every merchant: one row per currency and store, and a total (NULL store) per currency.

    A transaction counts once, with its latest posting, if that is settled and lies in the month.
    """
    start = month_start(as_date(month))
    latest = latest_per_key(postings.select(
        "transactionid", "postingtime", "datalakeid", "businessid", "transactioncurrency", "mid", "transactiontype",
        "transactionstatus", "transactionamount", "totalrevenue"), ["transactionid"], ["postingtime", "datalakeid"])
    rows = latest.filter(is_settled() & in_period(F.col("postingtime"), start, add_months(start, 1)))
    groups = {"sales": is_type(SALE_TYPES), "refunds": is_type(["Refund"]), "chargebacks": is_type(CHARGEBACK_TYPES)}
    groups["other"] = ~(groups["sales"] | groups["refunds"] | groups["chargebacks"])
    sums = {name: F.sum(F.when(of, F.col("transactionamount"))) for name, of in groups.items()} | {"fees": F.sum("totalrevenue")}
    stores = rows.groupBy("businessid", "transactioncurrency", "mid").agg(
        F.count(F.lit(1)).alias("transactions"), *[_money(total).alias(name) for name, total in sums.items()])
    keys = [F.col(c) for c in ("businessid", "transactioncurrency", "mid")]
    lines = stores.groupingSets([keys, keys[:2]], *keys).agg(
        F.sum("transactions").alias("transactions"), *[F.sum(name).cast(MONEY).alias(name) for name in sums])
    payout = F.col("sales") + F.col("refunds") + F.col("chargebacks") + F.col("other") - F.col("fees")
    return lines.withColumn("payout", payout.cast(MONEY))


def write_statements(statements: DataFrame, folder: str) -> None:
    """Write one CSV file per merchant, below ``folder/businessid=<id>``; the total comes after its stores."""
    statements.repartition("businessid").sortWithinPartitions("businessid", "transactioncurrency", F.asc_nulls_last("mid")) \
        .write.mode("overwrite").partitionBy("businessid").csv(folder, header=True)


def sales_returned_twice(postings: DataFrame) -> DataFrame:
    """Sales whose money went back twice, by refund and by chargeback, beyond what was sold.

    Postings belong together by first reference and currency. A reversal takes its
    chargeback back. A transaction counts once, with its latest posting.
    """
    latest = latest_per_key(postings.select(
        "transactionid", "postingtime", "datalakeid", "businessid", "transactioncurrency", "tran_first_ref", "transactiontype",
        "transactionstatus", "transactionamount"), ["transactionid"], ["postingtime", "datalakeid"])
    sale, refund = is_type(SALE_TYPES) & is_settled(), is_type(["Refund"]) & is_settled()
    disputed, reversed_ = is_type(DISPUTED_TYPES), is_type(REVERSAL_TYPES)
    amount = F.abs("transactionamount")

    def total(of: Column) -> Column:
        return _money(F.sum(F.when(of, amount)))

    out = latest.filter(F.col("tran_first_ref").isNotNull()).groupBy("tran_first_ref", "transactioncurrency").agg(
        F.min(F.when(sale, F.struct("postingtime", "datalakeid", "businessid")))["businessid"].alias("businessid"),
        total(sale).alias("sold"), total(refund).alias("refunded"),
        F.greatest(F.lit(0), total(disputed) - total(reversed_)).cast(MONEY).alias("charged_back"),
        F.min(F.when(refund, F.col("postingtime"))).alias("first_refund_at"),
        F.min(F.when(disputed, F.col("postingtime"))).alias("first_chargeback_at"))
    excess = (F.col("refunded") + F.col("charged_back") - F.col("sold")).cast(MONEY)
    out = out.filter("sold > 0 and refunded > 0 and charged_back > 0").withColumn("excess", excess).filter("excess > 0")
    return out.select("tran_first_ref", "transactioncurrency", "businessid", "sold", "refunded", "charged_back", "excess",
                      "first_refund_at", "first_chargeback_at")


# Reference SQL (DuckDB) for the reports above, used to test them.
CHARGEBACK_MONITORING_SQL = """
WITH p AS (
  SELECT DISTINCT datalakeid, CAST(date_trunc('month', postingtime) AS DATE) AS month, businessid, lower(trim(scheme, ' ')) AS scheme,
    transactionid, postingtime, abs(transactionamountgbp) AS gbp, lower(transactiontype) IN ('chargeback', 'dispute') AS cb,
    lower(transactiontype) IN ('sale', 'sale with cashback') AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned') AS sale
  FROM txn_postings),
v AS (
  SELECT month, businessid, scheme, sum(gbp) AS gbp FROM (
    SELECT *, row_number() OVER (PARTITION BY month, businessid, scheme, transactionid ORDER BY postingtime DESC, datalakeid DESC) AS rn
    FROM p WHERE cb) WHERE rn = 1 GROUP BY ALL),
g AS (
  SELECT month, businessid, scheme, count(DISTINCT transactionid) FILTER (WHERE sale) AS sales,
    count(DISTINCT transactionid) FILTER (WHERE cb) AS chargebacks FROM p GROUP BY ALL),
b AS (
  SELECT g.*, coalesce(v.gbp, 0) AS gbp, chargebacks >= 3 AND chargebacks * 100 > sales AS in_breach
  FROM g LEFT JOIN v ON v.month = g.month AND v.businessid = g.businessid AND v.scheme IS NOT DISTINCT FROM g.scheme
  WHERE sales > 0 OR chargebacks > 0),
r AS (SELECT month, businessid, scheme, in_breach, 1 AS n FROM b WHERE in_breach)
SELECT b.month, b.businessid, b.scheme, b.sales, b.chargebacks, CAST(b.gbp AS DECIMAL(28,4)) AS chargeback_value_gbp, b.in_breach,
  CAST(CASE WHEN NOT b.in_breach THEN 0 ELSE (
    SELECT count(*) FROM r WHERE r.businessid = b.businessid AND r.scheme IS NOT DISTINCT FROM b.scheme AND r.month <= b.month
      AND (SELECT count(*) FROM r AS x WHERE x.businessid = b.businessid AND x.scheme IS NOT DISTINCT FROM b.scheme
           AND x.month BETWEEN r.month AND b.month) = date_diff('month', r.month, b.month) + 1) END AS INTEGER) AS months_in_breach
FROM b
"""

MERCHANT_COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT datalakeid, businessid, CAST(date_trunc('month', postingtime) AS DATE) AS month, coalesce(transactionamountgbp, 0) AS gbp
  FROM txn_postings WHERE transactiontype IN ('Sale', 'Sale with Cashback')
    AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned') AND transactionamount > 0),
c AS (SELECT businessid, min(month) AS cohort_month FROM s GROUP BY businessid),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
m AS (SELECT n.*, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month FROM n)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.month) AS INTEGER) AS months_since_start, m.cohort_size,
  count(DISTINCT s.businessid) AS active_merchants, CAST(coalesce(sum(s.gbp), 0) AS DECIMAL(28,4)) AS turnover_gbp,
  count(DISTINCT s.businessid) / m.cohort_size AS retention
FROM m LEFT JOIN (s JOIN c USING (businessid)) s ON s.cohort_month = m.cohort_month AND s.month = m.month
GROUP BY m.cohort_month, m.month, m.cohort_size
"""

CLOSED_MONTH_RESTATEMENTS_SQL = """
WITH p AS (
  SELECT DISTINCT datalakeid, transactionid, businessid, postingtime, updated_at, CAST(date_trunc('month', postingtime) AS DATE) AS month,
    lower(transactiontype) IN ('sale', 'sale with cashback') AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned') AS counts,
    coalesce(transactionamountgbp, 0) AS gbp
  FROM txn_postings),
months AS (SELECT DISTINCT month FROM p),
view AS (
  SELECT m.month AS m, 'closed' AS side, p.* FROM p JOIN months m ON p.updated_at < m.month + INTERVAL 1 MONTH + INTERVAL 5 DAY
  UNION ALL SELECT m.month, 'current', p.* FROM p JOIN months m ON true),
latest AS (
  SELECT m AS month, side, transactionid, businessid, gbp FROM (
    SELECT *, row_number() OVER (PARTITION BY m, side, transactionid ORDER BY postingtime DESC, datalakeid DESC) AS rn FROM view)
  WHERE rn = 1 AND month = m AND counts),
sides AS (
  SELECT coalesce(a.month, b.month) AS month, coalesce(a.businessid, b.businessid) AS businessid, a.gbp AS a, b.gbp AS b
  FROM (SELECT * FROM latest WHERE side = 'closed') a FULL JOIN (SELECT * FROM latest WHERE side = 'current') b
    ON a.month = b.month AND a.transactionid = b.transactionid AND a.businessid = b.businessid)
SELECT month, businessid, CAST(coalesce(sum(a), 0) AS DECIMAL(28,4)) AS closed_turnover_gbp,
  CAST(coalesce(sum(b), 0) AS DECIMAL(28,4)) AS current_turnover_gbp,
  CAST(coalesce(sum(b), 0) - coalesce(sum(a), 0) AS DECIMAL(28,4)) AS restated_gbp,
  count(*) FILTER (WHERE a IS DISTINCT FROM b) AS changed_transactions
FROM sides GROUP BY ALL HAVING changed_transactions > 0
"""

MERCHANT_STATEMENTS_SQL = """
WITH l AS (
  SELECT *, lower(transactiontype) AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY postingtime DESC, datalakeid DESC) AS rn FROM txn_postings)
  WHERE rn = 1 AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned')
    AND postingtime >= TIMESTAMP '2024-12-01' AND postingtime < TIMESTAMP '2025-01-01'),
k AS (
  SELECT *, CASE WHEN t IN ('sale', 'sale with cashback') THEN 's' WHEN t = 'refund' THEN 'r'
    WHEN t IN ('chargeback', 'refund chargeback', 'second chargeback', 'representment', 'dispute', 'dispute response',
      'pre-arbitration', 'dispute reversal', 'liability assignment', 'chargeback reversal') THEN 'c' ELSE 'o' END AS kind FROM l),
g AS (
  SELECT businessid, transactioncurrency, mid, count(*) AS transactions,
    coalesce(sum(transactionamount) FILTER (WHERE kind = 's'), 0) AS sales, coalesce(sum(transactionamount) FILTER (WHERE kind = 'r'), 0) AS refunds,
    coalesce(sum(transactionamount) FILTER (WHERE kind = 'c'), 0) AS chargebacks, coalesce(sum(transactionamount) FILTER (WHERE kind = 'o'), 0) AS other,
    coalesce(sum(totalrevenue), 0) AS fees
  FROM k GROUP BY GROUPING SETS ((businessid, transactioncurrency, mid), (businessid, transactioncurrency)))
SELECT *, sales + refunds + chargebacks + other - fees AS payout FROM g
"""

SALES_RETURNED_TWICE_SQL = """
WITH l AS (
  SELECT *, lower(transactiontype) AS t, lower(transactionstatus) IN ('paid', 'reserved', 'commissioned') AS settled, abs(transactionamount) AS a
  FROM (SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY postingtime DESC, datalakeid DESC) AS rn FROM txn_postings)
  WHERE rn = 1 AND tran_first_ref IS NOT NULL),
g AS (
  SELECT tran_first_ref, transactioncurrency,
    first(businessid ORDER BY postingtime, datalakeid) FILTER (WHERE settled AND t IN ('sale', 'sale with cashback')) AS businessid,
    coalesce(sum(a) FILTER (WHERE settled AND t IN ('sale', 'sale with cashback')), 0) AS sold,
    coalesce(sum(a) FILTER (WHERE settled AND t = 'refund'), 0) AS refunded,
    greatest(0, coalesce(sum(a) FILTER (WHERE t IN ('chargeback', 'dispute')), 0)
      - coalesce(sum(a) FILTER (WHERE t IN ('chargeback reversal', 'dispute reversal')), 0)) AS charged_back,
    min(postingtime) FILTER (WHERE settled AND t = 'refund') AS first_refund_at,
    min(postingtime) FILTER (WHERE t IN ('chargeback', 'dispute')) AS first_chargeback_at
  FROM l GROUP BY ALL)
SELECT tran_first_ref, transactioncurrency, businessid, sold, refunded, charged_back, refunded + charged_back - sold AS excess,
  first_refund_at, first_chargeback_at
FROM g WHERE sold > 0 AND refunded > 0 AND charged_back > 0 AND refunded + charged_back > sold
"""
