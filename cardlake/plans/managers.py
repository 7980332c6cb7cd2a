"""Account managers of each business per month, named by its partner's sales channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.dates import as_date
from cardlake.operators.history import MANAGER_COLUMNS, MANAGER_HISTORY_SQL, manager_history


def channel_on(channel_history: str, day: str) -> Column:
    """Sales channel (upper case) in force on a day, from an array of (channel, valid_from, valid_to).

    Bounds are inclusive and a NULL end is open. Of several entries the latest start
    wins, then the alphabetically first channel; NULL if none covers the day.
    """
    covering = F.filter(channel_history, lambda e: (e["valid_from"] <= F.col(day)) & F.coalesce(e["valid_to"] >= F.col(day), F.lit(True)))
    ranked = F.transform(covering, lambda e: F.struct(
        (-F.unix_date(e["valid_from"])).alias("age"), e["channel"].isNull().alias("unnamed"), F.upper(e["channel"]).alias("channel")))
    return F.array_min(ranked)["channel"]


def named_managers(channel: str, first: str, second: str) -> tuple[Column, Column]:
    """Merchant and partner account manager of a business, from its two managers, as its channel decides; '' for none."""
    def name(**by_channel: str) -> Column:
        cell = F.lit(None).cast("string")
        for of, manager in by_channel.items():
            cell = F.when(F.col(channel) == of, F.col(manager)).otherwise(cell)
        return F.coalesce(cell, F.lit(""))

    return name(DIRECT=first, REFERRAL=second), name(ISO=first, REFERRAL=first)


def monthly_account_managers(snapshots: DataFrame, businesses: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Merchant and partner account manager of every business for each month.

    Crosses two histories on the first day of the month: the managers', from daily
    snapshots, and the partner's sales channels, which a business carries as an array. A
    DIRECT business has a merchant manager only, an ISO one a partner manager only, a
    REFERRAL one both. Cells without a name are ''.
    """
    history = manager_history(snapshots.withColumn("bid", F.trim("bid")))
    first = F.when(F.dayofmonth("valid_from") == 1, F.col("valid_from")).otherwise(F.trunc(F.add_months("valid_from", 1), "month"))
    last = F.coalesce("valid_to", F.lit(as_date(as_of)))
    months = history.withColumn("first", first).withColumn("last", last).filter("first <= last").withColumn(
        "month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    channels = businesses.select(F.col("bid").cast("string").alias("bid"), "channel_history")
    named = months.join(channels, "bid", "left").withColumn("channel", channel_on("channel_history", "month"))

    merchant, partner = named_managers("channel", *MANAGER_COLUMNS)
    return named.select("month", "bid", "channel", merchant.alias("merchant_account_manager"), partner.alias("partner_account_manager"))


# Reference SQL (DuckDB) for the monthly managers, used to test them.
MONTHLY_ACCOUNT_MANAGERS_SQL = f"""
WITH h AS ({MANAGER_HISTORY_SQL.replace("FROM manager_snapshots", "FROM (SELECT * REPLACE (trim(bid, ' ') AS bid) FROM manager_snapshots)")}),
days AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
m AS (SELECT days.month, h.* FROM h JOIN days ON days.month BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '2024-12-31')),
e AS (SELECT CAST(bid AS VARCHAR) AS bid, unnest(channel_history) AS e FROM business_list),
c AS (
  SELECT m.month, m.bid, upper(e.channel) AS channel, row_number() OVER (
    PARTITION BY m.month, m.bid ORDER BY e.valid_from DESC, upper(e.channel) NULLS LAST) AS rn
  FROM m JOIN e USING (bid) WHERE e.valid_from <= m.month AND (e.valid_to IS NULL OR e.valid_to >= m.month))
SELECT m.month, m.bid, c.channel,
  coalesce(CASE c.channel WHEN 'DIRECT' THEN partner_manager_name WHEN 'REFERRAL' THEN partner_manager_name_secondary END, '') AS merchant_account_manager,
  coalesce(CASE WHEN c.channel IN ('ISO', 'REFERRAL') THEN partner_manager_name END, '') AS partner_account_manager
FROM m LEFT JOIN c ON c.month = m.month AND c.bid = m.bid AND c.rn = 1
"""
