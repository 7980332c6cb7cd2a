"""Partner feeds: daily card-not-present activity and merchant profiles.

The feed covers settled activity of direct UK merchants taken without the
card present, with each store's last activity, the merchant's proprietor
type and the store's settlement currency from the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.codes import CARD_NOT_PRESENT_CLASSES
from cardlake.functions.dates import as_date
from cardlake.operators.aggregates import store_last_activity
from cardlake.operators.joins import either_key_join, sized_broadcast
from cardlake.operators.scope import settled_scope
from cardlake.operators.windows import latest_per_key
from cardlake.plans.relations import merchant_addresses, settlement_currency
from cardlake.sources.files import write_single_csv
from cardlake.tables import distinct_postings

FEED_TYPES = ("Sale", "Sale with Cashback", "Refund", "Representment")
FEED_COLUMNS = ("datalakeid", "postingtime", "businessid", "businessname", "mid", "partnername", "mcc",
                "merchantcountrycode", "scheme", "cardproduct", "transactiontype", "transactioncurrency",
                "transactionclass", "pricingplan", "settlementtype", "transactionamount", "transactionamountgbp")


def store_settlement_currency(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Each store's settlement currency: that of its latest ledger entry on an account group."""
    entries = settlement_currency(ledger, groups)
    led = ledger.select("transaction_id", F.col("source_ref").alias("store_ref"), "transaction_time")
    joined = entries.join(led.dropDuplicates(["transaction_id"]), "transaction_id")
    latest = latest_per_key(joined.select("store_ref", "transaction_time", "transaction_id", "settlement_currency"),
                            ["store_ref"], ["transaction_time", "transaction_id"])
    return latest.select(F.col("store_ref").cast("bigint").alias("mid"), "settlement_currency")


def partner_daily_transactions(postings: DataFrame, merchants: DataFrame, terminals: DataFrame,
                               ledger: DataFrame, groups: DataFrame, excluded_business: int | None = None,
                               excluded_mcc: str | None = "4121",
                               activity_cutoff=dt.date(2024, 1, 1)) -> DataFrame:
    """Daily settled, direct, GB, card-not-present activity for the partner feed (18 keys, 3 measures)."""
    p = distinct_postings(settled_scope(postings, FEED_TYPES).filter(
        (F.upper("relationship") == "DIRECT") & (F.upper("merchantcountrycode") == "GB")
        & F.col("transactionclass").isin(*CARD_NOT_PRESENT_CLASSES)).select(*FEED_COLUMNS))
    if excluded_business is not None:
        p = p.filter(F.col("businessid") != excluded_business)
    if excluded_mcc is not None:
        p = p.filter(~F.coalesce(F.col("mcc") == excluded_mcc, F.lit(False)))
    last = store_last_activity(postings, activity_cutoff).select("mid", F.col("last_posting_date").alias("last_activity_date"))
    prop = merchants.select(F.col("merchant_id").alias("_m"), "merchant_proprietor_type")
    ccy = store_settlement_currency(ledger, groups)
    term = either_key_join(terminals.select("terminal_id", "mid"), "mid",
                           p.select(F.col("mid").alias("_store"), F.col("businessid").alias("_biz")).distinct(),
                           ["_store", "_biz"]).groupBy("_store").agg(F.count_distinct("terminal_id").alias("terminals"))
    p = p.join(last, "mid", "left").join(sized_broadcast(prop), F.col("businessid") == F.col("_m"), "left") \
         .join(ccy, "mid", "left").join(term, F.col("mid") == F.col("_store"), "left")
    keys = [F.to_date("postingtime").alias("transaction_date"), "businessid", "businessname", "mid",
            "partnername", "mcc", "merchantcountrycode", "scheme", "cardproduct", "transactiontype",
            "transactioncurrency", "transactionclass", "pricingplan", "settlementtype",
            "merchant_proprietor_type", "settlement_currency", "last_activity_date",
            F.coalesce("terminals", F.lit(0)).alias("terminals")]
    return p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transactionamount").alias("amount"),
        F.sum("transactionamountgbp").alias("amount_gbp"),
    )


def partner_merchant_profiles(postings: DataFrame, merchants: DataFrame, ledger: DataFrame,
                              groups: DataFrame) -> DataFrame:
    """One profile per direct GB merchant with settled activity and first-transaction date.

    Company, cleaned addresses and the payment account group with the
    highest id among the merchant's stores' ledger entries. Personal fields
    are blank placeholders.
    """
    active = settled_scope(postings, FEED_TYPES).filter(
        (F.upper("relationship") == "DIRECT") & (F.upper("merchantcountrycode") == "GB"))
    firsts = active.select("businessid", "firsttransactiondate").distinct()
    addr = merchant_addresses(merchants)
    m = merchants.select("merchant_id", "merchant_name", "merchant_reg_number", "merchant_proprietor_type",
                         "merchant_city", "merchant_zip", "merchant_country_2_char").join(addr, "merchant_id")
    stores = ledger.select(F.col("source_ref").cast("bigint").alias("mid"), "account_group_id").distinct()
    pay = groups.filter(F.col("account_group_type") == "a").select(
        F.col("account_group_id").alias("_g"), F.col("payment_account_group_id"))
    biz_of_store = postings.select("mid", "businessid").distinct()
    banks = stores.join(pay, stores["account_group_id"] == pay["_g"]).join(biz_of_store, "mid") \
                  .groupBy("businessid").agg(F.max("payment_account_group_id").alias("bank_account_group_id"))
    out = firsts.join(m, firsts["businessid"] == m["merchant_id"], "inner").join(banks, "businessid", "left")
    blank = F.lit("")
    return out.select(
        "businessid", "firsttransactiondate", "merchant_name", "merchant_reg_number", "merchant_proprietor_type",
        "company_address", "address_line_1", "address_line_2", "merchant_city", "merchant_zip",
        "merchant_country_2_char", "bank_account_group_id",
        blank.alias("contact_first_name"), blank.alias("contact_last_name"), blank.alias("contact_email"),
        blank.alias("contact_phone"),
    )


def export_partner_day(feed: DataFrame, day, out_dir: str) -> DataFrame:
    """Write one day of the feed as one headed CSV named for the day, overwriting.

    Returns the exported rows as read back from the file. The feed is
    computed in parallel; only the final write runs as one task, because
    the partner expects a single file per day.
    """
    d = as_date(day)
    rows = feed.filter(F.col("transaction_date") == F.lit(d))
    path = write_single_csv(rows.repartition(1), out_dir, f"transactions_{d:%Y%m%d}.csv")
    return feed.sparkSession.read.schema(rows.schema).option("header", True).csv(path)
