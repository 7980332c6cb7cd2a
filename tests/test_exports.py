"""Exported files have the names and rows that their readers expect."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardlake.plans import disputes, partners
from cardlake import jobs
from cardlake.tables import read


def files_below(folder):
    return sorted(name for _, _, names in os.walk(folder) for name in names if name.endswith(".csv"))


def test_partner_day_is_one_dated_file(spark, tmp_path):
    feed = spark.createDataFrame([(dt.date(2024, 5, k), k) for k in (6, 7, 7)], "transaction_date date, n int")
    for _ in range(2):
        assert sorted(r.n for r in partners.export_partner_day(feed, "2024-05-07", str(tmp_path)).collect()) == [7, 7]
    assert files_below(tmp_path) == ["transactions_20240507.csv"]
    partners.export_partner_day(feed, "2024-05-08", str(tmp_path))
    assert (tmp_path / "transactions_20240508.csv").read_text() == "transaction_date,n\n"


def test_dispute_packs_are_named_by_merchant_report_and_date(spark, root, tmp_path):
    tables = [read(spark, root, t) for t in ("ledger_events", "auth_details", "dispute_reasons")]
    mid = tables[0].filter("event_type_id = 11").join(tables[0].select(F.col("txn_first_id"), F.col("source_ref").alias("mid")), "txn_first_id").first()["mid"]
    subscriptions = spark.createDataFrame([(mid, "weekly"), ("5", "monthly")], "mid string, frequency string")
    packs = disputes.dispute_packs(*tables, subscriptions, "2025-01-01", str(tmp_path)).collect()
    assert files_below(tmp_path) == sorted(f"{m}_{report}_20250101.csv" for m in (mid, "5") for report in ("chargeback", "allocation", "collaboration"))
    for r in packs:
        with open(r.file_name) as file:
            assert len(file.readlines()) == r.row_count + 1, r
    assert max(r.row_count for r in packs) > 0


def test_profiles_need_settled_activity(spark, root):
    settled = read(spark, root, "txn_postings").filter(F.lower("transactionstatus").isin("paid", "reserved", "commissioned")).select("businessid", "firsttransactiondate")
    assert jobs.partner_merchant_profiles(spark, root).select("businessid", "firsttransactiondate").join(
        settled.distinct(), ["businessid", "firsttransactiondate"], "left_anti").filter("firsttransactiondate is not null").count() == 0


def test_count_variance(spark, root):
    rows = jobs.interchange_recon_summary(spark, root).select("rows", "matched_rows", "count_variance").collect()
    assert all(r.count_variance == (r.rows - r.matched_rows if r.matched_rows else 1) for r in rows) and rows
