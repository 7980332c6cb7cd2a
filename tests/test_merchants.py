"""Monthly merchant reports, managers by channel and unmatched records on rows made for each rule."""

import datetime as dt
import glob
from decimal import Decimal

import pytest

from cardlake import jobs
from cardlake.operators.sequence import months_in_a_row
from cardlake.plans import managers, merchants

POSTING = ("datalakeid long, transactionid string, businessid long, postingtime timestamp_ntz, updated_at timestamp_ntz, "
           "transactiontype string, transactionstatus string, scheme string, transactioncurrency string, mid long, "
           "tran_first_ref string, arn string, transactionamount decimal(18,4), transactionamountgbp decimal(18,4), totalrevenue decimal(18,4)")


@pytest.fixture(scope="module")
def postings(spark):
    """Postings from dicts; the rest has defaults: a settled sale of 10 in January."""

    def make(*rows):
        full = []
        for k, row in enumerate(rows):
            base = {"datalakeid": k, "transactionid": f"t{k}", "businessid": 1, "postingtime": "2024-01-10", "transactiontype": "Sale",
                    "transactionstatus": "Paid", "scheme": "Visa", "transactioncurrency": "GBP", "mid": 7, "amount": 10, **row}
            time = dt.datetime.fromisoformat(base["postingtime"])
            amount = None if base["amount"] is None else Decimal(base["amount"])
            full.append((base["datalakeid"], base["transactionid"], base["businessid"], time, dt.datetime.fromisoformat(base.get("updated_at", base["postingtime"])),
                         base["transactiontype"], base["transactionstatus"], base["scheme"], base["transactioncurrency"], base["mid"],
                         base.get("ref"), base.get("arn"), amount, amount, Decimal(1)))
        return spark.createDataFrame(full, POSTING)

    return make


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_a_month_without_a_row_ends_a_run(spark):
    flags = [("2023-11", True), ("2023-12", True), ("2024-01", True), ("2024-03", True), ("2024-04", None), ("2024-05", False), ("2024-06", True)]
    df = spark.createDataFrame([(1, dt.date.fromisoformat(m + "-01"), f) for m, f in flags], "k int, month date, f boolean")
    assert [r.n for r in months_in_a_row(df, ["k"], "month", "f", "n").orderBy("month").collect()] == [1, 2, 3, 1, 0, 0, 1]


def test_chargeback_limit(postings):
    def month(m, chargebacks, **more):
        return [{"transactiontype": "chargeback", "transactionstatus": "Declined", "transactionid": f"{m}{k}", "postingtime": f"2024-0{m}-02", **more} for k in range(chargebacks)]

    again = {"transactiontype": "Dispute", "transactionid": "10", "postingtime": "2024-01-20", "amount": -4}
    rows = month(1, 3) + [again, {"scheme": " VISA "}, {"transactiontype": "Second Chargeback"}] + month(2, 3) + month(3, 2) + month(4, 3)
    df = postings(*rows, *[{"postingtime": "2024-04-03"} for _ in range(300)])
    got = merchants.chargeback_monitoring(df).orderBy("month").collect()
    # 3 chargebacks do not exceed 1 % of April's 300 sales
    assert [(r.scheme, r.sales, r.chargebacks, r.chargeback_value_gbp, r.in_breach, r.months_in_breach) for r in got] == [
        ("visa", 1, 3, 24, True, 1), ("visa", 0, 3, 30, True, 2), ("visa", 0, 2, 20, False, 0), ("visa", 300, 3, 30, False, 0)]


def test_cohorts_have_every_month(spark, postings, root):
    df = postings({}, {"businessid": 2}, {"postingtime": "2024-03-05", "amount": 5}, {"businessid": 3, "postingtime": "2024-03-31"},
                  {"businessid": 4, "amount": 0}, {"businessid": 4, "postingtime": "2024-05-01", "transactionstatus": "Declined"})
    assert rows_of(merchants.merchant_cohort_retention(df), "cohort_month", "months_since_start", "active_merchants", "turnover_gbp", "retention") == [
        (dt.date(2024, 1, 1), 0, 2, 20, 1.0), (dt.date(2024, 1, 1), 1, 0, 0, 0.0), (dt.date(2024, 1, 1), 2, 1, 5, 0.5), (dt.date(2024, 3, 1), 0, 1, 10, 1.0)]
    found = jobs.merchant_cohort_retention(spark, root)
    assert found.filter("months_since_start = 0 and retention != 1 or active_merchants > cohort_size").count() == 0


def test_restatements_after_the_close(postings):
    known, late = "2024-02-05T23:59:59", "2024-02-06"
    df = postings(
        {"updated_at": known}, {"updated_at": late},  # the second arrived after the close
        {"transactionid": "a", "businessid": 2}, {"transactionid": "a", "businessid": 2, "postingtime": "2024-02-07", "transactionstatus": "Declined"},
        {"transactionid": "b", "businessid": 3, "updated_at": known}, {"transactionid": "b", "businessid": 4, "postingtime": "2024-01-11", "updated_at": late},
        {"businessid": 5, "updated_at": known})
    got = rows_of(merchants.closed_month_restatements(df), "month", "businessid", "closed_turnover_gbp", "current_turnover_gbp", "restated_gbp", "changed_transactions")
    january = dt.date(2024, 1, 1)
    assert got == [(january, 1, 10, 20, 10, 1), (january, 2, 10, 0, -10, 1), (january, 3, 10, 0, -10, 1), (january, 4, 0, 10, 10, 1)]


def test_statements(postings, tmp_path):
    december = {"postingtime": "2024-12-31T23:00:00"}
    df = postings(december, {**december, "mid": 8, "transactiontype": "REFUND", "amount": -3}, {**december, "transactiontype": "Fee", "amount": None},
                  {**december, "transactionid": "x"}, {"postingtime": "2025-01-01", "transactionid": "x"}, {**december, "businessid": 2, "transactioncurrency": "EUR"})
    found = merchants.merchant_statements(df)
    assert rows_of(found.filter("businessid = 1"), "mid", "transactions", "sales", "refunds", "other", "fees", "payout") == [
        (7, 2, 10, 0, 0, 2, 8), (8, 1, 0, -3, 0, 1, -4), (None, 3, 10, -3, 0, 3, 4)]
    merchants.write_statements(found, f"{tmp_path}/out")
    assert [len(glob.glob(f"{tmp_path}/out/businessid={k}/*.csv")) for k in (1, 2, 3)] == [1, 1, 0]


def test_sale_returned_twice(postings):
    def case(ref, *later, currency="GBP"):
        return [{"ref": ref, "transactiontype": t, "amount": a, "transactionstatus": s, "transactioncurrency": currency} for t, a, s in [("Sale", 10, "Paid"), *later]]

    refund, chargeback = ("Refund", -6, "paid"), ("Chargeback", -5, "Pending")
    df = postings(*case("twice", refund, chargeback), *case("enough", ("Refund", -5, "Paid"), chargeback), *case("reversed", refund, chargeback, ("Chargeback reversal", 5, None)),
                  *case("unpaid", ("Refund", -6, "Declined"), chargeback), *case(None, refund, chargeback), *case("other", refund), *case("other", chargeback, currency="EUR"))
    assert rows_of(merchants.sales_returned_twice(df), "tran_first_ref", "sold", "refunded", "charged_back", "excess") == [("twice", 10, 6, 5, 1)]


def test_managers_follow_the_channel(spark):
    day = dt.date.fromisoformat
    snapshots = [(k, dt.datetime.fromisoformat(t), bid, first, second) for k, (t, bid, first, second) in enumerate([
        ("2024-01-01", "1", "Ann", "Ben"), ("2024-03-15", " 1 ", "Cid", None), ("2024-02-02", "x", "Eve", "Fay")])]
    snapshots = spark.createDataFrame(snapshots, "id long, loaded_at timestamp_ntz, bid string, partner_manager_name string, partner_manager_name_secondary string")
    channels = [("direct", day("2023-01-01"), day("2024-01-31")), ("ISO", day("2024-02-01"), None), ("Referral", day("2024-03-01"), day("2024-04-01")),
                (None, day("2024-03-01"), day("2024-03-31")), ("DIRECT", None, None)]
    businesses = spark.createDataFrame([(1, channels)], "bid long, channel_history array<struct<channel: string, valid_from: date, valid_to: date>>")
    got = managers.monthly_account_managers(snapshots, businesses, "2024-05-31")
    assert rows_of(got.filter("bid = '1'"), "month", "channel", "merchant_account_manager", "partner_account_manager") == [
        (day("2024-01-01"), "DIRECT", "Ann", ""), (day("2024-02-01"), "ISO", "", "Ann"), (day("2024-03-01"), "REFERRAL", "Ben", "Ann"),
        (day("2024-04-01"), "REFERRAL", "", "Cid"), (day("2024-05-01"), "ISO", "", "Cid")]
    assert rows_of(got.filter("bid = 'x'"), "month", "channel", "partner_account_manager") == [(day(f"2024-0{m}-01"), None, "") for m in (3, 4, 5)]
