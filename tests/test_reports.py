"""Report rules on small rows built in the test: thresholds, NULLs and repeats."""

import datetime as dt
import decimal
import math
import random

from pyspark.sql import functions as F

from cardlake import jobs
from cardlake.operators import history, quality, windows
from cardlake.plans import disputes, finance

TIMELINE = ("sale_transaction_id long, mid string, sale_description string, sale_amount decimal(20,2), "
            "sale_created_at timestamp_ntz, chargeback_reference string, chargeback_description string, "
            "chargeback_created_at timestamp_ntz, reversal_description string, reversal_created_at timestamp_ntz, "
            "representment_description string, representment_created_at timestamp_ntz, "
            "second_chargeback_description string, second_chargeback_created_at timestamp_ntz, cust_email string")

AS_OF = dt.date(2025, 1, 1)


def _ts(days_before: int, hour: int = 12) -> dt.datetime:
    return dt.datetime.combine(AS_OF - dt.timedelta(days=days_before), dt.time(hour))


def _cb(i, cb=None, rev=None, rep=None, sc=None):
    def stage(v):
        return ("x", _ts(*v) if isinstance(v, tuple) else _ts(v)) if v is not None else (None, None)
    c, r, p, s = stage(cb), stage(rev), stage(rep), stage(sc)
    return (i, "2000000000", "sale", None, _ts(200), "ref", c[0], c[1], r[0], r[1], p[0], p[1], s[0], s[1], None)


def test_chargeback_status_day_thresholds(spark):
    rows = [
        _cb(1, cb=45),                      # no representment, chargeback 45 days old
        _cb(2, cb=46),                      # ... 46 days old
        _cb(3, cb=100, rep=45),             # representment 45 days old, no second chargeback
        _cb(4, cb=100, rep=46),
        _cb(5, cb=100, rep=60, sc=31),      # a = 29, no reversal, second chargeback 31 days old
        _cb(6, cb=100, rep=60, sc=29),      # a = 31, second chargeback 29 days old
        _cb(7, cb=100, rep=60, sc=30),      # second chargeback exactly 30 days old: no rule matches
        _cb(8, cb=100, rep=60, sc=50, rev=30),  # a = 10, b = 20: won
        _cb(9, cb=(10, 23), rep=(9, 1)),    # stages either side of midnight count calendar days
    ]
    df = spark.createDataFrame(rows, TIMELINE)
    got = {r.sale_transaction_id: (r.a, r.b, r.status) for r in disputes.chargeback_outcomes(df, as_of=AS_OF).collect()}
    assert got[1][2] == "Pending" and got[2][2] == "Lost"
    assert got[3][2] == "Pending" and got[4][2] == "Won"
    assert got[5] == (29, 0, "Lost") and got[6] == (31, 0, "Pending")
    assert got[7][2] is None
    assert got[8] == (10, 20, "Won")
    assert got[9][2] == "Pending"


def test_repeated_stages_multiply_timeline_rows(spark):
    ledger = spark.createDataFrame([
        (1, 1, 0, "T1", "2000000000", "sale", 1234, dt.datetime(2024, 1, 1), 10),
        (1, 1, 0, "T1", "2000000000", "sale", 1234, dt.datetime(2024, 1, 1), 10),  # repeated row
        (2, 1, 11, "C1", "2000000000", "cb", 0, dt.datetime(2024, 1, 5), 10),
        (3, 1, 11, "C2", "2000000000", "cb again", 0, dt.datetime(2024, 1, 6), 10),
        (4, 1, 13, "R1", "2000000000", None, 0, dt.datetime(2024, 1, 9), 10),
    ], "transaction_id long, txn_first_id long, event_type_id int, external_ref string, source_ref string, "
       "description string, amount_minor_units long, transaction_time timestamp_ntz, account_group_id long")
    auth = spark.createDataFrame([("T1", "a@example.invalid")], "tran_ref string, cust_email string")
    out = disputes.chargeback_timeline(ledger, auth).collect()
    assert len(out) == 2
    assert {r.chargeback_reference for r in out} == {"C1", "C2"}
    assert all(str(r.sale_amount) == "12.34" and r.cust_email == "a@example.invalid" for r in out)
    assert all(r.representment_created_at == dt.datetime(2024, 1, 9) for r in out)


SNAPSHOTS = ("id long, loaded_at timestamp_ntz, filename string, merchant_name string, bid string, "
             "partner_manager_id string, partner_manager_name string, bid_type string, "
             "partner_manager_name_secondary string")


def _snap(i, day, hour, bid, p, s):
    return (i, dt.datetime(2024, 1, day, hour), "f.csv", "m", bid, "id", p, "Merchant", s)


def test_manager_history_versions(spark):
    rows = [
        _snap(1, 1, 6, "7", "A", "X"),
        _snap(2, 1, 9, "7", "B", "X"),   # two loads in a day: the later wins
        _snap(3, 2, 6, "7", "B", "X"),
        _snap(4, 3, 6, "7", "A", "X"),   # back to A: a new version
        _snap(5, 4, 6, "7", None, "X"),  # NULL counts as a change
        _snap(6, 5, 6, "7", None, "X"),  # and again, every day
        _snap(7, 1, 6, " 8 ", "A", None),
    ]
    hist = history.manager_history(spark.createDataFrame(rows, SNAPSHOTS))
    got = sorted((r.bid, r.sequence, r.partner_manager_name, r.valid_from.day,
                  r.valid_to.day if r.valid_to else None) for r in hist.collect())
    assert got == [(" 8 ", 1, "A", 1, None),
                   ("7", 1, "B", 1, 2), ("7", 2, "A", 3, 3), ("7", 3, None, 4, 4), ("7", 4, None, 5, None)]
    null_safe = history.snapshot_history(spark.createDataFrame(rows, SNAPSHOTS), null_safe=True)
    assert null_safe.filter(F.col("bid") == "7").count() == 3


def test_latest_batch_keeps_whole_newest_upload(spark):
    d = decimal.Decimal
    rows = [(dt.date(2024, 1, 1), "gateway", "1", "c", d(1), d(0), dt.datetime(2024, 2, 1)),
            (dt.date(2024, 1, 1), "pci", "1", "c", d(2), d(0), dt.datetime(2024, 2, 1)),
            (dt.date(2024, 1, 1), "gateway", "1", "c", d(5), d(0), dt.datetime(2024, 3, 1)),
            (dt.date(2024, 1, 1), "gateway", "1", "c", d(5), d(0), dt.datetime(2024, 3, 1)),
            (None, "gateway", "1", "c", d(9), d(0), dt.datetime(2024, 4, 1))]
    df = spark.createDataFrame(rows, "period date, type string, bid string, comment string, revenue decimal(18,4), "
                                     "cos decimal(18,4), created_at timestamp_ntz")
    out = windows.latest_batch(df).collect()
    assert len(out) == 2 and all(r.created_at == dt.datetime(2024, 3, 1) for r in out)


def test_table_diff_ignores_multiplicity(spark):
    schema = "k long, v string"
    a = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], schema)
    b = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "changed"), (4, "new")], schema)
    got = sorted((r.k, r.v, r.side) for r in quality.table_diff(a, b).collect())
    assert got == [(3, "changed", "b"), (3, "z", "a"), (4, "new", "b")]


def test_quality_summary_passes_only_without_failures(spark, root):
    rows = {(r.check_kind, r.check_name): (r.failures, r.passed) for r in jobs.quality_summary(spark, root).collect()}
    run_failures, run_passed = rows[("all", "run")]
    others = [v for k, v in rows.items() if k != ("all", "run")]
    assert run_failures == sum(f for f, _ in others)
    assert run_passed == all(p for _, p in others)
    assert ("missing_days", "txn_postings.postingtime") in rows


def test_approximate_percentiles_within_two_percent(spark, root):
    approx = {(r.mcc, r.month): (r.n, r.p50, r.p95) for r in jobs.approx_ticket_percentiles(spark, root).collect()}
    postings = spark.read.parquet(f"{root}/txn_postings.parquet").dropDuplicates(["datalakeid"]).filter(
        (F.col("transactiontype") == "Sale") & F.lower("transactionstatus").isin("paid", "reserved", "commissioned")
        & (F.col("transactionamountgbp") > 0))
    exact = postings.groupBy("mcc", F.trunc(F.to_date("postingtime"), "month").alias("month")).agg(
        F.sort_array(F.collect_list(F.col("transactionamountgbp").cast("double"))).alias("v")).collect()
    for r in exact:
        n, p50, p95 = approx[(r.mcc, r.month)]
        assert n == len(r.v)
        for p, got in ((0.5, p50), (0.95, p95)):
            want = r.v[math.ceil(p * n) - 1]
            assert abs(got - want) <= 0.02 * abs(want)


def test_approximate_distinct_customers_within_five_percent(spark, root):
    got = {(r.merchant_id, r.month): (r.auths, r.customers) for r in jobs.approx_distinct_customers(spark, root).collect()}
    auth = spark.read.parquet(f"{root}/auth_details.parquet")
    email = F.lower(F.trim("cust_email"))
    exact = auth.groupBy("merchant_id", F.trunc(F.to_date("tran_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.when(email != "", email)).alias("d")).collect()
    for r in exact:
        auths, customers = got[(r.merchant_id, r.month)]
        assert auths == r.n
        assert abs(customers - r.d) <= 0.05 * r.d


def test_monthly_lines_from_postings_equal_lines_from_the_daily_mart(spark, root):
    via_mart = jobs.monthly_acquiring_lines(spark, root)
    direct = finance.monthly_acquiring_lines_from_postings(*[spark.read.parquet(f"{root}/{t}.parquet") for t in ("txn_postings", "transaction_charges")])
    assert sorted(via_mart.collect()) == sorted(direct.collect())


def _status_by_rules(cb, rev, rep, sc):
    """The chargeback rules written out directly, on calendar-day ages (None = stage absent)."""
    a = (rep - sc) if rep is not None and sc is not None else None
    b = ((sc - rev) if rev is not None else 0) if sc is not None else None
    sc_now, rep_now, cb_now = sc, rep, cb
    if (a is not None and 1 <= a <= 45 and b is not None and 1 <= b <= 30) or (a is None and rep_now is not None and rep_now > 45):
        return "Won"
    if (a is not None and a >= 1 and b == 0 and sc_now is not None and sc_now > 30) or (
            rep is None and cb_now is not None and cb_now > 45):
        return "Lost"
    if (a is not None and 1 <= a <= 45 and b == 0 and sc_now is not None and sc_now < 30) or (
            a is None and rep_now is not None and rep_now <= 45) or (rep is None and cb_now is not None and cb_now <= 45):
        return "Pending"
    return None


def test_chargeback_status_matches_the_rules_on_random_timelines(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for i in range(400):
        ages = [rng.choice([None, rng.randint(0, 120)]) for _ in range(4)]
        cb, rev, rep, sc = ages
        rows.append(_cb(i, cb=cb, rev=rev, rep=rep, sc=sc))
        want[i] = _status_by_rules(cb, rev, rep, sc)
    df = spark.createDataFrame(rows, TIMELINE)
    got = {r.sale_transaction_id: r.status for r in disputes.chargeback_outcomes(df, as_of=AS_OF).collect()}
    assert got == want


DISPUTES = ("dispute_reference string, sale_transaction_id long, mid string, sale_description string, "
            "sale_amount decimal(20,2), sale_created_at timestamp_ntz, dispute_description string, "
            "dispute_created_at timestamp_ntz, response_description string, response_created_at timestamp_ntz, "
            "pre_arbitration_description string, pre_arbitration_created_at timestamp_ntz, "
            "reversal_description string, reversal_created_at timestamp_ntz, customer_email string, "
            "reason_description string")


def _dispute(i, d, r, pa, rev):
    def stage(v):
        return ("x", _ts(v)) if v is not None else (None, None)
    return (f"D{i}", i, "2000000000", "sale", None, _ts(300), *stage(d), *stage(r), *stage(pa), *stage(rev),
            None, "reason")


def _allocation_by_rules(d, r, pa, rev):
    pa_rev = (pa - rev) if pa is not None and rev is not None else None
    d_rev = (d - rev) if d is not None and rev is not None else None
    if rev is not None or (pa is not None and pa_rev is not None and pa_rev <= 30):
        return "Won"
    if d_rev is None and d is not None and d > 60:
        return "Lost"
    if d_rev is None and d is not None and d <= 60:
        return "Pending"
    return None


def _collaboration_by_rules(d, r, pa, rev):
    r_pa = (r - pa) if r is not None and pa is not None else None
    r_rev = (r - rev) if r is not None and rev is not None else None
    pa_rev = (pa - rev) if pa is not None and rev is not None else None
    none3 = r is None and rev is None and pa is None
    if rev is not None or (r is not None and r > 30 and r_pa is None and r_rev is None):
        return "Won"
    if (r_pa is not None and pa_rev is None and pa > 30) or (d is not None and d > 30 and none3):
        return "Lost"
    if (r_pa is not None and pa <= 30) or (d is not None and d <= 30 and none3) or (
            r is not None and r <= 30 and rev is None and pa is None):
        return "Pending"
    return None


def test_dispute_statuses_match_the_rules_on_random_timelines(spark):
    rng = random.Random(5)
    rows, alloc, collab = [], {}, {}
    for i in range(400):
        d = rng.randint(0, 120)
        r, pa, rev = [rng.choice([None, rng.randint(0, 120)]) for _ in range(3)]
        rows.append(_dispute(i, d, r, pa, rev))
        alloc[i] = _allocation_by_rules(d, r, pa, rev)
        collab[i] = _collaboration_by_rules(d, r, pa, rev)
    df = spark.createDataFrame(rows, DISPUTES)
    got_a = {r.sale_transaction_id: r.status for r in disputes.allocation_outcomes(df, as_of=AS_OF).collect()}
    got_c = {r.sale_transaction_id: r.status for r in disputes.collaboration_outcomes(df, as_of=AS_OF).collect()}
    assert got_a == alloc
    assert got_c == collab


def test_adjustment_routing_is_exact_and_keeps_unknown_types(spark):
    d = decimal.Decimal
    ts = dt.datetime(2024, 2, 1)
    rows = [(dt.date(2024, 1, 1), "gateway", "7", "c", d(10), d(0), ts),
            (dt.date(2024, 1, 1), "Gateway", "7", "c", d(99), d(0), ts),   # other case: not a gateway line
            (dt.date(2024, 1, 1), "fx", "7", "c", d(3), d(2), ts),
            (dt.date(2024, 1, 1), "third_party_gateway_cost_adjustment", "7", "c", d(0), d(4), ts),
            (dt.date(2024, 1, 1), "misc", "8", None, d(5), d(0), ts),      # unknown type, NULL comment
            (dt.date(2024, 1, 1), "pci", "9", "c", d(0), d(0), ts)]        # zero row dropped
    df = spark.createDataFrame(rows, "period date, type string, bid string, comment string, "
                                     "revenue decimal(18,4), cos decimal(18,4), created_at timestamp_ntz")
    out = {(r.bid, r.comment): r for r in finance.manual_adjustment_lines(df).collect()}
    assert set(out) == {("7", "c"), ("8", None)}
    r = out[("7", "c")]
    assert (r.gateway, r.fx_revenue, r.fx_cost, r.third_party_gateway_cost) == (d(10), d(3), d(2), d(4))
    assert all(v == 0 for k, v in out[("8", None)].asDict().items() if k not in ("year", "month", "bid", "comment"))
