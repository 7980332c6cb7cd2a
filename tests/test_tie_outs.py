"""Reports without exact reference SQL, checked by tie-outs and brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from cardlake import jobs
from cardlake.tables import read
from cardlake.operators.joins import either_key_join
from cardlake.operators.sequence import running_count
from cardlake.plans import finance


def _postings(spark, root):
    return spark.read.parquet(f"{root}/txn_postings.parquet").dropDuplicates(["datalakeid"]).toPandas()


def test_daily_mart_turnover_and_revenue_tie_out(spark, root):
    mart = jobs.daily_financial_mart(spark, root).toPandas()
    p = _postings(spark, root)
    in_scope = p.transactiontype.isin(["Sale", "Sale with Cashback"]) & p.transactionstatus.isin(
        ["Paid", "Reserved", "Commissioned"])
    assert int(mart.transactioncount.sum()) == int(in_scope.sum())
    assert abs(float(mart.totalturnovergbp.sum()) - float(p.loc[in_scope, "transactionamountgbp"].sum())) < 1e-6
    assert abs(float(mart.totalrevenuegbp.sum()) - float(p.totalrevenuegbp.fillna(0).sum())) < 1e-6


def test_revenue_report_totals_equal_detail_totals(spark, root):
    details = jobs.revenue_details(spark, root)
    report = finance.revenue_report(details)
    for c in ("total_revenue", "net_revenue", "gross_profit", "interchange", "scheme_fee", "turnover"):
        a = details.agg(F.sum(c)).first()[0]
        b = report.agg(F.sum(c)).first()[0]
        assert a == b, c


def test_profit_waterfall_identities(spark, root):
    d = jobs.revenue_details(spark, root).toPandas()
    parts = ["acquiring_revenue", "early_settlement", "gateway", "pci", "account_updater", "fx_revenue",
             "manual_early_settlement", "remittance_revenue", "manual_adjustment_revenue", "3ds_revenue"]
    total = d[parts].sum(axis=1)
    assert (total - d.total_revenue).abs().max() < 1e-9
    net = total - d.interchange - d.scheme_fee - d.manual_adjustment_cost - d.fx_cost - d["3ds_cost"]
    assert (net - d.net_revenue).abs().max() < 1e-9
    gross = net - d.partner_commission - d.third_party_gateway_cost - d.remittance_cost
    assert (gross - d.gross_profit).abs().max() < 1e-9


def test_monthly_lines_carry_the_daily_turnover(spark, root):
    monthly = jobs.monthly_acquiring_lines(spark, root).agg(F.sum("turnover")).first()[0]
    daily = jobs.daily_financial_mart(spark, root).agg(F.sum("totalturnovergbp")).first()[0]
    assert monthly == daily


def test_pricing_net_margin_subtracts_non_sale_fees_twice(spark, root):
    df = jobs.pricing_profitability(spark, root).toPandas()
    net = df.income_gbp - df.interchange_gbp - df.scheme_fees_gbp - 2 * df.non_sale_fees_gbp
    assert (net - df.net_margin_gbp).abs().max() < 1e-9
    p = _postings(spark, root)
    keys = ["transactiontype", "transactionstatus"]
    own = df.fillna({k: "" for k in keys}).groupby(keys).transactions.sum().to_dict()
    assert own == p.fillna({k: "" for k in keys}).groupby(keys).size().to_dict()


def test_recon_summary_counts_equal_details(spark, root):
    details = jobs.interchange_recon_details(spark, root)
    summary = jobs.interchange_recon_summary(spark, root)
    assert summary.agg(F.sum("rows")).first()[0] == details.count()
    assert summary.agg(F.sum("matched_rows")).first()[0] == details.filter(F.col("filename").isNotNull()).count()


def test_adjustment_lines_route_every_known_type(spark, root):
    lines = jobs.manual_adjustment_lines(spark, root).toPandas()
    batch = jobs.latest_adjustment_batch(spark, root).toPandas()
    batch = batch[~((batch.revenue == 0) & (batch.cos == 0))]
    for t in finance.REVENUE_TYPES:
        assert abs(float(lines[t].sum()) - float(batch.loc[batch.type == t, "revenue"].sum())) < 1e-9
    for t in finance.BOTH_TYPES:
        assert abs(float(lines[f"{t}_cost"].sum()) - float(batch.loc[batch.type == t, "cos"].sum())) < 1e-9


def test_manager_intervals_never_overlap(spark, root):
    h = jobs.manager_history(spark, root).toPandas().sort_values(["bid", "sequence"])
    for _, g in h.groupby("bid"):
        starts, ends = list(g.valid_from), list(g.valid_to)
        for i in range(len(starts) - 1):
            assert ends[i] is not None and ends[i] < starts[i + 1]
        assert ends[-1] is None or pd.isna(ends[-1])


def test_running_count_matches_a_cumulative_sum(spark):
    rng = random.Random(7)
    rows = [(f"f{f}", n, rng.random() < 0.3) for f in range(3) for n in range(1, rng.randint(5, 60))]
    df = spark.createDataFrame(rows, "filename string, line_number long, flag boolean")
    for inclusive in (True, False):
        got = {(r.filename, r.line_number): r.c for r in
               running_count(df, ["filename"], "line_number", "flag", "c", inclusive, block=7).collect()}
        for f in {r[0] for r in rows}:
            total = 0
            for _, n, flag in sorted(r for r in rows if r[0] == f):
                before = total
                total += int(flag)
                assert got[(f, n)] == (total if inclusive else before)


def test_either_key_join_equals_the_or_join(spark):
    left = spark.createDataFrame([("t1", 1), ("t2", 10), ("t3", 99), ("t4", None)], "terminal_id string, mid long")
    right = spark.createDataFrame([(1, 10), (2, 10), (3, 3), (10, 10)], "store_id long, merchant_id long")
    got = sorted(tuple(r) for r in either_key_join(left, "mid", right, ["store_id", "merchant_id"])
                 .select("terminal_id", "store_id", "merchant_id").collect())
    brute = sorted((t, s, m) for t, mid in left.collect() for s, m in right.collect() if mid in (s, m))
    assert got == brute


def test_lookup_by_normalised_key_and_text_cleaners(spark):
    from cardlake.functions.text import arn_bin, digits_to_long, normalised_key, sort_code_digits
    from cardlake.operators.joins import lookup_enrich

    fact = spark.createDataFrame([(1, "Visa^Gold"), (2, None), (3, "AMEX")], "id long, product string")
    dim = spark.createDataFrame([("visagold", "premium"), ("", "unknown")], "code string, family string")
    got = sorted(tuple(r) for r in lookup_enrich(fact, dim, normalised_key(F.col("product")),
                                                 F.col("code")).select("id", "family").collect())
    assert got == [(1, "premium"), (2, "unknown"), (3, None)]
    row = spark.createDataFrame([("12-34 56", "00123", "12a", "74123453353000000027517")],
                                "sc string, ref string, bad string, arn string").select(
        sort_code_digits(F.col("sc")).alias("sc"), digits_to_long(F.col("ref")).alias("ref"),
        digits_to_long(F.col("bad")).alias("bad"), arn_bin(F.col("arn")).alias("bin")).first()
    assert (row.sc, row.ref, row.bad, row.bin) == ("123456", 123, None, "412345")


def test_results_do_not_depend_on_the_session_time_zone(spark, root):
    names = ("three_ds_authorisations", "store_last_activity", "quarterly_merchant_counts", "chargeback_outcomes")
    before = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_running_last_matches_a_forward_fill(spark):
    from cardlake.operators.sequence import running_last

    rng = random.Random(3)
    rows = [(f"f{f}", n, rng.choice([None, None, rng.randint(0, 9)])) for f in range(3)
            for n in range(1, rng.randint(5, 40))]
    df = spark.createDataFrame(rows, "filename string, line_number long, v int")
    got = {(r.filename, r.line_number): r.last_v for r in
           running_last(df, ["filename"], "line_number", {"last_v": F.col("v")}, block=4).collect()}
    for f in {r[0] for r in rows}:
        last = None
        for _, n, v in sorted(r for r in rows if r[0] == f):
            last = v if v is not None else last
            assert got[(f, n)] == last


def test_broadcast_only_under_the_size_bound(spark, root):
    from cardlake.operators.joins import sized_broadcast

    small = spark.read.parquet(f"{root}/merchants.parquet")
    big = spark.read.parquet(f"{root}/txn_postings.parquet")
    assert "ResolvedHint" in small.transform(sized_broadcast)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in sized_broadcast(big, limit=1)._jdf.queryExecution().analyzed().toString()
    spark.conf.set("cardlake.broadcastLimitBytes", "1")
    try:
        assert "ResolvedHint" not in sized_broadcast(small)._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("cardlake.broadcastLimitBytes")


def test_revenue_details_keep_every_line_once(spark, root):
    """Padded business ids in the manager snapshots multiply no line, and fees match the postings'."""
    details = jobs.revenue_details(spark, root)
    acquiring = jobs.monthly_acquiring_lines(spark, root)
    lines = finance.union_lines(acquiring, jobs.non_sale_fee_lines(spark, root), finance.adjustment_lines(jobs.manual_adjustment_lines(spark, root)))
    assert details.count() == lines.count()
    assert {r.source for r in details.select("source").distinct().collect()} == {"acquiring", "non_sale", "adjustment"}
    assert details.filter("business_id = 'ADJ'").count() > 0
    fees = [float(df.agg({"scheme_fee": "sum"}).first()[0]) for df in (details, jobs.monthly_acquiring_lines(spark, root))]
    assert abs(fees[0] - fees[1]) < 0.01


def test_a_large_history_gives_the_same_rows_as_a_broadcast_one(spark, root):
    small = jobs.manager_as_of_posting(spark, root)
    expected = sorted(map(str, small.collect()))
    spark.conf.set("cardlake.broadcastLimitBytes", "0")
    try:
        large = jobs.manager_as_of_posting(spark, root)
        assert sorted(map(str, large.collect())) == expected
    finally:
        spark.conf.unset("cardlake.broadcastLimitBytes")
