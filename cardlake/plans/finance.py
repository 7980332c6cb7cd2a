"""Finance reports: the daily financial mart, monthly revenue lines, the profit
and loss report and pricing profitability.

Data flow::

    txn_postings ─┬─ transaction_attributes (latest posting per transaction)
                  ├─ early_settlement_charges
                  └─ daily_financial_mart ── monthly_acquiring_lines ─┐
    non-sale fee table ───────────────────── non_sale_fee_lines ──────┼─ revenue_details ─ revenue_report
    manual_adjustments ── latest batch ───── manual_adjustment_lines ─┘

All measures are conditional sums in one aggregation per report, so each
report is a single shuffle on its grouping keys after the scan; partial
aggregation absorbs the hot business before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import codes
from cardlake.functions.dates import year_start
from cardlake.functions.money import safe_divide, zero_if_null
from cardlake.operators.aggregates import first_trading_dates
from cardlake.operators.history import manager_history
from cardlake.operators.joins import effective_dated_join, sized_broadcast
from cardlake.operators.scope import card_presence, secure_flag
from cardlake.operators.windows import latest_batch, latest_per_key
from cardlake.plans.managers import channel_on, named_managers
from cardlake.tables import distinct_postings


# Statuses that earn authorisation fees (settled ones and Pending), compared exactly.
AUTH_FEE_STATUSES = ("Pending", "Reserved", "Commissioned", "Paid")
SETTLED_EXACT = ("Commissioned", "Paid", "Reserved")

CHARGE_ATTRIBUTES = (
    "totalrevenue", "totalrevenuegbp", "incomeamount", "incomeamountgbp", "transactionfee",
    "transactionfeegbp", "interchange", "interchangegbp", "schemefees", "schemefeesgbp",
    "nonsales_schemefees", "nonsales_schemefeesgbp",
)
CARD_ATTRIBUTES = ("scheme", "product", "cardproduct", "cardissuecountrycode", "regionality",
                   "threedsecureprotocol")


def transaction_attributes(postings: DataFrame) -> DataFrame:
    """Latest posting per transaction with its charge and card attributes."""
    cols = ["transactionid", "datalakeid", "principalid", "postingtime", "transactiontype",
            "transactionstatus", "transactionclass", *CHARGE_ATTRIBUTES, *CARD_ATTRIBUTES]
    latest = latest_per_key(postings.select(*cols), ["transactionid"], ["postingtime", "datalakeid"])
    return latest.withColumns({
        "card_presence": card_presence(),
        "security": secure_flag(),
        "credit_debit": credit_debit(F.col("cardproduct")),
        "consumer_commercial": consumer_commercial(F.col("cardproduct")),
    })


def credit_debit(cardproduct: Column) -> Column:
    return (F.when(cardproduct.endswith("Credit"), "Credit")
            .when(cardproduct.endswith("Debit"), "Debit")
            .when(cardproduct == "Prepaid", "Debit").otherwise(""))


def consumer_commercial(cardproduct: Column) -> Column:
    return (F.when(cardproduct.startswith("Commercial"), "Commercial")
            .when(cardproduct.isNotNull(), "Consumer").otherwise(""))


def early_settlement_charges(postings: DataFrame, charges: DataFrame) -> DataFrame:
    """Sales that were charged for early settlement: the markup, and the income without it.

    ``charges`` has one row per captured authorisation; only markups above 0 count. The
    amounts are those of the transaction's latest posting, whose rate also gives the
    markup in the transaction's currency.
    """
    latest = latest_per_key(
        postings.select("transactionid", "datalakeid", "postingtime", "principalid", "transactiontype", "transactionamount",
                        "transactionamountgbp", "totalrevenue", "totalrevenuegbp", "txtogbpfxrate"),
        ["transactionid"], ["postingtime", "datalakeid"])
    marked_up = charges.filter("markup_amount_gbp > 0").select("principalid", F.col("markup_amount_gbp").alias("markupamountgbp"))
    rows = latest.filter(F.col("transactiontype") == "Sale").join(marked_up, "principalid").withColumn(
        "markupamount", F.round(safe_divide(F.col("markupamountgbp"), F.col("txtogbpfxrate")), 4).cast("decimal(18,4)"))
    return rows.select(
        "transactionid",
        F.col("transactionamount").alias("authamount"),
        F.col("transactionamountgbp").alias("authamountgbp"),
        F.col("totalrevenue").alias("totalincome"),
        F.col("totalrevenuegbp").alias("totalincomegbp"),
        "markupamount",
        "markupamountgbp",
        (F.col("totalrevenue") - F.col("markupamount")).alias("incomewithoutmarkup"),
        (F.col("totalrevenuegbp") - F.col("markupamountgbp")).alias("incomewithoutmarkupgbp"),
    )


def _in(col: str, values) -> Column:
    return F.coalesce(F.col(col).isin(*values), F.lit(False))


MART_COLUMNS = (
    "datalakeid", "transactionid", "postingtime", "firsttransactiondate", "businessid", "businessname",
    "partnername", "relationship", "pricingplan", "settlementtype", "mid", "mcc", "merchantcountrycode",
    "cardissuecountrycode", "transactionclass", "transactioncurrency", "regionality", "scheme", "product",
    "cardproduct", "transactiontype", "transactionstatus", "transactionamount", "transactionamountgbp",
    "totalrevenue", "totalrevenuegbp", "incomeamount", "incomeamountgbp", "transactionfee", "transactionfeegbp",
    "interchange", "interchangegbp", "schemefees", "schemefeesgbp", "nonsales_schemefees",
    "nonsales_schemefeesgbp", "customergp", "customergpgbp", "customergppercent",
    "principalid", "txtogbpfxrate",
)

DAILY_KEYS = (
    "transactiondate", "businessid", "businessname", "partnername", "relationship", "pricingplan",
    "settlementtype", "mid", "mcc", "firsttransactiondate", "merchantcountrycode",
    "cardissuecountrycode", "transactionclass", "transactioncurrency", "regionality", "scheme",
    "product", "cardproduct", "salesperson", "credit_debit", "consumer_commercial", "legal_entity_id",
)


def daily_financial_mart(postings: DataFrame, snapshots: DataFrame, merchants: DataFrame, charges: DataFrame) -> DataFrame:
    """Daily turnover, fees, costs and margins by merchant and card attributes.

    Statuses and types compare exactly here, as the finance figures always
    have. Count, turnover and MSC cover settled sales; interchange also
    settled refunds; authorisation fees settled or pending rows; decline
    fees the income (or the fee when income is 0) of declined statuses.
    Income is bucketed by type whatever the status. The salesperson is the
    business's manager on the posting date; early-settlement measures come
    from ``early_settlement_charges``. Margin percentages are unweighted
    averages with NULL as 0. Representment income is in chargeback revenue
    but, as in the established report, not in its GBP twin.
    """
    # Partitioned by transaction once: de-duplication, the early-settlement
    # selection and its join back all run on this partitioning without a
    # further shuffle of the fact.
    p = distinct_postings(postings.select(*MART_COLUMNS).repartition("transactionid"))
    es = early_settlement_charges(p, charges)
    p = p.join(es.select(F.col("transactionid").alias("_es_tid"), "authamountgbp", "totalincomegbp",
                         "incomewithoutmarkupgbp", "markupamountgbp"),
               p["transactionid"] == F.col("_es_tid"), "left")
    hist = manager_history(snapshots).select(
        F.col("bid"), "valid_from", "valid_to", F.col("partner_manager_name").alias("_salesperson"))
    p = p.withColumns({"transactiondate": F.to_date("postingtime"),
                       "_bid": F.col("businessid").cast("string")})
    p = effective_dated_join(p, hist, p["_bid"], "bid", p["transactiondate"])
    ent = merchants.select(F.col("merchant_id").alias("_mid"), "legal_entity_id")
    p = p.join(sized_broadcast(ent), p["businessid"] == ent["_mid"], "left")
    p = p.withColumns({
        "salesperson": F.coalesce(F.col("_salesperson"), F.lit("")),
        "credit_debit": credit_debit(F.col("cardproduct")),
        "consumer_commercial": consumer_commercial(F.col("cardproduct")),
    })
    sale = _in("transactiontype", codes.SALE_TYPES)
    settled = _in("transactionstatus", SETTLED_EXACT)
    in_scope = sale & settled
    refund_settled = F.coalesce(F.col("transactiontype") == "Refund", F.lit(False)) & settled
    auth = _in("transactionstatus", AUTH_FEE_STATUSES)
    declined = _in("transactionstatus", codes.DECLINE_STATUSES)
    cb = _in("transactiontype", codes.CHARGEBACK_TYPES)
    cb_gbp = _in("transactiontype", [t for t in codes.CHARGEBACK_TYPES if t != "Representment"])
    hrw = _in("transactiontype", ["High-Risk Warning"])
    refund_family = _in("transactiontype", ["Refund", "Refund Reversal"])
    credit = _in("transactiontype", ["Credit Transfer"])
    copy = _in("transactiontype", ["Copy Request"])

    def s(cond: Column, value: str) -> Column:
        return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0).cast("decimal(18,4)")))

    def decline(income: str, fee: str) -> Column:
        return F.sum(F.when(declined, F.when(F.col(income) == 0, F.col(fee)).otherwise(F.col(income)))
                     .otherwise(F.lit(0).cast("decimal(18,4)")))

    measures = [
        F.sum(in_scope.cast("int")).cast("bigint").alias("transactioncount"),
        s(in_scope, "transactionamount").alias("totalturnover"),
        F.sum(zero_if_null(F.col("totalrevenue"))).alias("totalrevenue"),
        s(in_scope, "incomeamount").alias("msc"),
        s(auth, "transactionfee").alias("authfees"),
        decline("incomeamount", "transactionfee").alias("declinefees"),
        s(cb, "incomeamount").alias("chargebackrevenue"),
        s(hrw, "incomeamount").alias("hrwrevenue"),
        s(refund_family, "incomeamount").alias("refundrevenue"),
        s(credit, "incomeamount").alias("creditrevenue"),
        s(copy, "incomeamount").alias("copyrevenue"),
        s(in_scope | refund_settled, "interchange").alias("interchange"),
        F.sum(zero_if_null(F.col("schemefees"))).alias("schemefeessale"),
        F.sum(zero_if_null(F.col("nonsales_schemefees"))).alias("schemefeesnonsale"),
        F.sum(zero_if_null(F.col("customergp"))).alias("customergp"),
        F.avg(zero_if_null(F.col("customergppercent"))).alias("customergppercent"),
        s(in_scope, "transactionamountgbp").alias("totalturnovergbp"),
        F.sum(zero_if_null(F.col("totalrevenuegbp"))).alias("totalrevenuegbp"),
        s(in_scope, "incomeamountgbp").alias("mscgbp"),
        s(auth, "transactionfeegbp").alias("authfeesgbp"),
        decline("incomeamountgbp", "transactionfeegbp").alias("declinefeesgbp"),
        s(cb_gbp, "incomeamountgbp").alias("chargebackrevenuegbp"),
        s(hrw, "incomeamountgbp").alias("hrwrevenuegbp"),
        s(refund_family, "incomeamountgbp").alias("refundrevenuegbp"),
        s(credit, "incomeamountgbp").alias("creditrevenuegbp"),
        s(copy, "incomeamountgbp").alias("copyrevenuegbp"),
        s(in_scope | refund_settled, "interchangegbp").alias("interchangegbp"),
        F.sum(zero_if_null(F.col("schemefeesgbp"))).alias("schemefeessalegbp"),
        F.sum(zero_if_null(F.col("nonsales_schemefeesgbp"))).alias("schemefeesnonsalegbp"),
        F.sum(zero_if_null(F.col("customergpgbp"))).alias("customergpgbp"),
        F.sum(zero_if_null(F.col("authamountgbp"))).alias("esauthamountgbp"),
        F.sum(zero_if_null(F.col("totalincomegbp"))).alias("estotalincomegbp"),
        F.sum(zero_if_null(F.col("incomewithoutmarkupgbp"))).alias("esincomewithoutmarkupgbp"),
        F.sum(zero_if_null(F.col("markupamountgbp"))).alias("esmarkupamountgbp"),
    ]
    return p.groupBy(*DAILY_KEYS).agg(*measures)


LINE_COLUMNS = (
    "acquiring_revenue", "early_settlement", "interchange", "scheme_fee", "turnover", "transaction_count",
    "gateway", "pci", "account_updater", "manual_early_settlement", "partner_commission",
    "interchange_adjustment", "scheme_fee_adjustment", "sales_commission", "third_party_gateway_cost",
    "value_allocated_scheme_fee", "value_allocated_interchange", "fx_revenue", "fx_cost",
    "manual_adjustment_revenue", "manual_adjustment_cost", "remittance_revenue", "remittance_cost",
    "3ds_revenue", "3ds_cost",
)
LINE_KEYS = ("source", "year", "month", "bid", "comment")


def _lines(df: DataFrame, source: str, values: dict[str, Column]) -> DataFrame:
    """Shape any line source to the common revenue-line layout; absent lines are 0."""
    cols = [F.lit(source).alias("source"), F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"), F.col("bid").cast("string").alias("bid"),
            F.col("comment").cast("string").alias("comment")]
    for name in LINE_COLUMNS:
        v = values.get(name)
        target = "bigint" if name == "transaction_count" else "decimal(28,4)"
        cols.append((v if v is not None else F.lit(0)).cast(target).alias(name))
    return df.select(*cols)


def monthly_acquiring_lines(daily: DataFrame) -> DataFrame:
    """Monthly acquiring lines per business from the daily report.

    Acquiring revenue excludes the automatic early-settlement markup, which
    is its own line; scheme fee is sale plus non-sale fees.
    """
    m = daily.groupBy(F.year("transactiondate").alias("year"), F.month("transactiondate").alias("month"),
                      F.col("businessid").cast("string").alias("bid")).agg(
        F.sum("totalrevenuegbp").alias("_rev"), F.sum("esmarkupamountgbp").alias("_es"),
        F.sum("interchangegbp").alias("_ic"),
        F.sum(F.col("schemefeessalegbp") + F.col("schemefeesnonsalegbp")).alias("_sf"),
        F.sum("totalturnovergbp").alias("_to"), F.sum("transactioncount").alias("_n"),
    ).withColumn("comment", F.lit("Acquiring"))
    return _lines(m, "acquiring", {
        "acquiring_revenue": F.col("_rev") - F.col("_es"), "early_settlement": F.col("_es"),
        "interchange": F.col("_ic"), "scheme_fee": F.col("_sf"), "turnover": F.col("_to"),
        "transaction_count": F.col("_n"),
    })


NON_SALE_COMMENT = "Non Sale Scheme Fees"


def non_sale_fee_table(postings: DataFrame) -> DataFrame:
    """Monthly non-sale scheme fees per business, split into the percentage part
    (fees charged on sales) and the fixed part (fees on other postings)."""
    p = distinct_postings(postings.select("datalakeid", "postingtime", "businessid", "transactiontype",
                                          "nonsales_schemefeesgbp"))
    sale = F.coalesce(F.col("transactiontype").isin("Sale", "Sale with Cashback"), F.lit(False))
    return p.groupBy(F.year("postingtime").alias("year"), F.month("postingtime").alias("month"),
                     F.col("businessid").alias("merchant_id")).agg(
        F.sum(F.when(sale, F.col("nonsales_schemefeesgbp"))).alias("scheme_amount_fee_percent"),
        F.sum(F.when(~sale, F.col("nonsales_schemefeesgbp"))).alias("fee_fixed"),
    )


def non_sale_fee_lines(fees: DataFrame) -> DataFrame:
    """Non-sale scheme fee lines: the percentage part plus the fixed part, no grouping.

    ``fees`` has (year, month, merchant_id, scheme_amount_fee_percent, fee_fixed).
    """
    df = fees.select("year", "month", F.col("merchant_id").alias("bid"),
                     F.lit(NON_SALE_COMMENT).alias("comment"),
                     (zero_if_null(F.col("scheme_amount_fee_percent")) + zero_if_null(F.col("fee_fixed")))
                     .alias("_fee"))
    return _lines(df, "non_sale", {"scheme_fee": F.col("_fee")})


# Adjustment types routed from revenue, from cost, and to both (exact, case-sensitive).
REVENUE_TYPES = ("gateway", "pci", "account_updater", "manual_early_settlement", "partner_commission",
                 "interchange_adjustment", "scheme_fee_adjustment", "sales_commission")
COST_TYPES = {"third_party_gateway_cost": ("third_party_gateway_cost", "third_party_gateway_cost_adjustment"),
              "value_allocated_scheme_fee": ("value_allocated_scheme_fee",),
              "value_allocated_interchange": ("value_allocated_interchange",)}
BOTH_TYPES = ("fx", "manual_adjustment", "remittance", "3ds")


def manual_adjustment_lines(adjustments: DataFrame) -> DataFrame:
    """Route the newest adjustment uploads to monthly lines per business and comment."""
    df = latest_batch(adjustments).filter(~((F.col("revenue") == 0) & (F.col("cos") == 0)))
    t = F.col("type")
    zero = F.lit(0).cast("decimal(28,4)")

    def total(types, value):
        return F.coalesce(F.sum(F.when(t.isin(*types), F.col(value))), zero).cast("decimal(28,4)")

    aggs = [total([name], "revenue").alias(name) for name in REVENUE_TYPES]
    aggs += [total(types, "cos").alias(name) for name, types in COST_TYPES.items()]
    for name in BOTH_TYPES:
        aggs += [total([name], "revenue").alias(f"{name}_revenue"), total([name], "cos").alias(f"{name}_cost")]
    return df.groupBy(F.year("period").alias("year"), F.month("period").alias("month"), "bid", "comment") \
             .agg(*aggs)


def adjustment_lines(adj: DataFrame) -> DataFrame:
    return _lines(adj, "adjustment", {c: F.col(c) for c in adj.columns
                                      if c not in ("year", "month", "bid", "comment")})


def business_channels(postings: DataFrame) -> DataFrame:
    """Each business's name, partner and channel from its latest posting, and its MCC."""
    latest = latest_per_key(
        postings.select("businessid", "postingtime", "datalakeid", "businessname", "partnername",
                        "relationship", "mcc"),
        ["businessid"], ["postingtime", "datalakeid"])
    return latest.select(F.col("businessid").cast("string").alias("bid"), "businessname", "partnername",
                         F.col("relationship").alias("channel"), "mcc")


def first_trading(postings: DataFrame) -> DataFrame:
    return first_trading_dates(postings).select(F.col("businessid").cast("string").alias("bid"),
                                                "first_trading_date", "first_trading_month")


def revenue_details(lines: DataFrame, merchants: DataFrame, channels: DataFrame, first_dates: DataFrame,
                    history: DataFrame, businesses: DataFrame, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Revenue lines with merchant, partner, managers and the profit waterfall.

    ``lines`` is the distinct union of acquiring, non-sale and adjustment
    lines (identical rows of one source collapse, as in the ledger of record).
    ``history`` has one set of intervals per business, so its ids must be trimmed
    before it is built. ``businesses`` is the sales view: it names the channel in force at the
    start of the period, which decides who the managers are (see ``named_managers``), and
    the id and name under which reports show internal accounts. A business is
    'Existing' when it first traded before the current year of ``as_of``,
    'Unknown' without trading, else 'New'.
    """
    bid_key = F.trim(F.col("bid"))
    df = lines.withColumns({"period_start": F.make_date("year", "month", F.lit(1)), "_bid": bid_key})
    merch = merchants.select(F.col("merchant_id").cast("string").alias("_m_bid"), "merchant_name",
                             "legal_entity_id")
    df = df.join(sized_broadcast(merch), df["_bid"] == merch["_m_bid"], "left")
    df = df.join(sized_broadcast(channels.withColumnRenamed("bid", "_c_bid")),
                 df["_bid"] == F.col("_c_bid"), "left")
    df = df.join(sized_broadcast(first_dates.withColumnRenamed("bid", "_f_bid")),
                 df["_bid"] == F.col("_f_bid"), "left")
    hist = history.select(F.trim("bid").alias("_h_bid"), "valid_from", "valid_to",
                          F.col("partner_manager_name").alias("_first_manager"),
                          F.col("partner_manager_name_secondary").alias("_second_manager"))
    df = effective_dated_join(df, hist, df["_bid"], "_h_bid", df["period_start"])
    view = businesses.select(F.col("bid").cast("string").alias("_v_bid"), "report_id", "report_name", "channel_history",
                             F.col("channel").alias("_v_channel"))
    df = df.join(sized_broadcast(view), df["_bid"] == F.col("_v_bid"), "left")
    df = df.withColumn("_in_force", channel_on("channel_history", "period_start"))
    merchant_manager, partner_manager = named_managers("_in_force", "_first_manager", "_second_manager")
    cur_year = year_start(as_of)
    status = (F.when(F.col("first_trading_date").isNull(), "Unknown")
              .when(F.col("first_trading_date") < F.lit(cur_year), "Existing").otherwise("New"))
    c = {name: F.col(name) for name in LINE_COLUMNS}
    total_revenue = (c["acquiring_revenue"] + c["early_settlement"] + c["gateway"] + c["pci"]
                     + c["account_updater"] + c["fx_revenue"] + c["manual_early_settlement"]
                     + c["remittance_revenue"] + c["manual_adjustment_revenue"] + c["3ds_revenue"])
    net = (total_revenue - c["interchange"] - c["scheme_fee"] - c["manual_adjustment_cost"] - c["fx_cost"]
           - c["3ds_cost"])
    gross = net - c["partner_commission"] - c["third_party_gateway_cost"] - c["remittance_cost"]
    adjusted = gross - c["value_allocated_scheme_fee"] - c["value_allocated_interchange"]
    return df.select(
        "source", "year", "month", "period_start", "bid", F.coalesce("report_id", "bid").alias("business_id"), "comment",
        F.coalesce("report_name", "merchant_name", "businessname").alias("merchant_name"), "legal_entity_id",
        "partnername", F.coalesce("_v_channel", "channel").alias("channel"), "mcc", status.alias("new_or_existing"), "first_trading_month",
        merchant_manager.alias("merchant_account_manager"), partner_manager.alias("partner_account_manager"),
        *LINE_COLUMNS,
        total_revenue.alias("total_revenue"), net.alias("net_revenue"), gross.alias("gross_profit"),
        adjusted.alias("adjusted_gross_profit"),
    )


def union_lines(*sources: DataFrame) -> DataFrame:
    """Distinct union of the line sources; duplicates collapse only within a source.

    With non-sale fee lines among them, the acquiring lines must leave those fees out.
    """
    return reduce(DataFrame.unionByName, sources).distinct()


REPORT_KEYS = ("year", "month", "period_start", "business_id", "merchant_name", "legal_entity_id", "partnername",
               "channel", "mcc", "new_or_existing", "first_trading_month",
               "merchant_account_manager", "partner_account_manager", "source", "comment")
REPORT_SUMS = tuple(c for c in LINE_COLUMNS if c != "sales_commission") + (
    "total_revenue", "net_revenue", "gross_profit")


def revenue_report(details: DataFrame) -> DataFrame:
    """Monthly profit and loss per business: 15 keys and 26 sums (sales commission not reported)."""
    sums = [F.sum(c).alias(c) for c in REPORT_SUMS if c != "transaction_count"]
    sums.insert(5, F.sum("transaction_count").cast("bigint").alias("transaction_count"))
    return details.groupBy(*REPORT_KEYS).agg(*sums)


def revenue_report_ytd(report: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """The profit and loss report for periods from 1 January of the year of ``as_of``."""
    return report.filter(F.col("period_start") >= F.lit(year_start(as_of)))


def pricing_profitability(postings: DataFrame, rates: DataFrame, corrected: bool = False) -> DataFrame:
    """Monthly margin per merchant, price point, transaction type and status.

    All postings count; type and status tell settled sales from declined ones.
    Card category comes from the card product (American Express is 'AMEX';
    a credit card without a product id is 'CONCRED'); 3-D Secure use
    gives SEC or NONSEC. Fixed transaction fees convert to GBP on the
    posting day at 2 decimals (NULL without a rate). Net margin is income
    less interchange, sale and non-sale scheme fees and, as the established
    report does, non-sale fees a second time (``corrected`` subtracts them
    once). MSC margin is net less the transaction fee and markup.
    """
    keys = ["year", "month", "businessid", "businessname", "partnername", "transactiontype",
            "transactionstatus", "relationship", "pricingplan",
            "settlementtype", "mcc", "scheme", "product", "cardproduct", "card_category", "secure",
            "card_presence", "regionality", "transactioncurrency", "merchantcountrycode",
            "cardissuecountrycode", "transactionclass", "threedsecureprotocol"]
    needed = ["datalakeid", "postingtime", "transactionamountgbp", "incomeamountgbp",
              "interchangegbp", "schemefeesgbp", "nonsales_schemefeesgbp", "transactionfee",
              *[k for k in keys if k not in ("year", "month", "card_category", "secure", "card_presence")]]
    p = distinct_postings(postings.select(*needed))
    gbp = rates.filter(F.col("to_currency") == "GBP").groupBy("rate_date", "from_currency") \
               .agg(F.max("rate").alias("_rate"))
    p = p.withColumn("_day", F.to_date("postingtime"))
    p = p.join(sized_broadcast(gbp), (p["_day"] == gbp["rate_date"])
               & (p["transactioncurrency"] == gbp["from_currency"]), "left")
    scheme = F.upper(F.col("scheme"))
    category = (F.when(scheme == "AMEX", "AMEX")
                .when(F.col("cardproduct").endswith("Credit") & F.col("product").isNull(), "CONCRED")
                .otherwise(F.coalesce(F.col("cardproduct"), F.lit("Unknown"))))
    p = p.withColumns({
        "card_category": category, "secure": secure_flag(), "card_presence": card_presence(),
        "fixed_fee_gbp": F.round(F.col("transactionfee") * F.col("_rate"), 2).cast("decimal(18,2)"),
        "year": F.year("postingtime"), "month": F.month("postingtime"),
    })
    agg = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(zero_if_null(F.col("transactionamountgbp"))).alias("turnover_gbp"),
        F.sum(zero_if_null(F.col("incomeamountgbp"))).alias("income_gbp"),
        F.sum(zero_if_null(F.col("interchangegbp"))).alias("interchange_gbp"),
        F.sum(zero_if_null(F.col("schemefeesgbp"))).alias("scheme_fees_gbp"),
        F.sum(zero_if_null(F.col("nonsales_schemefeesgbp"))).alias("non_sale_fees_gbp"),
        F.sum(zero_if_null(F.col("fixed_fee_gbp"))).alias("fixed_fees_gbp"),
    )
    twice = F.lit(1 if corrected else 2)
    net = (F.col("income_gbp") - F.col("interchange_gbp") - F.col("scheme_fees_gbp")
           - F.col("non_sale_fees_gbp") * twice)
    agg = agg.withColumn("net_margin_gbp", net)
    agg = agg.withColumn("msc_margin_gbp", F.col("net_margin_gbp") - F.col("fixed_fees_gbp"))
    return agg.orderBy(*[F.col(k).asc_nulls_last() for k in keys[:5]], F.col("turnover_gbp").desc(),
                       *[F.col(k).asc_nulls_last() for k in keys[5:]])


# Reference SQL (DuckDB) for the adjustment lines, used to test them.
MANUAL_ADJUSTMENT_LINES_SQL = """
WITH latest AS (
  SELECT a.* FROM manual_adjustments a
  WHERE a.period IS NOT NULL
    AND a.created_at = (SELECT max(b.created_at) FROM manual_adjustments b WHERE b.period = a.period)
    AND NOT (a.revenue = 0 AND a.cos = 0))
SELECT CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, bid, comment,
""" + ",\n".join(
    [f"  CAST(coalesce(sum(revenue) FILTER (WHERE type = '{t}'), 0) AS DECIMAL(28,4)) AS {t}" for t in REVENUE_TYPES]
    + ["  CAST(coalesce(sum(cos) FILTER (WHERE type IN ('third_party_gateway_cost', "
       "'third_party_gateway_cost_adjustment')), 0) AS DECIMAL(28,4)) AS third_party_gateway_cost",
       "  CAST(coalesce(sum(cos) FILTER (WHERE type = 'value_allocated_scheme_fee'), 0) AS DECIMAL(28,4)) "
       "AS value_allocated_scheme_fee",
       "  CAST(coalesce(sum(cos) FILTER (WHERE type = 'value_allocated_interchange'), 0) AS DECIMAL(28,4)) "
       "AS value_allocated_interchange"]
    + [f"  CAST(coalesce(sum({v}) FILTER (WHERE type = '{t}'), 0) AS DECIMAL(28,4)) AS \"{t}_{s}\""
       for t in BOTH_TYPES for v, s in (("revenue", "revenue"), ("cos", "cost"))]
) + """
FROM latest GROUP BY ALL
"""


def monthly_acquiring_lines_from_postings(postings: DataFrame, charges: DataFrame, non_sale_fees: bool = True) -> DataFrame:
    """The monthly acquiring lines computed straight from the postings.

    Equal to ``monthly_acquiring_lines(daily_financial_mart(...))``: the
    mart's joins add attributes but never rows (manager intervals of a
    business do not overlap and early-settlement charges are one per
    transaction), so the monthly sums can skip the 22-key daily grouping.
    One aggregation on (year, month, business) after the de-duplicated scan.
    Without ``non_sale_fees`` these are left to the lines of their own.
    """
    cols = ["datalakeid", "transactionid", "postingtime", "businessid", "transactiontype", "transactionstatus",
            "principalid", "txtogbpfxrate", "transactionamount", "transactionamountgbp", "totalrevenue", "totalrevenuegbp",
            "interchangegbp", "schemefeesgbp", "nonsales_schemefeesgbp"]
    p = distinct_postings(postings.select(*cols).repartition("transactionid"))
    es = early_settlement_charges(p, charges).select(F.col("transactionid").alias("_es_tid"), "markupamountgbp")
    p = p.join(es, p["transactionid"] == es["_es_tid"], "left")
    settled = _in("transactionstatus", SETTLED_EXACT)
    in_scope = _in("transactiontype", codes.SALE_TYPES) & settled
    refund_settled = F.coalesce(F.col("transactiontype") == "Refund", F.lit(False)) & settled
    zero = F.lit(0).cast("decimal(18,4)")
    m = p.groupBy(F.year("postingtime").alias("year"), F.month("postingtime").alias("month"),
                  F.col("businessid").cast("string").alias("bid")).agg(
        F.sum(zero_if_null(F.col("totalrevenuegbp"))).alias("_rev"),
        F.sum(zero_if_null(F.col("markupamountgbp"))).alias("_es"),
        F.sum(F.when(in_scope | refund_settled, F.col("interchangegbp")).otherwise(zero)).alias("_ic"),
        F.sum(zero_if_null(F.col("schemefeesgbp")) + (zero_if_null(F.col("nonsales_schemefeesgbp")) if non_sale_fees else 0)).alias("_sf"),
        F.sum(F.when(in_scope, F.col("transactionamountgbp")).otherwise(zero)).alias("_to"),
        F.sum(in_scope.cast("int")).cast("bigint").alias("_n"),
    ).withColumn("comment", F.lit("Acquiring"))
    return _lines(m, "acquiring", {
        "acquiring_revenue": F.col("_rev") - F.col("_es"), "early_settlement": F.col("_es"),
        "interchange": F.col("_ic"), "scheme_fee": F.col("_sf"), "turnover": F.col("_to"),
        "transaction_count": F.col("_n"),
    })
