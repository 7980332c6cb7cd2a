"""Mastercard interchange reconciliation: postings against clearing records.

Settled Mastercard sales and refunds are matched to clearing records on
ARN and fee processing code. A refund the network filed under its sale's
ARN is re-keyed to the refund first (once per refund of that sale). Each
posting keeps one row per matching record, or one row with no record, and
gets a reason for any gap. The match is an equi-join shuffled on ARN.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import codes
from cardlake.functions.dates import as_date
from cardlake.functions.money import safe_divide
from cardlake.operators.scope import card_presence, is_settled
from cardlake.sources.network_files import CLEARING_RECORDS_SQL
from cardlake.tables import distinct_postings

RECON_POSTING_COLUMNS = (
    "datalakeid", "arn", "transactiontype", "postingtime", "businessid", "businessname", "mid", "mcc",
    "scheme", "product", "cardproduct", "regionality", "cardissuecountrycode", "merchantcountrycode",
    "transactionclass", "transactioncurrency", "transactionamount", "transactionamountgbp", "interchange",
    "interchangegbp",
)


def currency_numeric(col: Column) -> Column:
    pairs = []
    for alpha, num in codes.CURRENCY_NUMERIC.items():
        pairs += [F.lit(alpha), F.lit(num)]
    return F.try_element_at(F.create_map(*pairs), F.upper(col))


def rekeyed_records(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refund records filed under a sale's ARN count under each of that sale's refunds."""
    pairs = refunds.filter(F.col("sale_arn").isNotNull()).select(
        F.col("sale_arn").alias("_sale_arn"), F.col("refund_arn").alias("_refund_arn"))
    joined = records.join(pairs, (records["arn"] == pairs["_sale_arn"])
                          & (records["fee_processing_code"] == codes.FEE_CODE_REFUND), "left")
    return joined.withColumn("arn", F.coalesce(F.col("_refund_arn"), F.col("arn"))) \
                 .drop("_sale_arn", "_refund_arn")


def recon_matches(postings: DataFrame, records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every in-scope posting with its matching clearing records, gaps and reason."""
    # Partitioned by ARN once: de-duplication and the match both use it.
    p = distinct_postings(postings.select(*RECON_POSTING_COLUMNS, "transactionstatus").filter(
        (F.lower(F.col("scheme")) == "mastercard") & is_settled()
        & F.col("transactiontype").isin("Sale", "Refund") & F.col("arn").isNotNull()).repartition("arn"))
    p = p.withColumn("_code", F.when(F.col("transactiontype") == "Sale", codes.FEE_CODE_SALE)
                     .otherwise(codes.FEE_CODE_REFUND))
    r = rekeyed_records(records, refunds).select(
        F.col("arn").alias("_r_arn"), F.col("fee_processing_code").alias("_r_code"), "filename", "line_number",
        "amount", "transaction_fee", "e_fee_settlement_indicator", "e_interchange_amount_fee",
        "transaction_currency_code", "settlement_date", "central_site_business_date")
    # ARN is the only shuffle key (the postings are already partitioned by
    # it); the fee code is a residual condition checked within the match.
    same_code = F.coalesce(F.col("_code") == F.col("_r_code"), F.lit(False))
    m = p.join(r, (p["arn"] == r["_r_arn"]) & same_code, "left")
    clearing_amount = (F.col("amount").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    edp = F.col("e_fee_settlement_indicator") == "01"
    fee = F.when(edp, F.col("e_interchange_amount_fee").cast("decimal(24,0)") / F.lit(1000000)) \
           .otherwise(F.col("transaction_fee").cast("decimal(24,0)") / 100).cast("decimal(24,6)")
    m = m.withColumns({
        "clearing_amount": clearing_amount,
        "fee_incl_edp": fee,
        "ordinary_fee": (F.col("transaction_fee").cast("decimal(24,0)") / 100).cast("decimal(24,6)"),
    })
    m = m.withColumns({
        "amount_gap": (F.abs(F.col("transactionamount")) - F.col("clearing_amount")).cast("decimal(24,6)"),
        "fee_gap": (F.abs(F.col("interchange")) - F.col("fee_incl_edp")).cast("decimal(24,6)"),
        "edp_amount": (F.col("fee_incl_edp") - F.col("ordinary_fee")).cast("decimal(24,6)"),
    })
    reason = (F.when(F.col("filename").isNull(), "NOT_FOUND")
              .when(~F.col("transaction_currency_code").eqNullSafe(currency_numeric(F.col("transactioncurrency"))),
                    "CURRENCY_NOT_MATCHED")
              .when((F.abs("amount_gap") < 1) & (F.abs("fee_gap") < F.lit(0.01).cast("decimal(3,2)")), "ROUNDING")
              .otherwise("OTHERS"))
    return m.withColumn("reason", reason)


def interchange_recon_details(postings: DataFrame, records: DataFrame, refunds: DataFrame) -> DataFrame:
    return recon_matches(postings, records, refunds).select(
        "datalakeid", "arn", "transactiontype", "filename", "line_number", "clearing_amount",
        "fee_incl_edp", "amount_gap", "fee_gap", "reason")


def unmatched_clearing_records(postings: DataFrame, records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Clearing records that no settled posting explains, with the reason.

    The other side of ``interchange_recon_details``: every record is in one of the
    two. What the postings of an ARN can explain is summed up in one row per ARN, so the
    records meet rows, not postings. A refund record filed under its sale's ARN is
    explained by any refund of that sale. The reason looks at the record's own ARN:
    NO_ARN, UNKNOWN_ARN (never posted), NOT_SETTLED, else OTHER (posted as another type or scheme).
    """
    in_scope = (F.lower("scheme") == "mastercard") & is_settled()
    arns = postings.filter(F.col("arn").isNotNull()).groupBy("arn").agg(
        F.bool_or(is_settled()).alias("settled"),
        F.bool_or(in_scope & (F.col("transactiontype") == "Sale")).alias("sale"),
        F.bool_or(in_scope & (F.col("transactiontype") == "Refund")).alias("refund"))
    filed_under_sale = refunds.filter(F.col("sale_arn").isNotNull()).join(
        arns.select(F.col("arn").alias("refund_arn"), "refund"), "refund_arn").groupBy(F.col("sale_arn").alias("arn")).agg(
        F.bool_or("refund").alias("refund_of_sale"))
    met = records.join(arns, "arn", "left").join(filed_under_sale, "arn", "left")
    code = F.col("fee_processing_code")
    explained = F.when(code == codes.FEE_CODE_SALE, F.col("sale")) \
                 .when(code == codes.FEE_CODE_REFUND, F.coalesce("refund_of_sale", "refund"))
    reason = F.when(F.coalesce(F.trim("arn"), F.lit("")) == "", "NO_ARN").when(F.col("settled").isNull(), "UNKNOWN_ARN") \
              .when(~F.col("settled"), "NOT_SETTLED").otherwise("OTHER")
    return met.filter(~F.coalesce(explained, F.lit(False))).select(
        "filename", "line_number", "arn", "fee_processing_code",
        (F.col("amount").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("clearing_amount"),
        "transaction_currency_code", "settlement_date", reason.alias("reason"))


SUMMARY_KEYS = (
    "posting_date", "year", "month", "businessid", "businessname", "mid", "mcc", "scheme", "product",
    "cardproduct", "regionality", "cardissuecountrycode", "merchantcountrycode", "card_presence",
    "transactionclass", "transactioncurrency", "transactiontype", "reason", "filename_present",
    "edp_applied", "settlement_lag_days", "business_lag_days", "edp_indicator",
)


def interchange_recon_summary(matches: DataFrame) -> DataFrame:
    """Reconciliation summary by 23 keys with counts, GBP sums, deltas and variances.

    GBP values use each posting's own implied rate (GBP amount / amount).
    A variance is 1 when the network side is 0, else the plain difference.
    """
    rate = safe_divide(F.col("transactionamountgbp"), F.col("transactionamount"))
    df = matches.withColumns({
        "posting_date": F.to_date("postingtime"),
        "year": F.year("postingtime"), "month": F.month("postingtime"),
        "card_presence": card_presence(),
        "filename_present": F.col("filename").isNotNull(),
        "edp_applied": F.coalesce(F.col("e_fee_settlement_indicator") == "01", F.lit(False)),
        "edp_indicator": F.coalesce(F.col("e_fee_settlement_indicator"), F.lit("")),
        "settlement_lag_days": F.datediff(F.col("settlement_date"), F.to_date("postingtime")),
        "business_lag_days": F.datediff(F.col("central_site_business_date"), F.to_date("postingtime")),
        "_rate": rate,
    })

    def gbp(c: str) -> Column:
        return (F.col(c) * F.col("_rate")).cast("decimal(28,6)")

    agg = df.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("filename").alias("matched_rows"),
        F.sum(F.abs("transactionamountgbp")).alias("amount_gbp"),
        F.sum(gbp("clearing_amount")).alias("clearing_amount_gbp"),
        F.sum(F.abs("interchangegbp")).alias("interchange_gbp"),
        F.sum(gbp("fee_incl_edp")).alias("clearing_fee_gbp"),
        F.sum(gbp("ordinary_fee")).alias("ordinary_fee_gbp"),
        F.sum(gbp("edp_amount")).alias("edp_gbp"),
    )
    amount_delta = F.col("amount_gbp") - F.coalesce(F.col("clearing_amount_gbp"), F.lit(0))
    fee_delta = F.col("interchange_gbp") - F.coalesce(F.col("clearing_fee_gbp"), F.lit(0))

    def variance(ours: str, network: str) -> Column:
        net = F.coalesce(F.col(network), F.lit(0))
        return F.when(net == 0, F.lit(1)).otherwise(F.col(ours) - net).cast("decimal(28,6)")

    return agg.withColumns({
        "amount_delta_gbp": amount_delta,
        "fee_delta_gbp": fee_delta,
        "count_variance": F.when(F.col("matched_rows") == 0, F.lit(1)).otherwise(F.col("rows") - F.col("matched_rows")),
        "amount_variance": variance("amount_gbp", "clearing_amount_gbp"),
        "fee_variance": variance("interchange_gbp", "clearing_fee_gbp"),
        "edp_variance": variance("interchange_gbp", "ordinary_fee_gbp"),
    })


def interchange_recon_periods(summary: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Current-month and last-90-day views of the summary (no upper bound at as_of)."""
    d = as_date(as_of)
    mtd = summary.filter(F.col("posting_date") >= F.lit(d.replace(day=1))).withColumn("period", F.lit("month_to_date"))
    last90 = summary.filter(F.col("posting_date") >= F.lit(d - dt.timedelta(days=90))) \
                    .withColumn("period", F.lit("last_90_days"))
    return mtd.unionByName(last90)


# Reference SQL (DuckDB) for the reconciliation details, used to test them.
def _interchange_recon_details_sql() -> str:
    from cardlake.plans.relations import REFUND_TO_SALE_SQL
    numeric = " ".join(f"WHEN '{a}' THEN '{n}'" for a, n in codes.CURRENCY_NUMERIC.items())
    return f"""
WITH rec AS ({CLEARING_RECORDS_SQL}),
rts AS ({REFUND_TO_SALE_SQL}),
rk AS (
  SELECT coalesce(rts.refund_arn, rec.arn) AS k_arn, rec.*
  FROM rec LEFT JOIN rts ON rec.fee_processing_code = '29' AND rts.sale_arn = rec.arn),
p AS (
  SELECT DISTINCT datalakeid, arn, transactiontype, transactioncurrency, transactionamount, interchange
  FROM txn_postings
  WHERE lower(scheme) = 'mastercard' AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned')
    AND transactiontype IN ('Sale', 'Refund') AND arn IS NOT NULL),
m AS (
  SELECT p.*, rk.filename, rk.line_number, rk.transaction_currency_code,
    CAST(rk.amount * 0.01 AS DECIMAL(20,2)) AS clearing_amount,
    CAST(CASE WHEN rk.e_fee_settlement_indicator = '01' THEN rk.e_interchange_amount_fee * 0.000001
              ELSE rk.transaction_fee * 0.01 END AS DECIMAL(24,6)) AS fee_incl_edp
  FROM p LEFT JOIN rk ON rk.k_arn = p.arn
   AND rk.fee_processing_code = CASE WHEN p.transactiontype = 'Sale' THEN '19' ELSE '29' END)
SELECT datalakeid, arn, transactiontype, filename, line_number, clearing_amount, fee_incl_edp,
  CAST(abs(transactionamount) - clearing_amount AS DECIMAL(24,6)) AS amount_gap,
  CAST(abs(interchange) - fee_incl_edp AS DECIMAL(24,6)) AS fee_gap,
  CASE WHEN filename IS NULL THEN 'NOT_FOUND'
       WHEN transaction_currency_code IS DISTINCT FROM (CASE upper(transactioncurrency) {numeric} END)
         THEN 'CURRENCY_NOT_MATCHED'
       WHEN abs(abs(transactionamount) - clearing_amount) < 1 AND abs(abs(interchange) - fee_incl_edp) < 0.01
         THEN 'ROUNDING'
       ELSE 'OTHERS' END AS reason
FROM m
"""


INTERCHANGE_RECON_DETAILS_SQL = _interchange_recon_details_sql()

UNMATCHED_CLEARING_RECORDS_SQL = f"""
WITH records AS ({CLEARING_RECORDS_SQL}), details AS ({INTERCHANGE_RECON_DETAILS_SQL})
SELECT filename, line_number, arn, fee_processing_code, CAST(amount * 0.01 AS DECIMAL(20,2)) AS clearing_amount,
  transaction_currency_code, settlement_date,
  CASE WHEN coalesce(trim(arn), '') = '' THEN 'NO_ARN'
       WHEN NOT EXISTS (SELECT 1 FROM txn_postings p WHERE p.arn = r.arn) THEN 'UNKNOWN_ARN'
       WHEN NOT EXISTS (SELECT 1 FROM txn_postings p WHERE p.arn = r.arn
                        AND lower(p.transactionstatus) IN ('paid', 'reserved', 'commissioned')) THEN 'NOT_SETTLED'
       ELSE 'OTHER' END AS reason
FROM records r WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.filename = r.filename AND d.line_number = r.line_number)
"""
