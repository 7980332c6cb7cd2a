"""Chargeback and dispute timelines and their Won / Lost / Pending outcomes.

A ledger sale (event 0) is joined to each of its follow-up events by
``txn_first_id``. Every stage join is on the same key, so after the first
shuffle the later joins reuse the partitioning; a sale with repeated stages
yields one row per combination, as the reports require. Skewed sales are
split by adaptive skew-join handling rather than by capping partners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import codes
from cardlake.functions.dates import as_date, ts_lit
from cardlake.operators.joins import sized_broadcast
from cardlake.sources.files import move_files
from cardlake.tables import distinct_ledger

DEFAULT_MERCHANT_MID = "2000000000"
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _sales(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("event_type_id") == codes.EVENT_SALE).select(
        F.col("transaction_id").alias("sale_transaction_id"),
        F.col("source_ref").alias("mid"),
        F.col("description").alias("sale_description"),
        (F.coalesce(F.col("amount_minor_units"), F.lit(0)).cast("decimal(20,0)") / 100)
        .cast("decimal(20,2)").alias("sale_amount"),
        F.col("transaction_time").alias("sale_created_at"),
        F.col("external_ref").alias("_sale_ref"),
    )


def _stage(ledger: DataFrame, event: int, prefix: str, with_reference: bool = False) -> DataFrame:
    cols = [
        F.col("txn_first_id").alias(f"_{prefix}_sale"),
        F.col("description").alias(f"{prefix}_description"),
        F.col("transaction_time").alias(f"{prefix}_created_at"),
    ]
    if with_reference:
        cols.append(F.col("external_ref").alias(f"{prefix}_reference"))
    return ledger.filter(F.col("event_type_id") == event).select(*cols)


def _attach_stages(sales: DataFrame, ledger: DataFrame,
                   stages: list[tuple[int, str, bool]]) -> DataFrame:
    out = sales
    for event, prefix, with_ref in stages:
        stage = _stage(ledger, event, prefix, with_ref)
        out = out.join(stage, out["sale_transaction_id"] == stage[f"_{prefix}_sale"], "left") \
                 .drop(f"_{prefix}_sale")
    return out


def _ledger_by_sale(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows hash-partitioned by the sale they belong to.

    One shuffle serves the de-duplication and every stage join: the stage
    branches share (reuse) this exchange and are already partitioned on
    their join key.
    """
    return distinct_ledger(ledger.repartition("txn_first_id"))


def chargeback_timeline(ledger: DataFrame, auth: DataFrame) -> DataFrame:
    """Each sale with its chargeback, reversal, representment and second chargeback."""
    led = _ledger_by_sale(ledger)
    joined = _attach_stages(_sales(led), led, [
        (codes.EVENT_CHARGEBACK, "chargeback", True),
        (codes.EVENT_REVERSAL, "reversal", False),
        (codes.EVENT_REPRESENTMENT, "representment", False),
        (codes.EVENT_SECOND_CHARGEBACK, "second_chargeback", False),
    ])
    emails = auth.select(F.col("tran_ref").alias("_auth_ref"), "cust_email")
    joined = joined.join(emails, joined["_sale_ref"] == emails["_auth_ref"], "left")
    return joined.select(
        "sale_transaction_id", "mid", "sale_description", "sale_amount", "sale_created_at",
        "chargeback_reference", "chargeback_description", "chargeback_created_at",
        "reversal_description", "reversal_created_at",
        "representment_description", "representment_created_at",
        "second_chargeback_description", "second_chargeback_created_at", "cust_email",
    )


def _days(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-date difference ``later - earlier`` in days; NULL if a side is NULL."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(later), F.to_date(earlier))


def _present(prefix: str) -> Column:
    return F.col(f"{prefix}_description").isNotNull()


def chargeback_outcomes(timeline: DataFrame, merchant_mid: str | None = DEFAULT_MERCHANT_MID,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day gaps and status of each chargeback as of a date.

    ``merchant_mid=None`` keeps every merchant (and the ``mid`` column), which
    is how the dispute packs build all merchants' reports in one pass.
    """
    now = F.lit(as_date(as_of))
    df = timeline.filter(F.col("sale_description").isNotNull())
    if merchant_mid is not None:
        df = df.filter(F.col("mid") == F.lit(str(merchant_mid)))
    df = df.withColumns({
        "a": _days("second_chargeback_created_at", "representment_created_at"),
        "b": _days(F.coalesce("reversal_created_at", "second_chargeback_created_at"),
                   "second_chargeback_created_at"),
        "sc_to_now": _days(now, "second_chargeback_created_at"),
        "rep_to_now": _days(now, "representment_created_at"),
        "cb_to_now": _days(now, "chargeback_created_at"),
    })
    a, b = F.col("a"), F.col("b")
    sc_now, rep_now, cb_now = F.col("sc_to_now"), F.col("rep_to_now"), F.col("cb_to_now")
    no_rep = ~_present("representment")
    status = (
        F.when((a.between(1, 45) & b.between(1, 30)) | (a.isNull() & (rep_now > 45)), "Won")
        .when(((a >= 1) & (b == 0) & (sc_now > 30)) | (no_rep & (cb_now > 45)), "Lost")
        .when((a.between(1, 45) & (b == 0) & (sc_now < 30))
              | (a.isNull() & (rep_now <= 45)) | (no_rep & (cb_now <= 45)), "Pending")
    )
    cols = [
        "sale_transaction_id", "chargeback_reference", "sale_amount", "sale_created_at",
        "chargeback_description", "chargeback_created_at", "reversal_description",
        "reversal_created_at", "representment_description", "representment_created_at",
        "second_chargeback_description", "second_chargeback_created_at",
        "a", "b", "sc_to_now", "rep_to_now", "cb_to_now",
    ]
    if merchant_mid is None:
        cols = ["mid"] + cols
    return df.withColumn("status", status).select(*cols, "status")


def dispute_timeline(ledger: DataFrame, auth: DataFrame, reasons: DataFrame,
                     population: str = "non_fraud") -> DataFrame:
    """Each disputed sale with response, pre-arbitration, reversal and reason.

    ``population`` is ``non_fraud`` or ``fraud``: reasons mentioning fraud
    (ignoring case) form the fraud population; rows without a reason drop out.
    """
    if population not in ("non_fraud", "fraud"):
        raise ValueError("population must be 'non_fraud' or 'fraud'")
    led = _ledger_by_sale(ledger)
    joined = _attach_stages(_sales(led), led, [
        (codes.EVENT_DISPUTE, "dispute", True),
        (codes.EVENT_DISPUTE_RESPONSE, "response", False),
        (codes.EVENT_PRE_ARBITRATION, "pre_arbitration", False),
        (codes.EVENT_DISPUTE_REVERSAL, "reversal", False),
        (codes.EVENT_ARBITRATION, "arbitration", False),
    ]).filter(F.col("dispute_description").isNotNull())
    auths = auth.select(F.col("tran_ref").alias("_auth_ref"),
                        F.col("cust_email").alias("customer_email"),
                        F.col("acq_ref_num").alias("_acq_ref_num"))
    joined = joined.join(auths, joined["_sale_ref"] == auths["_auth_ref"], "left")
    reason_rows = reasons.filter(
        (F.col("tran_type") == codes.DISPUTE_REASON_TRAN_TYPE) & F.col("reason_sub_code").isNotNull()
    ).select(F.col("orig_sale_arn").alias("_reason_arn"), "reason_description")
    mentions_fraud = F.lower(F.col("reason_description")).contains("fraud")
    keep = mentions_fraud if population == "fraud" else ~mentions_fraud
    joined = joined.join(reason_rows, joined["_acq_ref_num"] == reason_rows["_reason_arn"], "inner") \
                   .filter(keep)
    return joined.select(
        F.col("dispute_reference"), "sale_transaction_id", "mid", "sale_description",
        "sale_amount", "sale_created_at", "dispute_description", "dispute_created_at",
        "response_description", "response_created_at", "pre_arbitration_description",
        "pre_arbitration_created_at", "reversal_description", "reversal_created_at",
        "customer_email", "reason_description",
    )


_OUTCOME_BASE = [
    "dispute_reference", "sale_transaction_id", "sale_amount", "dispute_description",
    "dispute_created_at", "response_description", "response_created_at",
    "pre_arbitration_description", "pre_arbitration_created_at", "reversal_description",
    "reversal_created_at",
]


def allocation_outcomes(timeline: DataFrame, merchant_mid: str | None = DEFAULT_MERCHANT_MID,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dispute status on a 60-day clock: Won when reversed, else Lost after 60 days."""
    now = F.lit(as_date(as_of))
    df = timeline
    if merchant_mid is not None:
        df = df.filter(F.col("mid") == F.lit(str(merchant_mid)))
    df = df.withColumns({
        "pre_arbitration_to_reversal": _days("reversal_created_at", "pre_arbitration_created_at"),
        "dispute_to_reversal": _days("reversal_created_at", "dispute_created_at"),
        "dispute_to_now": _days(now, "dispute_created_at"),
    })
    d_rev, d_now = F.col("dispute_to_reversal"), F.col("dispute_to_now")
    status = (
        F.when(_present("reversal")
               | (_present("pre_arbitration") & (F.col("pre_arbitration_to_reversal") <= 30)), "Won")
        .when(d_rev.isNull() & (d_now > 60), "Lost")
        .when(d_rev.isNull() & (d_now <= 60), "Pending")
    )
    cols = _OUTCOME_BASE + ["pre_arbitration_to_reversal", "dispute_to_reversal", "dispute_to_now"]
    if merchant_mid is None:
        cols = ["mid"] + cols
    return df.withColumn("status", status).select(*cols, "status")


def collaboration_outcomes(timeline: DataFrame, merchant_mid: str | None = DEFAULT_MERCHANT_MID,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Non-fraud dispute status on 30-day clocks for response, pre-arbitration and age."""
    now = F.lit(as_date(as_of))
    df = timeline
    if merchant_mid is not None:
        df = df.filter(F.col("mid") == F.lit(str(merchant_mid)))
    df = df.withColumns({
        "r_pa": _days("pre_arbitration_created_at", "response_created_at"),
        "r_rev": _days("reversal_created_at", "response_created_at"),
        "pa_rev": _days("reversal_created_at", "pre_arbitration_created_at"),
        "r_now": _days(now, "response_created_at"),
        "pa_now": _days(now, "pre_arbitration_created_at"),
        "d_now": _days(now, "dispute_created_at"),
    })
    r_pa, r_rev, pa_rev = F.col("r_pa"), F.col("r_rev"), F.col("pa_rev")
    r_now, pa_now, d_now = F.col("r_now"), F.col("pa_now"), F.col("d_now")
    rev, pa, resp = _present("reversal"), _present("pre_arbitration"), _present("response")
    none_of_three = ~resp & ~rev & ~pa
    status = (
        F.when(rev | ((r_now > 30) & r_pa.isNull() & r_rev.isNull()), "Won")
        .when((r_pa.isNotNull() & pa_rev.isNull() & (pa_now > 30)) | ((d_now > 30) & none_of_three), "Lost")
        .when((r_pa.isNotNull() & (pa_now <= 30)) | ((d_now <= 30) & none_of_three)
              | ((r_now <= 30) & ~rev & ~pa), "Pending")
    )
    cols = _OUTCOME_BASE + ["r_pa", "r_rev", "pa_rev", "r_now", "pa_now", "d_now"]
    if merchant_mid is None:
        cols = ["mid"] + cols
    return df.withColumn("status", status).select(*cols, "status")


def three_ds_authorisations(auth: DataFrame, merchant_id: int = 1000000000,
                            month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Count a merchant's authorisations of one whole month that carry a 3-D Secure version."""
    start = as_date(month).replace(day=1)
    end = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    keys = ["tran_ref", "tran_cart_id", "store_id", "tran_type", "auth_message", "auth_code",
            "auth_extra2", "auth_acquirer_code", "mpi_3dsversion"]
    start_ts = dt.datetime.combine(start, dt.time())
    end_ts = dt.datetime.combine(end, dt.time())
    scoped = auth.filter(
        (F.col("merchant_id") == merchant_id)
        & (F.col("tran_time") >= ts_lit(start_ts))
        & (F.col("tran_time") < ts_lit(end_ts))
        & F.col("mpi_3dsversion").isNotNull()
    )
    return scoped.groupBy(
        F.date_format("tran_time", "yyyy").alias("year"),
        F.date_format("tran_time", "MM").alias("month"),
        *keys,
    ).agg(F.count(F.lit(1)).alias("auth_count"))


PACK_REPORTS = ("chargeback", "allocation", "collaboration")


def _create_header_file(spark, name: str, columns: list[str]) -> None:
    """Create a header-only CSV for a merchant whose report has no rows."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(name)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray((",".join(columns) + "\n").encode("utf-8")))
    out.close()


def dispute_packs(ledger: DataFrame, auth: DataFrame, reasons: DataFrame, subscriptions: DataFrame,
                  period_end, out_dir: str) -> DataFrame:
    """Write every subscribed merchant's chargeback, allocation and collaboration reports.

    All merchants are computed in one pass per report (no per-merchant
    query) and written partitioned by merchant; then every merchant's file gets a
    name of merchant, report and end date. ``subscriptions`` has (mid, frequency). Returns one
    row per subscription and report with the rows written (0 allowed).
    """
    spark = ledger.sparkSession
    end = as_date(period_end)
    subs = subscriptions.select(F.col("mid").cast("string").alias("mid"), "frequency").distinct()
    cb = chargeback_timeline(ledger, auth)
    non_fraud = dispute_timeline(ledger, auth, reasons, "non_fraud")
    reports = {
        "chargeback": chargeback_outcomes(cb, None, end),
        "allocation": allocation_outcomes(non_fraud, None, end),
        "collaboration": collaboration_outcomes(non_fraud, None, end),
    }
    out = None
    for name, df in reports.items():
        folder = f"{out_dir}/{name}_{end:%Y%m%d}"
        mine = df.join(sized_broadcast(subs.select("mid")), "mid", "left_semi")
        mine.repartition("mid").write.mode("overwrite").option("header", True) \
            .partitionBy("mid").csv(folder)
        written = spark.read.schema(mine.schema).option("header", True).csv(folder) \
                       .groupBy(F.col("mid").cast("string").alias("mid"), F.col("_metadata.file_path").alias("part")) \
                       .agg(F.count(F.lit(1)).alias("row_count"))
        rows = subs.join(written, "mid", "left").select(
            "mid", F.lit(name).alias("report"), F.lit(end).alias("period_end"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.concat(F.lit(f"{folder}/"), F.col("mid"), F.lit(f"_{name}_{end:%Y%m%d}.csv")).alias("file_name"), "part")
        rows = rows.checkpoint()
        move_files(rows.filter("part is not null"))
        rows = rows.drop("part")
        # Subscribers without rows still receive a file holding only the header.
        columns = [c for c in df.columns if c != "mid"]
        for r in rows.filter(F.col("row_count") == 0).select("file_name").toLocalIterator():
            _create_header_file(spark, r["file_name"], columns)
        out = rows if out is None else out.unionByName(rows)
    return out


# Reference SQL (DuckDB) for the timelines and outcomes above, used to test them.
CHARGEBACK_TIMELINE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS rn FROM ledger_events)
           WHERE rn = 1),
sale AS (SELECT * FROM l WHERE event_type_id = 0)
SELECT sale.transaction_id AS sale_transaction_id, sale.source_ref AS mid, sale.description AS sale_description,
       CAST(coalesce(sale.amount_minor_units, 0) * 0.01 AS DECIMAL(20,2)) AS sale_amount,
       sale.transaction_time AS sale_created_at, cb.external_ref AS chargeback_reference,
       cb.description AS chargeback_description, cb.transaction_time AS chargeback_created_at,
       rv.description AS reversal_description, rv.transaction_time AS reversal_created_at,
       rp.description AS representment_description, rp.transaction_time AS representment_created_at,
       sc.description AS second_chargeback_description, sc.transaction_time AS second_chargeback_created_at,
       a.cust_email
FROM sale
LEFT JOIN l cb ON cb.txn_first_id = sale.transaction_id AND cb.event_type_id = 11
LEFT JOIN l rv ON rv.txn_first_id = sale.transaction_id AND rv.event_type_id = 12
LEFT JOIN l rp ON rp.txn_first_id = sale.transaction_id AND rp.event_type_id = 13
LEFT JOIN l sc ON sc.txn_first_id = sale.transaction_id AND sc.event_type_id = 61
LEFT JOIN auth_details a ON a.tran_ref = sale.external_ref
"""

CHARGEBACK_OUTCOMES_SQL = """
WITH t AS (""" + CHARGEBACK_TIMELINE_SQL + """),
d AS (
  SELECT *,
    CAST(datediff('day', CAST(representment_created_at AS DATE), CAST(second_chargeback_created_at AS DATE)) AS INTEGER) AS a,
    CAST(datediff('day', CAST(second_chargeback_created_at AS DATE),
                  CAST(coalesce(reversal_created_at, second_chargeback_created_at) AS DATE)) AS INTEGER) AS b,
    CAST(datediff('day', CAST(second_chargeback_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS sc_to_now,
    CAST(datediff('day', CAST(representment_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS rep_to_now,
    CAST(datediff('day', CAST(chargeback_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS cb_to_now
  FROM t WHERE mid = '2000000000' AND sale_description IS NOT NULL)
SELECT sale_transaction_id, chargeback_reference, sale_amount, sale_created_at, chargeback_description,
  chargeback_created_at, reversal_description, reversal_created_at, representment_description,
  representment_created_at, second_chargeback_description, second_chargeback_created_at,
  a, b, sc_to_now, rep_to_now, cb_to_now,
  CASE WHEN (a BETWEEN 1 AND 45 AND b BETWEEN 1 AND 30) OR (a IS NULL AND rep_to_now > 45) THEN 'Won'
       WHEN (a >= 1 AND b = 0 AND sc_to_now > 30) OR (representment_description IS NULL AND cb_to_now > 45) THEN 'Lost'
       WHEN (a BETWEEN 1 AND 45 AND b = 0 AND sc_to_now < 30) OR (a IS NULL AND rep_to_now <= 45)
         OR (representment_description IS NULL AND cb_to_now <= 45) THEN 'Pending' END AS status
FROM d
"""

DISPUTE_TIMELINE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS rn FROM ledger_events)
           WHERE rn = 1),
sale AS (SELECT * FROM l WHERE event_type_id = 0),
r AS (SELECT orig_sale_arn, reason_description FROM dispute_reasons WHERE tran_type = 45 AND reason_sub_code IS NOT NULL)
SELECT d.external_ref AS dispute_reference, sale.transaction_id AS sale_transaction_id, sale.source_ref AS mid,
       sale.description AS sale_description,
       CAST(coalesce(sale.amount_minor_units, 0) * 0.01 AS DECIMAL(20,2)) AS sale_amount,
       sale.transaction_time AS sale_created_at, d.description AS dispute_description,
       d.transaction_time AS dispute_created_at, rs.description AS response_description,
       rs.transaction_time AS response_created_at, pa.description AS pre_arbitration_description,
       pa.transaction_time AS pre_arbitration_created_at, rv.description AS reversal_description,
       rv.transaction_time AS reversal_created_at, a.cust_email AS customer_email, r.reason_description
FROM sale
LEFT JOIN l d ON d.txn_first_id = sale.transaction_id AND d.event_type_id = 71
LEFT JOIN l rs ON rs.txn_first_id = sale.transaction_id AND rs.event_type_id = 73
LEFT JOIN l pa ON pa.txn_first_id = sale.transaction_id AND pa.event_type_id = 74
LEFT JOIN l rv ON rv.txn_first_id = sale.transaction_id AND rv.event_type_id = 77
LEFT JOIN l ar ON ar.txn_first_id = sale.transaction_id AND ar.event_type_id = 79
LEFT JOIN auth_details a ON a.tran_ref = sale.external_ref
JOIN r ON r.orig_sale_arn = a.acq_ref_num
WHERE d.description IS NOT NULL AND NOT contains(lower(r.reason_description), 'fraud')
"""

THREE_DS_AUTHORISATIONS_SQL = """
SELECT strftime(tran_time, '%Y') AS year, strftime(tran_time, '%m') AS month, tran_ref, tran_cart_id, store_id,
       tran_type, auth_message, auth_code, auth_extra2, auth_acquirer_code, mpi_3dsversion, count(*) AS auth_count
FROM auth_details
WHERE merchant_id = 1000000000 AND tran_time >= TIMESTAMP '2024-12-01' AND tran_time < TIMESTAMP '2025-01-01'
  AND mpi_3dsversion IS NOT NULL
GROUP BY ALL
"""

ALLOCATION_OUTCOMES_SQL = """
WITH t AS (""" + DISPUTE_TIMELINE_SQL + """),
d AS (
  SELECT *,
    CAST(datediff('day', CAST(pre_arbitration_created_at AS DATE), CAST(reversal_created_at AS DATE)) AS INTEGER)
      AS pre_arbitration_to_reversal,
    CAST(datediff('day', CAST(dispute_created_at AS DATE), CAST(reversal_created_at AS DATE)) AS INTEGER)
      AS dispute_to_reversal,
    CAST(datediff('day', CAST(dispute_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS dispute_to_now
  FROM t WHERE mid = '2000000000')
SELECT dispute_reference, sale_transaction_id, sale_amount, dispute_description, dispute_created_at,
  response_description, response_created_at, pre_arbitration_description, pre_arbitration_created_at,
  reversal_description, reversal_created_at, pre_arbitration_to_reversal, dispute_to_reversal, dispute_to_now,
  CASE WHEN reversal_description IS NOT NULL
         OR (pre_arbitration_description IS NOT NULL AND pre_arbitration_to_reversal <= 30) THEN 'Won'
       WHEN dispute_to_reversal IS NULL AND dispute_to_now > 60 THEN 'Lost'
       WHEN dispute_to_reversal IS NULL AND dispute_to_now <= 60 THEN 'Pending' END AS status
FROM d
"""

COLLABORATION_OUTCOMES_SQL = """
WITH t AS (""" + DISPUTE_TIMELINE_SQL + """),
d AS (
  SELECT *,
    CAST(datediff('day', CAST(response_created_at AS DATE), CAST(pre_arbitration_created_at AS DATE)) AS INTEGER) AS r_pa,
    CAST(datediff('day', CAST(response_created_at AS DATE), CAST(reversal_created_at AS DATE)) AS INTEGER) AS r_rev,
    CAST(datediff('day', CAST(pre_arbitration_created_at AS DATE), CAST(reversal_created_at AS DATE)) AS INTEGER) AS pa_rev,
    CAST(datediff('day', CAST(response_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS r_now,
    CAST(datediff('day', CAST(pre_arbitration_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS pa_now,
    CAST(datediff('day', CAST(dispute_created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS d_now
  FROM t WHERE mid = '2000000000')
SELECT dispute_reference, sale_transaction_id, sale_amount, dispute_description, dispute_created_at,
  response_description, response_created_at, pre_arbitration_description, pre_arbitration_created_at,
  reversal_description, reversal_created_at, r_pa, r_rev, pa_rev, r_now, pa_now, d_now,
  CASE WHEN reversal_description IS NOT NULL OR (r_now > 30 AND r_pa IS NULL AND r_rev IS NULL) THEN 'Won'
       WHEN (r_pa IS NOT NULL AND pa_rev IS NULL AND pa_now > 30)
         OR (d_now > 30 AND response_description IS NULL AND reversal_description IS NULL
             AND pre_arbitration_description IS NULL) THEN 'Lost'
       WHEN (r_pa IS NOT NULL AND pa_now <= 30)
         OR (d_now <= 30 AND response_description IS NULL AND reversal_description IS NULL
             AND pre_arbitration_description IS NULL)
         OR (r_now <= 30 AND reversal_description IS NULL AND pre_arbitration_description IS NULL) THEN 'Pending'
  END AS status
FROM d
"""
