"""Reports with one row per key that stay current while their rows stream in.

A report is an ordinary ``groupBy(...).agg(...)`` over a stream. Spark merges each
micro-batch into the state it keeps per key, so a row costs the same however long
the stream has run, and a late row changes its own key, as there is no watermark.
In update mode a batch yields the new values of the keys that it
changed. They go to the batch's own partition, which a replay after a failure
replaces. The current report is each key's row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.sources import ingest

APPROVAL_KEYS = ("hour", "auth_acquirer_code")
CAPTURE_COLUMNS = ("tran_time", "merchant_id", "store_id", "auth_acquirer_code")


def start_keyed_report(report: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Process what has arrived and stop; a later start with the same checkpoint goes on from there."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path)

    return (report.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def current_report(spark: SparkSession, table_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest values of every key; ``schema`` serves while nothing has been written."""
    rows = ingest.read_table(spark, table_path, f"{schema}, batch_id int")
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def is_approved() -> Column:
    """Whether the gateway's message says that the authorisation was approved."""
    return F.coalesce(F.lower(F.trim("auth_message")) == "authorised", F.lit(False))


def approval_counts(auth: DataFrame) -> DataFrame:
    """Authorisations and approved ones per hour and acquirer route, of a table or a stream."""
    hour = F.window("tran_time", "1 hour")["start"].alias("hour")
    return auth.groupBy(hour, "auth_acquirer_code").agg(
        F.count(F.lit(1)).alias("authorisations"), F.count_if(is_approved()).alias("approved"))


def approval_rates(counts: DataFrame, min_count: int = 3, min_rate: float = 0.6) -> DataFrame:
    """Approval rate per hour and route; an alert where enough authorisations have too low a rate."""
    rate = F.col("approved") / F.col("authorisations")
    alert = (F.col("authorisations") >= min_count) & (rate < min_rate)
    return counts.select(*APPROVAL_KEYS, "authorisations", "approved", rate.alias("approval_rate"), alert.alias("alert"))


def captures(auth: DataFrame, ledger: DataFrame) -> DataFrame:
    """Approved authorisations by reference, with the first sale in the ledger under it.

    Both inputs are tables or both are streams. Their rows form one stream of
    events per reference, so either side may come first, at any distance.
    """
    no_time = F.lit(None).cast("timestamp_ntz")
    approved = auth.filter(is_approved()).select("tran_ref", F.struct(*CAPTURE_COLUMNS).alias("auth"), no_time.alias("sale_at"))
    kind = approved.schema["auth"].dataType
    sales = ledger.filter("event_type_id = 0 and external_ref is not null").select(
        F.col("external_ref").alias("tran_ref"), F.lit(None).cast(kind).alias("auth"), F.col("transaction_time").alias("sale_at"))
    return approved.unionByName(sales).groupBy("tran_ref").agg(F.max("auth").alias("auth"), F.min("sale_at").alias("first_sale_at"))


def uncaptured_authorisations(found: DataFrame, max_days: int = 7, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Approved authorisations that expired by ``as_of`` without a sale: money blocked, merchant unpaid."""
    expires = (F.col("auth.tran_time") + F.make_dt_interval(F.lit(max_days))).alias("expires_at")
    rows = found.filter(F.col("auth").isNotNull()).select("tran_ref", "auth.*", expires, "first_sale_at")
    captured = F.coalesce(F.col("first_sale_at") <= F.col("expires_at"), F.lit(False))
    return rows.filter(~captured & (F.col("expires_at") <= F.lit(as_of).cast("timestamp_ntz"))).drop("first_sale_at")


# Reference SQL (DuckDB) for the reports above, used to test them.
APPROVAL_RATES_SQL = """
SELECT date_trunc('hour', tran_time) AS hour, auth_acquirer_code, count(*) AS authorisations,
  count(*) FILTER (WHERE lower(trim(auth_message, ' ')) = 'authorised') AS approved,
  count(*) FILTER (WHERE lower(trim(auth_message, ' ')) = 'authorised') / count(*) AS approval_rate,
  count(*) >= 3 AND count(*) FILTER (WHERE lower(trim(auth_message, ' ')) = 'authorised') / count(*) < 0.6 AS alert
FROM auth_details GROUP BY ALL
"""

UNCAPTURED_AUTHORISATIONS_SQL = """
SELECT tran_ref, tran_time, merchant_id, store_id, auth_acquirer_code, tran_time + INTERVAL 168 HOUR AS expires_at
FROM auth_details a
WHERE lower(trim(auth_message, ' ')) = 'authorised' AND tran_time + INTERVAL 168 HOUR <= TIMESTAMP '2025-01-01'
  AND NOT EXISTS (SELECT 1 FROM ledger_events l WHERE l.event_type_id = 0 AND l.external_ref = a.tran_ref
                  AND l.transaction_time <= a.tran_time + INTERVAL 168 HOUR)
"""
