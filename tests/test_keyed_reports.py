"""Streamed reports equal the same reports over whole tables, in any order and over restarts."""

import pytest
from pyspark.sql import functions as F

from cardlake.streaming import keyed_reports as k
from cardlake.tables import read
from helpers import assert_same_rows


def streamed(spark, tables, folder, report, order):
    """Land each table's parts in the given order of (table, part, run) and run the stream once per run."""
    for run in sorted({r for _, _, r in order}):
        for name, part, of in order:
            if of == run:
                tables[name].filter(F.pmod(F.xxhash64(*tables[name].columns[:1]), F.lit(3)) == part).coalesce(1).write.parquet(f"{folder}/{name}/{part}{run}")
        for name in tables:
            tables[name].limit(0).coalesce(1).write.parquet(f"{folder}/{name}/empty{run}")
        streams = [spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 2).parquet(f"{folder}/{name}/*") for name, t in tables.items()]
        k.start_keyed_report(report(*streams), f"{folder}/report", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/report")


def test_approval_rates_stay_current(spark, root, tmp_path):
    auth = read(spark, root, "auth_details")
    rows = streamed(spark, {"auth": auth}, str(tmp_path), k.approval_counts, [("auth", 2, 0), ("auth", 0, 1), ("auth", 1, 1)])
    assert rows.count() > k.approval_counts(auth).count()  # hours changed in several batches
    now = k.current_report(spark, f"{tmp_path}/report", k.APPROVAL_KEYS, "")
    assert_same_rows(k.approval_rates(now), k.APPROVAL_RATES_SQL, root)


@pytest.mark.parametrize("order", [[("auth", 0, 0), ("auth", 1, 0), ("auth", 2, 1), ("ledger", 0, 1), ("ledger", 1, 1), ("ledger", 2, 2), ("ledger", 0, 2)]])
def test_captures_in_any_order(spark, root, tmp_path, order):
    tables = {name: read(spark, root, table) for name, table in (("auth", "auth_details"), ("ledger", "ledger_events"))}
    streamed(spark, tables, str(tmp_path), k.captures, order)
    found = k.current_report(spark, f"{tmp_path}/report", ["tran_ref"], "")
    assert_same_rows(k.uncaptured_authorisations(found), k.UNCAPTURED_AUTHORISATIONS_SQL, root)
    assert_same_rows(k.uncaptured_authorisations(k.captures(*tables.values())), k.UNCAPTURED_AUTHORISATIONS_SQL, root)


def test_capture_deadline(spark):
    # authorisations made up for the test; each has at most one sale
    sales = {"early": "2023-12-01", "last": "2024-01-08 00:00:00", "late": "2024-01-08 00:00:01", "none": None, "declined": None}
    auth = spark.createDataFrame([(r, " Declined" if r == "declined" else "Authorised ") for r in sales], "tran_ref string, auth_message string").select(
        "*", F.lit("2024-01-01").cast("timestamp_ntz").alias("tran_time"), F.lit(1).alias("merchant_id"), F.lit(2).alias("store_id"), F.lit("a").alias("auth_acquirer_code"))
    ledger = spark.createDataFrame([(0, r, t) for r, t in sales.items() if t] * 2 + [(11, "none", "2024-01-02"), (0, None, "2024-01-02")],
                                   "event_type_id int, external_ref string, t string").withColumn("transaction_time", F.col("t").cast("timestamp_ntz"))
    found = k.captures(auth, ledger)
    assert {r.tran_ref for r in k.uncaptured_authorisations(found).collect()} == {"late", "none"}
    assert k.uncaptured_authorisations(found, as_of="2024-01-07").count() == 0
