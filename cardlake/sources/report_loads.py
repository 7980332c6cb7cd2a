"""Whole ingestion jobs for network files: each file loads once into its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.dates import ts_lit
from cardlake.operators.joins import sized_broadcast
from cardlake.sources import ingest, rejects, settlement
from cardlake.sources.network_files import files_of_kind

VSS_TABLES = {"VSS-110": "vss_110", "VSS-120": "vss_120", "VSS-130": "vss_130", "VSS-140": "vss_140"}


def ingest_reject_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load reject report files not loaded before into page, error and detail tables.

    Returns one row per file loaded by this run with the rows written for it.
    """
    registry = f"{out_dir}/_loaded_files"
    todo = ingest.unloaded(files_of_kind(lines, "reject"), registry)
    todo_files = todo.select("filename").distinct()
    plines = rejects.page_lines(todo)
    tables = {"pages": rejects.pages(plines), "errors": rejects.errors(plines),
              "details": rejects.details(plines)}
    for name, df in tables.items():
        ingest.write_by_file(df, f"{out_dir}/{name}")
    counts = todo_files.checkpoint()
    for name in tables:
        written = ingest.read_table(spark, f"{out_dir}/{name}", "filename string")
        # Only this run's files: the semi-join on the partition column prunes the rest.
        mine = written.join(sized_broadcast(counts), "filename", "left_semi")
        per_file = mine.groupBy("filename").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(per_file, "filename", "left")
    ingest.register(spark, todo_files, registry)
    return counts.select("filename", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in tables])


def ingest_settlement_reports(spark: SparkSession, lines: DataFrame, out_dir: str,
                              load_time: dt.datetime | None = None) -> DataFrame:
    """Load settlement report files not loaded before into the four record tables.

    Each file is segmented once; every record row carries its file name and
    the load time. Returns one row per loaded file and report type.
    """
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    registry = f"{out_dir}/_loaded_files"
    todo = ingest.unloaded(files_of_kind(lines, "settlement"), registry)
    todo_files = todo.select("filename").distinct().checkpoint()
    for rid, df in settlement.parse_settlement(todo).items():
        ingest.write_by_file(df.withColumn("created_at", ts_lit(stamp)),
                             f"{out_dir}/{VSS_TABLES[rid]}")
    out = todo_files.withColumn("report_id", F.explode(F.array(*[F.lit(r) for r in VSS_TABLES])))
    counts = None
    for rid, table in VSS_TABLES.items():
        written = ingest.read_table(spark, f"{out_dir}/{table}", "filename string")
        mine = written.join(sized_broadcast(todo_files), "filename", "left_semi")
        per_file = mine.groupBy("filename").agg(F.count(F.lit(1)).alias("records")) \
                          .withColumn("report_id", F.lit(rid))
        counts = per_file if counts is None else counts.unionByName(per_file)
    out = out.join(counts, ["filename", "report_id"], "left")
    ingest.register(spark, todo_files, registry, stamp)
    return out.select("filename", "report_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
