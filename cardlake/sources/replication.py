"""Replicating operational tables into the lake, in full or incrementally.

Incremental loads replace a key range ``[from, to]``: the target is stored
partitioned by a coarse bucket of the range key (a day, or an id chunk).
Writes use a rebalance hint so adaptive execution sizes the files: a hot day
is split over several tasks and small buckets are coalesced.
Only buckets the range touches are rewritten. Their new content (target rows
outside the range plus source rows inside it) is staged under the job's work
folder first and then swapped in with dynamic partition overwrite, so the
target is never read and overwritten in the same step. A bucket that the
source has emptied is overwritten by itself with a file without rows; other
buckets stay as they are. If a run ends between these writes, the same range
loaded again finishes the work. The bounds are two small aggregates; the
reads push the range filter into the scan.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.dates import ts_lit
from cardlake.operators.joins import sized_broadcast
from cardlake.session import new_work_dir
from cardlake.sources.ingest import path_exists

log = logging.getLogger(__name__)

PARTITION = "load_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def extract_table(df: DataFrame) -> DataFrame:
    """Normalise an extracted table: lower-case names, integral integers, 0/1 flags.

    Integer columns stay integer types (a NULL never turns them into
    fractions), booleans become 0/1 integers, timestamps keep microseconds
    and text is passed through untouched.
    """
    out = lower_case_names(df)
    cols = []
    for name, dtype in out.dtypes:
        if dtype == "boolean":
            cols.append(F.col(name).cast("int").alias(name))
        else:
            cols.append(F.col(name))
    return out.select(*cols)


def extract_to(df: DataFrame, path: str) -> bool:
    """Write the normalised extract; an empty result writes nothing. Returns whether it wrote."""
    out = extract_table(df)
    if out.isEmpty():
        return False
    out.write.mode("overwrite").parquet(path)
    return True


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop(PARTITION)


def full_refresh(source: DataFrame, target_path: str) -> int:
    """Replace the target with the source; an empty source leaves the target as it was.

    Logs and returns the source row count, taken before loading.
    """
    out = lower_case_names(source)
    count = out.count()
    log.info("full refresh of %s: %d source rows", target_path, count)
    if count == 0:
        return 0
    out.write.mode("overwrite").parquet(target_path)
    return count


def _replace_range(source: DataFrame, target_path: str, in_range: Column,
                   bucket: Callable[[DataFrame], Column]) -> None:
    """Rewrite the target buckets touched by ``in_range`` (see module docstring)."""
    spark = source.sparkSession
    incoming = source.filter(in_range).withColumn(PARTITION, bucket(source))
    if not path_exists(spark, target_path):
        incoming.hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(target_path)
        return
    target = spark.read.parquet(target_path)
    touched_old = target.filter(in_range).select(PARTITION)
    touched = incoming.select(PARTITION).unionByName(touched_old).distinct()
    kept = target.join(sized_broadcast(touched), PARTITION, "left_semi").filter(~in_range)
    staged_path = new_work_dir(spark, "replication_stage")
    fresh = incoming.unionByName(kept.select(*incoming.columns)).withColumn(PARTITION, F.col(PARTITION).cast("string"))
    fresh.hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(staged_path)

    def staged() -> DataFrame:
        return spark.read.schema(fresh.schema).parquet(staged_path)

    # the emptied buckets come last: until then they tell a repeated run that the range is not done
    old_buckets = touched_old.select(F.col(PARTITION).cast("string")).distinct()
    emptied = old_buckets.join(staged().select(PARTITION).distinct(), PARTITION, "left_anti").collect()
    staged().write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(PARTITION).parquet(target_path)
    no_rows = spark.createDataFrame([], fresh.drop(PARTITION).schema)
    for (bucket_name,) in emptied:
        no_rows.write.mode("overwrite").parquet(f"{target_path}/{PARTITION}={bucket_name or NULL_PARTITION}")


def _max_of(df: DataFrame | None, expr: Column):
    if df is None:
        return None
    return df.agg(F.max(expr)).first()[0]


def incremental_by_date(source: DataFrame, target_path: str, date_column: str,
                        date_from=None, date_to=None) -> DataFrame:
    """Reload whole days from the target's latest day to the source's, inclusive.

    An empty or missing target loads the whole source. Returns the target
    as of this load (a later load rewrites its files; read it again then).
    """
    spark = source.sparkSession
    day = F.to_date(F.col(date_column))
    target = read_target(spark, target_path)
    lo = date_from if date_from is not None else _max_of(target, day)
    hi = date_to if date_to is not None else _max_of(source, day)
    if lo is None:
        in_range = F.lit(True) if date_to is None else (day <= F.lit(date_to))
    else:
        in_range = (day >= F.lit(lo)) & (day <= F.lit(hi)) if hi is not None else F.lit(False)
    _replace_range(source, target_path, in_range, lambda df: F.date_format(day, "yyyy-MM-dd"))
    return read_target(spark, target_path)


def incremental_by_timestamp(source: DataFrame, target_path: str, ts_column: str,
                             ts_from=None, ts_to=None) -> DataFrame:
    """Reload rows changed from the target's latest change (floored to the hour) on.

    Rows on the boundary hour are replaced, so they appear once per source copy.
    """
    spark = source.sparkSession
    ts = F.col(ts_column)
    target = read_target(spark, target_path)
    lo = ts_from if ts_from is not None else _max_of(target, ts)
    if ts_from is None and lo is not None:
        lo = lo.replace(minute=0, second=0, microsecond=0)  # truncated here, so no time zone plays a part
    hi = ts_to if ts_to is not None else _max_of(source, ts)
    if lo is None:
        in_range = F.lit(True) if ts_to is None else (ts <= ts_lit(ts_to))
    elif hi is None:
        in_range = F.lit(False)
    else:
        in_range = (ts >= ts_lit(lo)) & (ts <= ts_lit(hi))
    _replace_range(source, target_path, in_range, lambda df: F.date_format(ts, "yyyy-MM-dd"))
    return read_target(spark, target_path)


def incremental_by_id(source: DataFrame, target_path: str, id_column: str,
                      id_from=None, id_to=None, batch_size: int = 10000) -> DataFrame:
    """Reload ids from the target's greatest id to the source's, inclusive.

    An empty target receives only the last ``batch_size`` ids of the source.
    The id equal to the upper bound is always loaded.
    """
    spark = source.sparkSession
    key = F.col(id_column)
    target = read_target(spark, target_path)
    hi = id_to if id_to is not None else _max_of(source, key)
    lo = id_from if id_from is not None else _max_of(target, key)
    if hi is None:
        in_range = F.lit(False)
    elif lo is None:
        in_range = (key > F.lit(hi - batch_size)) & (key <= F.lit(hi))
    else:
        in_range = (key >= F.lit(lo)) & (key <= F.lit(hi))
    _replace_range(source, target_path, in_range, lambda df: F.floor(key / F.lit(batch_size)))
    return read_target(spark, target_path)


def range_backfill(source: DataFrame, out_path: str, id_column: str | None = None,
                   ts_column: str | None = None, batch_size: int = 10000) -> DataFrame:
    """Export a whole table as numbered chunks, one headed CSV per non-empty chunk.

    Exactly one of ``id_column`` (chunks of ``batch_size`` ids from the
    smallest) or ``ts_column`` (half-open hours from the earliest) is allowed.
    Returns the rows with their ``chunk_number``.
    """
    if (id_column is None) == (ts_column is None):
        raise ValueError("give exactly one of id_column or ts_column")
    if id_column is not None:
        lo = source.agg(F.min(id_column)).first()[0]
        chunk = F.floor((F.col(id_column) - F.lit(lo)) / F.lit(batch_size)) + 1
    else:
        # both ends in seconds by the session's own zone, so that no other zone plays a part
        hour = F.date_trunc("hour", F.col(ts_column)).cast("timestamp")
        first = source.agg(F.min(F.unix_seconds(hour))).first()[0]
        chunk = F.floor((F.unix_seconds(F.col(ts_column).cast("timestamp")) - F.lit(first)) / F.lit(3600)) + 1
    rows = source.select(chunk.cast("bigint").alias("chunk_number"), *source.columns)
    rows.repartition("chunk_number").write.mode("overwrite").partitionBy("chunk_number") \
        .option("header", True).csv(out_path)
    return rows


def snapshot_append(source: DataFrame, table_path: str, run_time: dt.datetime,
                    file_name: str) -> DataFrame:
    """Append today's full copy of a dimension stamped with load time and file name.

    The table is partitioned by load date. A run whose ``run_time`` is
    already present appends nothing. Returns the rows appended by this run.
    """
    spark = source.sparkSession
    stamp = ts_lit(run_time)
    rows = source.withColumns({"loaded_at": stamp, "filename": F.lit(file_name)})
    this_run = (F.col("load_date") == F.to_date(stamp)) & (F.col("loaded_at") == stamp)
    if path_exists(spark, table_path):
        if not spark.read.parquet(table_path).filter(this_run).isEmpty():
            return rows.filter(F.lit(False))
    rows.withColumn("load_date", F.to_date(stamp)).write.mode("append") \
        .partitionBy("load_date").parquet(table_path)
    return spark.read.parquet(table_path).filter(this_run).select(*rows.columns)


def log_source_count(source: DataFrame, table_name: str, log_path: str, at: dt.datetime) -> None:
    """Append the source's row count to the count log, as each load does before it runs."""
    spark = source.sparkSession
    count = source.count()
    spark.createDataFrame([(table_name, count, at)], "table_name string, record_count bigint, created_at timestamp_ntz") \
         .write.mode("append").parquet(log_path)


def replication_counts(source: DataFrame, target: DataFrame, table_name: str, strategy: str,
                       column: str | None = None, as_of=None, days: int = 364,
                       count_log: DataFrame | None = None, sample_days: int = 14) -> DataFrame:
    """Source and target row counts of one replicated table.

    Full loads compare every row. Date and timestamp loads compare the last
    ``days`` days before ``as_of`` on their column. Id loads cannot filter
    by time, so the id range of those days is estimated from the daily
    growth between the two latest logged source counts ``sample_days``
    apart (growth per day = count difference / elapsed days).
    """
    spark = source.sparkSession
    end = as_of or dt.date.today()
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    start = end - dt.timedelta(days=days)
    lo = ts_lit(dt.datetime.combine(start, dt.time()))
    hi = ts_lit(dt.datetime.combine(end, dt.time()))
    if strategy == "full":
        src, tgt = source, target
    elif strategy in ("date", "timestamp"):
        src = source.filter((F.col(column) >= lo) & (F.col(column) < hi))
        tgt = target.filter((F.col(column) >= lo) & (F.col(column) < hi))
    elif strategy == "id":
        growth = 0.0
        if count_log is not None:
            mine = count_log.filter(F.col("table_name") == table_name)
            last = mine.agg(F.max_by(F.struct("record_count", "created_at"), "created_at").alias("l")).first()["l"]
            if last is not None:
                earlier = mine.filter(F.col("created_at") <= F.lit(last["created_at"] - dt.timedelta(days=sample_days))) \
                              .agg(F.max_by(F.struct("record_count", "created_at"), "created_at").alias("e")).first()["e"]
                if earlier is not None:
                    secs = (last["created_at"] - earlier["created_at"]).total_seconds()
                    growth = (last["record_count"] - earlier["record_count"]) / (secs / 86400.0)
        top = source.agg(F.max(column)).first()[0] or 0
        floor_id = int(top - growth * days)
        src = source.filter(F.col(column) > floor_id)
        tgt = target.filter(F.col(column) > floor_id)
    else:
        raise ValueError(f"unknown strategy {strategy}")
    s = src.select(F.lit(1).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("source_count"))
    t = tgt.select(F.lit(1).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("target_count"))
    window_days = None if strategy == "full" else days
    base = spark.range(1).select(F.lit(1).alias("_k"))
    return base.join(s, "_k", "left").join(t, "_k", "left").select(
        F.lit(table_name).alias("table_name"), F.lit(strategy).alias("strategy"),
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("target_count", F.lit(0)).cast("bigint").alias("target_count"),
        F.lit(window_days).cast("int").alias("days"),
        F.lit(end).alias("as_of"))


def completeness_report(count_log: DataFrame, latest_counts: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Per replicated table: last logged source count, live target count and variances.

    ``latest_counts`` holds the windowed comparison from ``replication_counts``;
    names lose a 'deprecated_' prefix. Variance is target minus source.
    """
    spark = count_log.sparkSession
    last = count_log.groupBy(F.regexp_replace("table_name", "^deprecated_", "").alias("table_name")).agg(
        F.max_by("record_count", "created_at").alias("logged_source_count"),
        F.max("created_at").alias("logged_at"))
    live = None
    for name, df in targets.items():
        part = df.agg(F.count(F.lit(1)).alias("target_count")).select(
            F.lit(name).alias("table_name"), "target_count")
        live = part if live is None else live.unionByName(part)
    if live is None:
        live = spark.createDataFrame([], "table_name string, target_count bigint")
    windowed = latest_counts.select(
        F.regexp_replace("table_name", "^deprecated_", "").alias("table_name"),
        F.col("source_count").alias("window_source_count"), F.col("target_count").alias("window_target_count"),
        F.col("days").alias("window_days"))
    out = live.join(last, "table_name", "full").join(windowed, "table_name", "left")
    return out.select(
        "table_name", "logged_source_count", "logged_at", "target_count",
        (F.col("target_count") - F.col("logged_source_count")).alias("variance"),
        "window_source_count", "window_target_count", "window_days",
        (F.col("window_target_count") - F.col("window_source_count")).alias("window_variance"))


# Reference SQL (DuckDB): an extract and a staging view pass rows through unchanged.
EXTRACT_TABLE_SQL = "SELECT * FROM ledger_events"
STAGING_VIEWS_SQL = "SELECT * FROM txn_postings"


def read_operational_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                           partition_column: str | None = None, lower_bound: int | None = None,
                           upper_bound: int | None = None, num_partitions: int = 8,
                           predicates: list[str] | None = None) -> DataFrame:
    """Read a table or query of an operational database and normalise it for the lake.

    Reads in parallel either by a numeric ``partition_column`` split into
    ``num_partitions`` ranges (bounds only split the read; filter to select
    rows) or by explicit ``predicates`` such as hourly ranges. Timestamps
    arrive without a zone and keep their fractional seconds.
    """
    opts = {"preferTimestampNTZ": "true", **(properties or {})}
    reader = spark.read.options(**opts)
    if predicates:
        df = reader.jdbc(url, table, predicates=predicates)
    elif partition_column is not None:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, table)
    return extract_table(df)
