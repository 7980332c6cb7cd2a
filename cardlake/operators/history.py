"""Effective-dated histories built from daily snapshots.

Snapshots are first reduced to one row per key and calendar day by an
aggregation (partial on the map side). What remains per key is bounded by the
number of days, so the ordered windows that find changes hold at most one row
per day of a key, never a raw hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.joins import OPEN_END, effective_dated_join
from cardlake.operators.windows import latest_per_key

MANAGER_COLUMNS = ("partner_manager_name", "partner_manager_name_secondary")


def _changed(col: str) -> F.Column:
    """True when the value differs from the previous kept day; NULL on either side counts."""
    prev = F.col(f"_prev_{col}")
    return F.coalesce(F.col(col) != prev, F.lit(True))


def snapshot_history(snapshots: DataFrame, key: str = "bid",
                     attributes=MANAGER_COLUMNS, null_safe: bool = False) -> DataFrame:
    """Type-2 history: one version per key from the first day and each change.

    Per key and day the latest load wins (ties to the greatest ``id``).
    ``valid_to`` is the next version's start minus a day; the last version is
    open (NULL). With ``null_safe`` two NULLs compare equal; by default a NULL
    on either side counts as a change, as the source reports do.
    """
    attributes = list(attributes)
    # One shuffle by key serves the per-day reduction and the ordered windows.
    daily = latest_per_key(
        snapshots.select(key, "loaded_at", "id", *attributes).repartition(key)
        .withColumn("_day", F.to_date("loaded_at")),
        [key, "_day"], ["loaded_at", "id"],
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    for col in attributes:
        daily = daily.withColumn(f"_prev_{col}", F.lag(col).over(by_day))
    first = F.row_number().over(by_day) == 1
    if null_safe:
        change = F.lit(False)
        for col in attributes:
            change = change | ~F.col(col).eqNullSafe(F.col(f"_prev_{col}"))
    else:
        change = F.lit(False)
        for col in attributes:
            change = change | _changed(col)
    versions = daily.withColumn("_keep", first | change).filter("_keep") \
        .select(key, *attributes, F.col("_day").alias("valid_from"))
    by_start = Window.partitionBy(key).orderBy("valid_from")
    return versions.select(
        key,
        F.row_number().over(by_start).cast("int").alias("sequence"),
        *attributes,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(by_start), 1).alias("valid_to"),
    )


def manager_history(snapshots: DataFrame) -> DataFrame:
    return snapshot_history(snapshots)


def manager_as_of_posting(postings: DataFrame, history: DataFrame) -> DataFrame:
    """Managers in force for each posting's business on its posting date."""
    facts = postings.select(
        "datalakeid", "businessid", F.to_date("postingtime").alias("posting_date"),
        F.col("businessid").cast("string").alias("_bid"),
    )
    hist = history.select("bid", "valid_from", "valid_to", *MANAGER_COLUMNS)
    joined = effective_dated_join(facts, hist, facts["_bid"], "bid", facts["posting_date"],
                                  open_end=OPEN_END)
    return joined.select("datalakeid", "businessid", "posting_date", *MANAGER_COLUMNS)


def merge_history(legacy: DataFrame, derived: DataFrame, column: str,
                  key: str = "bid") -> DataFrame:
    """Merge legacy and derived intervals of one attribute into one sequence.

    Both inputs have ``(key, column, valid_from, valid_to)``. Their distinct
    union is ordered by start and end (open ends last); an open end closes
    the day before the next start. Equal neighbours are kept apart.
    """
    cols = [key, column, "valid_from", "valid_to"]
    union = legacy.select(*cols).unionByName(derived.select(*cols)).distinct()
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_last(),
                                        F.col("valid_to").asc_nulls_last())
    return union.select(
        key,
        F.row_number().over(w).cast("int").alias("sequence"),
        column,
        "valid_from",
        F.coalesce(F.col("valid_to"), F.date_sub(F.lead("valid_from").over(w), 1)).alias("valid_to"),
    )


# Reference SQL (DuckDB) for the manager history, used to test it.
MANAGER_HISTORY_SQL = """
WITH daily AS (
  SELECT * FROM (
    SELECT bid, CAST(loaded_at AS DATE) AS d, partner_manager_name AS p, partner_manager_name_secondary AS s,
           row_number() OVER (PARTITION BY bid, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, id DESC) AS rn
    FROM manager_snapshots) WHERE rn = 1),
flagged AS (
  SELECT *, lag(p) OVER w AS pp, lag(s) OVER w AS ps, row_number() OVER w AS k
  FROM daily WINDOW w AS (PARTITION BY bid ORDER BY d)),
versions AS (
  SELECT bid, p, s, d FROM flagged
  WHERE k = 1 OR coalesce(p <> pp, true) OR coalesce(s <> ps, true))
SELECT bid, CAST(row_number() OVER (PARTITION BY bid ORDER BY d) AS INTEGER) AS sequence,
       p AS partner_manager_name, s AS partner_manager_name_secondary, d AS valid_from,
       CAST(lead(d) OVER (PARTITION BY bid ORDER BY d) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM versions
"""

MANAGER_AS_OF_POSTING_SQL = """
WITH h AS (""" + MANAGER_HISTORY_SQL + """)
SELECT p.datalakeid, p.businessid, CAST(p.postingtime AS DATE) AS posting_date,
       h.partner_manager_name, h.partner_manager_name_secondary
FROM txn_postings p
LEFT JOIN h ON h.bid = CAST(p.businessid AS VARCHAR)
 AND CAST(p.postingtime AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '2099-12-31')
"""
