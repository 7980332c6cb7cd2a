"""Access to the lake's tables by name.

Every table is a Parquet dataset under a root folder, ``<root>/<name>.parquet``.
Facts that the source system may deliver twice are de-duplicated on their
posting key here, once, so reports never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "txn_postings", "ledger_events", "account_groups", "merchants", "stores",
    "terminals", "fx_rates", "manager_snapshots", "manual_adjustments",
    "auth_details", "dispute_reasons", "network_file_lines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def distinct_postings(postings: DataFrame) -> DataFrame:
    """One row per ``datalakeid``: repeated deliveries of a posting are copies.

    Rows equal in ``datalakeid`` are whole-row copies, so a plain ``distinct``
    over any projection that keeps ``datalakeid`` removes exactly the
    repeats. It plans as a hash aggregation with map-side combining (a
    ``dropDuplicates`` on the key would sort every column instead); callers
    project the columns they need and filter first, so the shuffle carries
    only those.
    """
    if "datalakeid" not in postings.columns:
        raise ValueError("distinct_postings needs the datalakeid column")
    return postings.distinct()


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """One row per ledger ``transaction_id``: repeated rows are whole-row copies."""
    if "transaction_id" not in ledger.columns:
        raise ValueError("distinct_ledger needs the transaction_id column")
    return ledger.distinct()
