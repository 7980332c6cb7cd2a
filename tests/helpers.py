"""Shared helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "txn_postings", "ledger_events", "account_groups", "merchants", "stores",
    "terminals", "fx_rates", "manager_snapshots", "manual_adjustments",
    "auth_details", "dispute_reasons", "network_file_lines",
    "transaction_charges", "business_list", "card_codes", "return_form_lines",
)


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _dates_as_dates(frame: pd.DataFrame, date_cols: list[str]) -> pd.DataFrame:
    frame = frame.copy()
    for c in date_cols:
        frame[c] = [None if (x is None or x is pd.NaT or (isinstance(x, float) and math.isnan(x)))
                    else pd.Timestamp(x).date() for x in frame[c].astype(object)]
    return frame


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got, want = _dates_as_dates(got, date_cols), _dates_as_dates(want, date_cols)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g = rows_of(got, cols) if not ordered else [tuple(_norm(x) for x in r) for r in got[cols].astype(object).itertuples(index=False, name=None)]
    w = rows_of(want, cols) if not ordered else [tuple(_norm(x) for x in r) for r in want[cols].astype(object).itertuples(index=False, name=None)]
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} duckdb {len(w)}\nonly spark: {only_g}\nonly duckdb: {only_w}"
        )
    return len(g)
