"""Data-quality checks returning failures or counts as DataFrames.

Checks on the same table share one scan: every not-null or rule check of a
table becomes one ``count_if`` in a single aggregation, and the results are
stacked into rows. Nothing is collected; the summary is itself a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections import OrderedDict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.codes import EVENT_TYPES, FEE_CODE_REFUND, FEE_CODE_SALE
from cardlake.functions.dates import as_date, ts_lit

DEFAULT_NOT_NULL = (
    ("txn_postings", "datalakeid"), ("txn_postings", "transactionid"), ("txn_postings", "businessid"),
    ("txn_postings", "postingtime"), ("txn_postings", "transactionstatus"), ("txn_postings", "arn"),
    ("ledger_events", "transaction_id"), ("ledger_events", "txn_first_id"),
    ("ledger_events", "event_type_id"), ("ledger_events", "external_ref"),
)

DEFAULT_UNIQUE = (
    ("txn_postings", ("datalakeid",)), ("ledger_events", ("transaction_id",)),
    ("auth_details", ("tran_ref",)), ("merchants", ("merchant_id",)),
    ("fx_rates", ("rate_date", "from_currency", "to_currency")),
)


# Rule name -> (table, predicate that marks a failing row). NULL passes: a
# predicate that is NULL for a row does not count it.
DEFAULT_RULES: dict[str, tuple[str, Callable[[], Column]]] = OrderedDict([
    ("fee_values", ("clearing_records", lambda: ~F.col("fee_processing_code").isin(FEE_CODE_SALE, FEE_CODE_REFUND))),
    ("class_range", ("txn_postings", lambda: ~F.col("transactionclass").between(1, 7))),
    ("event_values", ("ledger_events", lambda: ~F.col("event_type_id").isin(*EVENT_TYPES))),
    ("positive_rate", ("fx_rates", lambda: F.col("rate") <= 0)),
])


def _stack(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_not_null(tables: Mapping[str, DataFrame],
                   checks: Sequence[tuple[str, str]] = DEFAULT_NOT_NULL) -> DataFrame:
    """Rows with a NULL in each declared not-null column (zero counts included)."""
    by_table: dict[str, list[str]] = OrderedDict()
    for table, column in checks:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
        entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                            F.col(f"c{i}").alias("null_rows")) for i, c in enumerate(columns)]
        parts.append(agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    return _stack(parts)


def _as_text(col: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def check_unique(tables: Mapping[str, DataFrame],
                 checks: Sequence[tuple[str, Sequence[str]]] = DEFAULT_UNIQUE) -> DataFrame:
    """Key values occurring more than once; rows with a NULL key column are ignored."""
    parts = []
    for table, keys in checks:
        df = tables[table]
        types = dict(df.dtypes)
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        key_text = F.concat_ws("|", *[_as_text(F.col(k), types[k]) for k in keys])
        name = f"{table}.{','.join(keys)}"
        parts.append(
            df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(name).alias("check_name"), key_text.alias("key_value"), "occurrences")
        )
    return _stack(parts)


def check_rule(tables: Mapping[str, DataFrame],
               rules: Mapping[str, tuple[str, Callable[[], Column]]] = DEFAULT_RULES) -> DataFrame:
    """Rows breaking each accepted-value, range or expression rule; NULL passes."""
    by_table: dict[str, list[tuple[str, Callable[[], Column]]]] = OrderedDict()
    for name, (table, pred) in rules.items():
        by_table.setdefault(table, []).append((name, pred))
    parts = []
    for table, items in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.coalesce(p(), F.lit(False))).alias(f"c{i}")
                                  for i, (_, p) in enumerate(items)])
        entries = [F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("failing_rows"))
                   for i, (n, _) in enumerate(items)]
        parts.append(agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    return _stack(parts)


def check_missing_days(df: DataFrame, column: str = "postingtime", days: int = 7,
                       as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Dates among the ``days`` before ``as_of`` with no row at all."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    start_ts = ts_lit(dt.datetime.combine(start, dt.time()))
    end_ts = ts_lit(dt.datetime.combine(end, dt.time()))
    present = df.filter((F.col(column) >= start_ts) & (F.col(column) < end_ts)) \
                .select(F.to_date(column).alias("missing_date")).distinct()
    calendar = df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("missing_date"))
    return calendar.join(present, "missing_date", "left_anti")


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in only one of two versions, flagged 'a' or 'b'.

    One tagged union and one aggregation over all columns (NULL equals NULL
    in grouping): a row is one-sided when all its copies carry the same tag.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit("a").alias("_side")).unionByName(
        b.select(*cols, F.lit("b").alias("_side")))
    grouped = tagged.groupBy(*cols).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    return grouped.filter(F.col("_lo") == F.col("_hi")).select(*cols, F.col("_lo").alias("side"))


def quality_summary(tables: Mapping[str, DataFrame],
                    not_null: Sequence[tuple[str, str]] = DEFAULT_NOT_NULL,
                    unique: Sequence[tuple[str, Sequence[str]]] = DEFAULT_UNIQUE,
                    rules: Mapping[str, tuple[str, Callable[[], Column]]] = DEFAULT_RULES,
                    missing_days: tuple[str, str, int, dt.date] = ("txn_postings", "postingtime", 7,
                                                                   dt.date(2025, 1, 1))) -> DataFrame:
    """One pass/fail row per check instance and one for the whole run.

    Failures are NULL rows, repeated key values, failing rows or missing days.
    """
    nn = check_not_null(tables, not_null).select(
        F.lit("not_null").alias("check_kind"),
        F.concat_ws(".", "table_name", "column_name").alias("check_name"),
        F.col("null_rows").alias("failures"))
    names = [f"{t}.{','.join(k)}" for t, k in unique]
    configured = tables[next(iter(tables))].sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("check_name"))
    repeats = check_unique(tables, unique).groupBy("check_name").agg(F.count(F.lit(1)).alias("repeats"))
    uq = configured.join(repeats, "check_name", "left").select(
        F.lit("unique").alias("check_kind"), "check_name",
        F.coalesce(F.col("repeats"), F.lit(0)).alias("failures"))
    rl = check_rule(tables, rules).select(F.lit("rule").alias("check_kind"), "check_name",
                                          F.col("failing_rows").alias("failures"))
    table, column, days, as_of = missing_days
    md = check_missing_days(tables[table], column, days, as_of).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("missing_days").alias("check_kind"), F.lit(f"{table}.{column}").alias("check_name"),
                "failures")
    return summarise(nn.unionByName(uq).unionByName(rl).unionByName(md))


def summarise(checks: DataFrame) -> DataFrame:
    """Add ``passed`` per check and the overall 'all'/'run' row."""
    per = checks.withColumn("failures", F.col("failures").cast("bigint")) \
                .withColumn("passed", F.col("failures") == 0)
    total = per.agg(F.sum("failures").cast("bigint").alias("failures"),
                    F.bool_and("passed").alias("passed")) \
               .select(F.lit("all").alias("check_kind"), F.lit("run").alias("check_name"),
                       F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"),
                       F.coalesce("passed", F.lit(True)).alias("passed"))
    return per.select("check_kind", "check_name", "failures", "passed").unionByName(total)


# Reference SQL (DuckDB) for the default checks, used to test them.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in DEFAULT_NOT_NULL)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{','.join(k)}' AS check_name, concat_ws('|', "
    + ", ".join(f"CAST({c} AS VARCHAR)" for c in k)
    + f") AS key_value, count(*) AS occurrences FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in k)
    + f" GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in DEFAULT_UNIQUE)

CHECK_MISSING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS missing_date
FROM range(DATE '2024-12-25', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(postingtime AS DATE) FROM txn_postings)
"""


def _check_rule_sql() -> str:
    from cardlake.sources.network_files import CLEARING_RECORDS_SQL
    events = ", ".join(str(e) for e in EVENT_TYPES)
    return f"""
SELECT 'fee_values' AS check_name, count(*) FILTER (WHERE fee_processing_code NOT IN ('19', '29')) AS failing_rows
FROM ({CLEARING_RECORDS_SQL})
UNION ALL
SELECT 'class_range', count(*) FILTER (WHERE transactionclass NOT BETWEEN 1 AND 7) FROM txn_postings
UNION ALL
SELECT 'event_values', count(*) FILTER (WHERE event_type_id NOT IN ({events})) FROM ledger_events
UNION ALL
SELECT 'positive_rate', count(*) FILTER (WHERE rate <= 0) FROM fx_rates
"""


CHECK_RULE_SQL = _check_rule_sql()
