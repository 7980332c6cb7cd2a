"""Latest-row selection without windows over unbounded groups.

A window partitioned by a key sends every row of that key to one task; when
one key is hot that task holds a third of the data. The selections here are
aggregations instead (``max_by`` over a struct), which combine partially on
the map side, so a hot key costs one small row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import sized_broadcast


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` tuple.

    Ties on the whole order tuple between different rows are resolved
    arbitrarily, so callers pass a unique tie-breaker last. Exact repeated
    rows collapse to one.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    # Keys come from the grouping itself, so the output stays partitioned by them.
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def latest_batch(df: DataFrame, period: str = "period", created: str = "created_at") -> DataFrame:
    """Keep every row of the newest batch of each period; drop NULL periods.

    The newest ``created`` per period is a small aggregate (one row per
    period), joined back to the rows: a re-upload replaces the whole period.
    """
    scoped = df.filter(F.col(period).isNotNull())
    newest = scoped.groupBy(period).agg(F.max(created).alias("_newest"))
    newest = sized_broadcast(newest)
    return scoped.join(
        newest,
        (scoped[period] == newest[period]) & (scoped[created] == newest["_newest"]),
        "left_semi",
    )


# Reference SQL (DuckDB) for the selections above, used to test them.
LATEST_POSTING_PER_TRANSACTION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY postingtime DESC, datalakeid DESC) AS rn
  FROM txn_postings) WHERE rn = 1
"""

LATEST_ADJUSTMENT_BATCH_SQL = """
SELECT a.* FROM manual_adjustments a
WHERE a.period IS NOT NULL
  AND a.created_at = (SELECT max(b.created_at) FROM manual_adjustments b WHERE b.period = a.period)
"""
