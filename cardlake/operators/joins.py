"""Join building blocks.

Dimension tables grow with the business, so nothing here broadcasts blindly:
``sized_broadcast`` hints a broadcast only when the optimizer's size estimate
of the side is under a bound, and otherwise leaves the choice to the planner
and to adaptive execution, which re-plans from real shuffle sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the estimated size of a side that may be broadcast; a
# cluster can change it with the session setting named below.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_SETTING = "cardlake.broadcastLimitBytes"

OPEN_END = dt.date(2099, 12, 31)
HISTORY_COPIES = 32


def estimated_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame in bytes, if known."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def sized_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is known and under ``limit``.

    Without an explicit ``limit`` the session setting
    ``cardlake.broadcastLimitBytes`` applies, else ``BROADCAST_LIMIT_BYTES``.
    """
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether the estimated size of ``df`` is known and under the bound of ``sized_broadcast``."""
    if limit is None:
        limit = int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)))
    size = estimated_size(df)
    return size is not None and size <= limit


def effective_dated_join(fact: DataFrame, history: DataFrame, fact_key: Column,
                         history_key: str, fact_date: Column, start: str = "valid_from",
                         end: str = "valid_to", open_end: dt.date = OPEN_END,
                         how: str = "left") -> DataFrame:
    """Join each fact row to the history rows in force on its date.

    The key equality makes this a hash or sort-merge join; the inclusive date
    range is a residual condition, so no nested-loop join is planned. An open
    end (NULL) means ``open_end``; overlapping intervals multiply rows.

    A history of checked size is broadcast. A larger one is copied
    ``HISTORY_COPIES`` times and each fact date meets one of the copies, so
    that the facts of a hot key are spread over as many tasks.
    """
    copy_of_date = F.lit(True)
    if fits_broadcast(history):
        history = F.broadcast(history)
    else:
        history = history.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_COPIES - 1))))
        copy_of_date = F.pmod(F.xxhash64(fact_date), F.lit(HISTORY_COPIES)).cast("int") == history["_copy"]
    cond = (
        copy_of_date
        & (fact_key == history[history_key])
        & (fact_date >= history[start])
        & (fact_date <= F.coalesce(history[end], F.lit(open_end)))
    )
    return fact.join(history, cond, how).drop("_copy")


def either_key_join(left: DataFrame, left_key: str, right: DataFrame,
                    right_keys: list[str]) -> DataFrame:
    """Equi-join ``left_key`` against any of ``right_keys`` without an OR join.

    Each right row is emitted once per distinct key value it offers, so the
    join stays a shuffled equi-join instead of a broadcast nested loop.
    """
    keyed = right.withColumn(
        "_either_key", F.explode(F.array_distinct(F.array(*[F.col(k) for k in right_keys])))
    ).filter(F.col("_either_key").isNotNull())
    return left.join(keyed, left[left_key] == keyed["_either_key"], "inner").drop("_either_key")


def membership(rows: DataFrame, key: str, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join (keep) or anti-join (drop) ``rows`` by a set of key values.

    The key set is de-duplicated first; its partial aggregation shrinks the
    shuffle to one row per key per task.
    """
    key_set = keys.toDF("_member_key").filter(F.col("_member_key").isNotNull()).distinct()
    how = "left_semi" if keep else "left_anti"
    return rows.join(key_set, rows[key] == key_set["_member_key"], how)


def lookup_enrich(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column,
                  how: str = "left") -> DataFrame:
    """Attach dimension columns by a computed key (e.g. a normalised text key).

    The dimension side is broadcast only when its estimated size is under
    the bound; several dimension rows for one key multiply the fact row, as
    a plain join does.
    """
    keyed = dim.withColumn("_lookup_key", dim_key)
    keyed = sized_broadcast(keyed)
    return fact.withColumn("_fact_key", fact_key).join(
        keyed, F.col("_fact_key") == keyed["_lookup_key"], how).drop("_fact_key", "_lookup_key")
