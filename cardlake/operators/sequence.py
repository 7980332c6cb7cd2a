"""Order-dependent logic over numbered lines, without one task per file.

Parsing printed reports needs running counts over a file's lines ("how many
page breaks came before this line"). A window partitioned by file would put a
whole file in one task. ``running_count`` instead computes the count in
blocks of lines: a window inside each block, plus per-block totals whose
prefix sums (one row per block) are joined back. Work per task is bounded by
the block size however large one file is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.joins import sized_broadcast

BLOCK_LINES = 50_000


def running_count(df: DataFrame, part: Sequence[str], order: str, flag: str, out: str,
                  inclusive: bool = True, block: int = BLOCK_LINES) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true before (or up to) each row.

    Rows are ordered by the integer column ``order`` within ``part``.
    """
    part = list(part)
    b = "_rc_block"
    x = df.withColumn(b, F.floor((F.col(order) - 1) / block)) \
          .withColumn("_rc_flag", F.coalesce(F.col(flag).cast("int"), F.lit(0)))
    frame_end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*part, b).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    x = x.withColumn("_rc_in", F.coalesce(F.sum("_rc_flag").over(in_block), F.lit(0)))
    totals = x.groupBy(*part, b).agg(F.sum("_rc_flag").alias("_rc_total"))
    before = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, b, F.coalesce(F.sum("_rc_total").over(before), F.lit(0)).alias("_rc_off"))
    x = x.join(sized_broadcast(offsets), [*part, b], "left")
    return x.withColumn(out, (F.col("_rc_in") + F.coalesce(F.col("_rc_off"), F.lit(0))).cast("long")) \
            .drop(b, "_rc_flag", "_rc_in", "_rc_off")


def running_last(df: DataFrame, part: Sequence[str], order: str, values: dict,
                 block: int = BLOCK_LINES) -> DataFrame:
    """Add, per name in ``values``, the last non-NULL value of its expression so far.

    "So far" means rows up to and including the current one, ordered by the
    integer column ``order`` within ``part``. Computed per block of rows
    plus a carry-over of each earlier block's last value, so no task holds a
    whole partition.
    """
    part = list(part)
    b = "_rl_block"
    x = df.withColumn(b, F.floor((F.col(order) - 1) / block))
    x = x.withColumns({f"_rl_v_{n}": expr for n, expr in values.items()})
    in_block = Window.partitionBy(*part, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({f"_rl_in_{n}": F.last(f"_rl_v_{n}", ignorenulls=True).over(in_block) for n in values})
    summary = x.groupBy(*part, b).agg(*[
        F.max(F.when(F.col(f"_rl_v_{n}").isNotNull(), F.struct(F.col(order).alias("o"), F.col(f"_rl_v_{n}").alias("v"))))
        .alias(f"_rl_blk_{n}") for n in values])
    before = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, b, *[
        F.last(F.col(f"_rl_blk_{n}.v"), ignorenulls=True).over(before).alias(f"_rl_pre_{n}") for n in values])
    x = x.join(sized_broadcast(carry), [*part, b], "left")
    x = x.withColumns({n: F.coalesce(F.col(f"_rl_in_{n}"), F.col(f"_rl_pre_{n}")) for n in values})
    drop = [b] + [f"_rl_{k}_{n}" for n in values for k in ("v", "in", "pre")]
    return x.drop(*drop)


def months_in_a_row(df: DataFrame, part: Sequence[str], month: str, flag: str, out: str) -> DataFrame:
    """Add ``out``: how many calendar months in a row, up to this row's, have ``flag`` true.

    ``df`` has at most one row per ``part`` and ``month`` (a date, first of month). The count
    is 0 where the flag is false or NULL; a month without a row ends a run.
    """
    number = F.year(month) * 12 + F.month(month)
    # Flagged months less their rank among the flagged are equal exactly within a run.
    rank = F.row_number().over(Window.partitionBy(*part, flag).orderBy(month))
    runs = df.withColumn("_run", F.when(F.col(flag), number - rank))
    in_run = Window.partitionBy(*part, flag, "_run").orderBy(month)
    return runs.withColumn(out, F.when(F.col(flag), F.row_number().over(in_run)).otherwise(0).cast("int")).drop("_run")
