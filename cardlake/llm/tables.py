"""Tables between the steps of a job, and fixed-size tables of hashed counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import new_work_dir

PRESENCE_BITS = 26
_BITMAP_BITS = 15  # Spark's bitmaps have 2**15 bits
BATCH_BYTES = 4 << 20
_PART = 1 << 16
_temporary: list[list[str]] = []


def bound_batches(spark: SparkSession) -> None:
    """Let no Arrow batch sent to Python hold more than a few megabytes, unless the session sets its own bound.

    Texts differ so much in length that a number of rows doesn't bound a task's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting) == "67108864b":  # Spark's default
        spark.conf.set(setting, str(BATCH_BYTES))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    return _written(df, purpose, _temporary[-1:])


def _written(df: DataFrame, purpose: str, blocks: list[list[str]]) -> DataFrame:
    bound_batches(df.sparkSession)
    path = new_work_dir(df.sparkSession, purpose)
    for block in blocks:
        block.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that `stored` writes inside when the block ends.

    The block gets a function like `stored` for the table that it passes on.
    """
    outer = _temporary[-1:]
    _temporary.append([])
    try:
        yield lambda df, purpose: _written(df, purpose, outer)
    finally:
        for name in _temporary.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def hashed_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log2_size: int) -> np.ndarray:
    """How many 64-bit hashes fall in each of 2**log2_size equal ranges.

    `hashes` takes a batch of rows and gives arrays of unsigned 64-bit integers. Each
    task sends one vector whatever its number of rows, and the driver gets one
    table of the given size, so neither grows with the data.
    """
    bound_batches(rows.sparkSession)
    size = 1 << log2_size
    part = min(size, _PART)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            for own in hashes(batch):
                at = (own >> np.uint64(64 - log2_size)).astype(np.int64)
                total += np.bincount(at, minlength=size).astype(np.uint32)
        for start in range(0, size, part):
            if total[start : start + part].any():
                yield pa.record_batch([pa.array([start], pa.int64()), pa.array([total[start : start + part].tobytes()])], ["start", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals.setdefault(start, np.zeros(part, np.uint64))
                totals[start] += np.frombuffer(counts.as_buffer(), np.uint32)
        for start, counts in totals.items():
            yield pa.record_batch([pa.array([start], pa.int64()), pa.array([counts.tobytes()])], ["start", "counts"])

    schema = "start long, counts binary"
    out = np.zeros(size, dtype=np.uint64)
    summed = rows.mapInArrow(count, schema).repartition(F.col("start")).mapInArrow(add, schema)
    # one job for all parts; a local iterator would start one for each shuffle partition
    for row in summed.collect():
        out[row.start : row.start + part] = np.frombuffer(row.counts, np.uint64)
    return out


def presence(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells which unsigned 64-bit hashes may occur in column h of `keys`.

    One bit for each of 2**PRESENCE_BITS ranges marks the keys, in 8 MB whatever
    their number; when they are very many it lets more hashes through, never fewer.
    """
    cell = F.shiftrightunsigned("h", 64 - PRESENCE_BITS)
    bitmaps = keys.filter("h is not null").groupBy(F.shiftright(cell, _BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(cell.bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))).alias("bits"))
    table = np.zeros((1 << PRESENCE_BITS - _BITMAP_BITS, 1 << _BITMAP_BITS - 3), dtype=np.uint8)
    for row in bitmaps.collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    marks = keys.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def found(hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(64 - PRESENCE_BITS)).astype(np.int64)
        return (marks.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return found


def present(docs: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of docs whose column h, a 64-bit hash, may occur in `keys` (or, with keep=False, surely doesn't)."""
    found = presence(keys)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(found(batch.column("h").to_numpy().view(np.uint64)) == keep))

    return docs.mapInArrow(chosen, docs.schema)
