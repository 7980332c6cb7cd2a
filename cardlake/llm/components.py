"""Connected components of a distributed list of links.

Every task first joins up the links that it holds, which leaves one link per node
and part. If one task held them all, that is the answer. Otherwise large-star and
small-star steps alternate: each reattaches the neighbours of a node to the
smallest node among them, until every component is a star. Only joins and minimum
aggregates run, so neither a component nor a node's neighbours are ever gathered in
one place, and no task holds more links than LINKS_PER_TASK.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import stored

LINKS_PER_TASK = 500_000


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    return tuple(row)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of this task as one link from each node to the smallest that it reaches here."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    links = pa.Table.from_batches(parts)
    nodes = pa.concat_arrays([c for name in ("a", "b") for c in links.column(name).chunks]).unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(links.column(name), nodes).to_numpy() for name in ("a", "b"))
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        for end in (a, b):
            np.minimum.at(after, end, low)
            np.minimum.at(after, least[end], low)
        after = after[after]
        if (after == least).all():
            break
        least = after
    child = np.flatnonzero(least != np.arange(len(nodes)))
    for start in range(0, len(child), 100_000):
        own = child[start : start + 100_000]
        yield pa.record_batch([nodes.take(pa.array(own)), nodes.take(pa.array(least[own]))], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node.

    links: columns a and b of one orderable type; null ends, links of a node to
    itself and repeated links change nothing. Returns one row per node that has a
    link to another node: node, component (the smallest node reachable from it).
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links = stored(links, "components")
    tasks = -(-links.count() // LINKS_PER_TASK)
    dealt = links.coalesce(1) if tasks < 2 else links.repartition(tasks)
    links = stored(dealt.mapInArrow(_stars, links.schema), "components")
    before = _state(links) if tasks > 1 else None
    while tasks > 1:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        links = stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
