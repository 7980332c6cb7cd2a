"""Documents that share most of their word n-grams, found by prefix filtering.

A document is the set of its distinct word n-grams. Two documents link when
their Jaccard similarity reaches a threshold; linked documents form components.

1. Count n-grams in a fixed-size table of hash ranges. It orders n-grams from
   rare to frequent, alike in every document.
2. Documents with the same set become one node, so exact copies cost nothing more.
3. Two sets that reach the threshold share one of their first, rarest n-grams.
   Nodes meet on these prefix n-grams. Length, position and a suffix filter (a
   lower bound of the sets' difference from 512 parity bits) leave few pairs.
4. Each node is first compared with its nearest earlier neighbour per n-gram.
   That joins most of a group of near copies with one pair per member. Then only
   pairs between different components are left, and all of those are compared. Only the
   rows that have such a pair get 2048 parity bits: 512 let pass most pairs just
   below the threshold, whose number grows with the square of a group's size.
5. A longer filter, with a parity bit or more per n-gram of the set, drops nearly all
   pairs that fall short. The others are verified once, on the whole sets.

An n-gram with very many nodes is dealt out in blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import components
from cardlake.llm.tables import hashed_counts, present, stored, temporary_tables
from cardlake.llm.words import Words, mixed, slices

FREQUENCY_BITS = 20
BLOCK_ROWS = 8192
PARITY_WORDS = 8
LONG_PARITY_BYTES = 256
OPEN_ROWS = ["token", "low", "high", "block", "id", "n", "place", "component"]


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Variable-length binary values from one array and the element offsets of each."""
    at = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def _sums(values: np.ndarray, first: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
    """Reduce each run [first[i], first[i+1]); 0 for an empty one."""
    out = np.zeros(len(first) - 1, dtype=values.dtype)
    full = np.flatnonzero(np.diff(first))
    if full.size:
        out[full] = how.reduceat(values, first[full])
    return out


def _sets(column: pa.Array, n: int, levels: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, from rare to frequent, and each text's first."""
    words = Words(column, lower=True)
    grams, at = words.ngrams(n, whole_short_texts=True)
    text = words.text[at]
    keys = (grams, text) if levels is None else (grams, levels[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], text)
    order = np.lexsort(keys)
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(column) + 1))


def _nodes(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """A 16-byte name of each set, the same for equal sets."""
    pair = np.stack([_sums(mixed(grams), first), _sums(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), first)], axis=1)
    return _binary(pair.astype(">u8").reshape(-1), np.arange(len(first)) * 2)


def _sketches(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """Parity bits of each set, at least as many as it has n-grams and a power of two that fills LONG_PARITY_BYTES.

    The number of bits in which two sets differ never exceeds the number of n-grams that only one
    has. A longer sketch folds to the length of a shorter one.
    """
    size = np.diff(first)
    bins = 1 << np.maximum(np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64), LONG_PARITY_BYTES.bit_length() + 2)
    start = np.concatenate([[0], np.cumsum(bins)])
    at = np.repeat(start[:-1], size) + ((grams >> np.uint64(3)).astype(np.int64) & np.repeat(bins - 1, size))
    odd = np.bincount(at, minlength=start[-1]).astype(np.uint8) & 1
    return _binary(np.packbits(odd, bitorder="little"), start // 8)


def ngram_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: n_shingles, node (name of its set), bits and sketch (parities of the set) and prefix (its rarest n-grams)."""

    def grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(iter([batch])):
            yield Words(part.column("text"), lower=True).ngrams(n, True)[0]

    counts = hashed_counts(docs.select("text"), grams, FREQUENCY_BITS)
    levels = docs.sparkSession.sparkContext.broadcast((np.log2(counts.astype(np.float64) + 1) * 6).astype(np.uint8))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, first = _sets(part.column("text"), n, levels.value)
            size = np.diff(first)
            bin_ = (grams >> np.uint64(3)) % np.uint64(64 * PARITY_WORDS)
            bit = np.uint64(1) << (bin_ & np.uint64(63))
            bits = np.stack([_sums(np.where(bin_ >> np.uint64(6) == k, bit, np.uint64(0)), first, np.bitwise_xor) for k in range(PARITY_WORDS)], axis=1)
            length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            place = np.arange(len(grams)) - np.repeat(first[:-1], size)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(size), _nodes(grams, first), _binary(bits.reshape(-1), np.arange(len(first)) * PARITY_WORDS), _sketches(grams, first), _binary(grams[place < np.repeat(length, size)], np.concatenate([[0], np.cumsum(length)]))],
                ["doc_id", "n_shingles", "node", "bits", "sketch", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(signatures, "doc_id long, n_shingles long, node binary, bits binary, sketch binary, prefix binary")


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and prefix n-gram."""
    for batch in batches:
        length = np.array([len(x) // 8 for x in batch.column("prefix").to_pylist()], dtype=np.int64)
        tokens = np.frombuffer(b"".join(batch.column("prefix").to_pylist()), np.int64)
        row = np.repeat(np.arange(len(batch)), length)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(length) - length, length)
        for start in range(0, len(tokens), 100_000):
            cut = slice(start, start + 100_000)
            own = pa.array(row[cut])
            yield pa.record_batch([pa.array(tokens[cut]), batch.column("id").take(own), batch.column("n_shingles").take(own), pa.array(place[cut])], ["token", "id", "n", "place"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows with equal keys come together."""
    rest: list[pa.RecordBatch] = []

    def cut(batch: pa.RecordBatch) -> int:
        last = np.ones(len(batch), dtype=bool)
        for k in keys:
            column = batch.column(k).to_numpy(zero_copy_only=False)
            last &= column == column[-1]
        return len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0

    for batch in batches:
        if not len(batch):
            continue
        rest.append(batch)
        same = all(rest[0].column(k)[0] == batch.column(k)[-1] for k in keys)
        if not same:
            whole = pa.concat_batches(rest)
            at = cut(whole)
            yield whole.slice(0, at)
            rest = [whole.slice(at)]
    if rest:
        yield pa.concat_batches(rest)


def _long_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches folded to LONG_PARITY_BYTES."""
    for batch in batches:
        folded = [np.bitwise_xor.reduce(np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, LONG_PARITY_BYTES)).tobytes() for x in batch.column("sketch")]
        yield pa.record_batch([batch.column("id"), pa.array(folded, pa.binary())], ["id", "bits"])


def _candidates(percent: int, nearest: bool = False, ends: bool = False):
    """Pairs of a sorted run's nodes that may reach the threshold.

    nearest: only each node's nearest earlier one; otherwise pairs between components, or with `ends` the rows that have one, without their bits.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches, ["token", "low", "high"]):
            token, low, high, block, n, place = (batch.column(k).to_numpy() for k in ("token", "low", "high", "block", "n", "place"))
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(len(batch), -1)
            group = np.cumsum(np.concatenate([[0], (token[1:] != token[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
            component = None if nearest else batch.column("component").to_numpy()
            best = np.full(len(batch), 1 << 30)
            partner = np.full(len(batch), -1)
            paired = np.zeros(len(batch), dtype=bool)
            pairs = []
            later = np.arange(1, len(batch))
            step = 1
            while (later := later[later >= step])[:1].size and (later := later[group[later] == group[later - step]]).size:
                # sizes ascend, so whoever is too large for this one is too large for all before it
                later = later[100 * n[later - step] >= percent * n[later]]
                i, j = later, later - step
                ok = (low[i] == high[i]) | (block[i] != block[j])
                if component is not None:
                    ok &= component[i] != component[j]
                i, j = i[ok], j[ok]
                # |x & y| must reach this for |x & y| / |x | y| >= percent / 100
                least = -((-percent * (n[i] + n[j])) // (100 + percent))
                most = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j])
                ok = most >= least
                i, j, least = i[ok], j[ok], least[ok]
                apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
                ok = apart <= n[i] + n[j] - 2 * least
                i, j, apart = i[ok], j[ok], apart[ok]
                if nearest:
                    closer = apart < best[i]
                    best[i[closer]], partner[i[closer]] = apart[closer], j[closer]
                elif ends:
                    paired[i] = paired[j] = True
                elif i.size:
                    pairs.append(np.stack([i, j]))
                step += 1
            if nearest:
                i = np.flatnonzero(partner >= 0)
                pairs = [np.stack([i, partner[i]])]
            if ends:
                yield batch.filter(pa.array(paired)).select(OPEN_ROWS)
            for i, j in pairs:
                yield pa.record_batch([batch.column("id").take(pa.array(i)), batch.column("id").take(pa.array(j))], ["a", "b"])

    return find


def _joined(pairs: DataFrame, ends: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pairs with columns of both ends; `columns` gives for each its names at a and at b, as two letters."""
    for k, end in enumerate("ab"):
        pairs = pairs.join(ends.select(F.col("id").alias(end), *[F.col(c).alias(names[k]) for c, names in columns.items()]), end)
    return pairs.select("a", "b", *[name for names in columns.values() for name in names])


def _near_enough(percent: int):
    """Pairs whose sketches differ no more than those of sets that reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, m, n in zip(batch.column("x"), batch.column("y"), batch.column("m").to_pylist(), batch.column("n").to_pylist()):
                x, y = sorted((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)), key=len)
                apart = np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum(dtype=np.int64)
                least = -((-percent * (m + n)) // (100 + percent))
                keep.append(apart <= m + n - 2 * least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of nodes whose whole sets reach the threshold."""
    sketched = _joined(pairs, nodes.select("id", "n_shingles", "sketch"), {"sketch": "xy", "n_shingles": "mn"})
    pairs = stored(sketched.mapInArrow(_near_enough(percent), "a long, b long"), "jaccard-pairs")
    ends = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
    wanted = stored(nodes.select("id", "node", "first_doc").join(ends, "id", "left_semi"), "jaccard-wanted")
    texts = present(docs.select(F.xxhash64("doc_id").alias("h"), "text"), wanted.select(F.xxhash64("first_doc").alias("h")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, first = _sets(part.column("text"), n, None)
            yield pa.record_batch([_nodes(grams, first), _binary(grams, first)], ["node", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # one set per node, however many texts have it
    whole = texts.mapInArrow(sets, "node binary, grams binary").groupBy("node").agg(F.any_value("grams").alias("grams"))
    whole = stored(whole.join(wanted.select("id", "node"), "node").select("id", "grams"), "jaccard-sets")
    return stored(_joined(pairs, whole, {"grams": "xy"}).mapInArrow(compare, "a long, b long"), "jaccard-links")


def jaccard_components(docs: DataFrame, percent: int = 90, n: int = 3) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of percent / 100 or more.

    docs: columns doc_id and text; others are ignored. Returns one row per input
    row: doc_id, n_shingles (size of its set), component_id (smallest doc_id
    reachable by links, its own included).

    Letters A-Z count as lower case. A text of fewer than n words has one n-gram,
    its whole sequence. A null text or one without words has none and links with
    nothing, so its component is its own doc_id. Rows that repeat a doc_id are
    documents of their own; a null doc_id never names a component that has
    another. An empty table gives no rows.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(_components(docs, percent, n), "jaccard-components")


def _components(docs: DataFrame, percent: int, n: int) -> DataFrame:
    info = stored(ngram_sets(docs, n, percent), "jaccard-documents")
    nodes = info.filter("n_shingles > 0").groupBy("node", "n_shingles", "bits", "sketch", "prefix").agg(F.min("doc_id").alias("first_doc"))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "jaccard-nodes")
    prefixes = nodes.select("id", "n_shingles", "prefix").mapInArrow(_prefixes, "token long, id long, n long, place long")
    shared = prefixes.groupBy("token").agg(F.count(F.lit(1)).alias("m")).filter("m > 1")
    met = prefixes.join(shared, "token").join(nodes.select("id", "bits"), "id")
    met = met.withColumn("blocks", F.ceil(F.col("m") / BLOCK_ROWS)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = stored(met.select("token", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "n", "place", "bits"), "jaccard-prefixes")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high", "n", "id")

    def distinct_pairs(rows: DataFrame, nearest: bool) -> DataFrame:
        pairs = grouped(rows).mapInArrow(_candidates(percent, nearest), "a long, b long")
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    near = stored(distinct_pairs(met, True), "jaccard-pairs")
    links = _verified(docs, nodes, near, n, percent)
    found = components(links).withColumnRenamed("node", "id")
    met = met.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_rows = stored(grouped(met).mapInArrow(_candidates(percent, ends=True), met.select(OPEN_ROWS).schema), "jaccard-open")
    bits = nodes.select("id", "sketch").join(open_rows, "id", "left_semi").mapInArrow(_long_bits, "id long, bits binary")
    rest = stored(distinct_pairs(open_rows.join(bits, "id"), False).join(near, ["a", "b"], "left_anti"), "jaccard-pairs")
    found = components(links.unionAll(_verified(docs, nodes, rest, n, percent))).withColumnRenamed("node", "id")
    named = nodes.select("id", "node", "first_doc").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return info.select("doc_id", "n_shingles", "node").join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame, percent: int = 90, n: int = 3) -> DataFrame:
    """Rows of docs without those that are near copies of a document with a smaller doc_id.

    Documents without words all stay. Of equal rows one stays; different texts under one doc_id stay together.
    """
    found = jaccard_components(docs, percent, n)
    named = F.count_if(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # ids that go, or whose equal rows become one; all others stay as they are
    special = stored(found.groupBy("doc_id").agg(named.alias("times")).filter("times != 1"), "jaccard-special")
    names = [f"column_{k}" for k in range(len(docs.columns))]
    own_id = names[docs.columns.index("doc_id")]
    rows = docs.toDF(*names).withColumn("h", F.xxhash64(own_id))
    keys = special.select(F.xxhash64("doc_id").alias("h"))
    # most rows surely have no such id and need no join, so their texts are not shuffled
    clear, doubtful = (present(rows, keys, keep) for keep in (False, True))

    def joined(which: str, how: str) -> DataFrame:
        chosen = special.filter(which)
        return doubtful.join(chosen, doubtful[own_id].eqNullSafe(chosen["doc_id"]), how)

    kept = clear.unionAll(joined("true", "left_anti")).unionAll(joined("times > 1", "left_semi").distinct())
    return kept.select(*names).toDF(*docs.columns)
