"""Removal of long byte strings that occur more than once in a corpus.

The search is for strings of `length` bytes that start at two places or more. It
sorts suffixes block by block, as a suffix array is built when it doesn't fit in memory:

1. A cover sample of positions: the place of the smallest hash of `GRAM` bytes in
   each string of `length` bytes. It depends on the string alone, so all
   occurrences of a string hold a sample position at the same distance. (A cover
   by position modulo a period would need one order of all texts; this one doesn't.)
2. The GRAM bytes at a sample position name a suffix bucket. Buckets with one
   member hold no repeat. In the others, equal surroundings settle all
   strings at once; the remaining surroundings are sent to their bucket.
3. There, the sample positions are ranked by the text from them on. Suffixes that
   start earlier are sorted by putting one byte at a time in front, so that ties, however
   long, are resolved by these ranks. Neighbours in this order are compared.

Memory is bounded by one block of surroundings. A bucket with very many different
surroundings is not sorted in one place: its strings are counted by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import present, stored
from cardlake.llm.words import buffers, mixed, rolling, slices, span_hash

GRAM = 48
BUCKET_ROWS = 20_000
_PLACE = np.uint64((1 << 28) - 1)
_KEY = "id long, h long"


def _sample(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sample positions of all texts: text, position, first and last start of the strings that it covers; prefix sums."""
    sums = rolling(data)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, sums
    at = np.arange(len(data) - GRAM + 1)
    least = (span_hash(sums, at, at + GRAM) & ~_PLACE) | at.astype(np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    place = (least & _PLACE).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(place)), side="right") - 1
    whole = np.arange(len(place)) + length <= offsets[text + 1]
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    return text[first], place[first], first, ends, sums


def _surroundings(length: int):
    """One row per sample position: its bucket, a hash of its surroundings and where they lie."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = buffers(part.column("text"))
            text, place, first, last, sums = _sample(data, offsets, length)
            bucket = span_hash(sums, place, place + GRAM)
            around = mixed(span_hash(sums, first, last + length) + (place - first).astype(np.uint64))
            row = pa.array(text)
            yield pa.record_batch(
                [part.column("id").take(row), part.column("h").take(row), pa.array(bucket.view(np.int64)), pa.array(around.view(np.int64)), pa.array(first - offsets[text]), pa.array(last - offsets[text]), pa.array(place - offsets[text])],
                ["id", "h", "bucket", "around", "first", "last", "place"])

    return find


def _sort_block(data: np.ndarray, begin: np.ndarray, size: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Which strings of `length` bytes in a block of surroundings occur elsewhere in it.

    Row x, column o: the string that starts o bytes before the sample position of x.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    room = size - place
    right = padded[(begin + place)[:, None] + np.arange(length)]
    right[np.arange(length) >= room[:, None]] = 0
    order = np.argsort(_ranks(right), kind="stable")
    sums = rolling(data)
    out = np.zeros((len(begin), int(place.max(initial=0)) + 1), dtype=bool)
    for back in range(out.shape[1]):
        order = order[place[order] >= back]
        if back:
            order = order[np.argsort(data[begin[order] + place[order] - back], kind="stable")]
        here = order[room[order] + back >= length]
        start = begin[here] + place[here] - back
        own = span_hash(sums, start, start + length)
        same = own[1:] == own[:-1]
        out[here[1:][same], back] = True
        out[here[:-1][same], back] = True
    return out


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Rank of each row of bytes in dictionary order, equal for equal rows."""
    pad = -rows.shape[1] % 8
    keys = np.pad(rows, ((0, 0), (0, pad))).view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    new = np.zeros(len(rows), dtype=np.int64)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    out = np.empty(len(rows), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _compared(length: int):
    """Byte ranges covered by repeated strings in the single surroundings of each bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(part: pa.RecordBatch) -> pa.RecordBatch:
            pieces = part.column("piece").to_pylist()
            size = np.array([len(x) for x in pieces], dtype=np.int64)
            place, first = (part.column(k).to_numpy() for k in ("place", "first"))
            found = _sort_block(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size, size, place - first, length)
            found &= part.column("single").to_numpy(zero_copy_only=False)[:, None]
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, near = np.nonzero(edge == 1)
            far = np.nonzero(edge == -1)[1] - 1
            own = pa.array(row)
            return pa.record_batch([part.column("id").take(own), part.column("h").take(own), pa.array(place[row] - far), pa.array(place[row] - near + length)], ["id", "h", "start", "end"])

        for batch in batches:
            if len(batch):
                held.append(batch)
                buckets = [held[0].column("bucket")[0], batch.column("bucket")[-1]]
                if buckets[0] != buckets[1]:
                    whole = pa.concat_batches(held)
                    cut = int(np.flatnonzero(whole.column("bucket").to_numpy() != buckets[1].as_py())[-1]) + 1
                    yield block(whole.slice(0, cut))
                    held = [whole.slice(cut)]
        if held:
            yield block(pa.concat_batches(held))

    return compare


def _marked(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, dict]]:
    """Each text as bytes with its listed surroundings."""
    columns = (batch.column(k).to_pylist() for k in ("id", "h", "text", "marks"))
    for id_, h, text, marks in zip(*columns):
        raw = (text or "").encode()
        for mark in marks:
            yield id_, h, raw, mark


def _pieces(length: int):
    """Cut the listed surroundings out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [(id_, h, m["bucket"], m["first"], m["place"], m["single"], raw[m["first"] : m["last"] + length]) for id_, h, raw, m in _marked(part)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "h", "bucket", "first", "place", "single", "piece"])

    return cut


def _strings(length: int):
    """A hash of each string in the listed surroundings."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for id_, h, raw, m in _marked(part):
                start = np.arange(m["last"] - m["first"] + 1)
                own = span_hash(rolling(np.frombuffer(raw[m["first"] : m["last"] + length], np.uint8)), start, start + length)
                start += m["first"]
                yield pa.record_batch([pa.array(np.full(len(start), x)) for x in (id_, h)] + [pa.array(own.view(np.int64)), pa.array(start), pa.array(start + length)], ["id", "h", "string", "start", "end"])

    return hashed


def repeated_ranges(docs: DataFrame, length: int = 200, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Byte ranges (id, h, start, end) covered by strings of `length` bytes that start at two places or more.

    docs: id, h (together the key of a row) and text. Ranges may overlap; rows that
    are equal in all columns get the same ranges.
    """
    found = stored(docs.mapInArrow(_surroundings(length), f"{_KEY}, bucket long, around long, first long, last long, place long"), "repeated-samples")
    kinds = found.groupBy("bucket", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("id", "h", "first")).alias("chosen"))
    buckets = kinds.groupBy("bucket").agg(F.sum("n").alias("members"), F.count(F.lit(1)).alias("kinds")).filter("members > 1")
    kinds = stored(kinds.join(buckets, "bucket").select("bucket", "around", "n", "chosen", "kinds"), "repeated-kinds")
    marked = found.join(kinds, ["bucket", "around"])
    marked = marked.withColumn("single", F.col("n") == 1).withColumn("hot", F.col("kinds") > bucket_rows)
    marked = marked.withColumn("sent", (F.col("kinds") > 1) & (F.xxhash64("id", "h", "first") == F.col("chosen")))
    marked = stored(marked.select("id", "h", "bucket", "first", "last", "place", "single", "hot", "sent"), "repeated-marks")
    whole = marked.filter("not single").select("id", "h", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    def with_text(marks: DataFrame) -> DataFrame:
        marks = marks.groupBy("id", "h").agg(F.collect_list(F.struct("bucket", "first", "last", "place", "single")).alias("marks"))
        marks = stored(marks, "repeated-marks")
        return present(docs, marks).join(marks, ["id", "h"]).select("id", "h", "text", "marks")

    pieces = with_text(marked.filter("sent and not hot")).mapInArrow(_pieces(length), f"{_KEY}, bucket long, first long, place long, single boolean, piece binary")
    ranges = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compared(length), f"{_KEY}, start long, end long").unionAll(whole)
    hot = marked.filter("sent and hot")
    if not hot.isEmpty():
        strings = with_text(hot).mapInArrow(_strings(length), f"{_KEY}, string long, start long, end long")
        again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        ranges = ranges.unionAll(strings.join(again, "string").select("id", "h", "start", "end"))
    return ranges


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its ranges."""
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            raw = (text or "").encode()
            kept, at, removed, spans = hashlib.sha256(), 0, 0, 0
            end = -1
            for a, b in sorted((x["start"], x["end"]) for x in ranges or ()):
                if a > end:
                    spans += 1
                    kept.update(raw[at:a])
                    removed += b - a
                else:
                    removed += max(0, b - end)
                at = end = max(end, b)
            kept.update(raw[at:])
            out.append((len(raw), removed, spans, kept.hexdigest()))
        columns = list(zip(*out)) or [(), (), (), ()]
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What removing every repeated string of `length` bytes leaves of each text.

    docs: columns doc_id and text; others are ignored. Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the
    remaining bytes). A null text counts as empty. Repeated rows are copies of
    each other, so both lose what they share. An empty table gives no rows.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("h"), "text")
    ranges = repeated_ranges(keyed.select("id", "h", "text"), length)
    ranges = stored(ranges.groupBy("id", "h").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated-ranges")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    touched = present(keyed, ranges).join(ranges, ["id", "h"], "left").select("doc_id", "text", "ranges")
    clean = present(keyed, ranges, keep=False).select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    return touched.unionAll(clean).mapInArrow(_cut, schema)
