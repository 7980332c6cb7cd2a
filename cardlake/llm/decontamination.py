"""Finding test items in training documents, edited copies included.

All word n-grams of the items are seeds; an item of fewer words is a seed as a whole. Wherever a document and an item share one, they
are aligned with the Smith-Waterman algorithm, word by word. How often the corpus has
a seed plays no part, so copies elsewhere can't hide an edited one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import present, stored
from cardlake.llm.words import Words, ngrams, slices
from cardlake.operators.joins import sized_broadcast

SEED_WORDS = 3
SEED_BITS = 20
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5
ALIGNED_AT_ONCE = 500
_SCORE = 1 << 32


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman scores of word sequences, pair by pair, and where each best alignment starts and ends in the passage.

    A score is relative to that of the whole item found word for word.
    """
    size = np.array([len(x) for x in items])
    a = np.zeros((len(items), size.max(initial=1)), dtype=np.uint64)
    b = np.ones((len(items), max([1, *map(len, passages)])), dtype=np.uint64)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, : len(x)] = x | np.uint64(2)
        b[k, : len(y)] = y | np.uint64(2)
    # the high half of a cell is its score, the low half where its alignment starts
    fresh = np.arange(b.shape[1] + 1)
    place = fresh * -GAP * _SCORE
    row = np.repeat(fresh[None, :], len(items), axis=0)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for k in range(a.shape[1]):
        new = np.maximum(row + GAP * _SCORE, fresh)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(b == a[:, k, None], MATCH * _SCORE, MISMATCH * _SCORE))
        row = np.maximum.accumulate(new + place, axis=1) - place
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        better = value // _SCORE > best // _SCORE
        best[better], end[better] = value[better], top[better]
    return best // _SCORE / (MATCH * np.maximum(1, size)), best % _SCORE, end


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = Words(part.column("text"), lower=True)
        own = words.hashes()
        grams, at = words.ngrams(SEED_WORDS, whole_short_texts=True)
        text = words.text[at]
        whole = pa.array([own[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())
        row = pa.array(text)
        yield pa.record_batch([part.column("item_id").take(row), whole.take(row), pa.array(grams.view(np.int64)), pa.array(at - words.first[text])], ["item_id", "words", "seed", "item_at"])


def contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a test item, and where.

    docs: doc_id and text; items: item_id and text; other columns are ignored. Returns
    one row per document, item and place of a copy: doc_id, item_id, score (1 for a
    copy word for word), first_word and last_word of the aligned passage's range.

    Letters A-Z count as lower case. Items and documents without words match nothing. An
    item of one or two words is found wherever it stands word for word.
    Rows that repeat a doc_id are searched one by one; equal rows give one result. An
    empty table on either side gives no rows.
    """
    seeds = stored(items.select("item_id", "text").distinct().mapInArrow(_item_seeds, "item_id long, words binary, seed long, item_at long"), "contamination-seeds")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("h"), "text")
    size = F.octet_length("words") / 8
    short = [int(n) for (n,) in seeds.select(size.alias("n")).filter(F.col("n") < SEED_WORDS).distinct().collect()]  # at most 1 and 2
    marks = np.zeros(1 << SEED_BITS, dtype=bool)
    for row in seeds.select(F.shiftrightunsigned(F.col("seed"), 64 - SEED_BITS).alias("at")).distinct().toLocalIterator():
        marks[row["at"]] = True  # a table of fixed size; a full one only lets more rows through
    known = docs.sparkSession.sparkContext.broadcast(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True)
            own = words.hashes()
            runs = [ngrams(own, words.first, SEED_WORDS, True), *(ngrams(own, words.first, n) for n in short)]
            grams, at = (np.concatenate(x) for x in zip(*runs))
            hit = known.value[(grams >> np.uint64(64 - SEED_BITS)).astype(np.int64)]
            grams, at = grams[hit], at[hit]
            text = words.text[at]
            row = pa.array(text)
            yield pa.record_batch([part.column("id").take(row), part.column("h").take(row), pa.array(grams.view(np.int64)), pa.array(at - words.first[text])], ["id", "h", "seed", "at"])

    hits = keyed.select("id", "h", "text").mapInArrow(find, "id long, h long, seed long, at long")
    met = hits.join(sized_broadcast(seeds), "seed").groupBy("id", "h", "item_id", "words").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    met = stored(met.groupBy("id", "h").agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("items")), "contamination-candidates")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True)
            own = words.hashes()
            ids, items = part.column("doc_id").to_pylist(), part.column("items").to_pylist()
            pairs = []
            for k, found in enumerate(items):
                for n, item in enumerate(found):
                    item_words = np.frombuffer(item["words"], np.uint64)
                    room = len(item_words) // 4 + 2
                    shifts = np.sort(item["shifts"])
                    # a frequent seed can make one run of a whole text, which is aligned in parts
                    apart = np.cumsum(np.diff(shifts, prepend=shifts[0]) > room)
                    since = shifts - shifts[np.searchsorted(apart, apart)]
                    for near in np.split(shifts, np.flatnonzero(np.diff(apart) | np.diff(since // (2 * len(item_words)))) + 1):
                        a = max(0, int(near[0]) - room)
                        b = min(int(words.count[k]), int(near[-1]) + len(item_words) + room)
                        pairs.append((k, n, a, b, item_words))
            places = defaultdict(list)
            while pairs:
                pairs.sort(key=lambda x: len(x[4]))
                beside = []
                for at in range(0, len(pairs), ALIGNED_AT_ONCE):
                    group = pairs[at : at + ALIGNED_AT_ONCE]
                    aligned = align([x[4] for x in group], [own[words.first[x[0]] + x[2] : words.first[x[0]] + x[3]] for x in group])
                    for (k, n, a, b, item_words), value, start, end in zip(group, *(x.tolist() for x in aligned)):
                        if value >= least and end > start:
                            places[k, n].append((-value, a + start, a + end, max(a, a + end - len(item_words))))
                            # another copy may stand right before or after this one
                            beside += [(k, n, c, d, item_words) for c, d in ((a, a + start), (a + end, b)) if d - c >= max(1, least * len(item_words))]
                pairs = beside
            rows = []
            for (k, n), found in places.items():
                taken = np.zeros(words.count[k], dtype=bool)
                for value, start, end, first in sorted(found):
                    if not taken[start:end].any():  # else a part of a better copy
                        taken[start:end] = True
                        rows.append((ids[k], items[k][n]["item_id"], -value, first, end - 1))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "score", "first_word", "last_word"])

    texts = present(keyed, met).join(met, ["id", "h"]).select("doc_id", "text", "items")
    return texts.mapInArrow(score, "doc_id long, item_id long, score double, first_word long, last_word long").distinct()


def without_contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """docs without the documents that hold a test item; rows with a null doc_id go by each other's finding."""
    found = stored(contaminated(docs, items, least).select(F.col("doc_id").alias("found")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found"]), "left_anti")
