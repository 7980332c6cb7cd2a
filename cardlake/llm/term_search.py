"""The best documents for many items at once, ranked by weighted terms.

Items share terms, and often sets of terms. A document's score for an item is a sum
over the item's terms, so sets that several items share are mined first. They
form a graph in which every set is the sum of two earlier ones. For each block of
documents the sums are computed once, level by level, and all items take theirs
from them. Scores are whole numbers, so the order of the additions changes nothing.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import bound_batches
from cardlake.llm.words import Words, slices

ITEMS_AT_ONCE = 1000
DOCUMENTS_AT_ONCE = 256
_NO_ID = np.iinfo(np.int64).min

TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms_of(column: pa.Array) -> Words:
    """Terms of texts: runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as lower case."""
    return Words(column, lower=True, member=TERM_BYTES)


class SharedSums:
    """The graph of term sets that items share.

    items: for each item its terms as numbers from 0 to `terms` - 1, repeats included.
    Node k below len(leaf) is one occurrence of term leaf[k]; the other nodes follow in `levels`,
    each an array of two rows with the nodes that are added up. An item is the
    sum of its nodes in `members`.
    """

    def __init__(self, items: list[list[int]]):
        number: dict[tuple[int, int], int] = {}
        sets: list[set[int]] = []
        for terms in items:
            own = set()
            for term, times in Counter(terms).items():
                own.update(number.setdefault((term, k), len(number)) for k in range(times))
            sets.append(own)
        self.leaf = np.array([term for term, _ in number], dtype=np.int64)
        self.levels: list[np.ndarray] = []
        self.nodes = len(number)
        while (pairs := self._shared_pairs(sets)):
            self.levels.append(np.array(pairs, dtype=np.int64).T)
        self.members = [sorted(own) for own in sets]

    def _shared_pairs(self, sets: list[set[int]]) -> list[tuple[int, int]]:
        """Replace pairs that several sets have by new nodes, the most frequent first; each node once per set."""
        holders = defaultdict(list)
        for k, own in enumerate(sets):
            for node in own:
                holders[node].append(k)
        common = {node for node, own in holders.items() if len(own) > 1}
        counts = Counter(pair for own in sets for pair in combinations(sorted(own & common), 2))
        free = [set(own) for own in sets]
        made = []
        for (a, b), times in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            if times < 2:
                break
            both = [k for k in holders[a] if a in free[k] and b in free[k]]
            if len(both) > 1:
                for k in both:
                    free[k] -= {a, b}
                    sets[k] -= {a, b}
                    sets[k].add(self.nodes)
                made.append((a, b))
                self.nodes += 1
        return made

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Items by documents, from the value of each term (row) in each document (column)."""
        sums = np.empty((self.nodes, values.shape[1]), dtype=np.int64)
        done = len(self.leaf)
        sums[:done] = values[self.leaf]
        for a, b in self.levels:
            np.add(sums[a], sums[b], out=sums[done : done + len(a)])
            done += len(a)
        out = np.zeros((len(self.members), values.shape[1]), dtype=np.int64)
        for item, own in enumerate(self.members):
            if own:
                out[item] = sums[own].sum(axis=0)
        return out


class Best:
    """The highest-scoring documents of each item so far, equal scores by doc_id."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.least = np.ones(items, dtype=np.int64)
        self.item, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        item, column = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        score = np.concatenate([self.score, scores[item, column]])
        item, doc = np.concatenate([self.item, item]), np.concatenate([self.doc, doc_ids[column]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.most - 1
        self.least[item[last]] = score[last]
        keep = rank < self.most
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]


def _found(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and text and number of every known term in it."""
    words = terms_of(column)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
    return words.count, words.text[hit], at[hit]


def _statistics(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms, and for each known term the documents that hold it."""
    size = len(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for part in slices(batches):
            length, text, term = _found(part.column("text"), known)
            total[:size] += np.bincount(np.unique(text * size + term) % size, minlength=size)
            total[size:] += (np.count_nonzero(length), length.sum())
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["term", "n"])

    total = np.zeros(size + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row.term] = row.n
    return int(total[size]), int(total[size + 1]), total[:size]


def _best_of_parts(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    """The best documents of each part of docs for each text: place (of the text), doc_id, score."""
    words = terms_of(pa.array(texts, pa.string()))
    known, term = np.unique(words.hashes(), return_inverse=True)
    documents, length, holders = _statistics(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    graph = SharedSums([term[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])])
    shared = docs.sparkSession.sparkContext.broadcast((known, weight, graph))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, graph = shared.value
        best = Best(len(graph.members), most)
        for part in slices(batches):
            count, text, term = _found(part.column("text"), known)
            doc_ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
            pair, times = np.unique(text * len(known) + term, return_counts=True)
            text, term = np.divmod(pair, max(1, len(known)))
            norm = 75 + 25 * count[text] * documents // max(1, length)
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))
            for first in range(0, len(part), DOCUMENTS_AT_ONCE):
                own = slice(*np.searchsorted(text, (first, first + DOCUMENTS_AT_ONCE)))
                values = np.zeros((len(known), min(DOCUMENTS_AT_ONCE, len(part) - first)), dtype=np.int64)
                values[term[own], text[own] - first] = value[own]
                best.add(graph.scores(values), doc_ids[first : first + DOCUMENTS_AT_ONCE])
        yield pa.record_batch([pa.array(best.item), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score)], ["place", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "place long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """Rank all documents for each item and return each item's best.

    docs: doc_id and text; items: item_id and text. Other columns are ignored. Returns
    item_id, rank (from 1), doc_id, score; at most `most` documents per item, all with a
    score above 0, equal scores by ascending doc_id.

    A term in few documents weighs more. Its repeats in a document count less and less, and a
    document of more than average length gets less for each (BM25 in whole numbers). Terms that
    an item repeats count as often. Null texts and texts without terms have no terms: such
    documents are never found, and such items find nothing. A null doc_id comes
    before the others. Repeated rows of docs are documents, repeated rows of items items of
    their own. Empty tables give no rows.

    Items are the stated queries. They are taken in blocks of 1,000, each with two
    readings of the documents, so a task's memory depends neither on the items nor the documents.
    """
    bound_batches(docs.sparkSession)
    found = None
    block: list = []

    def search() -> DataFrame:
        best = _best_of_parts(docs, [r.text for r in block], most)
        order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        ids = docs.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(block)], f"place long, item_id {kind}")
        return best.join(F.broadcast(ids), "place").select("item_id", "rank", "doc_id", "score")

    kind = items.schema["item_id"].dataType.simpleString()
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found, block = (search() if found is None else found.unionAll(search())), []
    if block or found is None:
        found = search() if found is None else found.unionAll(search())
    return found
