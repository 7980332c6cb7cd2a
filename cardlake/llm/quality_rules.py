"""Document quality: counts over words and lines, and the share of content lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.line_labels import FEATURES, LineModel, Lines, train
from cardlake.llm.tables import bound_batches
from cardlake.llm.words import Words, slices

TRAINING_DOCUMENTS = 1000
CONTENT_SHARE = 0.5


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on a sample of labelled documents.

    labels: doc_id and quality (1 good, 0 bad). About `documents` of each kind are
    taken by a hash of doc_id. Lines of good documents count as content, lines of bad
    ones as boilerplate; the features tell the good lines in bad documents apart. Without
    labels of both kinds every line is content.
    """
    bound_batches(docs.sparkSession)
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)").distinct()
    kinds = known.groupBy("quality").count().collect()
    if len(kinds) < 2:
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    share = F.lit(0.0)
    for kind in kinds:
        share = F.when(F.col("quality") == kind["quality"], documents / kind["count"]).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = Lines(part.column("text"))
            packed = np.packbits(lines.features, axis=1)
            rows = [packed[a:b].tobytes() for a, b in zip(lines.first[:-1], lines.first[1:])]
            yield pa.record_batch([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "lines"])

    # the sample has a bounded size whatever the corpus, which the optimizer can't know
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(features, "doc_id long, quality int, lines binary").collect()
    rows = sorted((r for r in rows if r.lines), key=lambda r: (r.doc_id, r.lines))
    if not rows:
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    width = -(-len(FEATURES) // 8)
    size = np.array([len(r.lines) // width for r in rows])
    x = np.unpackbits(np.frombuffer(b"".join(bytes(r.lines) for r in rows), np.uint8).reshape(-1, width), axis=1)[:, : len(FEATURES)]
    return train(x.astype(float), np.repeat([r.quality for r in rows], size), np.concatenate([[0], np.cumsum(size)]))


def _repeat_words(words: Words) -> np.ndarray:
    """Per text: words in three-word windows that occur twice or more in it."""
    grams, at = words.ngrams(3)
    text = words.text[at]
    order = np.lexsort((grams, text))
    same = (grams[order[1:]] == grams[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words.start) + 2, dtype=bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return np.bincount(words.text[inside[: len(words.start)]], minlength=len(words.count))


def quality_rules(docs: DataFrame, model: LineModel, share: float = CONTENT_SHARE) -> DataFrame:
    """Judge each document by its counts and by the share of its words in content lines.

    docs: columns doc_id and text; others are ignored. Returns one row per input row:
    doc_id; n_words; word_chars (code points in words); n_symbols (characters of
    #*$%&|<>); n_dup_lines (lines with a word, equal to an earlier line); n_repeat_words
    (words in three-word windows that the text has twice or more); base_failed (fewer than
    50 words, or over half of them such repeats); kept (not base_failed, and the
    content share is `share` or more); content_share. A null text has no words and
    fails. An empty table gives no rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            lines = Lines(part.column("text"), words)
            data, n = words.data, len(part)
            codes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            chars = np.bincount(words.text, weights=codes[words.end] - codes[words.start], minlength=n).astype(np.int64)
            symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))])
            repeats = _repeat_words(words)
            content = np.bincount(lines.text, weights=lines.n_words * model.content(lines), minlength=n) / np.maximum(1, words.count)
            failed = (words.count < 50) | (100 * repeats > 50 * words.count)
            columns = [words.count, chars, np.diff(symbols[words.offsets]), np.bincount(lines.text[lines.repeated], minlength=n), repeats, failed, ~failed & (content >= share), content]
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"])

    bound_batches(docs.sparkSession)
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
