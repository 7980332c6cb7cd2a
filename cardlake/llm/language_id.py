"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a binary classifier over character
n-grams tells the languages with a 1 from those with a 0. A text gets the language
whose codeword is nearest its bits, where each bit weighs what its classifier got right for
that language in training. A text whose two nearest codewords are about as near is ambiguous.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import bound_batches
from cardlake.llm.words import buffers, slices

UNDETERMINED = "und"
NGRAM_BYTES = 4
BUCKET_BITS = 17
TRAINING_DOCUMENTS = 4000
AMBIGUOUS = 0.05
_SHARPNESS = 4.0


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: every way to split up to 7 languages in two, else random splits."""
    if languages < 2:
        return np.zeros((languages, 0), dtype=np.int8)
    if languages <= 7:
        splits = [x for x in itertools.product((1, -1), repeat=languages) if x[0] == 1 and -1 in x]
        return np.array(splits, dtype=np.int8).reshape(-1, languages).T
    draw = np.random.default_rng(7)
    length = math.ceil(10 * math.log2(languages))
    tries = [np.where(draw.permuted(np.tile(np.arange(languages), (length, 1)), axis=1).T % 2 == 0, 1, -1) for _ in range(50)]
    return max(tries, key=lambda m: min((m[a] != m[b]).sum() for a, b in itertools.combinations(range(languages), 2))).astype(np.int8)


def _letters() -> np.ndarray:
    """Lower-case letters and bytes of other scripts as they are, all else as a space."""
    table = np.full(256, 32, dtype=np.uint32)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a column of texts, and the first n-gram of each text and their number."""
    data, offsets = buffers(column)
    size = np.diff(offsets)
    spaced = np.full(len(data) + len(size) * 2 + NGRAM_BYTES, 32, dtype=np.uint32)
    spaced[np.arange(len(data)) + np.repeat(2 * np.arange(len(size)) + 1, size)] = _letters()[data]
    value = np.zeros(len(data) + 2 * len(size), dtype=np.uint32)
    for k in range(NGRAM_BYTES):
        value = (value << np.uint32(8)) | spaced[k : k + len(value)]
    return (value * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS), offsets + 2 * np.arange(len(offsets))


@dataclass
class LanguageModel:
    """languages; codes: their codewords; bits: score of each n-gram bucket per bit; trust: weight of each bit for each language."""

    languages: list[str]
    codes: np.ndarray
    bits: np.ndarray
    trust: np.ndarray

    def margins(self, column: pa.Array) -> np.ndarray:
        """How sure each bit of each text is, from -1 to 1."""
        grams, first = _features(column)
        if not len(column):
            return np.zeros((0, self.bits.shape[1]))
        total = np.add.reduceat(self.bits[grams], first[:-1], axis=0, dtype=np.float64)
        return np.tanh(_SHARPNESS * total / np.diff(first)[:, None])

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Weighted distance of each text's bits from each codeword, from 0 to 1."""
        weight = self.trust / np.maximum(1e-9, self.trust.sum(axis=1, keepdims=True))
        return (1 - margins @ (weight * self.codes).T) / 2


def train_language_model(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from documents with text and lang. Of each language about `documents` are taken, by a hash of the text."""
    bound_batches(docs.sparkSession)
    known = docs.select("text", "lang").filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    codes = codewords(len(languages))
    share: Column = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, documents / counts[language]).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
    index = {x: k for k, x in enumerate(languages)}

    def tallied(measure, width: int) -> np.ndarray:
        """Sum measure(texts of a language) over the sample, per language."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[str, np.ndarray] = {}
            for part in slices(batches):
                own = np.array([index[x] for x in part.column("lang").to_pylist()])
                for k in np.unique(own):
                    add = measure(part.column("text").filter(pa.array(own == k)), k)
                    total[languages[k]] = total.get(languages[k], 0) + add
            if total:
                yield pa.record_batch([pa.array(list(total)), pa.array([x.astype(np.float64).tobytes() for x in total.values()])], ["lang", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[str, np.ndarray] = {}
            for batch in batches:
                for language, sums in zip(batch.column("lang").to_pylist(), batch.column("sums")):
                    total[language] = total.get(language, 0) + np.frombuffer(sums.as_buffer())
            if total:
                yield pa.record_batch([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()])], ["lang", "sums"])

        # One row per language reaches the driver, however many tasks have counted.
        schema = "lang string, sums binary"
        out = np.zeros((len(languages), width))
        for row in chosen.mapInArrow(run, schema).repartition(F.col("lang")).mapInArrow(add, schema).collect():
            out[index[row["lang"]]] = np.frombuffer(row["sums"])
        return out

    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((1 << BUCKET_BITS, codes.shape[1]), np.float32), np.ones(codes.shape))
    grams = tallied(lambda texts, k: np.bincount(_features(texts)[0], minlength=1 << BUCKET_BITS), 1 << BUCKET_BITS)
    often = grams / np.maximum(1, grams.sum(axis=1, keepdims=True))
    one, zero = (((codes == side).T @ often) / (codes == side).sum(axis=0)[:, None] for side in (1, -1))
    model = LanguageModel(languages, codes, np.log((one + 1e-6) / (zero + 1e-6)).T.astype(np.float32), np.ones(codes.shape))
    right = tallied(lambda texts, k: np.append(((model.margins(texts) > 0) == (codes[k] > 0)).sum(axis=0), len(texts)), codes.shape[1] + 1)
    model.trust = np.maximum(1e-3, right[:, :-1] / np.maximum(1, right[:, -1:]) - 0.5)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, ambiguous: float = AMBIGUOUS) -> DataFrame:
    """Predict the language of each whole text.

    Adds to the rows of docs, of which only the column text is used: lang_pred, score (1: on
    the codeword, 0: opposite it) and ambiguous (the second codeword is less
    than `ambiguous` farther). A text that is null or has no letter is `und` with score 0, as are all
    texts if the model knows no language. An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches):
            lettered = part.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            if known.languages:
                away = known.distances(known.margins(part.column("text")))
                near = away.argmin(axis=1)
                best = np.sort(np.pad(away, ((0, 0), (0, 1)), constant_values=1.0), axis=1)[:, :2]
                names_ = np.where(lettered, np.array(known.languages, dtype=object)[near], UNDETERMINED)
                score, close = np.where(lettered, 1 - best[:, 0], 0.0), lettered & (best[:, 1] - best[:, 0] < ambiguous)
            else:
                names_, score, close = [UNDETERMINED] * len(part), np.zeros(len(part)), np.zeros(len(part), bool)
            yield pa.record_batch([*(part.column(c) for c in names), pa.array(names_, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(close)], [*names, "lang_pred", "score", "ambiguous"])

    schema = docs.select(*names).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(True)}).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*names, lettered.alias("_lettered")).mapInArrow(predict, schema)


def held_out() -> Column:
    """Documents kept from training: a fifth, by the CRC-32 of doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(docs: DataFrame) -> DataFrame:
    """Train on four fifths of the labelled documents and predict all: doc_id, held_out, lang_pred, score, ambiguous.

    A null doc_id is held out.
    """
    model = train_language_model(docs.filter(~held_out()))
    found = identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
