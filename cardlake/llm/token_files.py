"""Token ids of a corpus in packed binary files, in ascending order of doc_id."""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.packed_ids import IdReader, IdWriter
from cardlake.llm.tables import stored
from cardlake.llm.words import buffers, rolling, slices, span_hash
from cardlake.session import new_work_dir

CACHED_PIECES = 250_000
JOINED_PIECES = 2000


_SIGNS = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;=>?@[]^_`{|}~', np.uint8))
_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


class Encoder:
    """Encodes many texts with a tokenizer of the tokenizers library.

    A byte-level tokenizer splits texts before a blank that follows a visible
    character, and before a sign other than an apostrophe that follows a letter a-z,
    whatever surrounds them. Each distinct piece between such places is
    encoded once and then taken from a bounded cache. Texts that contain an added token,
    which may stretch over such places, and texts for other tokenizers are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        model = json.loads(text)
        split = model.get("pre_tokenizer") or {}
        self.in_pieces = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self.in_pieces &= not model.get("normalizer") and not any(x["lstrip"] or x["rstrip"] or " " in x["content"] for x in model.get("added_tokens", []))
        self.added = [x["content"] for x in model.get("added_tokens", [])]
        if self.in_pieces:
            size = max(self.tokenizer.get_vocab().values()) + 1
            self.token_bytes = np.zeros(size, dtype=np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.token_bytes[i] = len(token)  # one character of a byte-level token is one byte
        self.known: dict[bytes, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.known.clear()
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(x.ids, dtype=np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], dtype=np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, most of them joined: their tokens' sizes tell where each piece ends."""
        joined = [x for x in pieces if x[0] <= 32 < x[-1] < 127]
        alone = [x for x in pieces if not x[0] <= 32 < x[-1] < 127]
        ids, length = self._ids([x.decode() for x in alone])
        more = self._ids([b"".join(joined[k : k + JOINED_PIECES]).decode() for k in range(0, len(joined), JOINED_PIECES)])[0]
        ends = np.cumsum([len(x) for x in joined], dtype=np.int64)
        last = np.searchsorted(np.cumsum(self.token_bytes[more]), ends) + 1
        length = np.concatenate([length, np.diff(last, prepend=0)])
        self.known.update(zip(alone + joined, range(len(self.start), len(self.start) + len(pieces))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids, more])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        if not self.in_pieces:
            return self._ids([x or "" for x in column.to_pylist()])
        whole = np.zeros(len(column), dtype=bool)
        for token in self.added:
            whole |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_pieces(column)
        length = np.zeros(len(column), dtype=np.int64)
        ids, length[whole] = self._ids(column.filter(pa.array(whole)).to_pylist())
        others, length[~whole] = self._encode_pieces(column.filter(pa.array(~whole)))
        out = np.zeros(int(length.sum()), dtype=np.uint32)
        own = np.repeat(whole, length)
        out[own], out[~own] = ids, others
        return out, length

    def _encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        # visible ASCII, or a two-byte letter of the Latin-1 range
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (blank[1:] & visible[:-1]) | (_SIGNS[data[1:]] & _LETTERS[data[:-1]])
        cut[offsets] = True
        start = np.flatnonzero(cut)
        start, end = start[:-1], start[1:]
        text = np.searchsorted(offsets, start, side="right") - 1
        _, first, which = np.unique(span_hash(rolling(data), start, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        if len(self.known) > CACHED_PIECES:
            self._clear()
        if new := [x for x in pieces if x not in self.known]:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[which]
        length = self.length[entry]
        at = np.repeat(self.start[entry] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
        return self.ids[at], np.bincount(text, weights=length, minlength=len(column)).astype(np.int64)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode texts and write their ids to files in a folder that all executors share.

    docs: doc_id and text. Each text gets `end_id` at its end. Returns the list of
    files in order: part, path, n_ids, start (ids in the files before it). A task
    that runs again writes another file; only the listed files count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        path = f"{folder}/ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.pfor"
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(place), recursive=True)
        encoder = Encoder(tokenizer)
        with store.open_output_stream(place) as file:
            out = IdWriter(file)
            for part in slices(batches):
                ids, length = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(length), end_id)
                out.write(part.column("doc_id").to_pylist(), ids, length + 1)
            out.finish()
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([path]), pa.array([out.ids], pa.int64())], ["part", "path", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of written files: doc_id, start, n_tokens and the unsigned CRC-32 of the ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    source = IdReader(file, file.size())
                    table = source.documents
                    ends = np.cumsum(table["ids"]).astype(np.int64)
                    sums = np.zeros(len(table), dtype=np.int64)
                    done = k = 0
                    for ids in source:
                        view = memoryview(ids.astype("<u4").tobytes())
                        at = 0
                        while at < len(ids):
                            upto = min(int(ends[k]) - done, len(ids))
                            sums[k] = zlib.crc32(view[4 * at : 4 * upto], int(sums[k]))
                            at = upto
                            k += int(ends[k]) - done == upto
                        done += len(ids)
                doc_id = pa.array(table["doc_id"].astype(np.int64), mask=table["named"] == 0)
                yield pa.record_batch([doc_id, pa.array(start + ends - table["ids"].astype(np.int64)), pa.array(table["ids"].astype(np.int64)), pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files below the shared folder and list what they hold.

    docs: columns doc_id and text; others are ignored. `tokenizer` is a file of the
    tokenizers library on every executor, by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names. Returns one row per input row, read back from the
    files: doc_id, start (ids of all documents before it), n_tokens (with the end
    id), ids_crc32. A null text is an empty one and has the end id alone. A null doc_id
    comes first; rows that repeat one follow each other. An empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = stored(write_token_files(docs, tokenizer, end_id, new_work_dir(docs.sparkSession, "token-files")), "token-file-list")
    return read_token_files(files.repartition(max(1, files.count())))
