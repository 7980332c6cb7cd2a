"""Patched frame-of-reference packing of token ids.

Ids are packed in blocks of BLOCK. A block stores its minimum, and the
differences to it in as many bits as its 90th percentile needs. The few larger
differences are exceptions: their places and values follow the packed bits.

A file is: MAGIC; the blocks; the documents' table; the start of each block; and
a trailer of five 64-bit numbers (documents, ids, blocks, byte position of the
table and of the block starts). All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

MAGIC = b"PFORIDS1"
BLOCK = 256
PERCENTILE = 90
BLOCKS_AT_ONCE = 4096

_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("named", "u1"), ("ids", "<u8")])


def _packed(rows: np.ndarray, width: int) -> np.ndarray:
    """The low `width` bits of each value, in order; 64 values fill `width` 64-bit words."""
    values = np.ascontiguousarray(rows.reshape(-1, 64).T).astype(np.uint64) & np.uint64((1 << width) - 1)
    words = np.zeros((width + 1, values.shape[1]), dtype=np.uint64)
    for k in range(64):
        word, bit = divmod(k * width, 64)
        words[word] |= values[k] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= values[k] >> np.uint64(64 - bit)
    return np.ascontiguousarray(words[:width].T).astype("<u8").view(np.uint8).reshape(len(rows), width * BLOCK // 8)


def _unpacked(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.ascontiguousarray(packed).reshape(-1, 8 * width).view("<u8").T) if width else None
    values = np.zeros((64, len(packed) * BLOCK // 64), dtype=np.uint32)
    for k in range(64 if width else 0):
        word, bit = divmod(k * width, 64)
        own = words[word] >> np.uint64(bit)
        if bit + width > 64:
            own |= words[word + 1] << np.uint64(64 - bit)
        values[k] = own & np.uint64((1 << width) - 1)
    return np.ascontiguousarray(values.T).reshape(len(packed), BLOCK)


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack ids; returns the blocks and the size in bytes of each. The last block is filled up."""
    blocks = -(-len(ids) // BLOCK)
    rows = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    head = np.zeros(blocks, dtype=_HEAD)
    head["least"] = rows.min(axis=1)
    rows = rows - head["least"][:, None]
    place = BLOCK * PERCENTILE // 100
    usual = np.partition(rows, place, axis=1)[:, place]
    head["width"] = np.ceil(np.log2(usual.astype(np.float64) + 1))
    large = (rows >> head["width"][:, None].astype(np.uint64)) > 0
    head["exceptions"] = large.sum(axis=1)
    size = _HEAD.itemsize + head["width"].astype(np.int64) * (BLOCK // 8) + head["exceptions"].astype(np.int64) * 6
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), dtype=np.uint8)
    out[start[:, None] + np.arange(_HEAD.itemsize)] = head.view(np.uint8).reshape(blocks, -1)
    for width in np.unique(head["width"]):
        own = np.flatnonzero(head["width"] == width)
        packed = _packed(rows[own], int(width))
        out[(start[own] + _HEAD.itemsize)[:, None] + np.arange(packed.shape[1])] = packed
    row, column = np.nonzero(large)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(head["exceptions"], dtype=np.int64) - head["exceptions"], head["exceptions"])
    at = start[row] + _HEAD.itemsize + head["width"][row].astype(np.int64) * (BLOCK // 8)
    out[(at + 2 * turn)[:, None] + np.arange(2)] = column.astype("<u2").view(np.uint8).reshape(-1, 2)
    at += 2 * head["exceptions"][row].astype(np.int64) + 4 * turn
    out[at[:, None] + np.arange(4)] = rows[large].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), size


def unpack(data: bytes, start: np.ndarray) -> np.ndarray:
    """Ids of whole blocks that start at the given places of data."""
    raw = np.frombuffer(data, dtype=np.uint8)
    head = np.ascontiguousarray(raw[start[:, None] + np.arange(_HEAD.itemsize)]).view(_HEAD).reshape(-1)
    rows = np.zeros((len(start), BLOCK), dtype=np.uint32)
    for width in np.unique(head["width"]):
        own = np.flatnonzero(head["width"] == width)
        packed = raw[(start[own] + _HEAD.itemsize)[:, None] + np.arange(int(width) * (BLOCK // 8))]
        rows[own] = _unpacked(packed, int(width))
    count = head["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(start)), count)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = start[row] + _HEAD.itemsize + head["width"][row].astype(np.int64) * (BLOCK // 8)
    column = np.ascontiguousarray(raw[(at + 2 * turn)[:, None] + np.arange(2)]).view("<u2").reshape(-1)
    at += 2 * count[row] + 4 * turn
    rows[row, column] = np.ascontiguousarray(raw[at[:, None] + np.arange(4)]).view("<u4").reshape(-1)
    return (rows + head["least"][:, None]).reshape(-1)


class IdWriter:
    """Writes documents' ids to a file, holding no more than a group of blocks."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.file.write(MAGIC)
        self.held: list[np.ndarray] = []
        self.waiting = self.ids = 0
        self.sizes: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []

    def write(self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add documents: their names, all their ids in a row, and how many each has."""
        table = np.zeros(len(doc_ids), dtype=_DOCUMENT)
        table["doc_id"] = [x or 0 for x in doc_ids]
        table["named"] = [x is not None for x in doc_ids]
        table["ids"] = lengths
        self.documents.append(table)
        self.held.append(ids)
        self.waiting += len(ids)
        self.ids += len(ids)
        if self.waiting >= BLOCK * BLOCKS_AT_ONCE:
            self._flush(self.waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        for at in range(0, count, BLOCK * BLOCKS_AT_ONCE):
            data, sizes = pack(ids[at : min(count, at + BLOCK * BLOCKS_AT_ONCE)])
            self.file.write(data)
            self.sizes.append(sizes)
        self.held, self.waiting = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._flush(self.waiting)
        sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        table = np.concatenate([np.zeros(0, _DOCUMENT), *self.documents])
        end = len(MAGIC) + int(sizes.sum())
        self.file.write(table.tobytes())
        self.file.write((np.cumsum(sizes) - sizes + len(MAGIC)).astype("<u8").tobytes())
        self.file.write(np.array([len(table), self.ids, len(sizes), end, end + table.nbytes], dtype="<u8").tobytes())


class IdReader:
    """Reads a file of packed ids; any block can be read alone."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        documents, self.ids, blocks, self.end, index = (int(x) for x in np.frombuffer(self._at(size - 40, 40), "<u8"))
        if self._at(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a file of packed ids")
        self.documents = np.frombuffer(self._at(self.end, documents * _DOCUMENT.itemsize), _DOCUMENT)
        self.starts = np.frombuffer(self._at(index, blocks * 8), "<u8").astype(np.int64)

    def _at(self, place: int, size: int) -> bytes:
        self.file.seek(place)
        return self.file.read(size)

    def read(self, first: int, count: int) -> np.ndarray:
        """Ids from position `first` on."""
        count = min(count, self.ids - first)
        if count <= 0:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-(first + count) // BLOCK)
        end = self.starts[b] if b < len(self.starts) else self.end
        ids = unpack(self._at(self.starts[a], end - self.starts[a]), self.starts[a:b] - self.starts[a])
        return ids[first - a * BLOCK :][:count]

    def __iter__(self) -> Iterator[np.ndarray]:
        for first in range(0, self.ids, BLOCK * BLOCKS_AT_ONCE):
            yield self.read(first, BLOCK * BLOCKS_AT_ONCE)
