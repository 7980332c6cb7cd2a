"""A linear-chain conditional random field that marks lines as content or boilerplate.

Each line has yes-or-no features. The model scores the features of a line and the
step from one line's mark to the next; the best sequence of marks wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardlake.llm.words import Words, rolling, span_hash

SEGMENT_LINES = 16
FEATURES = (
    "always", "short", "long", "few symbols", "many symbols", "many capitals", "digits", "bars", "double exclamation",
    "ends a sentence", "word follows itself", "line occurred before", "few distinct words", "no word",
)


class Lines:
    """The lines of a column of texts: text, n_words, repeated (equal to an earlier line with a word) and features.

    first: index of each text's first line, and the number of lines at its end.
    """

    def __init__(self, column: pa.Array, words: Words | None = None):
        self.words = words or Words(column)
        data, offsets = self.words.data, self.words.offsets
        breaks = np.flatnonzero(data == 10)
        start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
        start = start[start < len(data)]
        stops = np.append(breaks, len(data))
        end = np.minimum(stops[np.searchsorted(stops, start)], offsets[np.searchsorted(offsets, start, side="right")])
        self.start, self.end = start, end
        self.text = np.searchsorted(offsets, start, side="right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(column) + 1))
        word_at = np.searchsorted(self.words.start, np.append(start, len(data)))
        self.n_words = np.diff(word_at)
        sums = rolling(data)
        self.repeated = _again(span_hash(sums, start, end), self.text) & (self.n_words > 0)

        def share(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return (total[end] - total[start]) / np.maximum(1, end - start)

        words = span_hash(sums, self.words.start, self.words.end)
        line = np.repeat(np.arange(len(start)), self.n_words)
        follows = np.zeros(len(words), dtype=bool)
        follows[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        known = np.bincount(line, weights=_again(words, line), minlength=len(start)) / np.maximum(1, self.n_words)
        follows = np.bincount(line, weights=follows, minlength=len(start)) / np.maximum(1, self.n_words)
        symbols = share(np.isin(data, np.frombuffer(b"#*$%&|<>{}[]=_~^@", np.uint8)))
        letters = share(((data | 32) >= 97) & ((data | 32) <= 122))
        double = np.zeros(len(data), dtype=bool)
        double[1:] = (data[1:] == 33) & (data[:-1] == 33)
        closing = np.zeros(len(start), dtype=bool)
        full = self.n_words > 0
        last = data[self.words.end[word_at[1:][full] - 1] - 1]
        closing[full] = np.isin(last, np.frombuffer(b".!?", np.uint8))
        self.features = np.stack([
            np.ones(len(start), dtype=bool), self.n_words < 4, self.n_words > 15, symbols > 0.01, symbols > 0.08,
            share((data >= 65) & (data <= 90)) > 0.4 * letters, share((data >= 48) & (data <= 57)) > 0.1, share(data == 124) > 0.02,
            share(double) > 0.02, closing, follows > 0.2, self.repeated, (known > 0.6) & (self.n_words > 8), ~full,
        ], axis=1)


def _again(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether a value occurred before in its group."""
    order = np.lexsort((np.arange(len(values)), values, group))
    same = np.zeros(len(values), dtype=bool)
    same[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    return same


@dataclass
class LineModel:
    """weights: score of content against boilerplate per feature; steps[a, b]: score of mark b after mark a (1: content)."""

    weights: np.ndarray
    steps: np.ndarray

    def content(self, lines: Lines) -> np.ndarray:
        """Marks of all lines by Viterbi decoding, all texts side by side."""
        score = lines.features @ self.weights
        size = np.diff(lines.first)
        order = np.argsort(-size, kind="stable")
        size, first = size[order], lines.first[:-1][order]
        best = np.zeros((len(size), 2))
        came = np.zeros((len(score), 2), dtype=np.int8)
        for t in range(size[0] if len(size) else 0):
            n = np.searchsorted(-size, -t, side="left")
            at = first[:n] + t
            if t:
                ways = best[:n, :, None] + self.steps
                came[at] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1)
            best[:n, 1] += score[at]
        marks = np.zeros(len(score), dtype=np.int8)
        now = best.argmax(axis=1).astype(np.int8)
        for t in range((size[0] if len(size) else 0) - 1, -1, -1):
            n = np.searchsorted(-size, -t, side="left")
            at = first[:n] + t
            marks[at] = now[:n]
            now[:n] = came[at, now[:n]]
        return marks.astype(bool)


def train(features: np.ndarray, marks: np.ndarray, first: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximise the likelihood of marked line sequences by gradient steps (Adam).

    features and marks of all lines in a row; first: index of each sequence's first line, and their number.
    """
    cuts = np.unique(np.concatenate([np.arange(a, b, SEGMENT_LINES) for a, b in zip(first[:-1], first[1:])] + [[len(marks)]]).astype(np.int64))
    size = np.diff(cuts)
    x = np.zeros((len(size), SEGMENT_LINES, features.shape[1]))
    y = np.zeros((len(size), SEGMENT_LINES), dtype=np.int64)
    here = np.arange(SEGMENT_LINES) < size[:, None]
    x[here], y[here] = features, marks
    both = here[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    pull = np.einsum("nt,ntk->k", (y * here).astype(float), x)
    theta = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for r in range(1, rounds + 1):
        steps = theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros(y.shape), x @ theta[:-4]], axis=2)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, SEGMENT_LINES):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, 0, None] + steps[0], ahead[:, t - 1, 1, None] + steps[1]) + score[:, t]
        for t in range(SEGMENT_LINES - 2, -1, -1):
            after = back[:, t + 1] + score[:, t + 1]
            value = np.logaddexp(steps[:, 0] + after[:, 0, None], steps[:, 1] + after[:, 1, None])
            back[:, t] = np.where(here[:, t + 1, None], value, 0)
        total = np.logaddexp(*(ahead + back)[:, 0].T)
        chance = np.exp(ahead + back - total[:, None, None])[..., 1] * here
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + back)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slope = np.concatenate([pull - np.einsum("nt,ntk->k", chance, x), (seen - pair.sum(axis=(0, 1))).ravel()]) / max(1, len(marks)) - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))
