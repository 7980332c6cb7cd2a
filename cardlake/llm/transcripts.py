"""Speaker roles of raw chat transcripts, by a hidden Markov model over lines.

The hidden state of a line is its speaker's role and whether the line begins a turn.
What is seen of it is its speaker marker, if any, and its form. Viterbi decoding finds
the most probable states, also where markers are missing or unusual.

A long transcript is decoded in blocks: each block gives the best score from any state to any
other, these few numbers give the states between blocks, and then each block is decoded alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import stored
from cardlake.operators.sequence import running_count

ROLES = ("system", "user", "assistant")
BLOCK_LINES = 5000
MARKERS = {
    "system": r"system|instructions?|context",
    "user": r"user|human|customer|question|q|me",
    "assistant": r"assistant|ai|bot|agent|answer|a|model",
}
_MARKER = r"^\s*(?:#{1,4}\s*|\*\*|<\|?|\[)?(?i:(%s))(?:\*\*:?|\|?>|\]:?|:|\s*-)\s*"
_OTHER = r"^\s*[A-Z][\w .]{0,20}:\s"


def observation() -> Column:
    """What is seen of a line: which role its marker names (3: an unknown name, 4: none) and its form."""
    text = F.coalesce("text", F.lit(""))
    marker = F.lit(4)
    marker = F.when(text.rlike(_OTHER), 3).otherwise(marker)
    for k, names in enumerate(MARKERS.values()):
        marker = F.when(text.rlike(_MARKER % names), k).otherwise(marker)
    form = F.when(F.trim(text) == "", 0).when(text.rlike(r"\?\s*$"), 1).when(F.length(text) > 200, 2).otherwise(3)
    return (marker * 4 + form).cast("int")


@dataclass
class TurnModel:
    """Log probabilities: start[state], step[state, next state], seen[state, observation]; state: 2 * role + (0: begins a turn)."""

    start: np.ndarray
    step: np.ndarray
    seen: np.ndarray


def train_turn_model(lines: DataFrame) -> TurnModel:
    """Count states, steps and observations of lines with known roles.

    lines: conv_id, line (from 1), text, role and begins (whether the line begins a turn).
    """
    state = (F.element_at(F.create_map(*[F.lit(x) for k, r in enumerate(ROLES) for x in (r, 2 * k)]), F.col("role")) + F.when(F.col("begins"), 0).otherwise(1)).cast("int")
    known = lines.filter(F.col("role").isin(*ROLES)).select("conv_id", "line", state.alias("state"), observation().alias("seen"))
    after = known.select("conv_id", (F.col("line") - 1).alias("line"), F.col("state").alias("next"))
    start, step, seen = np.full(6, 0.1), np.full((6, 6), 0.1), np.full((6, 20), 0.1)
    for r in known.join(after, ["conv_id", "line"], "left").groupBy("state", "next", "seen", (F.col("line") == 1).alias("first")).count().collect():
        seen[r["state"], r["seen"]] += r["count"]
        start[r["state"]] += r["count"] * r["first"]
        if r["next"] is not None:
            step[r["state"], r["next"]] += r["count"]
    step[:, 1::2] *= np.repeat(np.eye(3), 2, axis=0) + 1e-9  # a turn goes on only in its own role
    start[1::2] = 1e-9
    return TurnModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, step, seen)))


def _groups(batches: Iterator[pa.RecordBatch], work: Callable) -> Iterator[tuple]:
    """work(key, rows) for each run of equal (conv_id, block) in sorted rows."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != key:
                if rows:
                    yield from work(key, rows)
                key, rows = row[:2], []
            rows.append(row[2:])
    if rows:
        yield from work(key, rows)


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def decode_states(lines: DataFrame, model: TurnModel, block: int = BLOCK_LINES) -> DataFrame:
    """Most probable state of each line: conv_id, line, state. lines: conv_id, line (from 1, no gaps) and text."""
    seen = lines.select("conv_id", F.floor((F.col("line") - 1) / block).alias("block"), "line", observation().alias("seen"))
    longs, ints = pa.int64(), pa.int32()

    def best(scores: np.ndarray, o: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
        ways = scores[..., :, None] + (model.start[None, :] if first else model.step)
        return ways.max(axis=-2) + model.seen[:, o], ways.argmax(axis=-2)

    def summary(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        scores = np.where(np.eye(6, dtype=bool), 0.0, -np.inf)
        for line, o in rows:
            scores = best(scores, o, line == 1)[0]
        yield *key, scores.tobytes()

    def between(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        scores, back = np.zeros(6), []
        for _, matrix in rows:
            ways = scores[:, None] + np.frombuffer(matrix).reshape(6, 6)
            back.append(ways.argmax(axis=0))
            scores = ways.max(axis=0)
        out = int(scores.argmax())
        for (number, _), came in zip(rows[::-1], back[::-1]):
            yield key[0], number, int(came[out]), out
            out = int(came[out])

    def inside(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        into, out = rows[0][2:]
        scores, back = np.where(np.arange(6) == into, 0.0, -np.inf), []
        for line, o, *_ in rows:
            scores, came = best(scores, o, line == 1)
            back.append(came)
        for (line, *_), came in zip(rows[::-1], back[::-1]):
            yield key[0], line, out
            out = int(came[out])

    def run(df: DataFrame, work: Callable, names: list[str], kinds: list[pa.DataType], schema: str) -> DataFrame:
        return df.mapInArrow(lambda b: _batches(_groups(b, work), names, kinds), schema)

    by_block = seen.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "line")
    blocks = run(by_block, summary, ["conv_id", "block", "scores"], [longs, longs, pa.binary()], "conv_id long, block long, scores binary")
    blocks = blocks.select("conv_id", F.lit(0).cast("long").alias("all"), "block", "scores").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    edges = stored(run(blocks, between, ["conv_id", "block", "into", "out"], [longs, longs, ints, ints], "conv_id long, block long, into int, out int"), "transcript-blocks")
    ready = seen.join(edges.withColumnRenamed("conv_id", "c"), F.col("c").eqNullSafe(F.col("conv_id")) & (edges["block"] == seen["block"])).select("conv_id", seen["block"], "line", "seen", "into", "out")
    ready = ready.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "line")
    return run(ready, inside, ["conv_id", "line", "state"], [longs, longs, ints], "conv_id long, line long, state int")


def parse_transcripts(lines: DataFrame, model: TurnModel, block: int = BLOCK_LINES) -> DataFrame:
    """Turns of raw transcripts: conv_id, turn (from 1), role, text (markers removed) and rendered.

    lines: conv_id, line (from 1, no gaps within a transcript) and text; others are
    ignored. `rendered` is the turn in canonical form: <|im_start|>role, its text,
    <|im_end|>. A text that holds such a mark gets a backslash after its first sign (one
    more, if it has some), so that no text can begin or end a turn. Null lines count as empty; lines of a null conv_id form one transcript. An empty
    table gives no rows.
    """
    states = decode_states(lines, model, block).withColumn("begins", F.col("state") % 2 == 0)
    states = stored(running_count(states, ["conv_id"], "line", "begins", "turn", block=block), "transcript-states")
    states = states.select(F.col("conv_id").alias("c"), F.col("line").alias("l"), "state", "turn")
    rows = lines.select("conv_id", "line", "text").join(states, F.col("c").eqNullSafe(F.col("conv_id")) & (F.col("l") == F.col("line")))
    marker = _MARKER % "|".join(MARKERS.values())
    text = F.when(F.col("state") % 2 == 0, F.regexp_replace(F.coalesce("text", F.lit("")), marker, "")).otherwise(F.coalesce("text", F.lit("")))
    role = F.element_at(F.array(*map(F.lit, ROLES)), (F.floor(F.col("state") / 2) + 1).cast("int"))
    turns = rows.groupBy("conv_id", "turn", role.alias("role")).agg(F.sort_array(F.collect_list(F.struct("line", text.alias("text")))).alias("lines"))
    turns = turns.select("conv_id", "turn", "role", F.array_join("lines.text", "\n").alias("text"))
    safe = F.regexp_replace("text", r"<(\\*)\|im_(start|end)\|>", r"<\\$1|im_$2|>")
    return turns.withColumn("rendered", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), safe, F.lit("<|im_end|>")))
