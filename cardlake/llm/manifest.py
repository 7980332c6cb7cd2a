"""A hash tree over a dataset, kept as append-only logs, with a proof for every row.

Rows are the leaves of one tree per group, eight to a node; the groups' roots are the
leaves of a last tree. Builders take aligned runs of leaves and append every
node right after its last leaf, in postorder. So a node's position follows from the
sizes of the subtrees before it (`position`), and a proof reads its siblings at
computed places instead of searching for them.

A builder takes up to 8**4 leaves. The roots of its runs are the leaves of
the next tier's builders, and so on until one run is left. Proofs go the other
way: each run passes the siblings above it to the runs below. No task holds
more than one run at a time, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import stored

WIDTH = 8
RUN_LEVELS = 4
RUN = WIDTH**RUN_LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) over values: each its UTF-8 length, a colon and its text, or `-` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves, where every eight nodes get a parent until one node is left."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place of a node in the log over so many leaves, `levels` high; leaves are level 0."""
    last = min((index + 1) * WIDTH**level, leaves) - 1
    return last + sum(last // WIDTH**k for k in range(1, levels + 1)) + level


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes over the leaves in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == WIDTH and level < levels:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(_hash("".join(run)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their number (at, from 0) in their tree and the tree's number of leaves.

    Parts of the order are numbered on their own, then moved by the sizes of the parts before them.
    """
    names = rows.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tree, n = None, 0
        for batch in batches:
            at = []
            for own in batch.column("tree").to_pylist():
                if own != tree:
                    tree, n = own, 0
                at.append(n)
                n += 1
            yield pa.record_batch([*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(at, pa.int64())], [*names, "part", "at"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ordered.mapInArrow(number, f"{kinds}, part int, at long"), "manifest-leaves")
    sizes = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree").orderBy("part")
    everyone = Window.partitionBy("tree")
    sizes = sizes.select("tree", "part", (F.sum("n").over(whole) - F.col("n")).alias("before"), F.sum("n").over(everyone).alias("leaves"))
    return placed.join(sizes, ["tree", "part"]).select(*names, (F.col("at") + F.col("before")).alias("at"), "leaves")


def _append(rows: DataFrame) -> DataFrame:
    """One row per aligned run of leaves: tree, run, leaves (of the tree), items, nodes (its log).

    rows: tree, at, leaves, digest and item (whatever belongs to a leaf).
    """
    run = F.floor(F.col("at") / RUN).alias("run")
    kind = rows.schema["item"].dataType.simpleString()
    runs = rows.groupBy("tree", run, "leaves").agg(F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("own"))
    runs = runs.select("tree", "run", "leaves", F.col("own.digest").alias("digests"), F.col("own.item").alias("items"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, leaves in enumerate(batch.column("leaves").to_pylist()):
                nodes = append_nodes(batch.column("digests")[k].as_py(), min(RUN_LEVELS, height(leaves)))
                one = batch.slice(k, 1)
                yield pa.record_batch([*[one.column(c) for c in ("tree", "run", "leaves", "items")], pa.array([nodes])], ["tree", "run", "leaves", "items", "nodes"])

    return stored(runs.mapInArrow(build, f"tree string, run long, leaves long, items array<{kind}>, nodes array<string>"), "manifest-log")


def append_log(rows: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table per tier. rows as in `_append`."""
    tiers = [_append(rows)]
    most = tiers[0].agg(F.max("leaves")).first()[0] or 0
    while most > RUN:
        roots = tiers[-1].select("tree", F.col("run").alias("at"), F.ceil(F.col("leaves") / RUN).alias("leaves"), F.element_at("nodes", -1).alias("digest"), F.lit(None).cast("string").alias("item"))
        tiers.append(_append(roots))
        most = -(-most // RUN)
    return tiers


def _run_proofs(nodes: list[str], leaves: int, levels: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a run, the text of its siblings before and after it at every level."""
    texts, sizes = [], [leaves]
    for level in range(levels):
        texts.append("".join(nodes[position(level, k, leaves, levels)] for k in range(sizes[-1])))
        sizes.append(-(-sizes[-1] // WIDTH))
    for leaf in range(leaves):
        proof, index = [], leaf
        for text in texts:
            first = index // WIDTH * WIDTH
            proof.append((text[64 * first : 64 * index], text[64 * index + 64 : 64 * (first + WIDTH)]))
            index //= WIDTH
        yield proof


def _with_paths(tier: DataFrame, above: DataFrame | None) -> DataFrame:
    """Runs with what lies above them: before and after (siblings' text by level), subroot, root."""
    if above is None:
        none = F.array().cast("array<string>")
        return tier.select("*", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.element_at("nodes", -1).alias("root"))
    return tier.join(above, ["tree", "run"])


def _members(runs: DataFrame, trees: bool) -> DataFrame:
    """Paths of the runs, or with `trees` of the whole trees, whose roots are the leaves of these runs."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count, levels = len(row["items"]), min(RUN_LEVELS, height(row["leaves"]))
                out = {k: [] for k in ("tree", "run", "before", "after", "subroot", "root")}
                for k, proof in enumerate(_run_proofs(row["nodes"], count, levels)):
                    out["tree"].append(row["items"][k] if trees else row["tree"])
                    out["run"].append(0 if trees else row["run"] * RUN + k)
                    out["before"].append([x for x, _ in proof] + row["before"])
                    out["after"].append([x for _, x in proof] + row["after"])
                    out["subroot"].append(row["nodes"][position(0, k, count, levels)] if trees else row["subroot"])
                    out["root"].append(row["root"])
                yield pa.RecordBatch.from_pydict(out, schema)

    texts = pa.list_(pa.string())
    schema = pa.schema([("tree", pa.string()), ("run", pa.int64()), ("before", texts), ("after", texts), ("subroot", pa.string()), ("root", pa.string())])
    return runs.mapInArrow(paths, "tree string, run long, before array<string>, after array<string>, subroot string, root string")


def _checked(runs: DataFrame) -> DataFrame:
    """Every leaf's proof, and the root that its claimed digest leads to."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count, levels = len(row["items"]), min(RUN_LEVELS, height(row["leaves"]))
                above = list(zip(row["before"], row["after"]))
                out = {k: [] for k in schema.names}
                for k, proof in enumerate(_run_proofs(row["nodes"], count, levels)):
                    proof += above
                    node = row["items"][k]["claimed"]
                    for before, after in proof:
                        node = _hash(before + node + after)
                    out["doc_id"].append(row["items"][k]["doc_id"])
                    out["leaf"].append(row["nodes"][position(0, k, count, levels)])
                    out["proof_sha256"].append(_hash("".join(x + y for x, y in proof)))
                    out["folded_root"].append(node)
                out["subroot"] = [row["subroot"]] * count
                out["root"] = [row["root"]] * count
                out["verified"] = [x == row["root"] for x in out["folded_root"]]
                yield pa.RecordBatch.from_pydict(out, schema)

    text = pa.string()
    schema = pa.schema([("doc_id", pa.int64()), ("leaf", text), ("subroot", text), ("root", text), ("proof_sha256", text), ("folded_root", text), ("verified", pa.bool_())])
    return runs.mapInArrow(fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree over a dataset's digests and check a claimed digest for every row.

    rows: doc_id (long), lang, leaf and claimed (hex digests, see `row_digest`); others are
    ignored. Returns one row per input row: doc_id, leaf, subroot (root of its
    language's tree), root, proof_sha256 (over its siblings, from the lowest level up,
    left to right), folded_root (the root that the claimed digest and the siblings give),
    verified (whether it is the root).

    Leaves ascend by doc_id, null first; rows with one doc_id by digest. Trees ascend by
    language in UTF-8 order, rows without one first. A tree with one leaf has it as its root. An
    empty table gives no rows.
    """
    # a tree's name says whether its language is null and keeps the order
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = stored(rows.select(tree.alias("tree"), F.col("leaf").alias("digest"), F.struct("doc_id", "claimed").alias("item")), "manifest-rows")
    logs = append_log(_numbered(rows, "item.doc_id", "digest"))
    tops = logs[-1].select(F.lit("").alias("tree"), F.element_at("nodes", -1).alias("digest"), F.col("tree").alias("item"))
    last, *higher = append_log(_numbered(tops, "item"))
    above = None
    for tier in reversed(higher):
        above = _members(_with_paths(tier, above), trees=False)
    above = _members(_with_paths(last, above), trees=True)
    for tier in reversed(logs[1:]):
        above = _members(_with_paths(tier, above), trees=False)
    return _checked(_with_paths(logs[0], above))
