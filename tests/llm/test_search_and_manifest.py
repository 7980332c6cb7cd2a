"""Address lists, ranked search and the hash-tree manifest against plain versions."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardlake.llm import manifest
from cardlake.llm.term_search import SharedSums, ranked_documents
from cardlake.llm.url_filter import judge_urls

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_longest_entry_decides(spark):
    urls = ["http://net/x", "https://A.Example.NET/en/1?q", "https://b.example.net/EN/1", "x://notexample.com/de/", "x://example.com/de", "x://example.com/de/#a", "x://example.com?/de/", "http://u@a.example.org:80/fr/", "no address", "", None, "http://listed.org/fr/1", "http://listed.org/fr/1"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, key string")
    listed = [("net", "/", "block", 1), ("example.net", "/en/", "allow", 1), ("Example.com", "/de/", "block", 1), ("listed.org", "", "allow", 1), ("listed.org", "", "block", 1), ("org", "/fr/1", "allow", 0), (None, "/", "block", 1), ("com", None, "block", 1), ("", "", "block", 1), ("com", "/", None, 1)]
    entries = spark.createDataFrame(listed, "host string, path string, verdict string, level int")
    got = {r.page_id: (r.host, r.path, r.entry, r.verdict) for r in judge_urls(pages, entries).collect()}
    assert got == {
        0: ("net", "/x", "net/", "block"), 1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("b.example.net", "/EN/1", "net/", "block"),
        3: ("notexample.com", "/de/", None, "allow"), 4: ("example.com", "/de", None, "allow"), 5: ("example.com", "/de/", "example.com/de/", "block"), 6: ("example.com", "", None, "allow"),
        7: ("u@a.example.org:80", "/fr/", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"),
        11: ("listed.org", "/fr/1", "listed.org", "block"), 12: ("listed.org", "/fr/1", "listed.org", "block")}
    assert {r.verdict for r in judge_urls(pages, entries.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), entries).count() == 0


def test_no_listed_address_is_lost_in_the_filter(spark):
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 5000, F.lit(".example/"), "id").alias("url"))
    listed = spark.range(0, 20_000, 3).select(F.concat(F.lit("h"), F.col("id") % 5000, F.lit(".example")).alias("host"), F.concat(F.lit("/"), "id").alias("path"), F.lit("block").alias("verdict"), F.lit(0).alias("level"))
    blocked = judge_urls(pages, listed).filter("verdict = 'block'")
    # an entry also fits longer paths of its host
    want = sum(any((k // 10**d) % 3 == 0 and (k // 10**d) % 5000 == k % 5000 for d in range(len(str(k)))) for k in range(20_000))
    assert blocked.count() == want


def test_shared_sums_equal_plain_sums():
    import numpy as np

    items = [[0, 1, 2, 2, 5], [1, 2, 2, 0], [3, 2, 2, 1], [], [4], [0, 1, 2, 2, 5]]
    graph = SharedSums(items)
    values = np.arange(18, dtype=np.int64).reshape(6, 3) ** 3
    assert graph.levels and len(graph.members[0]) == 1 == len(graph.members[5])
    assert graph.scores(values).tolist() == [[int(values[own, k].sum()) for k in range(3)] for own in items]


def plain_ranks(docs, items, most):
    terms = {k: TERM.findall(lower(text or "")) for k, text in docs}
    n = sum(map(bool, terms.values()))
    total = sum(map(len, terms.values()))
    counts = {k: Counter(own) for k, own in terms.items()}
    holders = Counter(t for own in counts.values() for t in own)
    out = []
    for item, text in items:
        scores = []
        for k, own in counts.items():
            m = 75 + 25 * len(terms[k]) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in TERM.findall(lower(text or "")) if own[t])
            scores += [(-score, k)] * (score > 0)
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_ranks_equal_plain_ranks(spark, documents, prose):
    texts = [prose(k % 25, 20 + 7 * (k % 25)) for k in range(60)] + [None, "", "... !", "Été ÉTÉ kalo", "KALO kalo", "ra " * 5000]
    docs = list(enumerate(texts))
    items = [(1, prose(3, 30)), (2, prose(3, 25) + " ra ra"), (3, None), (4, "?"), (5, "kalo été"), (6, "KALO")]
    found = ranked_documents(documents(docs).repartition(5), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items, 7)
    assert ranked_documents(documents([]), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_documents(documents(docs), spark.createDataFrame([], "item_id long, text string")).count() == 0
    odd = ranked_documents(documents([(None, "kalo"), (1, "kalo"), (1, "kalo"), (2, "ra"), (3, "mi")]), spark.createDataFrame([(None, "kalo")], "item_id long, text string"))
    assert [(r.item_id, r.rank, r.doc_id) for r in odd.orderBy("rank").collect()] == [(None, 1, None), (None, 2, 1), (None, 3, 1)]


def H(text):
    return sha256(text.encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([H("".join(levels[-1][k : k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 577, 4096])
def test_nodes_stand_at_computed_positions(leaves):
    levels = plain_levels([H(str(k)) for k in range(leaves)])
    assert manifest.height(leaves) == len(levels) - 1
    log = manifest.append_nodes(levels[0], len(levels) - 1)
    assert sorted(log) == sorted(sum(levels, []))
    assert all(log[manifest.position(level, k, leaves, len(levels) - 1)] == node for level, nodes in enumerate(levels) for k, node in enumerate(nodes))


@pytest.mark.parametrize("run_levels", [1, 4])
def test_proofs_equal_plain_proofs(spark, monkeypatch, run_levels):
    # with runs of 8 leaves the logs have several tiers
    monkeypatch.setattr(manifest, "RUN_LEVELS", run_levels)
    monkeypatch.setattr(manifest, "RUN", 8**run_levels)
    rows = [(k, lang, H(f"{k} {lang}")) for lang, n in (("en", 150), (None, 9), ("", 1), ("é", 65)) for k in range(n)] + [(None, "en", H("x"))]
    rows += [(k, f"l{k}", H(str(k))) for k in range(1000, 1012)]
    rows = [(*r, r[2] if zlib.crc32(r[2].encode()) % 3 else H("changed")) for r in rows]
    got = manifest.prove_rows(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, claimed string").repartition(4))
    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    levels = {x: plain_levels([r[2] for r in trees[x]]) for x in names}
    top = plain_levels([levels[x][-1][0] for x in names])
    want = []
    for t, name in enumerate(names):
        for k, (doc_id, _, leaf, node) in enumerate(trees[name]):
            proof = ""
            for line, at in ((levels[name], k), (top, t)):
                for nodes in line[:-1]:
                    first = at // 8 * 8
                    before, after = "".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])
                    proof, node, at = proof + before + after, H(before + node + after), at // 8
            want.append((doc_id, leaf, levels[name][-1][0], top[-1][0], H(proof), node, node == top[-1][0]))
    key = lambda r: (r[1], r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_row_digests_and_empty_table(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string").select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == H("1:7-3:é:")
    assert manifest.prove_rows(spark.createDataFrame([], "doc_id long, lang string, leaf string, claimed string")).count() == 0
