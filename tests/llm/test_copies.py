"""Near copies, repeated strings and shared passages against brute force."""

import hashlib
import re

import numpy as np
import pytest

import cardlake.llm.components as components_module
import cardlake.llm.jaccard_join as jaccard_module
from corpus_pipeline import without_near_copies
from cardlake.llm.components import components
from cardlake.llm.jaccard_join import jaccard_components, one_per_component
from cardlake.llm.repeated_bytes import repeated_ranges, without_repeats
from cardlake.llm.tables import hashed_counts, present


def edited(text, *places):
    words = text.split()
    for k in places:
        words[k] = f"edit{k}"
    return " ".join(words)


def rows(prose):
    a, b = prose(1), prose(2, 300)
    return [(5, a), (3, edited(a, 4)), (9, edited(a, 4, 60)), (7, edited(a, 20, 50, 80, 110)), (7, b), (7, b), (8, b.upper()),
            (None, prose(3)), (11, None), (12, ""), (13, " \n"), (14, "one two"), (15, "One  two"), (16, prose(4) + " " + a), (17, "of " * 400)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())


def test_jaccard_components(documents, prose):
    docs = rows(prose)
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 90 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((docs[k][0] for k in range(len(docs)) if group[k] == g and docs[k][0] is not None), default=None) for g in group}
    want = [(d, len(s), names[g]) for (d, _), s, g in zip(docs, sets, group)]
    got = [tuple(r) for r in jaccard_components(documents(docs)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert jaccard_components(documents([])).count() == 0


def test_one_per_component(documents, prose):
    kept = [r.doc_id for r in one_per_component(documents(rows(prose))).collect()]
    assert {3, 11, 12, 13, 14, 16, 17} <= set(kept) and not {9, 8, 15} & set(kept)


def test_pipeline_drops_copies_with_two_changed_words(spark, documents, prose):
    text = prose(1, 100)
    docs = documents([(1, text), (2, edited(text, 30, 70)), (3, prose(2, 100))])
    assert {r.doc_id for r in without_near_copies(spark, docs, "").collect()} == {1, 3}


def test_many_copies_of_two_near_copies(documents, prose):
    long = [prose(k, 900) for k in range(3)]
    texts = [prose(1), edited(prose(1), 9)] * 60 + [edited(x, *range(k, 900, step)) for x in long for k, step in ((0, 900), (3, 90), (5, 60), (7, 25))]
    assert dict(plain_groups(texts)) == {r.doc_id: r.component_id for r in jaccard_components(documents(list(enumerate(texts)))).collect()}


def test_pairs_just_below_the_threshold_are_not_verified(documents, prose, monkeypatch):
    verified = []
    monkeypatch.setattr(jaccard_module, "_verified", lambda docs, nodes, pairs, *rest: verified.append(pairs.count()) or pairs.limit(0))
    # every two of these texts share about three quarters of their five-word shingles
    texts = [edited(prose(1, 400), *range(k, 400, 80)) for k in range(2, 80, 5)]
    jaccard_components(documents(list(enumerate(texts))), 80, 5).count()
    assert verified[-1] <= 16


def plain_groups(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(x & y) >= 90 * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return enumerate(group)


def test_counting_hashes_takes_one_job_for_all_partitions(spark):
    context = spark.sparkContext
    context.setJobGroup("counted-hashes", "")
    try:
        counts = hashed_counts(spark.range(100), lambda batch: iter([batch.column("id").to_numpy().view(np.uint64) << np.uint64(57)]), 10)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert counts.sum() == 100 and (counts > 0).sum() == 100
    # adaptive execution runs a job for the shuffle and one for the result
    assert len(context.statusTracker().getJobIdsForGroup("counted-hashes")) <= 2


def test_presence_tells_keys_apart_when_they_are_many(spark):
    rows = spark.range(2_010_000).selectExpr("id", "xxhash64(id) h")
    keys, others = rows.filter("id < 2000000"), rows.filter("id >= 1999000")
    found = {r.id for r in present(others, keys).collect()}
    assert set(range(1_999_000, 2_000_000)) <= found and len(found) < 2000
    assert found.isdisjoint(r.id for r in present(others, keys, keep=False).collect())


@pytest.mark.parametrize("links_per_task", [500_000, 5])
def test_components_of_a_path(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components_module, "LINKS_PER_TASK", links_per_task)
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 41), (41, 41), (None, 3)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(21)} | {(40, 40), (41, 40)}


def without(docs, length):
    raws = [(t or "").encode() for _, t in docs]
    seen = {}
    for k, raw in enumerate(raws):
        for i in range(len(raw) - length + 1):
            seen.setdefault(raw[i : i + length], []).append((k, i))
    gone = [set() for _ in raws]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                gone[k].update(range(i, i + length))
    return [(d, len(r), len(g), sum(i - 1 not in g for i in g), hashlib.sha256(bytes(b for i, b in enumerate(r) if i not in g)).hexdigest()) for (d, _), r, g in zip(docs, raws, gone)]


def test_without_repeats(documents, prose):
    got = [tuple(r) for r in without_repeats(documents(rows(prose))).collect()]
    assert sorted(got, key=str) == sorted(without(rows(prose), 200), key=str)
    assert without_repeats(documents([])).count() == 0


def test_large_buckets_give_the_same_ranges(documents, prose):
    docs = documents(rows(prose)).selectExpr("coalesce(doc_id, 0) id", "xxhash64(text) h", "text").distinct()

    def covered(found):
        return {(r.id, r.h, k) for r in found.collect() for k in range(r.start, r.end)}

    assert covered(repeated_ranges(docs, bucket_rows=1)) == covered(repeated_ranges(docs))
