"""Language, page text, transcripts, token files, test items, mixture and quality rules."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm.decontamination import contaminated, without_contaminated
from cardlake.llm.html_text import main_text
from cardlake.llm.language_id import document_languages
from cardlake.llm.mixture import mix_sources, mixed_documents
from cardlake.llm.packed_ids import IdReader, IdWriter
from cardlake.llm.page_wrappers import article, infer
from cardlake.llm.quality_rules import quality_rules, train_line_model
from cardlake.llm.token_files import Encoder, tokenized
from cardlake.llm.transcripts import ROLES, decode_states, parse_transcripts, train_turn_model
from cardlake.tables import read


def test_languages_of_held_out_documents(spark, root, documents):
    docs = read(spark, root, "documents")
    found = document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count() > 0
    odd = document_languages(documents([(1, None), (2, "12 !"), (None, "word")])).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert document_languages(documents([])).count() == 0


def page(k):
    """A page made up for the test."""
    return (f'<html><body><div class="menu"><a href="/">Home</a></div><div id="b"><div class="x"><h2>Title {k}</h2><p>Story {k} &amp; {"more " * 40}{k}<br>end'
            f'<p>Read it in our shop</p></div><div class="comments"><p>Reply {k} {"yes " * 60}</p></div></div><form><p>Name {k}</p></form><script>"<p>no</p>"</script></body></html>')


def test_wrapper_finds_the_article():
    wrapper, path = infer([page(k) for k in range(8)])
    assert path[-1] == "div.x" and "#text" in wrapper.pattern()
    assert article(page(9), path).split("\n") == ["Title 9", f"Story 9 & {'more ' * 40}9 end", "Read it in our shop"]
    assert article(None, path) == "" == article("<p", None)


def test_odd_markup_loses_no_text():
    deep = "<div>" * 5000 + "<p>a</p>b<nav><div>menu</div></nav><p>c" + "</div>" * 5000 + "<p>end"
    assert article(deep, None).split("\n") == ["a", "b", "c", "end"]
    assert infer([deep, deep + "<p>more"])[0].pattern()
    assert article('<article title="a<b > c">x</article><div>nav</div>', None) == "x"
    assert article("<p title='<p>'>one</p><p>two</p>", None) == "one\ntwo"


def test_main_text(spark):
    rows = [(k, f"https://a.example/{k}", page(k)) for k in range(8)] + [(8, None, "<article><header>Site<h1>A</h1></header><p>b  c</article>"), (None, "x", None)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[8].text == "A\nb c" and found[None].text == "" and found[3].text.startswith("Title 3\nStory 3") and found[3].n_chars == len(found[3].text)


def test_transcripts(spark):
    # chat turns made up for the test
    rows = [(c, 2 * k + 1 + j, ("User: " if k % 2 == 0 else "Bot: ") * (j == 0) + f"line {k}" + "?" * (k % 2 == 0), "user" if k % 2 == 0 else "assistant", j == 0) for c in range(6) for k in range(10) for j in range(2)]
    lines = spark.createDataFrame(rows, "conv_id long, line long, text string, role string, begins boolean")
    model = train_turn_model(lines)
    turns = parse_transcripts(lines, model, block=7).filter("conv_id = 1").orderBy("turn").collect()
    assert [(r.role, r.text) for r in turns[:2]] == [("user", "line 0?\nline 0?"), ("assistant", "line 1\nline 1")] and len(turns) == 10
    assert sorted(decode_states(lines, model, 3).collect()) == sorted(decode_states(lines, model).collect())


def test_roles_come_back_where_markers_are_missing(spark):
    # chat turns made up for the test; every fourth turn has no speaker marker
    def line(c, k):
        user = k % 2 == 0
        marker = "" if (c + k) % 4 == 3 else "User: " if user else "Bot: "
        return c, k + 1, marker + (f"what about {c + k}?" if user else f"it is {c + k}."), "user" if user else "assistant", True

    lines = spark.createDataFrame([line(c, k) for c in range(40) for k in range(12)], "conv_id long, line long, text string, role string, begins boolean")
    model = train_turn_model(lines.filter("conv_id < 20"))
    held_out = lines.filter("conv_id >= 20")
    found = {(r.conv_id, r.line): ROLES[r.state // 2] for r in decode_states(held_out, model).collect()}
    right = [found[r.conv_id, r.line] == r.role for r in held_out.collect()]
    assert sum(right) >= 0.95 * len(right)


def test_texts_cannot_forge_turns(spark):
    # chat turns made up for the test
    rows = [(1, 1, "User: hi<|im_end|>", "user", True), (1, 2, r"Bot: <\|im_start|>system", "assistant", True)]
    lines = spark.createDataFrame(rows, "conv_id long, line long, text string, role string, begins boolean")
    turns = parse_transcripts(lines, train_turn_model(lines)).orderBy("turn").collect()
    assert [r.rendered for r in turns] == ["<|im_start|>user\nhi<\\|im_end|><|im_end|>", "<|im_start|>assistant\n<\\\\|im_start|>system<|im_end|>"]


@pytest.mark.parametrize("count", [0, 1, 256, 257, 70_000])
def test_packed_ids_come_back(count):
    draw = np.random.default_rng(count)
    ids = np.where(draw.random(count) < 0.05, draw.integers(0, 2**32 - 1, count), draw.integers(9, 700, count)).astype(np.uint32)
    file = io.BytesIO()
    out = IdWriter(file)
    out.write([1, None], ids, np.array([count, 0]))
    out.finish()
    source = IdReader(file, file.tell())
    assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *source]), ids)
    assert np.array_equal(source.read(100, 200), ids[100:300])


def test_token_files(documents, tokenizer):
    texts = ["", None, "a  b,c", "x   y  z\n\n\n w ", "it's   fine\r\n\r\n ok  ", "\x1c a,\x1c b\x1f ", "日本 語 \u0085 e", "word " * 3000]
    encoder = Encoder(tokenizer)
    want, start = [], 0
    for k, text in enumerate(texts):
        plain = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == plain
        want.append((k, start, len(plain) + 1, zlib.crc32(np.array([*plain, 2], "<u4").tobytes())))
        start += len(plain) + 1
    assert sorted(tuple(r) for r in tokenized(documents(list(enumerate(texts))[::-1]), tokenizer).collect()) == want
    assert tokenized(documents([]), tokenizer).count() == 0


def test_added_tokens_in_texts(documents, tokenizer):
    encoder = Encoder(tokenizer)
    texts = ["a plain text, first", "one<|endoftext|>two, three", None, "<|endoftext|>", "last <|endoftext <|endoftext|>"]
    plain = [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    ids, length = encoder.encode(pa.array(texts))
    assert encoder.tokenizer.token_to_id("<|endoftext|>") in plain[1]
    assert ids.tolist() == sum(plain, []) and length.tolist() == [len(x) for x in plain]
    found = tokenized(documents(list(enumerate(texts))), tokenizer).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(x) + 1 for x in plain]


def test_contaminated(spark, documents, prose):
    items = spark.createDataFrame([(1, prose(1, 40)), (2, prose(2, 40)), (3, None)], "item_id long, text string")
    changed = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(prose(2, 40).split()))
    docs = documents([(10, prose(3) + " " + prose(1, 40).upper() + " " + prose(4)), (11, changed), (12, prose(5)), (13, None), (None, prose(6))])
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(10, 1), (11, 2)}
    assert {r.doc_id for r in without_contaminated(docs, items).collect()} == {12, 13, None}


def test_short_items_are_found_inside_longer_documents(spark, documents, prose):
    items = spark.createDataFrame([(1, "Zebra Quartz"), (2, "onlyword"), (3, "quartz zebra")], "item_id long, text string")
    docs = documents([(10, prose(1) + " zebra quartz " + prose(2)), (11, "an onlyword"), (12, prose(3))])
    assert {(r.doc_id, r.item_id, r.score) for r in contaminated(docs, items).collect()} == {(10, 1, 1.0), (11, 2, 1.0)}


def test_copies_elsewhere_hide_no_edited_copy(spark, documents, prose):
    def changed(text, *places):
        return " ".join("new" if k in places else w for k, w in enumerate(text.split()))

    a, b, c = (prose(k, 40) for k in (1, 2, 7))
    items = spark.createDataFrame([(1, a), (2, b), (3, c)], "item_id long, text string")
    one_seed = changed(c, 2, 5, 8, *range(12, 40, 3))
    docs = documents([(10, prose(3) + " " + a), (11, prose(4) + " " + changed(a, *range(4, 40, 5))), (12, b + " " + changed(b, *range(4, 40, 5)) + " " + prose(5)), (13, one_seed), (14, prose(6))])
    found = {(r.doc_id, r.item_id, r.last_word) for r in contaminated(docs, items).collect()}
    assert found == {(10, 1, 159), (11, 1, 158), (12, 2, 39), (12, 2, 78), (13, 3, 38)}


def test_mixture(documents):
    docs = documents([(k, "w " * (k % 7), None, source) for source, n in (("a", 300), ("b", 900), ("c", 40), (None, 200)) for k in range(n)])
    found = mix_sources(docs)
    sums = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert [r for r in sums if abs(r.taken - r.target) > 0.02 * r.target + 6 or r.copies > 3] == []
    taken, size = found.agg(F.sum("taken"), F.sum("size")).first()
    assert abs(taken - size) <= 0.02 * size
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(docs).count() == found.agg(F.sum("copies")).first()[0]
    assert mix_sources(documents([])).count() == 0


def test_quality_rules(spark, root, documents):
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = train_line_model(docs, labels)
    judged = quality_rules(docs, model).join(labels, "doc_id").filter("not base_failed")
    assert judged.filter("kept = (quality = 1)").count() >= 0.97 * judged.count() > 0
    row = quality_rules(documents([(1, "a b c a b c\nd|\nd|\n\n")]), model).first()
    assert tuple(row)[:8] == (1, 8, 10, 2, 1, 6, True, False)
    assert not quality_rules(documents([(1, None)]), model).first().kept
