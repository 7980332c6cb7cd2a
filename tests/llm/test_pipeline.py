"""The stages keep columns of any name, and the whole run returns what the token files hold."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_columns_whose_names_they_use_themselves(spark, documents, prose, tmp_path):
    extra = {"score": 7.5, "lang_pred": "x", "ambiguous": 1, "kept": "k", "found": "f", "node": 2, "copies": 3, "size": 4, "of": "o", "at": 5}
    docs = documents([(k, prose(k, 80), "en" if k % 2 else "de", "web") for k in range(12)] + [(20, prose(1, 80), "en", "web"), (21, None), (22, prose(30, 60), "en", "web")])
    docs = docs.withColumns({name: F.lit(value) for name, value in extra.items()})
    spark.createDataFrame([(1, prose(30, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = {"language": {21}, "near copies": {20}, "test items": {22}, "mixture": set()}
    for name, stage in pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        assert {r.doc_id for r in rows} == before - gone[name], name
        assert rows and all(r[c] == v for r in rows for c, v in extra.items()), name


def test_whole_run(spark, documents, prose, tmp_path, tokenizer):
    docs = documents([(k, prose(k, 60), "en", f"s{k % 3}") for k in range(9)] + [(10, prose(4, 60), "en", "s1"), (11, "12 ?", "en", "s1")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(7, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= {0, 1, 2, 3, 4, 5, 6, 8} and all(r.n_tokens > 60 for r in rows)
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
