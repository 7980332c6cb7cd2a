"""Main text of web pages by wrappers learnt per host."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.page_wrappers import article, infer
from cardlake.llm.tables import stored
from cardlake.llm.words import slices

PAGES_PER_HOST = 16
HOST = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_wrappers(pages: DataFrame, pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """One wrapper per host: host, pattern, path.

    pages: host and html. A wrapper is learnt from about `pages_per_host` pages of its
    host, taken by a hash, so a host with very many pages needs no more room than others.
    """
    known = pages.filter("host is not null and html is not null")
    # written first, so that its size is known when the join to the whole pages is planned
    count = stored(known.groupBy("host").agg(F.count(F.lit(1)).alias("n")), "page-hosts")
    chosen = known.join(count, "host").filter(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < F.lit(pages_per_host) / F.col("n") * (1 << 30))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, path = infer(sorted(group["html"]))
        return pd.DataFrame({"host": group["host"].iloc[:1], "pattern": [wrapper.pattern()], "path": [path]})

    return chosen.select("host", "html").groupBy("host").applyInPandas(learn, "host string, pattern string, path array<string>")


def main_text(pages: DataFrame, pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """Main text of each whole page: page_id, url, text, n_chars (its code points).

    pages: columns page_id, url and html; others are ignored. One row per input row.
    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by a line feed. A null or empty page has an empty text. A page without
    a host, of a host without a wrapper, or unlike its host's wrapper is judged by
    its own elements. An empty table gives no rows.
    """
    hosted = pages.select("page_id", "url", F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")).alias("host"), "html")
    wrappers = stored(host_wrappers(hosted, pages_per_host), "page-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            text = [article(*x) for x in zip(*(part.column(c).to_pylist() for c in ("html", "path")))]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = hosted.join(wrappers.select("host", "path"), "host", "left")
    return joined.select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
