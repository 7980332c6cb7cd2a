"""Web addresses judged by lists of hosts and paths.

Everything is SQL functions on columns. A blocked Bloom filter of the listed
addresses, small enough to send to every task, drops nearly all addresses that no
entry fits; a join on the address itself then removes the filter's false hits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 8  # 64-bit words of a block
ENTRIES_PER_BLOCK = 32
MOST_BLOCKS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of an address.

    The host follows the first `://` and ends at `/`, `?`, `#` or the end; the path goes on
    to `?`, `#` or the end. Both are empty if the address is null or has no `://`.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _lanes(key: Column) -> list[Column]:
    """The bit that an address sets in each word of its block."""
    bits = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * lane).bitwiseAND(63).cast("int")) for lane in range(LANES)]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of column key: one row per block that has an entry, with its words."""
    lanes = [lane.alias(f"w{k}") for k, lane in enumerate(_lanes(F.col("key")))]
    rows = listed.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("at"), *lanes)
    return rows.groupBy("at").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(LANES)])


def _possible(candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows whose key may be listed: all that are, and few others."""
    blocks = min(MOST_BLOCKS, listed.count() // ENTRIES_PER_BLOCK + 1)
    filter_ = bloom_blocks(listed, blocks)
    has_all = [filter_[f"w{k}"].bitwiseAND(lane) == lane for k, lane in enumerate(_lanes(candidates["key"]))]
    same_block = F.pmod(F.xxhash64(candidates["key"]), F.lit(blocks)) == filter_["at"]
    # at most 2**20 blocks of 72 bytes, however long the lists are
    return candidates.join(F.broadcast(filter_), reduce(and_, has_all, same_block), "left_semi")


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """What the lists say about each page's address.

    pages: columns page_id and url. listed: host, path, verdict and level. Other
    columns are ignored. Returns one row per page: page_id, host, path (see `host_and_path`),
    entry (host and path of the entry that decided, or null), level (its level, or
    null), verdict (its verdict, or `otherwise`).

    An entry fits its host and all subdomains where the page's path starts with the
    entry's. Of several, the highest level wins, then the longest entry, then the
    verdict last in code-point order. An entry with a null in any column fits nothing; neither
    does any entry fit an address that is null or has no `://`. Repeated rows are
    judged alike. Empty lists leave every page with `otherwise`.
    """
    listed = listed.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict", "level").dropna().filter("host != ''")
    listed = listed.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"), "verdict", "level")
    # Entries differ in few ways in their number of host labels and length of path; each way gives an address one candidate.
    shapes = listed.groupBy().agg(F.collect_set(F.struct("labels", "length")).alias("shapes")).first()["shapes"]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("entry"), F.lit(None).cast("int").alias("level"), F.lit(otherwise).alias("verdict"))
    fitting = ", ".join(f"({s.labels}, {s.length})" for s in sorted(shapes))
    fitting = f"filter(array({fitting}), s -> s.col1 <= size(split(host, '[.]')) and s.col2 <= length(path))"
    keys = F.expr(f"transform({fitting}, s -> concat(substring_index(host, '.', -s.col1), substring(path, 1, s.col2)))")
    candidates = urls.filter("host != ''").select("host", "path", F.explode(keys).alias("key"))
    hits = _possible(candidates, listed).distinct().join(listed, "key")
    best = F.max(F.struct("level", F.length("key").alias("length"), "verdict", "key"))
    found = hits.groupBy("host", "path").agg(best.alias("best"))
    judged = urls.join(found, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.key").alias("entry"), F.col("best.level").cast("int").alias("level"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
