"""Reject reports: pages, errors and message details from printed report files.

A file is a preamble, a banner page, reject pages and a summary page. Pages
start at lines beginning '1IP857010-AA'; the page index of every line is a
blocked running count and the section of each line a blocked running "last
heading" (see ``operators.sequence``), so neither a large file nor a long
page is parsed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import split_blank_runs, strip_ws
from cardlake.operators.joins import sized_broadcast
from cardlake.operators.sequence import running_count, running_last
from cardlake.sources.network_files import files_of_kind

PAGE_START = "1IP857010-AA"
ERROR_HEADINGS = (r"^\sERROR\s+SOURCE", r"^\sCODE\s+DESCRIPTION\s+MESSAGE #\s+ELEMENT ID")
DETAILS_HEADING = r"^\sMESSAGE DETAILS"

PAGE_HEADER_FIELDS = {
    "RUN DATE": "run_date", "PAGE": "page", "FILE ID": "file_id",
    "PROCESSING MODE": "processing_mode", "SOURCE MESSAGE #": "source_message_number",
    "SOURCE AMOUNT": "source_amount", "MTI-FUNCTION CODE": "mti_function_code",
    "SOURCE CURRENCY": "source_currency",
}


def page_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of reject pages with their page and section.

    Groups are numbered by the page-start lines before each line; the
    preamble group exists only when non-blank lines precede the first page
    start. The first two groups and the last are not reject pages.
    """
    df = files_of_kind(lines, "reject").select("filename", "line_number", "text") \
        .filter(strip_ws(F.col("text")) != "") \
        .withColumn("_start", F.col("text").startswith(PAGE_START))
    df = running_count(df, ["filename"], "line_number", "_start", "_starts")
    per_file = df.groupBy("filename").agg(
        F.min(F.when(F.col("_start"), F.col("line_number"))).alias("_first_start"),
        F.min("line_number").alias("_first_line"),
        F.max("_starts").alias("_max_starts"),
    ).withColumn("_pre", F.when(
        F.col("_first_start").isNull() | (F.col("_first_line") < F.col("_first_start")), 1).otherwise(0))
    df = df.join(sized_broadcast(per_file.select("filename", "_pre", "_max_starts")), "filename")
    df = df.withColumn("_group", F.col("_starts") + F.col("_pre") - 1) \
           .withColumn("_groups", F.col("_max_starts") + F.col("_pre"))
    df = df.filter((F.col("_group") >= 2) & (F.col("_group") <= F.col("_groups") - 2))
    # A page's first line (one row per page) is joined back, and the section
    # of each line is a blocked running "last heading", so no task holds a
    # whole page or file.
    firsts = df.groupBy("filename", "_group").agg(F.min("line_number").alias("page_line_number"))
    df = df.join(sized_broadcast(firsts), ["filename", "_group"], "inner")
    text = F.col("text")
    heading = (F.when(text.rlike(ERROR_HEADINGS[0]) | text.rlike(ERROR_HEADINGS[1]), "errors")
               .when(text.rlike(DETAILS_HEADING), "details"))
    df = df.withColumn("_heading", F.when(~F.col("_start"), heading))
    df = running_last(df, ["filename", "_group"], "line_number", {"_section": F.col("_heading")})
    df = df.withColumn("section", F.coalesce(F.col("_section"), F.lit("header")))
    return df.select("filename", "page_line_number", "line_number", "text", "section",
                     F.col("_heading").isNotNull().alias("is_heading"))


def pages(plines: DataFrame) -> DataFrame:
    """One header row per reject page; the last value of a key wins."""
    h = plines.filter(F.col("section") == "header").select(
        "filename", "page_line_number", "line_number",
        F.posexplode(split_blank_runs(F.regexp_replace(F.col("text"), r":\s+", ": "))).alias("_pos", "token"))
    h = h.withColumn("token", strip_ws(F.col("token"))).filter(F.col("token").rlike(r"^.+:\s+.+$"))
    h = h.select("filename", "page_line_number", "line_number", "_pos",
                 F.regexp_extract("token", r"^(.*?): ", 1).alias("key"),
                 F.regexp_extract("token", r"^.*?: (.*)$", 1).alias("value"))
    kv = h.groupBy("filename", "page_line_number", "key").agg(
        F.max_by("value", F.struct("line_number", "_pos")).alias("value"))
    wide = kv.groupBy("filename", "page_line_number").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(c) for k, c in PAGE_HEADER_FIELDS.items()])
    # Every reject page is listed, even one whose header lines carry no fields.
    keys = plines.select("filename", "page_line_number").distinct()
    wide = keys.join(wide, ["filename", "page_line_number"], "left")
    return wide.select(
        "filename", "page_line_number",
        F.try_to_date("run_date", "yyyy/MM/dd").alias("run_date"),
        F.col("page").try_cast("int").alias("page"),
        "file_id", "processing_mode", "source_message_number",
        F.regexp_replace("source_amount", ",", "").try_cast("decimal(18,2)").alias("source_amount"),
        "mti_function_code", "source_currency",
    )


def errors(plines: DataFrame) -> DataFrame:
    """One row per error; continuation lines extend the previous description."""
    e = plines.filter((F.col("section") == "errors") & ~F.col("is_heading")) \
        .withColumn("_tok", split_blank_runs(strip_ws(F.col("text"))))
    e = e.withColumn("_begins", F.size("_tok") == 4)
    e = running_count(e, ["filename", "page_line_number"], "line_number", "_begins", "_err") \
        .filter(F.col("_err") > 0)
    grouped = e.groupBy("filename", "page_line_number", "_err").agg(
        F.min_by(F.struct("line_number", "_tok"), F.when(F.col("_begins"), F.col("line_number"))).alias("_first"),
        F.sort_array(F.collect_list(F.when(~F.col("_begins"),
                                           F.struct("line_number", strip_ws(F.col("text")).alias("t"))))).alias("_more"),
    )
    more = F.array_join(F.transform("_more", lambda x: x["t"]), " ")
    description = F.when(F.size("_more") > 0,
                         F.concat_ws(" ", F.col("_first._tok")[1], more)).otherwise(F.col("_first._tok")[1])
    return grouped.select(
        "filename", "page_line_number", F.col("_first.line_number").alias("line_number"),
        F.col("_first._tok")[0].alias("error_code"), description.alias("description"),
        F.col("_first._tok")[3].alias("element_id"),
    )


def details(plines: DataFrame) -> DataFrame:
    """One key/value row per message-detail line."""
    d = plines.filter((F.col("section") == "details") & ~F.col("is_heading")) \
        .withColumn("_tok", split_blank_runs(strip_ws(F.col("text"))))
    return d.select("filename", "page_line_number", "line_number",
                    F.col("_tok")[0].alias("key"),
                    F.when(F.size("_tok") == 2, F.col("_tok")[1]).otherwise(F.lit("")).alias("value"))


# Reference SQL (DuckDB) for the reject report parsing, used to test it.
REJECT_PAGE_LINES_SQL = r"""
WITH l AS (
  SELECT filename, line_number, text, starts_with(text, '1IP857010-AA') AS st FROM network_file_lines
  WHERE starts_with(filename, 'rejects/')
    AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'IP857010-AA.*\.txt')
    AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT *, sum(CAST(st AS INTEGER)) OVER (PARTITION BY filename ORDER BY line_number) AS c FROM l),
f AS (
  SELECT filename, max(c) AS mc,
         CASE WHEN min(line_number) FILTER (WHERE st) IS NULL
                OR min(line_number) < min(line_number) FILTER (WHERE st) THEN 1 ELSE 0 END AS pre
  FROM s GROUP BY filename),
g AS (SELECT s.*, s.c + f.pre - 1 AS grp, f.mc + f.pre AS ngroups FROM s JOIN f USING (filename)),
pg AS (
  SELECT *, min(line_number) OVER (PARTITION BY filename, grp) AS page_line_number,
    CASE WHEN NOT st AND (regexp_matches(text, '^\sERROR\s+SOURCE')
                          OR regexp_matches(text, '^\sCODE\s+DESCRIPTION\s+MESSAGE #\s+ELEMENT ID')) THEN 'errors'
         WHEN NOT st AND regexp_matches(text, '^\sMESSAGE DETAILS') THEN 'details' END AS heading
  FROM g WHERE grp >= 2 AND grp <= ngroups - 2)
SELECT *, coalesce(last_value(heading IGNORE NULLS) OVER (PARTITION BY filename, grp ORDER BY line_number
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'header') AS section
FROM pg
"""

REJECT_REPORT_PAGES_SQL = r"""
WITH p AS (""" + REJECT_PAGE_LINES_SQL + r"""),
t AS (
  SELECT filename, page_line_number, line_number,
         string_split_regex(regexp_replace(text, ':\s+', ': ', 'g'), '\s{2,}') AS toks
  FROM p WHERE section = 'header'),
u AS (
  SELECT filename, page_line_number, line_number, pos,
         regexp_replace(toks[pos], '^\s+|\s+$', '', 'g') AS tok
  FROM (SELECT *, generate_subscripts(toks, 1) AS pos FROM t)),
kv AS (
  SELECT filename, page_line_number, regexp_extract(tok, '^(.*?): ', 1) AS key,
         arg_max(regexp_extract(tok, '^.*?: (.*)$', 1), line_number * 1000 + pos) AS value
  FROM u WHERE regexp_matches(tok, '^.+:\s+.+') GROUP BY ALL),
pages AS (SELECT DISTINCT filename, page_line_number FROM p),
w AS (
  SELECT filename, page_line_number,
    max(value) FILTER (WHERE key = 'RUN DATE') AS run_date, max(value) FILTER (WHERE key = 'PAGE') AS page,
    max(value) FILTER (WHERE key = 'FILE ID') AS file_id,
    max(value) FILTER (WHERE key = 'PROCESSING MODE') AS processing_mode,
    max(value) FILTER (WHERE key = 'SOURCE MESSAGE #') AS source_message_number,
    max(value) FILTER (WHERE key = 'SOURCE AMOUNT') AS source_amount,
    max(value) FILTER (WHERE key = 'MTI-FUNCTION CODE') AS mti_function_code,
    max(value) FILTER (WHERE key = 'SOURCE CURRENCY') AS source_currency
  FROM kv GROUP BY ALL)
SELECT pages.filename, pages.page_line_number, CAST(try_strptime(run_date, '%Y/%m/%d') AS DATE) AS run_date,
       TRY_CAST(page AS INTEGER) AS page, file_id, processing_mode, source_message_number,
       TRY_CAST(replace(source_amount, ',', '') AS DECIMAL(18,2)) AS source_amount, mti_function_code,
       source_currency
FROM pages LEFT JOIN w USING (filename, page_line_number)
"""

REJECT_ERRORS_SQL = r"""
WITH p AS (""" + REJECT_PAGE_LINES_SQL + r"""),
e AS (
  SELECT filename, page_line_number, line_number, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t,
         string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s{2,}') AS toks
  FROM p WHERE section = 'errors' AND heading IS NULL),
n AS (SELECT *, len(toks) = 4 AS begins,
             sum(CAST(len(toks) = 4 AS INTEGER)) OVER (PARTITION BY filename, page_line_number
                                                      ORDER BY line_number) AS err FROM e)
SELECT filename, page_line_number, min(line_number) FILTER (WHERE begins) AS line_number,
       any_value(toks[1]) FILTER (WHERE begins) AS error_code,
       concat_ws(' ', any_value(toks[2]) FILTER (WHERE begins),
                 nullif(string_agg(t, ' ' ORDER BY line_number) FILTER (WHERE NOT begins), '')) AS description,
       any_value(toks[4]) FILTER (WHERE begins) AS element_id
FROM n WHERE err > 0 GROUP BY filename, page_line_number, err
"""

REJECT_DETAILS_SQL = r"""
WITH p AS (""" + REJECT_PAGE_LINES_SQL + r""")
SELECT filename, page_line_number, line_number,
       string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s{2,}')[1] AS key,
       CASE WHEN len(string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s{2,}')) = 2
            THEN string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s{2,}')[2] ELSE '' END AS value
FROM p WHERE section = 'details' AND heading IS NULL
"""
