"""Printed settlement reports (VSS-110/120/130/140) to typed record tables.

Steps, each a DataFrame function over ``(filename, line_number, text)``:

1. ``segments``: complete reports, each line tagged with report id and sequence.
2. ``line_tags``: header, footer, heading, section, no-data or record.
3. ``headers``: key/value header fields per report, the latest line winning.
4. ``section_paths``: indented section titles above each record.
5. ``vss_records``: fixed-column slices of the record lines of one report type.

The few lines that open or close a report give its first and last line; all
other lines find their report by a join on blocks of lines, so no order of
whole files is needed. ``parse_settlement`` does this once and keeps the tagged
lines in the shared checkpoint folder, from which each record table is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.dates import parse_ddmmmyy
from cardlake.functions.text import collapse_ws, leading_ws_count, split_blank_runs, strip_ws
from cardlake.operators.joins import sized_broadcast
from cardlake.operators.sequence import running_count
from cardlake.session import checkpoint_root
from cardlake.sources.network_files import files_of_kind

REPORT_IDS = ("VSS-110", "VSS-120", "VSS-130", "VSS-140")

# Column-heading patterns per report id (words in order, any text between).
HEADING_PATTERNS = {
    "VSS-110": ("CREDIT.*DEBIT.*TOTAL", "COUNT.*AMOUNT.*AMOUNT.*AMOUNT"),
    "VSS-120": ("RATE.*COUNT.*CLEARING.*INTERCHANGE.*INTERCHANGE", "TABLE.*AMOUNT.*VALUE.*VALUE",
                "ID.*CREDITS.*DEBITS"),
    "VSS-130": ("REIMBURSEMENT.*REIMBURSEMENT", "COUNT.*INTERCHANGE.*FEE.*FEE", "AMOUNT.*CREDITS.*DEBITS"),
    "VSS-140": ("COUNT.*INTERCHANGE.*VISA CHARGES.*VISA CHARGES", "AMOUNT.*CREDITS.*DEBITS"),
}

SECTION_MAX_CHARS = 50
HIERARCHY_LEVELS = 10

# Record slices per report id: (column, start, end or None, kind).
RECORD_LAYOUTS = {
    "VSS-110": (("name", 0, 40, "text"), ("count", 40, 51, "int"),
                ("credit_amount", 51, 77, "amount"), ("debit_amount", 77, 103, "amount"),
                ("total_amount", 103, None, "text")),
    "VSS-120": (("name", 0, 50, "text"), ("count", 50, 66, "int"), ("clearing_amount", 66, 89, "text"),
                ("interchange_value_credits", 89, 110, "amount"),
                ("interchange_value_debits", 110, None, "amount")),
    "VSS-130": (("name", 0, 50, "text"), ("count", 50, 66, "int"), ("interchange_amount", 66, 89, "text"),
                ("reimbursement_fee_credits", 89, 110, "amount"),
                ("reimbursement_fee_debits", 110, None, "amount")),
    "VSS-140": (("name", 0, 50, "text"), ("count", 50, 66, "int"), ("interchange_amount", 66, 89, "text"),
                ("visa_charges_credits", 89, 110, "amount"), ("visa_charges_debits", 110, None, "amount")),
}

# Header fields carried onto every record, and per-report extras.
COMMON_HEADERS = ("reporting_for", "proc_date", "rollup_to", "report_date", "funds_xfer_entity",
                  "settlement_currency")
EXTRA_HEADERS = {"VSS-110": ("funds_transfer_amount",), "VSS-120": ("clearing_currency",)}
DATE_HEADERS = ("proc_date", "report_date")

JOIN_BLOCK = 1_000  # lines per block when lines look for their report
SECTION_BLOCK = 50_000  # lines of one report walked by one task
OPEN_SECTIONS = "array<struct<indent:int,title:string>>"


def segments(lines: DataFrame) -> DataFrame:
    """Lines of complete reports with ``report_seq`` and ``report_id``.

    A report opens at a 'REPORT ID:' line met outside a report and closes at
    its 'END OF ... REPORT' footer; page headers inside do not split it, text
    outside reports is ignored and a report left open at file end is dropped.
    """
    text = F.col("text")
    kept = files_of_kind(lines, "settlement").select("filename", "line_number", "text") \
        .filter((strip_ws(text) != "") & ~text.contains("CAUTION:"))
    reports = _report_bounds(kept)
    spans = reports.withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("_first") / JOIN_BLOCK), F.floor(F.col("_last") / JOIN_BLOCK))))
    placed = kept.withColumn("_block", F.floor(F.col("line_number") / JOIN_BLOCK))
    return placed.join(sized_broadcast(spans), ["filename", "_block"]) \
        .filter(F.col("line_number").between(F.col("_first"), F.col("_last"))) \
        .select("filename", "report_seq", "report_id", "line_number", "text")


def _report_bounds(kept: DataFrame) -> DataFrame:
    """First and last line, id and number of each complete report.

    Footers counted before a line give stretches that end at a footer; a
    stretch's report starts at its first opening line.
    """
    text = F.col("text")
    marks = kept.withColumns({"_closer": text.rlike("END OF .* REPORT"), "_opener": text.contains("REPORT ID:")}) \
        .filter(F.col("_closer") | F.col("_opener"))
    marks = running_count(marks, ["filename"], "line_number", "_closer", "_stretch", inclusive=False)
    reports = marks.groupBy("filename", "_stretch").agg(
        F.min(F.when(F.col("_opener"), F.struct("line_number", "text"))).alias("_open"),
        F.max(F.when(F.col("_closer"), F.col("line_number"))).alias("_last"),
    ).filter(F.col("_open").isNotNull() & F.col("_last").isNotNull())
    return reports.select(
        "filename", F.col("_open.line_number").alias("_first"), "_last",
        F.try_element_at(split_blank_runs(strip_ws(F.col("_open.text"))), F.lit(2)).alias("report_id"),
        F.row_number().over(Window.partitionBy("filename").orderBy("_stretch")).cast("int").alias("report_seq"))


def _heading(report_id: Column, text: Column) -> Column:
    expr = F.lit(False)
    for rid, patterns in HEADING_PATTERNS.items():
        expr = expr | ((report_id == rid) & F.coalesce(text.rlike("|".join(f"(?:{p})" for p in patterns)),
                                                       F.lit(False)))
    return expr


def line_tags(segmented: DataFrame) -> DataFrame:
    """Tag each report line; the first matching rule wins."""
    text, rid = F.col("text"), F.col("report_id")
    tag = (
        F.when(text.contains(":"), "header")
        .when(text.contains(F.concat(F.lit("END OF "), rid, F.lit(" REPORT"))), "footer")
        .when(_heading(rid, text), "heading")
        .when(F.length(strip_ws(text)) <= SECTION_MAX_CHARS, "section")
        .when(text.contains("NO DATA FOR THIS REPORT"), "no_data")
        .otherwise("record")
    )
    return segmented.withColumn("tag", tag)


def _header_pairs(tagged: DataFrame) -> DataFrame:
    """Each key and value of the header lines with its ``place``: line, then order on the line."""
    pairs = tagged.filter(F.col("tag") == "header").select(
        "filename", "report_seq", "report_id", "line_number",
        F.posexplode(split_blank_runs(F.regexp_replace(strip_ws(F.col("text")), r":\s+", ":"))).alias("n", "token"))
    return pairs.filter(F.col("token").contains(":")).select(
        "filename", "report_seq", "report_id", F.struct("line_number", "n").alias("place"),
        F.regexp_replace(F.lower(F.regexp_extract("token", r"^([^:]*):", 1)), " ", "_").alias("key"),
        F.regexp_extract("token", r"^[^:]*:(.*)$", 1).alias("value"),
    ).filter(F.col("key") != "page")


def headers(tagged: DataFrame) -> DataFrame:
    """Header key/value pairs per report; the last value printed for a key wins."""
    return _header_pairs(tagged).groupBy("filename", "report_seq", "report_id", "key").agg(
        F.max_by("value", "place").alias("value"))


def _walk_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sections open at each line, outermost first, within its block.

    A section closes those at its own or a deeper indent. A record (no title)
    sees the open sections with a smaller indent than its own.
    """
    place, sections = None, []
    kind = pa.list_(pa.struct([("indent", pa.int32()), ("title", pa.string())]))
    for batch in batches:
        found = []
        names = ("filename", "report_seq", "block", "indent", "title")
        for *here, indent, title in zip(*(batch.column(n).to_pylist() for n in names)):
            if here != place:
                place, sections = here, []
            above = [s for s in sections if s["indent"] < indent]
            if title is not None:
                above.append({"indent": indent, "title": title})
                sections = above
            found.append(above)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "sections"])


def _with_sections(tagged: DataFrame, block_lines: int = SECTION_BLOCK) -> DataFrame:
    """Record lines with ``sections``, the array of sections that enclose each.

    Tasks walk blocks of lines, so that no task needs a whole report. The open
    sections of one block and those of the next merge into one array: what the
    later block opened closes all at its first entry's indent or deeper.
    """
    title = F.when(F.col("tag") == "section", collapse_ws(F.col("text")))
    rows = tagged.filter(F.col("tag").isin("section", "record")).select(
        "filename", "report_seq", F.floor(F.col("line_number") / block_lines).alias("block"), "line_number",
        leading_ws_count(F.col("text")).cast("int").alias("indent"), title.alias("title"),
        F.when(F.col("tag") == "record", F.col("text")).alias("text"))

    def walked(part: DataFrame) -> DataFrame:
        ordered = part.repartition("filename", "report_seq", "block") \
            .sortWithinPartitions("filename", "report_seq", "line_number")
        return ordered.mapInArrow(_walk_sections, ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in part.schema) + f", sections {OPEN_SECTIONS}")

    # the sections still open after each block; NULL where it has none
    section_line = F.when(F.col("title").isNotNull(), F.col("line_number"))
    ends = walked(rows.drop("text")).groupBy("filename", "report_seq", "block").agg(
        F.max_by("sections", section_line).alias("_open"))
    before = Window.partitionBy("filename", "report_seq").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    outer = ends.select("filename", "report_seq", "block", F.aggregate(
        F.collect_list("_open").over(before), F.array().cast(OPEN_SECTIONS),
        lambda done, block: _joined_sections(done, block, block[0]["indent"])).alias("_outer")) \
        .filter(F.size("_outer") > 0)
    inner, indent = F.col("sections"), F.col("indent")
    nearest = F.coalesce(F.try_element_at(inner, F.lit(1))["indent"], indent)
    return walked(rows).filter(F.col("title").isNull()) \
        .join(sized_broadcast(outer), ["filename", "report_seq", "block"], "left") \
        .select("filename", "report_seq", "line_number", "text", _joined_sections(
            F.coalesce("_outer", F.array().cast(OPEN_SECTIONS)), inner, nearest).alias("sections"))


def _joined_sections(outer: Column, inner: Column, indent: Column) -> Column:
    """Sections of earlier blocks that stay open above ``indent``, then those of this block."""
    return F.concat(F.filter(outer, lambda s: s["indent"] < indent), inner)


def _hierarchy(sections: Column) -> list[Column]:
    return [F.coalesce(F.try_element_at(sections, F.lit(i))["title"], F.lit("")).alias(f"hierarchy_{i}")
            for i in range(1, HIERARCHY_LEVELS + 1)]


def section_paths(tagged: DataFrame, block_lines: int = SECTION_BLOCK) -> DataFrame:
    """For each record, the titles of the enclosing sections, outermost first.

    Walking back from a record keeps each section whose indent is below the
    last kept one.
    """
    return _with_sections(tagged, block_lines).select("filename", "line_number", *_hierarchy(F.col("sections")))


def _number(raw: Column, kind: str) -> Column:
    cleaned = F.regexp_replace(raw, r"[,\s]", "")
    cleaned = F.when(cleaned != "", cleaned)
    return cleaned.try_cast("bigint") if kind == "int" else cleaned.try_cast("decimal(18,2)")


def _record_fields(report_id: str) -> list[Column]:
    text = F.col("text")
    out = []
    for name, start, end, kind in RECORD_LAYOUTS[report_id]:
        raw = F.substring(text, start + 1, (end - start) if end is not None else 2**31 - 1)
        out.append((collapse_ws(raw) if kind == "text" else _number(raw, kind)).alias(name))
    return out


def vss_records(tagged: DataFrame, report_id: str) -> DataFrame:
    """Record rows of one report type with header fields and the section path."""
    mine = tagged.filter(F.col("report_id") == report_id)
    extra = EXTRA_HEADERS.get(report_id, ())
    fields = _header_pairs(mine).groupBy("filename", "report_seq").agg(*[
        F.max_by(F.when(F.col("key") == k, F.col("value")), F.when(F.col("key") == k, F.col("place"))).alias(k)
        for k in (*COMMON_HEADERS, *extra)])
    recs = _with_sections(mine).join(sized_broadcast(fields), ["filename", "report_seq"], "left")
    common = [(parse_ddmmmyy(F.col(k)) if k in DATE_HEADERS else F.col(k)).alias(k) for k in COMMON_HEADERS]
    first, last = [], []
    if report_id == "VSS-110":
        first = [F.coalesce("funds_transfer_amount", F.lit("")).alias("funds_transfer_amount")]
    if report_id == "VSS-120":
        last = [F.col("clearing_currency")]
    return recs.select("filename", "line_number", *common, *first, *_hierarchy(F.col("sections")),
                       *_record_fields(report_id), *last)


def parse_settlement(lines: DataFrame, report_ids: Iterable[str] = REPORT_IDS) -> dict[str, DataFrame]:
    """The record tables of the given report types, from one segmentation of the files.

    The tagged lines of these reports are kept in the shared checkpoint folder,
    so that no record table segments the files again.
    """
    checkpoint_root(lines.sparkSession)
    wanted = segments(lines).filter(F.col("report_id").isin(*report_ids))
    tagged = line_tags(wanted).checkpoint()
    return {rid: vss_records(tagged, rid) for rid in report_ids}


# Reference SQL (DuckDB) for the settlement parsing, used to test it. It
# follows the report rules directly: a segment ends at each footer, its
# report starts at the first opener, and a section belongs to a record's
# path when no section at the same or a shallower indent lies in between.

SETTLEMENT_REPORT_SEGMENTS_SQL = r"""
WITH l AS (
  SELECT filename, line_number, text,
         CAST(regexp_matches(text, 'END OF .* REPORT') AS INTEGER) AS closer,
         contains(text, 'REPORT ID:') AS opener
  FROM network_file_lines
  WHERE starts_with(filename, 'settlement/')
    AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'EP747_.*\.TXT')
    AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> '' AND NOT contains(text, 'CAUTION:')),
s AS (
  SELECT *, coalesce(sum(closer) OVER (PARTITION BY filename ORDER BY line_number
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM l),
g AS (
  SELECT filename, seg, min(line_number) FILTER (WHERE opener) AS open_line, max(closer) AS closed
  FROM s GROUP BY filename, seg HAVING open_line IS NOT NULL AND closed = 1),
r AS (
  SELECT g.*, CAST(row_number() OVER (PARTITION BY g.filename ORDER BY g.seg) AS INTEGER) AS report_seq,
         string_split_regex(regexp_replace(o.text, '^\s+|\s+$', '', 'g'), '\s{2,}')[2] AS report_id
  FROM g JOIN s o ON o.filename = g.filename AND o.line_number = g.open_line)
SELECT s.filename, r.report_seq, r.report_id, s.line_number, s.text
FROM s JOIN r ON r.filename = s.filename AND r.seg = s.seg AND s.line_number >= r.open_line
"""

SETTLEMENT_LINE_TAGS_SQL = r"""
WITH seg AS (""" + SETTLEMENT_REPORT_SEGMENTS_SQL + r""")
SELECT filename, line_number, report_id,
  CASE WHEN contains(text, ':') THEN 'header'
       WHEN contains(text, 'END OF ' || report_id || ' REPORT') THEN 'footer'
       WHEN (report_id = 'VSS-110' AND regexp_matches(text, 'CREDIT.*DEBIT.*TOTAL|COUNT.*AMOUNT.*AMOUNT.*AMOUNT'))
         OR (report_id = 'VSS-120' AND regexp_matches(text,
             'RATE.*COUNT.*CLEARING.*INTERCHANGE.*INTERCHANGE|TABLE.*AMOUNT.*VALUE.*VALUE|ID.*CREDITS.*DEBITS'))
         OR (report_id = 'VSS-130' AND regexp_matches(text,
             'REIMBURSEMENT.*REIMBURSEMENT|COUNT.*INTERCHANGE.*FEE.*FEE|AMOUNT.*CREDITS.*DEBITS'))
         OR (report_id = 'VSS-140' AND regexp_matches(text,
             'COUNT.*INTERCHANGE.*VISA CHARGES.*VISA CHARGES|AMOUNT.*CREDITS.*DEBITS')) THEN 'heading'
       WHEN length(regexp_replace(text, '^\s+|\s+$', '', 'g')) <= 50 THEN 'section'
       WHEN contains(text, 'NO DATA FOR THIS REPORT') THEN 'no_data'
       ELSE 'record' END AS tag
FROM seg
"""

SETTLEMENT_REPORT_HEADERS_SQL = r"""
WITH seg AS (""" + SETTLEMENT_REPORT_SEGMENTS_SQL + r"""),
h AS (
  SELECT filename, report_seq, report_id, line_number,
         unnest(string_split_regex(regexp_replace(regexp_replace(text, '^\s+|\s+$', '', 'g'), ':\s+', ':', 'g'),
                                   '\s{2,}')) AS token
  FROM seg WHERE contains(text, ':')),
kv AS (
  SELECT filename, report_seq, report_id, line_number,
         replace(lower(regexp_extract(token, '^([^:]*):', 1)), ' ', '_') AS key,
         regexp_extract(token, '^[^:]*:(.*)$', 1) AS value
  FROM h WHERE contains(token, ':'))
SELECT filename, report_seq, report_id, key, arg_max(value, line_number) AS value
FROM kv WHERE key <> 'page' GROUP BY filename, report_seq, report_id, key
"""

SETTLEMENT_SECTION_PATHS_SQL = r"""
WITH seg AS (""" + SETTLEMENT_REPORT_SEGMENTS_SQL + r"""),
t AS (
  SELECT seg.*, tags.tag,
         length(text) - length(regexp_replace(text, '^\s+', '')) AS indent,
         regexp_replace(regexp_replace(text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS title
  FROM seg JOIN (""" + SETTLEMENT_LINE_TAGS_SQL + r""") tags USING (filename, line_number)),
sec AS (SELECT * FROM t WHERE tag = 'section'),
rec AS (SELECT * FROM t WHERE tag = 'record'),
p AS (
  SELECT rec.filename, rec.line_number, list(sec.title ORDER BY sec.indent) FILTER (WHERE sec.title IS NOT NULL) AS path
  FROM rec LEFT JOIN sec ON sec.filename = rec.filename AND sec.report_seq = rec.report_seq
   AND sec.line_number < rec.line_number AND sec.indent < rec.indent
   AND NOT EXISTS (SELECT 1 FROM sec s2 WHERE s2.filename = sec.filename AND s2.report_seq = sec.report_seq
                   AND s2.line_number > sec.line_number AND s2.line_number < rec.line_number
                   AND s2.indent <= sec.indent)
  GROUP BY rec.filename, rec.line_number)
SELECT filename, line_number,
""" + ",\n".join(f"  coalesce(path[{i}], '') AS hierarchy_{i}" for i in range(1, 11)) + """
FROM p
"""


def _vss_records_sql(report_id: str) -> str:
    layouts = {"VSS-110": RECORD_LAYOUTS["VSS-110"], "VSS-120": RECORD_LAYOUTS["VSS-120"],
               "VSS-130": RECORD_LAYOUTS["VSS-130"], "VSS-140": RECORD_LAYOUTS["VSS-140"]}
    fields = []
    for name, start, end, kind in layouts[report_id]:
        raw = f"substr(t.text, {start + 1}, {(end - start) if end is not None else 100000})"
        if kind == "text":
            fields.append(f"regexp_replace(regexp_replace({raw}, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS {name}")
        else:
            cleaned = f"nullif(regexp_replace({raw}, '[,\\s]', '', 'g'), '')"
            target = "BIGINT" if kind == "int" else "DECIMAL(18,2)"
            fields.append(f'TRY_CAST({cleaned} AS {target}) AS "{name}"')

    def header(k: str, as_date: bool = False) -> str:
        v = f"max(value) FILTER (WHERE key = '{k}')"
        if as_date:
            return (f"CAST(try_strptime(nullif(trim({v}), ''), '%d%b%y') AS DATE) AS {k}")
        return f"{v} AS {k}"

    hdr = [header(k, k in DATE_HEADERS) for k in COMMON_HEADERS]
    extra_cols = ""
    if report_id == "VSS-110":
        hdr.append("coalesce(max(value) FILTER (WHERE key = 'funds_transfer_amount'), '') AS funds_transfer_amount")
        extra_cols = "h.funds_transfer_amount, "
    if report_id == "VSS-120":
        hdr.append("max(value) FILTER (WHERE key = 'clearing_currency') AS clearing_currency")
    hier = ", ".join(f"p.hierarchy_{i}" for i in range(1, 11))
    tail = ", h.clearing_currency" if report_id == "VSS-120" else ""
    return (
        "WITH seg AS (" + SETTLEMENT_REPORT_SEGMENTS_SQL + "),\n"
        "tags AS (" + SETTLEMENT_LINE_TAGS_SQL + "),\n"
        "hdrs AS (" + SETTLEMENT_REPORT_HEADERS_SQL + "),\n"
        "paths AS (" + SETTLEMENT_SECTION_PATHS_SQL + "),\n"
        "h AS (SELECT filename, report_seq, " + ", ".join(hdr) +
        f" FROM hdrs WHERE report_id = '{report_id}' GROUP BY filename, report_seq),\n"
        "t AS (SELECT seg.* FROM seg JOIN tags USING (filename, line_number) "
        f"WHERE tags.tag = 'record' AND seg.report_id = '{report_id}')\n"
        "SELECT t.filename, t.line_number, "
        + ", ".join(f"h.{k}" for k in COMMON_HEADERS) + ", " + extra_cols + hier + ", "
        + ", ".join(fields) + tail + "\n"
        "FROM t LEFT JOIN h USING (filename, report_seq) LEFT JOIN paths p USING (filename, line_number)"
    )


VSS_110_SETTLEMENT_SUMMARY_SQL = _vss_records_sql("VSS-110")
VSS_120_INTERCHANGE_VALUE_SQL = _vss_records_sql("VSS-120")
VSS_130_REIMBURSEMENT_FEES_SQL = _vss_records_sql("VSS-130")
VSS_140_NETWORK_CHARGES_SQL = _vss_records_sql("VSS-140")
