"""Received network files as numbered lines, and the clearing-record decoder.

Files arrive as ``(filename, line_number, text)`` rows (see
``sources.files.read_text_files`` for landing raw files). Clearing files need
no line order: every detail line decodes on its own, so the decoder is one
projection of substrings over a splittable scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.dates import parse_yymmdd
from cardlake.functions.text import strip_ws
from cardlake.operators.joins import sized_broadcast

# Folder prefix and base-name pattern (anchored, case-sensitive) per file kind.
FILE_KINDS = {
    "clearing": ("clearing/", r"^IP755120-AA.*\.txt$"),
    "settlement": ("settlement/", r"^EP747_.*\.TXT$"),
    "reject": ("rejects/", r"^IP857010-AA.*\.txt$"),
}

CLEARING_REPORT_ID = "IP755120-AA"
CLEARING_RECORD_LENGTH = 671

# Clearing detail record layout: field name, zero-based start, end (exclusive), type.
CLEARING_LAYOUT = (
    ("processing_code", 35, 41, "string"),
    ("amount", 41, 53, "bigint"),
    ("function_code", 97, 100, "string"),
    ("acceptor_business_code", 104, 108, "string"),
    ("arn", 120, 143, "string"),
    ("acceptor_country_code", 271, 274, "string"),
    ("fee_processing_code", 314, 316, "string"),
    ("fee_currency_code", 318, 321, "string"),
    ("transaction_fee", 321, 333, "bigint"),
    ("e_fee_settlement_indicator", 352, 354, "string"),
    ("e_interchange_amount_fee", 357, 375, "bigint"),
    ("central_site_business_date", 415, 421, "yymmdd"),
    ("settlement_date", 492, 498, "yymmdd"),
    ("transaction_currency_code", 500, 503, "string"),
    ("trace_id", 526, 541, "string"),
)
PAN_START, PAN_KEPT_END = 16, 22

CLEARING_COLUMNS = ["filename", "line_number", "pan_masked"] + [f[0] for f in CLEARING_LAYOUT]


def base_name(col: str = "filename") -> Column:
    return F.regexp_extract(F.col(col), r"([^/]*)$", 1)


def file_kind(col: str = "filename") -> Column:
    """The kind of a received file from its folder prefix and base name, else NULL."""
    expr = None
    for kind, (prefix, pattern) in FILE_KINDS.items():
        cond = F.col(col).startswith(prefix) & base_name(col).rlike(pattern)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr


def files_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    prefix, pattern = FILE_KINDS[kind]
    return lines.filter(F.col("filename").startswith(prefix) & base_name().rlike(pattern))


def select_network_files(lines: DataFrame) -> DataFrame:
    """One row per received file of a known kind with its line and blank-line counts."""
    tagged = lines.select("filename", "text").withColumn("kind", file_kind()) \
                  .filter(F.col("kind").isNotNull())
    return tagged.groupBy("filename", "kind").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(strip_ws(F.col("text")) == "").alias("blank_line_count"),
    )


def _slice(text: Column, start: int, end: int) -> Column:
    return F.substring(text, start + 1, end - start)


def clearing_detail_lines(lines: DataFrame) -> DataFrame:
    """Stripped detail lines of clearing files (header, trailer and blanks removed)."""
    clearing = files_of_kind(lines, "clearing").select(
        "filename", "line_number", strip_ws(F.col("text")).alias("record"))
    return clearing.filter((F.col("record") != "") & ~F.col("record").contains(CLEARING_REPORT_ID))


def malformed_clearing_files(details: DataFrame) -> DataFrame:
    """Files having a detail record of another length than 671 (one row per file)."""
    return details.filter(F.length("record") != CLEARING_RECORD_LENGTH) \
                  .groupBy("filename").agg(F.count(F.lit(1)).alias("bad_records"),
                                           F.min("line_number").alias("first_bad_line"))


def decode_clearing(details: DataFrame) -> DataFrame:
    """Decode 671-character clearing records; the card number is masked on the way in."""
    rec = F.col("record")
    cols = [
        F.col("filename"), F.col("line_number"),
        F.concat(_slice(rec, PAN_START, PAN_KEPT_END), F.lit("*" * 10)).alias("pan_masked"),
    ]
    for name, start, end, kind in CLEARING_LAYOUT:
        raw = _slice(rec, start, end)
        if kind == "bigint":
            value = raw.try_cast("bigint")
        elif kind == "yymmdd":
            value = parse_yymmdd(raw)
        else:
            value = raw
        cols.append(value.alias(name))
    return details.select(*cols)


def clearing_records(lines: DataFrame) -> DataFrame:
    """Clearing records of accepted files: files with a malformed record yield nothing.

    The set of malformed files is a small aggregate (one row per bad file),
    anti-joined to the decoded records behind a size check.
    """
    details = clearing_detail_lines(lines)
    bad = malformed_clearing_files(details).select("filename")
    good = details.join(sized_broadcast(bad), "filename", "left_anti")
    return decode_clearing(good)


def load_clearing_files(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted files' records to the clearing table and list quarantined files.

    Returns the clearing table as written. Only masked card numbers reach the
    table; the full number never leaves the decoder's projection.
    """
    details = clearing_detail_lines(lines)
    bad = malformed_clearing_files(details)
    bad.write.mode("append").parquet(quarantine_path)
    spark = lines.sparkSession
    quarantined = spark.read.parquet(quarantine_path).select("filename")
    good = details.join(sized_broadcast(quarantined), "filename", "left_anti")
    decode_clearing(good).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def clearing_file_coverage(records: DataFrame) -> DataFrame:
    """Per loaded clearing file: settlement date range and record count, newest first."""
    return records.groupBy("filename").agg(
        F.min("settlement_date").alias("min_settlement_date"),
        F.max("settlement_date").alias("max_settlement_date"),
        F.count(F.lit(1)).alias("record_count"),
    ).orderBy(F.col("max_settlement_date").desc_nulls_last(), F.col("filename").asc())


# Reference SQL (DuckDB) for the file listing and clearing decoder, used to test them.
SELECT_NETWORK_FILES_SQL = r"""
SELECT filename,
  CASE WHEN starts_with(filename, 'clearing/') AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'IP755120-AA.*\.txt') THEN 'clearing'
       WHEN starts_with(filename, 'settlement/') AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'EP747_.*\.TXT') THEN 'settlement'
       WHEN starts_with(filename, 'rejects/') AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'IP857010-AA.*\.txt') THEN 'reject'
  END AS kind,
  count(*) AS line_count,
  count(*) FILTER (WHERE regexp_replace(text, '^\s+|\s+$', '', 'g') = '') AS blank_line_count
FROM network_file_lines GROUP BY ALL HAVING kind IS NOT NULL
"""

CLEARING_RECORDS_SQL = r"""
WITH d AS (
  SELECT filename, line_number, regexp_replace(text, '^\s+|\s+$', '', 'g') AS r FROM network_file_lines
  WHERE starts_with(filename, 'clearing/')
    AND regexp_full_match(regexp_extract(filename, '([^/]*)$', 1), 'IP755120-AA.*\.txt')),
k AS (SELECT * FROM d WHERE r <> '' AND NOT contains(r, 'IP755120-AA')),
ok AS (SELECT * FROM k WHERE filename NOT IN (SELECT filename FROM k WHERE length(r) <> 671))
SELECT filename, line_number, substr(r, 17, 6) || '**********' AS pan_masked,
  substr(r, 36, 6) AS processing_code, TRY_CAST(substr(r, 42, 12) AS BIGINT) AS amount,
  substr(r, 98, 3) AS function_code, substr(r, 105, 4) AS acceptor_business_code,
  substr(r, 121, 23) AS arn, substr(r, 272, 3) AS acceptor_country_code,
  substr(r, 315, 2) AS fee_processing_code, substr(r, 319, 3) AS fee_currency_code,
  TRY_CAST(substr(r, 322, 12) AS BIGINT) AS transaction_fee, substr(r, 353, 2) AS e_fee_settlement_indicator,
  TRY_CAST(substr(r, 358, 18) AS BIGINT) AS e_interchange_amount_fee,
  CAST(try_strptime(substr(r, 416, 6), '%y%m%d') AS DATE) AS central_site_business_date,
  CAST(try_strptime(substr(r, 493, 6), '%y%m%d') AS DATE) AS settlement_date,
  substr(r, 501, 3) AS transaction_currency_code, substr(r, 527, 15) AS trace_id
FROM ok
"""

CLEARING_FILE_COVERAGE_SQL = """
SELECT filename, min(settlement_date) AS min_settlement_date, max(settlement_date) AS max_settlement_date,
       count(*) AS record_count
FROM (""" + CLEARING_RECORDS_SQL + """) GROUP BY filename
"""
