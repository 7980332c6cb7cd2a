"""Clearing, settlement and reject parsing on small files built in the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardlake.session import new_work_dir
from cardlake.sources import network_files, rejects, report_loads, settlement

LINES = "filename string, line_number long, text string"


# Card numbers in these records are made up for the tests.
def _record(pan="5365181234567890123", fee_code="19", settle="241219", indicator="01"):
    line = [" "] * 671
    def put(start, value):
        for i, ch in enumerate(value):
            line[start + i] = ch
    put(0, "1240")
    put(16, pan)
    put(41, "000000001572")
    put(120, "74123453353000000027517")
    put(314, fee_code)
    put(321, "000000000045")
    put(352, indicator)
    put(357, "000000000000123456")
    put(415, "241218")
    put(492, settle)
    put(500, "826")
    put(670, "Z")
    return "".join(line)


def test_clearing_masks_card_numbers_and_quarantines_bad_files(spark):
    good = _record()
    rows = [
        ("clearing/IP755120-AA_1.txt", 1, "  IP755120-AA HEADER  \r"),
        ("clearing/IP755120-AA_1.txt", 2, good + "\r"),
        ("clearing/IP755120-AA_1.txt", 3, ""),
        ("clearing/IP755120-AA_1.txt", 4, "IP755120-AA TRAILER"),
        ("clearing/IP755120-AA_2.txt", 1, good),
        ("clearing/IP755120-AA_2.txt", 2, good[:-1]),  # 670 characters: the file is rejected
        ("clearing/other.txt", 1, good),
        ("settlement/IP755120-AA_3.txt", 1, good),
    ]
    out = network_files.clearing_records(spark.createDataFrame(rows, LINES)).collect()
    assert [(r.filename, r.line_number) for r in out] == [("clearing/IP755120-AA_1.txt", 2)]
    rec = out[0]
    assert rec.pan_masked == "536518**********"
    assert "5365181234567890123" not in str(rec.asDict().values())
    assert rec.amount == 1572 and rec.transaction_fee == 45 and rec.e_interchange_amount_fee == 123456
    assert rec.settlement_date == dt.date(2024, 12, 19)
    assert rec.central_site_business_date == dt.date(2024, 12, 18)


def _report(rid, body, footer=True):
    lines = [f"REPORT ID:  {rid}              ACQUIRER SETTLEMENT SERVICE            PAGE:      1",
             "REPORTING FOR:   1000000000  ENTITY 00            PROC DATE:   05OCT99",
             "ROLLUP TO:       1000000000  ENTITY 00            REPORT DATE: 05OCT23",
             "FUNDS XFER ENTITY: 1000000000  SETTLEMENT CURRENCY:  GBP"] + body
    if footer:
        lines.append(f"                          *** END OF {rid} REPORT ***")
    return lines


def _file(name, lines):
    return [(name, i, t) for i, t in enumerate(lines, start=1)]


def test_settlement_segments_ignore_text_outside_and_unterminated_reports(spark):
    lines = (["CAUTION: CONFIDENTIAL", "stray text before any report", ""]
             + _report("VSS-110", [" SECTION A", "      NET" + " " * 60 + "1"])
             + ["text after a footer"]
             + _report("VSS-120", [" OPEN SECTION"], footer=False))
    df = spark.createDataFrame(_file("settlement/EP747_X.TXT", lines), LINES)
    seg = settlement.segments(df).collect()
    assert {r.report_id for r in seg} == {"VSS-110"}
    assert {r.report_seq for r in seg} == {1}
    texts = [r.text for r in sorted(seg, key=lambda r: r.line_number)]
    assert texts[0].startswith("REPORT ID:") and "END OF VSS-110 REPORT" in texts[-1]
    assert "text after a footer" not in texts and "stray text before any report" not in texts


def _paths(spark, spec, **how):
    """spec: list of (kind, indent, title); S is a section, R a record."""
    body = []
    for kind, indent, title in spec:
        text = " " * indent + title
        if kind == "R":
            text = text.ljust(60) + "12,345"
        body.append(text)
    df = spark.createDataFrame(_file("settlement/EP747_P.TXT", _report("VSS-110", body)), LINES)
    tagged = settlement.line_tags(settlement.segments(df))
    rows = sorted(settlement.section_paths(tagged, **how).collect(), key=lambda r: r.line_number)
    return [[getattr(r, f"hierarchy_{i}") for i in range(1, 11) if getattr(r, f"hierarchy_{i}")] for r in rows]


def test_section_paths_walk_back_through_shallower_sections(spark):
    assert _paths(spark, [("S", 0, "A"), ("R", 1, "r")])[-1] == ["A"]
    assert _paths(spark, [("S", 0, "A"), ("R", 0, "r")])[-1] == []
    assert _paths(spark, [("S", 0, "A"), ("S", 1, "B"), ("R", 2, "r")])[-1] == ["A", "B"]
    assert _paths(spark, [("S", 0, "A"), ("S", 1, "B"), ("R", 2, "r"), ("S", 1, "D"), ("R", 2, "r")])[-1] == ["A", "D"]
    assert _paths(spark, [("S", 0, "A"), ("S", 2, "B"), ("S", 1, "C"), ("R", 3, "r")])[-1] == ["A", "C"]


def test_section_paths_are_the_same_however_lines_fall_into_blocks(spark):
    rng = random.Random(5)
    spec = [(rng.choice("SR"), rng.randrange(6), f"T{i}") for i in range(120)]
    expected = []
    for i, (kind, indent, _) in enumerate(spec):
        if kind == "R":
            path = []
            for before, depth, title in reversed(spec[:i]):
                if before == "S" and depth < indent:
                    path.insert(0, title)
                    indent = depth
            expected.append(path)
    assert _paths(spark, spec) == expected
    assert _paths(spark, spec, block_lines=7) == expected
    assert _paths(spark, spec, block_lines=1) == expected


def test_vss_110_records_headers_and_old_years(spark):
    body = [" INTERCHANGE VALUE", "    ACQUIRER",
            "      NET".ljust(40) + "121,736".rjust(11) + "5,634,027.81".rjust(26) + "6,800,964.29".rjust(26)
            + "1,166,936.48DB".rjust(25)]
    df = spark.createDataFrame(_file("settlement/EP747_V.TXT", _report("VSS-110", body)), LINES)
    out = settlement.parse_settlement(df)["VSS-110"].collect()
    assert len(out) == 1
    r = out[0]
    assert (r.name, r["count"], str(r.credit_amount), str(r.debit_amount), r.total_amount) == (
        "NET", 121736, "5634027.81", "6800964.29", "1,166,936.48DB")
    assert r.proc_date == dt.date(1999, 10, 5) and r.report_date == dt.date(2023, 10, 5)
    assert (r.hierarchy_1, r.hierarchy_2) == ("INTERCHANGE VALUE", "ACQUIRER")
    assert r.funds_transfer_amount == "" and r.settlement_currency == "GBP"


def test_reject_pages_errors_and_details(spark):
    page = ["1IP857010-AA        CLEARING REJECTS        RUN DATE: 2023/04/16   PAGE:  1",
            "  FILE ID: 346/230416/31869415814   PROCESSING MODE: P",
            "  SOURCE MESSAGE #: 47464784   SOURCE AMOUNT: 280,407.15   MTI-FUNCTION CODE: 1240-200   SOURCE CURRENCY: 978",
            "",
            " ERROR        SOURCE",
            " CODE         DESCRIPTION                                MESSAGE #      ELEMENT ID",
            "  0033   MISSING ACQUIRER   74306497   DE008",
            "         REFERENCE DATA",
            "  3991   CURRENCY CODE MISMATCH   72530180   DE057",
            " MESSAGE DETAILS",
            "  DE002",
            "  DE004      438211279575"]
    lines = (["CAUTION: AUTOMATED NOTICE", "1IP857010-AA        BANNER PAGE        RUN DATE: 2023/04/16"]
             + page + ["1IP857010-AA        SUMMARY        RUN DATE: 2023/04/16"])
    df = spark.createDataFrame(_file("rejects/IP857010-AA_T.txt", lines), LINES)
    plines = rejects.page_lines(df)
    pages = rejects.pages(plines).collect()
    assert len(pages) == 1
    p = pages[0]
    assert (p.page, p.file_id, p.processing_mode, str(p.source_amount), p.run_date) == (
        1, "346/230416/31869415814", "P", "280407.15", dt.date(2023, 4, 16))
    errors = sorted(rejects.errors(plines).collect(), key=lambda r: r.line_number)
    assert [(e.error_code, e.description, e.element_id) for e in errors] == [
        ("0033", "MISSING ACQUIRER REFERENCE DATA", "DE008"), ("3991", "CURRENCY CODE MISMATCH", "DE057")]
    details = sorted(rejects.details(plines).collect(), key=lambda r: r.line_number)
    assert [(d.key, d.value) for d in details] == [("DE002", ""), ("DE004", "438211279575")]


def test_clearing_layout_round_trip(spark):
    """Records rendered into the fixed-width layout by Spark decode back to the same fields."""
    n = 300
    base = spark.range(n).select(
        F.concat(F.lit("clearing/IP755120-AA_RT_"), (F.col("id") % 7).cast("string"), F.lit(".txt")).alias("filename"),
        (F.col("id") + 1).alias("line_number"),
        F.lpad((F.col("id") * 7919 % 1000000).cast("string"), 12, "0").alias("amount"),
        F.lpad((F.col("id") * 31 % 100000).cast("string"), 12, "0").alias("fee"),
        F.when(F.col("id") % 2 == 0, "19").otherwise("29").alias("code"),
        F.lpad(F.col("id").cast("string"), 23, "7").alias("arn"),
        F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")), "yyMMdd").alias("sd"),
        F.lit("536518").alias("bin"),
    )

    def blank(k):
        return F.lit(" " * k)

    record = F.concat(
        F.lit("1240"), blank(12), F.col("bin"), F.lit("1234567890123"),     # 0..35: MTI, pad, made-up card number
        F.lit("000000"), F.col("amount"),                                   # 35..53
        blank(44), F.lit("200"), blank(4), F.lit("5812"), blank(12),         # 53..120
        F.col("arn"), blank(128), F.lit("GBR"), blank(40), F.col("code"),   # 120..316
        blank(2), F.lit("826"), F.col("fee"), blank(19), F.lit("01"), blank(3),  # 316..357
        F.lpad(F.col("fee"), 18, "0"), blank(40), F.col("sd"), blank(71),    # 357..492
        F.col("sd"), blank(2), F.lit("826"), blank(23), F.lit("TRACE0000000001"),  # 492..541
        blank(129), F.lit("Z"),                                              # 541..671
    )
    lines = base.select("filename", "line_number", record.alias("text"))
    assert lines.filter(F.length("text") != 671).count() == 0
    out = {r.line_number: r for r in network_files.clearing_records(lines).collect()}
    src = {r.line_number: r for r in base.collect()}
    assert set(out) == set(src)
    for k, s in src.items():
        o = out[k]
        assert o.amount == int(s.amount) and o.transaction_fee == int(s.fee)
        assert o.fee_processing_code == s.code and o.arn == s.arn
        assert o.settlement_date.strftime("%y%m%d") == s.sd
        assert o.pan_masked == "536518**********" and o.trace_id == "TRACE0000000001"


def test_settlement_files_load_once_into_the_table_of_each_report_type(spark):
    record = ["SECTION", "  NET".ljust(60) + "12,345"]
    first = _file("settlement/EP747_A.TXT", _report("VSS-110", record * 2) + _report("VSS-140", record))
    second = _file("settlement/EP747_B.TXT", _report("VSS-110", record))
    out = new_work_dir(spark, "test_settlement_ingest")

    def load(rows):
        loaded = report_loads.ingest_settlement_reports(spark, spark.createDataFrame(rows, LINES), out)
        return {(r.filename[-5], r.report_id, r.records) for r in loaded.collect()}

    assert load(first) == {("A", "VSS-110", 2), ("A", "VSS-120", 0), ("A", "VSS-130", 0), ("A", "VSS-140", 1)}
    assert load(first + second) == {("B", "VSS-110", 1), ("B", "VSS-120", 0), ("B", "VSS-130", 0), ("B", "VSS-140", 0)}
    table = spark.read.parquet(f"{out}/vss_110")
    assert table.count() == 3 and table.filter("created_at IS NULL OR hierarchy_1 <> 'SECTION'").isEmpty()
