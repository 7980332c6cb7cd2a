"""Replication loads on small tables built in the test: ranges, boundaries and reruns."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.session import new_work_dir
from cardlake.sources import replication

SCHEMA = "id long, changed_at timestamp_ntz, v string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df):
    return sorted((r.id, r.changed_at, r.v) for r in df.collect())


def test_full_refresh_replaces_and_skips_empty_source(spark):
    target = new_work_dir(spark, "test_full") + "/t"
    replication.full_refresh(_rows(spark, [(1, dt.datetime(2024, 1, 1), "old")]), target)
    src = _rows(spark, [(2, dt.datetime(2024, 1, 2), "a"), (2, dt.datetime(2024, 1, 2), "a")])
    assert replication.full_refresh(src, target) == 2
    assert replication.full_refresh(_rows(spark, []), target) == 0
    assert _sorted(spark.read.parquet(target)) == _sorted(src)


def test_by_date_replaces_touched_days_and_reruns_idempotently(spark):
    target = new_work_dir(spark, "test_by_date") + "/t"

    def day(d, h=0):
        return dt.datetime(2024, 1, d, h)

    first = _rows(spark, [(1, day(1), "a"), (2, day(2), "b"), (3, day(3, 5), "c")])
    replication.incremental_by_date(first, target, "changed_at")
    source = _rows(spark, [(1, day(1), "a"), (3, day(3, 5), "c2"), (4, day(3, 9), "d"), (5, day(4), "e")])
    out = _sorted(replication.incremental_by_date(source, target, "changed_at"))
    # Days 3..4 are reloaded from the source; days 1 and 2 keep the target's rows.
    assert out == [(1, day(1), "a"), (2, day(2), "b"), (3, day(3, 5), "c2"), (4, day(3, 9), "d"),
                   (5, day(4), "e")]
    again = replication.incremental_by_date(source, target, "changed_at")
    assert _sorted(again) == out


def test_by_timestamp_floors_to_the_hour(spark):
    target = new_work_dir(spark, "test_by_ts") + "/t"

    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m)

    replication.incremental_by_timestamp(_rows(spark, [(1, t(9, 10), "a"), (2, t(10, 20), "b")]), target,
                                         "changed_at")
    source = _rows(spark, [(1, t(9, 10), "a"), (2, t(10, 20), "b"), (2, t(10, 20), "b"), (3, t(10, 5), "c"),
                           (4, t(11, 0), "d")])
    out = replication.incremental_by_timestamp(source, target, "changed_at")
    # The 10:00 hour is reloaded: row 2 appears once per source copy, row 3 arrives late in that hour.
    assert _sorted(out) == [(1, t(9, 10), "a"), (2, t(10, 20), "b"), (2, t(10, 20), "b"), (3, t(10, 5), "c"),
                            (4, t(11, 0), "d")]


def test_by_id_loads_inclusive_range_and_last_batch_when_empty(spark):
    target = new_work_dir(spark, "test_by_id") + "/t"
    ts = dt.datetime(2024, 1, 1)
    source = _rows(spark, [(i, ts, str(i)) for i in range(1, 26)])
    first = _sorted(replication.incremental_by_id(source, target, "id", batch_size=10))
    assert [r[0] for r in first] == list(range(16, 26))
    grown = source.unionByName(_rows(spark, [(26, ts, "26"), (25, ts, "25b")]))
    out = replication.incremental_by_id(grown, target, "id", batch_size=10)
    ids = [r[0] for r in _sorted(out)]
    assert ids == list(range(16, 25)) + [25, 25, 26]


def test_range_backfill_numbers_chunks_from_the_smallest_id(spark):
    out_dir = new_work_dir(spark, "test_backfill")
    ts = dt.datetime(2024, 1, 1)
    src = _rows(spark, [(i, ts, "x") for i in (5, 6, 14, 15, 40)])
    rows = replication.range_backfill(src, out_dir, id_column="id", batch_size=10)
    got = sorted((r.chunk_number, r.id) for r in rows.collect())
    assert got == [(1, 5), (1, 6), (1, 14), (2, 15), (4, 40)]
    written = spark.read.option("header", True).csv(out_dir)
    assert sorted(int(r.chunk_number) for r in written.select("chunk_number").distinct().collect()) == [1, 2, 4]


def test_snapshot_append_is_once_per_run_time(spark):
    table = new_work_dir(spark, "test_snap") + "/t"
    src = spark.createDataFrame([("m", "1")], "merchant_name string, bid string")
    run = dt.datetime(2025, 1, 1, 6)
    assert replication.snapshot_append(src, table, run, "f.csv").count() == 1
    assert replication.snapshot_append(src, table, run, "f.csv").count() == 0
    assert spark.read.parquet(table).filter(F.col("loaded_at") == F.lit(run)).count() == 1


def test_file_drop_stream_loads_each_file_once(spark, tmp_path):
    from cardlake.streaming.file_drop import start_file_drop_ingest

    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        (landing / f"drop_{i}.txt").write_text(f"a{i}\nb{i}\n")
    (landing / "ignored.csv").write_text("x\n")

    def lines(path, content):
        for n, text in enumerate(content.decode().splitlines(), start=1):
            yield {"file": path.rsplit("/", 1)[-1], "line_number": n, "text": text}

    work = new_work_dir(spark, "test_drop")
    args = (spark, str(landing), r"drop_\d+\.txt", lines, "file string, line_number long, text string",
            f"{work}/table", f"{work}/checkpoint")
    start_file_drop_ingest(*args).awaitTermination()
    (landing / "drop_3.txt").write_text("a3\n")
    start_file_drop_ingest(*args).awaitTermination()
    got = sorted((r.file, r.line_number) for r in spark.read.parquet(f"{work}/table").collect())
    assert got == [("drop_0.txt", 1), ("drop_0.txt", 2), ("drop_1.txt", 1), ("drop_1.txt", 2),
                   ("drop_2.txt", 1), ("drop_2.txt", 2), ("drop_3.txt", 1)]


def _files(spark, path):
    return set(spark.read.parquet(path).inputFiles())


def test_buckets_emptied_at_the_source_are_emptied_in_the_target(spark):
    def day(d):
        return dt.datetime(2024, 1, d)

    first = _rows(spark, [(1, day(1), "a"), (2, day(2), "b"), (3, day(3), "c"), (4, None, "undated")])
    target = new_work_dir(spark, "test_emptied") + "/t"
    assert replication.incremental_by_date(first, target, "changed_at").count() == 4
    source = _rows(spark, [(1, day(1), "a"), (5, day(4), "d")])
    before = _files(spark, target)
    out = replication.incremental_by_date(source, target, "changed_at")
    assert sorted(r.id for r in out.collect()) == [1, 2, 4, 5]
    assert {f for f in before if "2024-01-03" not in f} < _files(spark, target)  # other days keep their files

    target = new_work_dir(spark, "test_emptied_ids") + "/t"
    ids = [(i, day(1), "x") for i in range(1, 6)]
    replication.incremental_by_id(_rows(spark, ids), target, "id", batch_size=10)
    out = replication.incremental_by_id(_rows(spark, []), target, "id", id_from=1, id_to=9, batch_size=10)
    assert out.count() == 0
    out = replication.incremental_by_id(_rows(spark, ids), target, "id", batch_size=10)
    assert out.count() == 5


def test_backfill_writes_one_file_per_hour(spark):
    out_dir = new_work_dir(spark, "test_backfill_hours")
    times = [dt.datetime(2024, 7, 1, 9, 50), dt.datetime(2024, 7, 1, 10, 0), dt.datetime(2024, 7, 1, 12, 5)]
    src = _rows(spark, [(i, times[i % 3], "x") for i in range(30)]).repartition(5)
    rows = replication.range_backfill(src, out_dir, ts_column="changed_at")
    assert {(r.chunk_number, r.changed_at) for r in rows.collect()} == set(zip((1, 2, 4), times))
    files = spark.read.option("header", True).csv(out_dir).select(F.input_file_name().alias("f")).distinct()
    assert files.count() == 3
