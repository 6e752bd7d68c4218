"""Streams over a landing folder that receives the feed in pieces, with a restart."""
import os

import pyarrow.parquet as pq

import oracle
from boardkiln.operators import metrics, orders
from boardkiln.plans import build as B
from boardkiln.sources.tables import read_table
from boardkiln.streaming import files as SF
from boardkiln.streaming import orders as SO


def land(src, landing, pieces, key):
    """Write a table into ``landing`` as ``pieces`` files in ``key`` order, returning the files."""
    t = pq.read_table(src).sort_by(key)
    n = t.num_rows
    os.makedirs(landing, exist_ok=True)
    out = []
    for i in range(pieces):
        path = os.path.join(landing, f"piece-{i:03d}.parquet")
        part = t.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        out.append((path, part))
    return out


def test_order_streams_survive_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    pieces = land(os.path.join(root, "service_orders.parquet"), landing, 5, "loaded_at")
    up = SO.OrderStream(spark, os.path.join(scratch, "upsert"))
    card = SO.OrderStream(spark, os.path.join(scratch, "card"), scorecard=True)
    for i, (path, part) in enumerate(pieces):
        pq.write_table(part, path)
        if i in (1, 3, 4):  # stop after two pieces, restart from the checkpoint, go on
            up.run(SO.feed_stream(spark, landing), os.path.join(scratch, "ck-up"))
            card.run(SO.feed_stream(spark, landing), os.path.join(scratch, "ck-card"))
    ok, msg = oracle.compare(up.current(), root, orders.CURRENT_ORDERS_SQL)
    assert ok, msg
    ok, msg = oracle.compare(card.latest_scorecard(), root, metrics.MONTHLY_SCORECARD_SQL)
    assert ok, msg
    # replaying with nothing new changes nothing
    before = up.current().count()
    up.run(SO.feed_stream(spark, landing), os.path.join(scratch, "ck-up"))
    assert up.current().count() == before


def test_file_streams_survive_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    landing = os.path.join(scratch, "files")
    pieces = land(os.path.join(root, "csv_files.parquet"), landing, 4, "modified_at")
    boards, templates = read_table(spark, root, "boards"), read_table(spark, root, "templates")
    rebuild = SF.BoardRebuild(spark, boards, templates, os.path.join(scratch, "site"))
    for i, (path, part) in enumerate(pieces):
        pq.write_table(part, path)
        if i in (1, 3):
            rebuild.run(SF.files_stream(spark, landing), os.path.join(scratch, "ck-rebuild"))
            screened = SF.run_screen(SF.files_stream(spark, landing), os.path.join(scratch, "sink"),
                                     os.path.join(scratch, "ck-screen"))
    want = B.build_table(boards, templates, read_table(spark, root, "csv_files"), "20260101-000000")
    want = want.select(*B.STATUS_COLUMNS)
    got = rebuild.status()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    direct = SF.screen(read_table(spark, root, "csv_files"))
    assert screened.count() == direct.count() == screened.select("path").distinct().count()
    assert screened.exceptAll(direct).isEmpty()
    # one build version and manifest per batch that rebuilt something
    assert B.read_manifests(spark, rebuild.site).count() >= 2


def test_late_batch_with_older_files_is_published(spark, scratch):
    # Made-up files: the second batch brings a file older than the first one's.
    import datetime as dt

    boards = spark.createDataFrame([("new", "t", ["new.csv"]), ("old", "t", ["old.csv"])],
                                   "board string, template string, sources array<string>")
    templates = spark.createDataFrame([("t", "<script>'__BAKED_CSV__'</script>")], "template string, body string")
    rebuild = SF.BoardRebuild(spark, boards, templates, os.path.join(scratch, "site"))
    for name, day in (("new", 2), ("old", 1)):
        part = spark.createDataFrame([(f"{name}.csv", bytearray(b"k,v\na,1\n"), dt.datetime(2026, 1, day))],
                                     "path string, content binary, modified_at timestamp_ntz")
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "landing"))
        rebuild.run(SF.files_stream(spark, os.path.join(scratch, "landing")), os.path.join(scratch, "ck"))
    pages = {r.page: r.build_id for r in B.read_pages(spark, rebuild.site).collect()}
    assert pages == {"new": "20260102-000000", "old": "20260102-000001"}


def test_history_is_replayed_in_order_of_loading(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    stream = SO.OrderStream(spark, scratch, scorecard=True)
    stream.replay(read_table(spark, root, "service_orders"), batches=4)
    ends = [spark.read.parquet(f"{scratch}/landing/{i}").selectExpr("min(loaded_at)", "max(loaded_at)").first() for i in range(4)]
    assert len(stream.orders.versions()) == 4 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    for got, sql in ((stream.current(), orders.CURRENT_ORDERS_SQL), (stream.latest_scorecard(), metrics.MONTHLY_SCORECARD_SQL)):
        ok, message = oracle.compare(got, root, sql)
        assert ok, message


def test_table_of_several_part_files_is_streamed(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")
    for name in ("boards", "templates"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(scratch, f"{name}.parquet"))
    for path, part in land(os.path.join(source, "csv_files.parquet"), os.path.join(scratch, "csv_files.parquet"), 3, "path"):
        pq.write_table(part, path)
    for job in (SF.stream_csv_screen_job, SF.stream_board_rebuild_job):
        got, want = job(spark, scratch), job(spark, source)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
