"""Open orders against SQL, and outlooks that stay close and never look ahead."""
import os

from oracle import compare
from boardkiln.operators import outlook as O
from boardkiln.sources.tables import read_table


def test_open_orders(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        ok, message = compare(O.open_orders_daily_job(spark, root), root, O.OPEN_ORDERS_DAILY_SQL)
        assert ok, message


def test_outlook_is_close_and_never_looks_ahead(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.1"), "service_orders")
    rows = {r.mon: r for r in O.month_outlook(feed).collect()}
    done = [r for r in rows.values() if r.actual is not None]
    assert len(done) > 40 and min(rows) == "2022-01"
    assert sum(abs(r.estimate - r.actual) for r in done) <= sum(abs(r.so_far - r.actual) for r in done) / 3
    stood = {r.mon: r for r in O.month_outlook(feed.where("loaded_at < timestamp_ntz'2024-06-16' or loaded_at = timestamp_ntz'2024-06-16'")).collect()}
    assert {m: (r.so_far, r.estimate) for m, r in stood.items()} == {m: (r.so_far, r.estimate) for m, r in rows.items() if m in stood}
    assert max(stood) in ("2024-05", "2024-06")
