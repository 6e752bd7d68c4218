"""The effect check against a plain loop over each member's orders, and against SQL on the tables."""
import datetime as dt
import os
import random

from oracle import compare
from boardkiln.operators.effect import SERVICE_EFFECT_SQL, service_effect, service_effect_job

DAY = dt.timedelta(days=1)


def plain(orders, service, days):
    """``month: [users, others, four means]``, as the definitions read."""
    by_member = {}
    for member, at, what in orders:
        by_member.setdefault(member, []).append((at, what))
    by_member.pop(None, None)
    newest = max(at for own in by_member.values() for at, _ in own)
    months = {}
    for own in by_member.values():
        times = sorted(at for at, _ in own)
        used = sorted(at for at, what in own if what == service)
        firsts = used[:1] or [min(t for t in times if (t.year, t.month) == m) for m in {(t.year, t.month) for t in times}]
        for start in firsts:
            following = (start.replace(day=1, hour=0, minute=0, second=0) + 32 * DAY).replace(day=1)
            if times[0] + days * DAY <= start and following + days * DAY <= newest:
                before = sum(start - days * DAY <= t < start for t in times)
                after = sum(start < t <= start + days * DAY for t in times)
                months.setdefault(start.strftime("%Y-%m"), ([], []))[not used].append((before, after))
    mean = lambda rows, k: sum(r[k] for r in rows) / len(rows) if rows else None
    return {m: [len(u), len(o), mean(u, 0), mean(u, 1), mean(o, 0), mean(o, 1)] for m, (u, o) in months.items() if u}


def test_equals_a_plain_loop_with_one_heavy_member(spark):
    rng = random.Random(2)
    begin = dt.datetime(2024, 1, 1)
    orders = [(rng.choice([None, *range(60)]), begin + rng.randrange(500) * DAY + dt.timedelta(hours=rng.choice([0, 12])),
               rng.choice(["care", "wash", "wash", "wash", None])) for _ in range(900)]
    orders += [(99, begin + i * DAY / 2, "wash") for i in range(100)] + [(98, begin + i * DAY / 8, "wash") for i in range(3000)]
    orders += [(97, begin, "wash"), (97, begin + 90 * DAY, "care"), (97, begin + 180 * DAY, "care"), (96, begin, "care")]
    table = spark.createDataFrame(orders, "member_id long, ordered_at timestamp_ntz, service string")
    for days in (90, 7):
        got = {r.mon: list(r)[1:] for r in service_effect(table, "care", days).collect()}
        expected = plain(orders, "care", days)
        assert len(expected) > 3
        assert {m: r[:6] for m, r in got.items()} == expected
        assert all((r[6] is None) == (r[1] == 0) for r in got.values())


def test_without_users_of_the_service(spark):
    table = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "wash")], "member_id long, ordered_at timestamp_ntz, service string")
    assert service_effect(table, "care").count() == service_effect(table.limit(0)).count() == 0


def test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        ok, message = compare(service_effect_job(spark, root), root, SERVICE_EFFECT_SQL)
        assert ok, message
