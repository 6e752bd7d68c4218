"""Member identity groups on a small made-up directory with chains and odd values."""
import datetime as dt

import pytest

from boardkiln.operators import identity
from boardkiln.operators.identity import identity_groups
from boardkiln.sources.storage import stage


def test_chains_merge_transitively(spark):
    # Made-up members: 1-2 share a phone written two ways, 2-3 share an e-mail,
    # 3-4 share a phone given with +82, 5 has nothing, 6 has blanks, 7-8 share an
    # upper-case e-mail with spaces, 9 shares nothing with anyone.
    rows = [
        (1, "010-1111-2222", None),
        (2, "01011112222", "x@a.com"),
        (3, "010 3333 4444", " X@A.COM "),
        (4, "+82-10-3333-4444", None),
        (5, None, None),
        (6, "", "  "),
        (7, "010-１２３４-５６７８", "Y@B.ORG"),
        (8, None, " y@b.org"),
        (9, "019-000-0000", "z@c.net"),
        (10, "010-1234-5678", None),
    ]
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(members).collect()}
    assert got == {
        1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4),
        5: (5, 1), 6: (6, 1),
        7: (7, 3), 8: (7, 3), 10: (7, 3),
        9: (9, 1),
    }


def test_long_chain_settles(spark):
    # A made-up chain of 40 accounts, each sharing one value with the next.
    rows = []
    for i in range(40):
        phone = f"0101000{i // 2:04d}" if i % 2 == 0 else f"0101000{(i - 1) // 2:04d}"
        email = f"u{(i + 1) // 2}@x.kr"
        rows.append((1000 - i, phone, email))
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    got = identity_groups(members).collect()
    assert {r.group_id for r in got} == {961}
    assert {r.group_size for r in got} == {40}


def test_one_value_shared_by_a_third_of_accounts(spark):
    # Made-up directory: every third account uses the same test e-mail; the others pair
    # up by phone.
    rows = []
    for i in range(1, 301):
        email = "shared@test.kr" if i % 3 == 0 else None
        phone = f"0102000{(i + 1) // 2:04d}" if i % 3 != 0 else None
        rows.append((i, phone, email))
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(members).collect()}
    assert {got[i] for i in range(3, 301, 3)} == {(3, 100)}
    parent = {}
    for i, phone, _ in rows:
        if phone:
            parent.setdefault(phone, []).append(i)
    for ids in parent.values():
        assert {got[i] for i in ids} == {(min(ids), len(ids))}


def test_shuffle_joins_give_the_same_groups(spark):
    rows = [(i, f"0103000{i % 7:04d}" if i % 2 else None, "same@x.kr" if i % 5 == 0 else None) for i in range(1, 120)]
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    broadcast = {r.member_id: r.group_id for r in identity_groups(members).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = {r.member_id: r.group_id for r in identity_groups(members).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


@pytest.fixture()
def written(monkeypatch):
    """The number of rows of each table that grouping writes."""
    counts = []

    def counted_stage(df, name):
        table = stage(df, name)
        counts.append(table.count())
        return table

    monkeypatch.setattr(identity, "stage", counted_stage)
    return counts


def test_each_round_works_on_less_than_the_one_before(spark, written):
    # Made-up directory: 3,000 accounts without a shared value, and a chain of 300 in which
    # each shares one value with the next.
    rows = [(i, f"0104000{i:04d}", f"single{i}@x.kr") for i in range(3000)]
    rows += [(5000 + i, f"0105000{i // 2:04d}", f"chain{(i + 1) // 2}@x.kr") for i in range(300)]
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    got = {r.member_id: (r.group_id, r.group_size) for r in identity_groups(members).collect()}
    assert got == {i: (i, 1) for i in range(3000)} | {5000 + i: (5000, 300) for i in range(300)}
    # Accounts without links are never written, and the rounds for the chain add up to a few times its length.
    assert sum(written) < 300 * 16


def test_repeated_and_missing_member_ids(spark):
    # Made-up rows: member 4 is listed twice with different phones, one row has no id.
    rows = [(4, "0101", None), (4, "0102", None), (7, "0101", None), (9, "0102", "a@x.kr"), (None, "0103", "a@x.kr"), (11, "0103", None)]
    members = spark.createDataFrame(rows, "member_id bigint, phone string, email string")
    assert sorted(map(tuple, identity_groups(members).collect())) == [(4, 4, 3), (7, 4, 3), (9, 4, 3), (11, 11, 1)]


def test_people_are_counted_without_writing_accounts_of_their_own(spark, written):
    # Made-up orders: one by each of 500 accounts, two by an account that isn't in the directory, one by nobody.
    # Of the accounts only 1 and 2 share a phone.
    members = spark.createDataFrame([(i, f"0106000{max(i, 2):04d}", None) for i in range(1, 501)],
                                    "member_id bigint, phone string, email string")
    orders = spark.createDataFrame([(i, dt.datetime(2024, 3, 1), 10) for i in [*range(1, 501), 900, 900, None]],
                                   "member_id bigint, ordered_at timestamp_ntz, paid_won bigint")
    got = identity.scorecard_by_person(orders, identity_groups(members)).collect()
    assert list(map(tuple, got)) == [("2024-03", 503, 501, 500, 5030)]
    assert sum(written) < 50


def test_scorecard_moves_only_the_columns_it_needs(spark, scratch, capsys):
    # Made-up orders and members.
    spark.sql("select 1L as order_id, 7L as member_id, timestamp_ntz'2024-03-01' as ordered_at, 'placed' as status, 10L as paid_won, "
              "timestamp_ntz'2024-03-02' as updated_at").write.parquet(f"{scratch}/service_orders.parquet")
    spark.sql("select 7L as member_id, '0107' as phone, 'a@x.kr' as email").write.parquet(f"{scratch}/members.parquet")
    result = identity.scorecard_by_person_job(spark, scratch)
    assert list(map(tuple, result.collect())) == [("2024-03", 1, 1, 1, 10)]
    result.explain()
    plan = capsys.readouterr().out
    assert "paid_won" in plan and "channel" not in plan and "service:" not in plan
