"""The copy of the orders for analysts.  Contact details in these memos are made up for the test."""
import os

import pytest
from pyspark.sql import functions as F

from boardkiln.operators.orders import current_orders
from boardkiln.plans import sharing as S
from boardkiln.sources.tables import read_table

MEMOS = {
    "call 010-1234-5678 or +82 10 1234 5678.": "call [phone] or [phone].",
    "０１０１２３４５６７８/+８２1012345678": "[phone]/[phone]",
    "a.b+c@mail.example.com,x@y.kr. ok": "[email],[email] ok",
    "010-1234-567 020-1234-5678  Two  spaces ": "010-1234-567 020-1234-5678  Two  spaces ",
    "01012345678@example.com": "[email]",
}


def test_masks_contacts_and_keeps_all_other_text(spark):
    rows = spark.createDataFrame(list(MEMOS.items()), "memo string, want string")
    assert [r for r in rows.select("memo", "want", S.masked_text(F.col("memo")).alias("got")).collect() if r.got != r.want] == []


def test_keys_follow_members_and_the_secret(spark, data_root, scratch):
    feed = read_table(spark, os.path.join(data_root, "odd"), "service_orders")
    copy = S.share_orders(spark, feed, "made up for the test", f"{scratch}/a")
    own = current_orders(feed).select("order_id", "member_id")
    pairs = copy.join(own, "order_id").select("member_id", "member_key").distinct().collect()
    assert copy.count() == own.count() and "member_id" not in copy.columns
    assert len({p.member_id for p in pairs}) == len({p.member_key for p in pairs}) == len(pairs) > 10
    assert all((p.member_id is None) == (p.member_key is None) for p in pairs)
    keys = lambda secret: {r[0] for r in S.shareable_orders(feed, secret).select("member_key").collect() if r[0]}
    assert keys("made up for the test") == {p.member_key for p in pairs if p.member_key}
    assert not keys("another") & keys("made up for the test")


def test_withholds_a_copy_with_contacts_left(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(S, "masked_text", lambda text: text)
    with pytest.raises(S.PersonalDataLeft):
        S.share_orders(spark, read_table(spark, os.path.join(data_root, "sf0.01"), "service_orders"), "x", f"{scratch}/b")
    assert os.listdir(scratch) == []
