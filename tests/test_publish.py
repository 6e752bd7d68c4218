"""Payloads, page audits and build history against expected-result SQL and the Python model."""
import base64
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
import oracle
from boardkiln.functions.payload import pack, payload_status, unpacked_text
from boardkiln.operators import publish as P

CASES = [
    (P.unpack_payload_job, P.UNPACK_PAYLOAD_SQL),
    (P.audit_artifacts_job, P.AUDIT_ARTIFACTS_SQL),
    (P.check_boards_job, P.CHECK_BOARDS_SQL),
    (P.artifact_size_job, P.ARTIFACT_SIZE_SQL),
    (P.build_stamp_job, P.BUILD_STAMP_SQL),
    (P.latest_published_job, P.LATEST_PUBLISHED_SQL),
    (P.build_id_collisions_job, P.BUILD_ID_COLLISIONS_SQL),
    (P.board_size_history_job, P.BOARD_SIZE_HISTORY_SQL),
    (P.board_freshness_job, P.BOARD_FRESHNESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, sf, job, sql):
    root = os.path.join(data_root, sf)
    ok, msg = oracle.compare(job(spark, root), root, sql)
    assert ok, msg


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300))
def test_pack_unpack_round_trip(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(pack(F.col("t")).alias("p")).select(
        "p", payload_status(F.col("p")).alias("s"), unpacked_text(F.col("p")).alias("u")).first()
    assert row.p == base64.b64encode(text.encode()).decode()
    assert row.s == ("ok" if row.p else "corrupt") or len(row.p) == 0
    assert row.u == text


TEMPLATE = "<script>const id='__BUILD_ID__';const data=(x=>{return x})('__BAKED_CSV__');</script>"


def page(csv_bytes: bytes) -> str:
    payload = base64.b64encode(csv_bytes).decode()
    return TEMPLATE.replace("__BAKED_CSV__", payload).replace("__BUILD_ID__", "20260101-000000")


def test_audit_rules_one_broken_page_each(spark):
    # Made-up pages, each broken in one way.
    good = b"mon,n_orders,n_customers,rev\n2021-01,1,1,1\n2021-02,2,2,2\n"
    pages = [
        ("unrendered", TEMPLATE),
        ("noscript", page(good).replace("<script>", "<div>").replace("</script>", "</div>")),
        ("short", page(b"mon,n_orders,n_customers,revenu\n")),
        ("corrupt", page(b"\xff" * 30)),
        ("tiny", page(b"a,b\n1,2\n3,4\n5,6\n7,8\n9,0\n12\n")),
        ("ok28", page(b"a,b\n1,2\n3,4\n5,6\n7,8\n9,0\n123\n")),
        ("fine", page(good)),
    ]
    assert len(base64.b64encode(b"a,b\n1,2\n3,4\n5,6\n7,8\n9,0\n12\n")) == 36
    df = spark.createDataFrame([(p, "20260101-000000", b) for p, b in pages], "page string, build_id string, body string")
    boards = spark.createDataFrame([("fine", "t", ["a.csv"])], "board string, template string, sources array<string>")
    got = {}
    for r in P.audit(df, boards).collect():
        got.setdefault(r.page, set()).add(r.rule)
    assert got == {
        "unrendered": {"data_marker_left", "id_marker_left", "payload_missing"},
        "noscript": {"no_script"},
        "short": {"payload_too_short"},
        "corrupt": {"payload_corrupt"},
        "tiny": {"payload_missing"},
    }
