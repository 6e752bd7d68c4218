"""Exposed members on made-up pages and contacts, and against a plain search of the tables."""
import base64
import os
import re

from boardkiln.operators.exposure import exposed_members, exposed_members_job
from boardkiln.sources.tables import read_table

PHONE = re.compile(r"01[016789][- ]?\d{3,4}[- ]?\d{4}")
EMAIL = re.compile(r"[\w.+-]+@[\w-]+\.[\w.]+")


def embedded(text):
    return f"<script>(function(d){{}})('{base64.b64encode(text.encode()).decode()}')</script>"


def phone(text):
    digits = re.sub(r"^\+82", "0", text.translate(str.maketrans("０１２３４５６７８９", "0123456789")))
    return re.sub("[^0-9]", "", digits)


def plain(pages, members):
    """Every match of every version, looked up among the members."""
    owners, found = {}, {}
    for member, tel, mail in members:
        for key in (("phone", phone(tel or "")), ("email", (mail or "").strip().lower())):
            if key[1]:
                owners.setdefault(key, []).append(member)
    for page, build, body in pages:
        texts = [body]
        payload = re.search(r"\}\)\('([A-Za-z0-9+/=]{40,})'\)", body)
        if payload and len(payload[1]) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]*={0,2}", payload[1]):
            try:
                texts.append(base64.b64decode(payload[1]).decode())
            except UnicodeDecodeError:
                pass
        for text in texts:
            keys = [("phone", phone(m)) for m in PHONE.findall(text)] + [("email", m.rstrip(".").lower()) for m in EMAIL.findall(text)]
            for key in keys:
                for member in owners.get(key, []):
                    found.setdefault((member, page, key[0]), set()).add(build)
    return sorted((*k, len(b), min(b), max(b)) for k, b in found.items())


def test_matches_however_they_are_written(spark):
    members = [(1, "010-1234-5678", " Kim@Example.com "), (2, "+82 10-1234-5678", None), (3, "０１０１２３４５６７８", ""),
               (4, None, "lee@example.com"), (5, "", "kim@example.com"), (6, "010-9999-0000", "none@example.com")]
    csv = "mon,who\n" + "2024-01,01０ 1234５678\n" * 2 + "2024-02,x\n" * 5
    pages = [("a", "b1", "<p>Write to KIM@example.com.</p>"), ("a", "b2", "kim@example.com kim@example.com"), ("a", "b2", "kim@example.com kim@example.com"),
             ("a", "b0", "nothing"), ("b", "b1", embedded(csv.replace("01０", "010"))), ("c", "b1", "lee@example.com..")]
    got = exposed_members(spark.createDataFrame(pages, "page string, build_id string, body string"),
                          spark.createDataFrame(members, "member_id long, phone string, email string"))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == plain(pages, members)
    assert rows == [(1, "a", "email", 2, "b1", "b2"), (1, "b", "phone", 1, "b1", "b1"), (2, "b", "phone", 1, "b1", "b1"),
                    (3, "b", "phone", 1, "b1", "b1"), (4, "c", "email", 1, "b1", "b1"), (5, "a", "email", 2, "b1", "b2")]


def test_tables(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        root = os.path.join(data_root, folder)
        pages = [tuple(r) for r in read_table(spark, root, "published_pages").collect()]
        members = [tuple(r) for r in read_table(spark, root, "members").select("member_id", "phone", "email").collect()]
        assert sorted(tuple(r) for r in exposed_members_job(spark, root).collect()) == plain(pages, members)
