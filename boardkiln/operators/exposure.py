"""Members whose phone number or e-mail address stands in published pages or their embedded data.

Pages are searched in one pass over their bodies.  Only the contact details found leave it,
each once per page version, and they are reduced to one row per page before they meet the
members.  A member has one phone number and one address, so that row is the member's result.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.payload import find_payload, payload_status, unpacked_text
from boardkiln.functions.pii import EMAIL, PHONE
from boardkiln.operators.identity import email_key, phone_key
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table


def _contacts(text: Column) -> Column:
    """``kind, key`` of every phone number and e-mail address in ``text``, written alike however they were typed."""
    def found(kind: str, pattern: str, key) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0),
                           lambda m: F.struct(F.lit(kind).alias("kind"), key(m).alias("key")))

    return F.array_distinct(F.concat(found("phone", PHONE, phone_key),
                                     found("email", EMAIL, lambda m: email_key(F.regexp_replace(m, r"\.+$", "")))))


def exposed_contacts(pages: DataFrame) -> DataFrame:
    """``page, kind, key, n_builds, first_build, last_build`` for every contact detail in a page's body or embedded CSV."""
    payload = find_payload(F.col("body"))
    texts = F.array_compact(F.array("body", F.when(payload_status(payload) == "ok", unpacked_text(payload))))
    found = pages.select("page", "build_id", F.explode(texts).alias("text")).select("page", "build_id", F.explode(_contacts(F.col("text"))).alias("c"))
    return found.groupBy("page", "c.kind", "c.key").agg(
        F.count_distinct("build_id").alias("n_builds"), F.min("build_id").alias("first_build"), F.max("build_id").alias("last_build"))


def exposed_members(pages: DataFrame, members: DataFrame) -> DataFrame:
    """``member_id, page, kind, n_builds, first_build, last_build``; members who share a contact detail are all listed."""
    keys = members.select("member_id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone")).alias("key")),
        F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("key")))).alias("k")).select("member_id", "k.*")
    # Both sides are staged, so Spark splits a contact detail that very many members or pages share.
    return stage(keys.where("key is not null").distinct(), "member-contacts").join(
        stage(exposed_contacts(pages), "exposed-contacts"), ["kind", "key"]).select(
        "member_id", "page", "kind", "n_builds", "first_build", "last_build")


# -- jobs over a folder of tables -------------------------------------------------------

def exposed_members_job(spark: SparkSession, root: str) -> DataFrame:
    return exposed_members(read_table(spark, root, "published_pages"), read_table(spark, root, "members"))
