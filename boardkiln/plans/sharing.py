"""A copy of the order table for people who may not see personal data.

Member numbers become keys that only the holder of a secret can make, and phone numbers and
e-mail addresses in texts are masked.  The copy is written aside and searched once more; it
is moved into place only if nothing is found.
"""
from __future__ import annotations

import hashlib
import hmac
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boardkiln.functions.pii import EMAIL
from boardkiln.operators.orders import current_orders
from boardkiln.sources import storage
from boardkiln.sources.tables import read_table

# A Korean mobile number as the screening finds it, or with +82 for its first zero; digits may be full-width.
ANY_PHONE = r"(?:[0０]|\+[8８][2２][- ]?)[1１][016789０１６７８９][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}"


class PersonalDataLeft(RuntimeError):
    """Raised instead of sharing a copy in which a phone number or an e-mail address is left."""


def masked_text(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, EMAIL, "[email]"), ANY_PHONE, "[phone]")


def member_key(secret: str):
    """A function of a column of member numbers.  The secret stays out of the query plan, and so out of logs."""
    key = secret.encode()

    @F.arrow_udf(StringType())
    def keys(members: pa.Array) -> pa.Array:
        distinct = members.dictionary_encode()
        made = [hmac.new(key, str(m).encode(), hashlib.sha256).hexdigest() for m in distinct.dictionary.to_pylist()]
        return pa.array(made, pa.string()).take(distinct.indices)

    return keys


def shareable_orders(feed: DataFrame, secret: str) -> DataFrame:
    """The current orders with ``member_key`` for ``member_id`` and masked texts."""
    if not secret:
        raise ValueError("the secret is empty, so anybody could work out the keys")
    orders = current_orders(feed)
    column = {"member_id": member_key(secret)("member_id").alias("member_key")} | {
        name: masked_text(F.col(name)).alias(name) for name, kind in orders.dtypes if kind == "string"}
    return orders.select(*[column.get(c, F.col(c)) for c in orders.columns])


def share_orders(spark: SparkSession, feed: DataFrame, secret: str, path: str) -> DataFrame:
    """Write the copy to ``path``, which must not exist yet, and return it."""
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    shareable_orders(feed, secret).write.parquet(staging)
    copy = spark.read.parquet(staging)
    texts = [F.col(name) for name, kind in copy.dtypes if kind == "string" and name != "member_key"]
    left = copy.where(F.exists(F.array(*texts), lambda t: t.rlike(EMAIL) | t.rlike(ANY_PHONE)))
    if not left.isEmpty():
        storage.remove_own(spark, staging)
        raise PersonalDataLeft(f"nothing was written to {path}")
    storage.commit_folder(spark, staging, path)
    return spark.read.parquet(path)


# -- jobs over a folder of tables -------------------------------------------------------

def shareable_orders_job(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Without a ``secret`` the keys are good for this copy only: one is drawn and forgotten."""
    from boardkiln.session import run_folder

    return share_orders(spark, read_table(spark, root, "service_orders"), secret or uuid.uuid4().hex, f"{run_folder(spark, 'shared')}/orders")
