"""Board builds: statuses against the Python model, versioning, resume and the manifest."""
import base64
import datetime as dt
import glob
import json
import os

import pytest
from boardkiln.plans import build as B
from boardkiln.sources.tables import read_table

BUILD_ID = "20260101-000000"
BUILT_AT = dt.datetime(2026, 1, 1, 0, 1, 2, tzinfo=dt.timezone.utc)


def inputs(spark, root):
    return (read_table(spark, root, "boards"), read_table(spark, root, "templates"),
            read_table(spark, root, "csv_files"))


def test_publish_version_refuses_existing(spark, scratch):
    pages = spark.createDataFrame([("a.html", "<script>x</script>")], "page string, body string")
    out = B.publish_version(spark, pages, scratch, BUILD_ID)
    assert [(r.page, r.build_id, r.n_bytes) for r in out.collect()] == [("a.html", BUILD_ID, 18)]
    with pytest.raises(FileExistsError):
        B.publish_version(spark, pages, scratch, BUILD_ID)
    assert spark.read.parquet(f"{scratch}/pages").count() == 1
    assert B.read_pages(spark, scratch).count() == 0  # without a manifest readers don't see it
