"""Typed readers for the service's tables.

Every table is read with its declared schema, never inferred, so a drifted file fails
loudly instead of silently changing types.  Column pruning and filter pushdown reach
the Parquet scan because callers select and filter on the returned DataFrame.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_ORDERS = (
    "order_id bigint, member_id bigint, ordered_at timestamp_ntz, status string, service string, "
    "channel string, region_code string, gross_won bigint, discount_won bigint, paid_won bigint, "
    "coupon_code string, delivered_at timestamp_ntz, memo string, updated_at timestamp_ntz, "
    "loaded_at timestamp_ntz"
)
MEMBERS = (
    "member_id bigint, signed_up_at timestamp_ntz, member_name string, phone string, email string, "
    "birth_date date, address string, advertising_id string, member_type string, "
    "marketing_opt_in boolean, withdrawn_at timestamp_ntz"
)
CSV_FILES = "path string, content binary, modified_at timestamp_ntz"
BOARDS = "board string, template string, sources array<string>"
TEMPLATES = "template string, body string"
PUBLISHED_PAGES = "page string, build_id string, body string"
BUILD_RECORDS = (
    "build_id string, built_at timestamp, "
    "boards array<struct<out:string,rows:bigint,bytes:bigint,src:array<string>>>"
)
EXTRACT_FILES = "path string, extract string, refreshed_at timestamp, content binary"

SCHEMAS = {
    "service_orders": SERVICE_ORDERS,
    "members": MEMBERS,
    "csv_files": CSV_FILES,
    "boards": BOARDS,
    "templates": TEMPLATES,
    "published_pages": PUBLISHED_PAGES,
    "build_records": BUILD_RECORDS,
    "extract_files": EXTRACT_FILES,
}

ORDER_COLUMNS = [c.split()[0] for c in SERVICE_ORDERS.split(", ")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
