"""Extracts: caller-supplied SQL with parameters and session variables, and remote warehouses."""
from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def run_sql(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None,
            variables: Sequence[tuple[str, str]] = (), views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run one query with named parameters (``:name``) and ordered session variables.

    ``variables`` are ``(name, SQL expression)`` pairs declared in order, so a later one
    may use an earlier one; the query reads them as ``session.<name>``.  They are
    resolved when the query is analysed and dropped right after, so nothing carries
    into the next extract.  ``views`` names DataFrames for the query; afterwards the names
    are gone, or mean again what they meant to the caller.  Parameter values stay literals, so
    filters on them reach the Parquet scan.
    """
    own = {name: spark.table(name) for name in views or {} if _is_view(spark, name)}
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    declared = []
    try:
        for name, expr in variables:
            if not _NAME.match(name):
                raise ValueError(f"bad variable name {name!r}")
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} DEFAULT {expr}")
            declared.append(name)
        return spark.sql(sql, args=dict(params or {}))
    finally:
        for name in declared:
            spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS {name}")
        for name in views or {}:
            spark.catalog.dropTempView(name)
            if name in own:
                own[name].createTempView(name)


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary


def read_warehouse(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a query result from a JDBC warehouse, split across ``num_partitions`` readers.

    The query is wrapped as a ``dbtable`` subquery (JDBC ``query`` cannot be combined
    with a partition column); each reader fetches one stride of ``partition_column``
    between ``lower`` and ``upper``.  The query must not depend on remote session state,
    because each reader opens its own connection.
    """
    alias = f"q_{uuid.uuid4().hex[:8]}"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) {alias}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()
