"""Reading tables or queries from a relational database over JDBC.

A single JDBC read is one task on one connection. Given a numeric or date
column, the read is split into ``num_partitions`` ranges between that
column's bounds, so executors read the ranges in parallel, each over its
own connection; filters and column pruning that Spark can express in SQL
are pushed into each range query. The bounds come from one small
``min``/``max`` query that the database answers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _as_table(sql_or_table: str) -> str:
    text = sql_or_table.strip()
    if text.lower().startswith("select"):
        return f"({text}) q"
    return text


def column_bounds(
    spark: SparkSession, url: str, source: str, column: str, properties: Mapping[str, str]
) -> tuple[object, object]:
    """``min`` and ``max`` of ``column`` in ``source``, computed by the database."""
    bounds = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {_as_table(source)}) b"
    row = spark.read.jdbc(url, bounds, properties=dict(properties)).first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def scan_jdbc(
    spark: SparkSession,
    url: str,
    source: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (``schema.table``) or a ``SELECT`` statement from a database.

    With ``partition_column``, the read is split into ``num_partitions``
    parallel range reads; rows outside the bounds still land in the first or
    last range, so nothing is missed.
    """
    options = {**properties, "fetchsize": str(fetch_size)}
    table = _as_table(source)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=options)
    lo, hi = column_bounds(spark, url, source, partition_column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )
