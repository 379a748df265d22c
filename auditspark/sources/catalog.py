"""Inventories derived from the storage catalog.

``catalog_units`` has one row per allocation unit of a partition of an index
of a table. A partition's row count is repeated on each of its units, so
row counts take each ``(database, object, index, partition)`` once, while
page counts add up over all units. Only the heap (index 0) or the clustered
index (index 1) holds a table's rows; secondary indexes never count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import qualified_name
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.operators.lookups import join_company_label

TABLE_KEYS = ["database_name", "schema_name", "table_name"]

FISCAL_DATABASES = ("fy2021", "fy2022", "fy2023")

# Tables of the master database that its inventory is limited to.
MASTER_ALLOW_LIST = ("__migrations_history", "control", "model_import", "model_control")

PAGE_KB = 8


def table_inventory(
    catalog: DataFrame, database: str = "warehouse", allow: Sequence[str] | None = None
) -> DataFrame:
    """User tables of one database (empty ones included), with qualified names.

    ``allow`` limits the list to exact table names. Ordered by schema, table.
    """
    units = catalog.where((F.col("database_name") == F.lit(database)) & (F.col("type") == F.lit("U")))
    if allow is not None:
        units = units.where(F.col("table_name").isin(list(allow)))
    tables = units.select("schema_name", "table_name").distinct()
    return tables.select(
        "schema_name",
        "table_name",
        F.lit(database).alias("database_name"),
        qualified_name(F.lit(database), "schema_name", "table_name").alias("express"),
    ).orderBy("schema_name", "table_name")


def table_sizes(units: DataFrame) -> DataFrame:
    """Per table: true row count and page totals over its heap or clustered index.

    ``units`` is a filtered view of the catalog. Output: the table keys,
    ``row_counts``, ``total_pages`` and ``used_pages``.
    """
    partition = [*TABLE_KEYS, "object_id", "index_id", "partition_number"]
    # A unit listed more than once is one unit: fold copies first.
    once = (
        units.where(F.col("index_id") <= F.lit(1))
        .groupBy(*partition, "unit_type")
        .agg(F.max("rows").alias("rows"), F.max("total_pages").alias("total_pages"),
             F.max("used_pages").alias("used_pages"))
    )
    per_partition = once.groupBy(*partition).agg(
        F.max("rows").alias("rows"),
        F.sum("total_pages").alias("total_pages"),
        F.sum("used_pages").alias("used_pages"),
    )
    return per_partition.groupBy(*TABLE_KEYS).agg(
        F.sum("rows").alias("row_counts"),
        F.sum("total_pages").alias("total_pages"),
        F.sum("used_pages").alias("used_pages"),
    )


def user_table_sizes(catalog: DataFrame) -> DataFrame:
    """Sizes of non-empty, non-system tables (``is_ms_shipped = 0``)."""
    sizes = table_sizes(catalog.where(F.col("is_ms_shipped") == F.lit(0)))
    return sizes.where(F.col("row_counts") > F.lit(0))


def table_storage_stats(catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows and allocated, used and unused KB of every non-empty user table."""
    sizes = user_table_sizes(catalog).select(
        *TABLE_KEYS,
        "row_counts",
        (F.col("total_pages") * PAGE_KB).alias("total_space_kb"),
        (F.col("used_pages") * PAGE_KB).alias("used_space_kb"),
        ((F.col("total_pages") - F.col("used_pages")) * PAGE_KB).alias("unused_space_kb"),
    )
    return join_company_label(sizes, companies, "schema_name").select(
        "company", *TABLE_KEYS, "row_counts", "total_space_kb", "used_space_kb", "unused_space_kb"
    )


def discover_tables(
    catalog: DataFrame,
    companies: DataFrame,
    pattern: str = "T_%_CCS",
    databases: Sequence[str] = FISCAL_DATABASES,
) -> DataFrame:
    """Non-empty tables matching ``pattern`` (``ILIKE``) in the given databases.

    Each with its company (both NULL if the schema names no company) and
    true row count. Ordered by database, schema, table.
    """
    units = catalog.where(
        (F.col("type") == F.lit("U"))
        & F.col("database_name").isin(list(databases))
        & F.col("table_name").ilike(pattern)
    )
    sizes = table_sizes(units).where(F.col("row_counts") > F.lit(0))
    c = bounded_broadcast(companies.select("cpy_code", "cpy_label"))
    found = sizes.join(c, sizes["schema_name"] == c["cpy_code"], "left")
    return found.select(
        "database_name",
        qualified_name("database_name", "schema_name", "table_name").alias("fullname"),
        F.col("schema_name").alias("schemaname"),
        F.col("table_name").alias("tablename"),
        "cpy_code",
        "cpy_label",
        F.col("row_counts").alias("rows_count"),
    ).orderBy("database_name", "schemaname", "tablename")
