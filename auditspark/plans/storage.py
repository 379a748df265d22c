"""Storage reports over the catalog: totals per company and the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditspark.operators.lookups import join_company_label
from auditspark.sources.catalog import PAGE_KB, user_table_sizes


def storage_by_company(catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """Tables, rows and allocated KB of non-empty user tables per database and schema."""
    totals = user_table_sizes(catalog).groupBy("database_name", "schema_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("row_counts").alias("row_counts"),
        (F.sum("total_pages") * PAGE_KB).alias("total_space_kb"),
    )
    return join_company_label(totals, companies, "schema_name").select(
        "database_name", "schema_name", "company", "tables", "row_counts", "total_space_kb"
    )


def top_tables_by_size(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest non-empty user tables of each database by allocated KB.

    Ties are broken by schema, then table name. A database's tables form
    one window partition; their number is bounded by the catalog, and the
    window keeps only ``n`` rows per database.
    """
    sizes = user_table_sizes(catalog).select(
        "database_name", "schema_name", "table_name", "row_counts",
        (F.col("total_pages") * PAGE_KB).alias("total_space_kb"),
    )
    order = Window.partitionBy("database_name").orderBy(
        F.col("total_space_kb").desc(), F.col("schema_name").asc(), F.col("table_name").asc()
    )
    return (
        sizes.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= F.lit(n))
        .select(
            "database_name", F.col("position").cast("int").alias("position"),
            "schema_name", "table_name", "total_space_kb", "row_counts",
        )
    )
