"""Status tables stored by fiscal database, company and table name.

At scale the control actions are best stored partitioned by their
provenance: ``<root>/database_name=<db>/schema_name=<code>/table_name=<t>/``.
All source tables are then one multi-path scan, and the source-table
pattern (``ILIKE 'T_%_CCS'``) and fiscal-year filters are evaluated on the
directory names, so Spark never opens the files of other tables or years.

Partition values are read with the declared string type, so company codes
keep their leading zeros (``0042``), which type inference would turn into
the number 42.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.sources.tables import CONTROL_ACTIONS

PARTITION_COLUMNS = ("database_name", "schema_name", "table_name")


def write_partitioned(actions: DataFrame, root: str) -> None:
    """Store control actions partitioned by database, schema and table name.

    Rows are clustered by their partition first, so each task writes few
    files per table, and a large table is split over several tasks; a rerun replaces only the tables present.
    """
    (
        actions.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def read_partitioned(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    databases: Sequence[str] | None = None,
) -> DataFrame:
    """Read the stored actions with the declared schema, pruning by pattern and year."""
    df = spark.read.schema(CONTROL_ACTIONS).option("basePath", root).parquet(root)
    if databases is not None:
        df = df.where(F.col("database_name").isin(list(databases)))
    if pattern is not None:
        df = df.where(F.col("table_name").ilike(pattern))
    return df.select(*CONTROL_ACTIONS.fieldNames())
