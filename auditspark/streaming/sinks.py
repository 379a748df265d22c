"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure; the file source
replays the same files for the same batch id. Writing each batch into its
own ``batch_id=<n>`` partition with dynamic partition overwrite therefore
makes a replay replace exactly what the first attempt wrote: together with
the query's checkpoint this gives exactly-once output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by a batch sink, with their ``batch_id``."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema + f", {BATCH} bigint")
    return reader.parquet(path)
