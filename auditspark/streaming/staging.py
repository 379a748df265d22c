"""Continuous staging of control actions as their files arrive.

Files of source rows are read as a stream with the declared schema. Rows of
tables outside the source-table pattern and placeholders are dropped; every
other row is either valid, and appended to the staged table, or invalid,
and quarantined with its reasons. Companies are a static, bounded dimension
joined to the stream by broadcast. Output is written per micro-batch with
:mod:`auditspark.streaming.sinks`, so a restart neither loses nor repeats
rows.

Unlike batch staging, a streaming stage cannot wait for a whole source
table, so validity is decided per row (NULL id, date or status, or a text
over its character limit); duplicate ids are left to the batch checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditspark.operators.broadcast import bounded_broadcast
from auditspark.operators.staging import SOURCE_TABLE_PATTERN, STAGED_COLUMNS, STAGED_SCHEMA, drop_placeholders, source_rows
from auditspark.functions.text import qualified_name
from auditspark.sources.tables import CONTROL_ACTIONS
from auditspark.streaming.sinks import read_batches, write_batch

# Per-row character limits checked while streaming.
ROW_LIMITS = {
    "schema": 10,
    "ccs_key": 2550,
    "ccs_ccm_code": 10,
    "ccs_ccm_name": 200,
    "ccs_usr_login": 100,
    "ccs_usr_name": 200,
}


def action_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Source-row files below ``source_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(CONTROL_ACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def relevant_rows(stream: DataFrame, pattern: str = SOURCE_TABLE_PATTERN) -> DataFrame:
    """Rows of source tables, placeholders dropped."""
    return drop_placeholders(source_rows(stream, pattern))


def invalid_reasons() -> Column:
    """Comma-separated reasons a row cannot be staged; '' for a valid row."""
    checks = [
        F.when(F.col("ccs_id").isNull(), F.lit("null_id")),
        F.when(F.col("ccs_date").isNull(), F.lit("null_date")),
        F.when(F.col("ccs_status").isNull(), F.lit("null_status")),
    ] + [
        F.when(F.length(c) > F.lit(n), F.lit(f"too_long_{c}")) for c, n in ROW_LIMITS.items()
    ]
    return F.concat_ws(",", *checks)


def start_staging(
    spark: SparkSession,
    source_dir: str,
    companies: DataFrame,
    staged_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the staging stream; returns the running query."""
    labels = bounded_broadcast(
        companies.select(F.col("cpy_code").alias("schema_name"), F.col("cpy_label").alias("company"))
    )
    rows = (
        relevant_rows(action_stream(spark, source_dir, max_files_per_trigger))
        .join(labels, "schema_name", "left")
        .withColumn("schema", F.col("schema_name"))
        .withColumn("tablename", qualified_name("database_name", "schema_name", "table_name"))
        .withColumn("reason", invalid_reasons())
        .select(*STAGED_COLUMNS, "database_name", "reason")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason") == "").drop("reason"), staged_dir, batch_id)
        write_batch(batch.where(F.col("reason") != ""), quarantine_dir, batch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_rows(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Everything the staging stream has appended so far."""
    return read_batches(spark, staged_dir, f"{STAGED_SCHEMA}, database_name string").select(*STAGED_COLUMNS)


def quarantined_rows(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_batches(spark, quarantine_dir, STAGED_SCHEMA + ", database_name string, reason string")
