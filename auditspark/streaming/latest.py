"""Each review case's latest status, maintained as actions stream in.

The state of a case is four numbers: last date, actions at the last date,
greatest status at the last date, and all actions. Two states merge
associatively (the later date wins; equal dates add up), so the stream
needs no per-key callback: every micro-batch is summarised per case with
Spark's own hash aggregates and the summary is written into the batch's
own partition. The current state of a case is the merge of its summaries,
computed on read with the same aggregation. Replaying a batch overwrites its
partition, so a restart neither loses nor double-counts actions.

Both aggregations run in two levels, first per ``(case, date)`` and then per
case, so a case that receives a large share of all actions is spread over
its dates and arrives at the second level as one row per date and task.
Late rows of any age count; there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditspark.functions.ordering import pack, unpack_int
from auditspark.functions.text import norm, qualified_name
from auditspark.streaming.sinks import batch_writer, read_batches
from auditspark.streaming.staging import action_stream, relevant_rows

CASE_COLUMNS = ["tablename", "case_key", "case_code", "case_name"]
STATE_SCHEMA = (
    "tablename string, case_key string, case_code string, case_name string, "
    "last_date timestamp_ntz, actions_at_last long, latest_status int, actions long"
)


def merge_states(parts: DataFrame, date: str, at_date: str, status: str, actions: str) -> DataFrame:
    """Merge per-case partial states (or single actions) into one state per case.

    ``parts`` has the case columns and, per row, a date, the number of
    actions at that date, the greatest status at that date and the number of
    actions it stands for.
    """
    per_date = parts.groupBy(*CASE_COLUMNS, date).agg(
        F.sum(at_date).alias("_n"), F.max(status).alias("_s"), F.sum(actions).alias("_a")
    )
    per_case = per_date.groupBy(*CASE_COLUMNS).agg(
        F.max(date).alias("last_date"),
        F.max(pack(date, "_n", "_s")).alias("_latest"),
        F.sum("_a").alias("actions"),
    )
    return per_case.select(
        *CASE_COLUMNS,
        "last_date",
        unpack_int("_latest", 0, 2).cast("long").alias("actions_at_last"),
        unpack_int("_latest", 1, 2).alias("latest_status"),
        F.col("actions").cast("long").alias("actions"),
    )


def keyed_actions(rows: DataFrame) -> DataFrame:
    """Actions with their normalised case columns, one action each."""
    return rows.select(
        norm(qualified_name("database_name", "schema_name", "table_name")).alias("tablename"),
        norm("ccs_key").alias("case_key"),
        norm("ccs_ccm_code").alias("case_code"),
        norm("ccs_ccm_name").alias("case_name"),
        "ccs_date",
        "ccs_status",
        F.lit(1).cast("long").alias("_one"),
    )


def start_latest_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that summarises each micro-batch per case; returns the query."""
    rows = relevant_rows(action_stream(spark, source_dir, max_files_per_trigger)).where(
        F.col("ccs_date").isNotNull() & F.col("ccs_status").isNotNull()
    )
    write = batch_writer(output_dir)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        write(merge_states(keyed_actions(batch), "ccs_date", "_one", "ccs_status", "_one"), batch_id)

    return (
        rows.writeStream.foreachBatch(summarise)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current state per case: the merge of all micro-batch summaries."""
    parts = read_batches(spark, output_dir, STATE_SCHEMA)
    return merge_states(parts, "last_date", "actions_at_last", "latest_status", "actions")
