"""Hourly counts of non-informational log entries per module, from a log stream.

Entries are counted in hourly event-time windows of ``log_date``. Every
micro-batch writes its own counts into its own partition, and a window's
count is their sum on reading: entries count however late they arrive, and a
replayed batch overwrites what it wrote before. A second query on the same
stream writes each window once, in append mode, when the watermark passes its
end. That output holds only finished windows; entries later than the
watermark's delay are missing there, and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditspark.functions.text import upper_key
from auditspark.sources.tables import TABLE_SCHEMAS
from auditspark.streaming.sinks import batch_writer, read_batches

LATE_TOLERANCE = "61 days"
WINDOW = "1 hour"

KEYS = ["module", "window_start"]
VALUES = ["errors", "warnings", "others"]
COUNTS_SCHEMA = "module string, window_start timestamp_ntz, errors long, warnings long, others long"


def log_entries(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of non-informational entries: module, event_time, level."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["build_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    level = upper_key("log_type")
    return (
        reader.parquet(source_dir)
        .where(F.col("log_date").isNotNull() & level.isNotNull() & (level != F.lit("INFO")))
        .select(
            upper_key("log_module").alias("module"),
            # Watermarks need a zoned timestamp: the zone-free date is read
            # as UTC, so hour windows align with its own hours in any zone.
            F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("log_date"))
            .cast("timestamp").alias("event_time"),
            level.alias("level"),
        )
    )


def hourly_counts(entries: DataFrame) -> DataFrame:
    """Counts per module and hour of a batch or a stream of entries."""
    counts = entries.groupBy("module", F.window("event_time", WINDOW).alias("w")).agg(
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.count_if(~F.col("level").isin("ERROR", "WARNING")).alias("others"),
    )
    start = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("w.start").cast("timestamp_ntz"))
    return counts.select("module", start.alias("window_start"), *VALUES)


def start_error_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that counts each micro-batch by module and hour."""
    write = batch_writer(output_dir)
    return (
        log_entries(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: write(hourly_counts(batch), batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_final_error_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    late_tolerance: str = LATE_TOLERANCE,
) -> StreamingQuery:
    """Start the stream that appends each window's count once it is final."""
    return (
        hourly_counts(log_entries(spark, source_dir, max_files_per_trigger).withWatermark("event_time", late_tolerance))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def final_error_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Windows whose counts are final (the watermark has passed them)."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(output_dir)


def error_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current count of every (module, hour) window written so far."""
    parts = read_batches(spark, output_dir, COUNTS_SCHEMA)
    return parts.groupBy(*KEYS).agg(*[F.sum(v).alias(v) for v in VALUES])
