"""Merging batches of source rows into a stored history, newest version per key.

Each batch holds the source rows of one calendar month of ``ccs_date``
(undated rows form the last batch). Merging a batch into the stored table
means: a row replaces the stored row with the same ``(tablename, ccs_id)``,
otherwise it is inserted; within a batch the latest ``ccs_date`` wins.

Without a transactional table format, the store keeps every batch as its own
partition (``batch=<yyyyMM>/delivery=<label>``) and resolves the merged table
on read: per key, the row of the latest month, then the latest delivery for
that month, then the latest date, wins. That order is exactly the result of
applying the batches one after another.

- Writing a batch overwrites only its own partition (dynamic partition
  overwrite), so replaying a batch after a stop leaves the table unchanged.
- All batches of a backfill are written in one pass over the source.
- Resolution is one partial ``max`` per key, so no key's rows ever need to
  meet in one task; :func:`compact` writes the resolved table as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.operators.staging import (
    STAGED_COLUMNS,
    STAGED_SCHEMA,
    SOURCE_TABLE_PATTERN,
    drop_placeholders,
    source_rows,
    with_provenance,
)

KEY = ["tablename", "ccs_id"]
UNDATED_BATCH = "undated"
# Order of the undated batch: after every month.
UNDATED_ORDER = 1 << 30


def batch_label(date: str = "ccs_date"):
    return F.coalesce(F.date_format(date, "yyyyMM"), F.lit(UNDATED_BATCH))


def batch_order(batch: str = "batch"):
    return F.when(F.col(batch) == F.lit(UNDATED_BATCH), F.lit(UNDATED_ORDER)).otherwise(
        F.col(batch).cast("int")
    )


def monthly_batches(actions: DataFrame, companies: DataFrame, pattern: str = SOURCE_TABLE_PATTERN) -> DataFrame:
    """Source rows without placeholders, with provenance and their ``batch``.

    Rows with a NULL ``ccs_id`` have no key and are not merged.
    """
    rows = with_provenance(drop_placeholders(source_rows(actions, pattern)), companies)
    return rows.where(F.col("ccs_id").isNotNull()).select(*STAGED_COLUMNS, batch_label().alias("batch"))


def merge_batches(batches: DataFrame, store: str, delivery: str = "1") -> None:
    """Merge the batches present in ``batches`` into the store at ``store``.

    ``delivery`` tells several deliveries for one month apart; later ones need
    greater labels. Merging a delivery again replaces only what it wrote.
    """
    (
        batches.withColumn("delivery", F.lit(delivery))
        .hint("rebalance", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", "delivery")
        .parquet(store)
    )


def merged(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: one row per key, from its latest batch and date.

    Exact repeats resolve to one row; other full ties resolve to the
    greatest row, so the result is deterministic.
    """
    rows = spark.read.schema(f"{STAGED_SCHEMA}, batch string, delivery string").parquet(store)
    value_columns = [c for c in STAGED_COLUMNS if c not in KEY]
    ranked = F.struct(
        batch_order().alias("_order"),
        "delivery",
        F.col("ccs_date").alias("_date"),
        *[F.col(c) for c in value_columns],
    )
    winners = rows.groupBy(*KEY).agg(F.max(ranked).alias("_w"))
    return winners.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in value_columns]).select(*STAGED_COLUMNS)


def compact(spark: SparkSession, store: str, target: str) -> None:
    """Write the resolved table of ``store`` as a Parquet snapshot at ``target``."""
    merged(spark, store).write.mode("errorifexists").parquet(target)
