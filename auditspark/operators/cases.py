"""Review-case operators that stay balanced when one case is huge.

A case is ``(tablename, ccs_key, ccs_ccm_code, ccs_ccm_name)`` compared on
``lower(rtrim(x))``, NULLs grouping together. The four keys are carried as
one struct column, ``_case``: struct equality treats NULL fields as equal,
so joins on it are plain equi-joins and every join, aggregate and window on
it shares one hash partitioning.

One document key can hold a large share of all actions. A window
partitioned by case would send that whole case to one task, so the
operators here never do that:

- the latest actions of a case come from a partial (map-side combined)
  ``max`` per case, semi-joined back on ``(case, date)``: the hot case's
  rows spread over as many join partitions as it has distinct dates;
- ranks and consecutive pairs are computed per ``(case, time bucket)`` and
  stitched together with a small per-bucket summary, so the largest unit
  of work is one case's actions in one bucket (one hour by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.functions.ordering import pack, unpack_int
from auditspark.functions.text import norm

CASE_PARTS = ("tablename", "ccs_key", "ccs_ccm_code", "ccs_ccm_name")
CASE_OUTPUT = ("case_table", "case_key", "case_code", "case_name")
CASE = "_case"

# Width of the time buckets that split a case's actions into units of work.
DEFAULT_BUCKET = "hour"


def case_struct(parts=CASE_PARTS) -> Column:
    return F.struct(*[norm(p).alias(o) for p, o in zip(parts, CASE_OUTPUT)])


def with_case(df: DataFrame) -> DataFrame:
    """Add the ``_case`` key column to staged actions."""
    return df.withColumn(CASE, case_struct())


def case_columns(prefix: str = CASE) -> list[Column]:
    """The normalised case parts as output columns."""
    return [F.col(f"{prefix}.{name}").alias(name) for name in CASE_OUTPUT]


def latest_per_case(df: DataFrame, date: str = "ccs_date") -> DataFrame:
    """Rows whose date equals the greatest date of their case; ties all stay.

    ``df`` must carry ``_case``. Rows with a NULL date never qualify.
    """
    last = df.groupBy(CASE).agg(F.max(date).alias("_last_date"))
    return df.join(
        last,
        (df[CASE] == last[CASE]) & (df[date] == last["_last_date"]),
        "left_semi",
    )


def time_bucket(date: str = "ccs_date", unit: str = DEFAULT_BUCKET) -> Column:
    return F.date_trunc(unit, F.col(date))


def rank_in_case(df: DataFrame, date: str = "ccs_date", bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``rank``: 1 + the number of actions of the case with a later date.

    This is SQL ``RANK() OVER (PARTITION BY case ORDER BY date DESC)``,
    computed as the count of later actions in later buckets (from a small
    per-bucket count table) plus the rank within the action's own bucket.
    """
    b = df.withColumn("_bucket", time_bucket(date, bucket))
    counts = b.groupBy(CASE, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    later_buckets = Window.partitionBy(CASE).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        CASE, "_bucket", F.coalesce(F.sum("_n").over(later_buckets), F.lit(0)).alias("_later")
    )
    in_bucket = Window.partitionBy(CASE, "_bucket").orderBy(F.col(date).desc())
    return (
        b.join(offsets, [CASE, "_bucket"])
        .withColumn("rank", (F.col("_later") + F.rank().over(in_bucket)).cast("int"))
        .drop("_bucket", "_later")
    )


def consecutive_pairs(
    df: DataFrame,
    value: str,
    date: str = "ccs_date",
    tiebreak: str = "ccs_id",
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """``(from_value, to_value)`` for every pair of consecutive actions of a case.

    Actions are ordered by ``(date, tiebreak)``; date, tiebreak and value
    must be non-NULL integers or timestamps, as they are in the staged
    history. Pairs inside one bucket come
    from ``lag`` within the bucket; the pair that crosses from one bucket to
    the next comes from each bucket's first and last action.
    """
    b = df.select(CASE, date, tiebreak, value).withColumn("_bucket", time_bucket(date, bucket))
    order = [F.col(date), F.col(tiebreak)]
    inside = (
        b.withColumn("_prev", F.lag(value).over(Window.partitionBy(CASE, "_bucket").orderBy(*order)))
        .withColumn("_has_prev", F.lag(F.lit(True)).over(Window.partitionBy(CASE, "_bucket").orderBy(*order)))
        .where(F.col("_has_prev"))
        .select(F.col("_prev").alias("from_value"), F.col(value).alias("to_value"))
    )
    # First and last action of each bucket, packed so the aggregate stays a
    # hash aggregate; the value is the last packed integer.
    ordered = pack(date, tiebreak, value)
    ends = b.groupBy(CASE, "_bucket").agg(F.min(ordered).alias("_first"), F.max(ordered).alias("_last"))
    by_bucket = Window.partitionBy(CASE).orderBy("_bucket")
    across = (
        ends.withColumn("_prev_last", F.lag("_last").over(by_bucket))
        .where(F.col("_prev_last").isNotNull())
        .select(
            unpack_int("_prev_last", 1, 2).alias("from_value"),
            unpack_int("_first", 1, 2).alias("to_value"),
        )
    )
    return inside.unionByName(across)


def case_summary(
    df: DataFrame,
    date: str = "ccs_date",
    status: str = "ccs_status",
    extra: list[Column] | None = None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per case: actions, first and last date, latest status.

    The latest status is the greatest status among the actions at the last
    date: the maximum of ``(date, status)``, packed into one number so that
    it is a partial hash aggregate and never needs the case's rows in one
    place. ``extra`` aggregates are computed in the same pass; ``keys`` are
    grouped on next to the case.
    """
    return df.groupBy(CASE, *keys).agg(
        F.count(F.lit(1)).alias("actions"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.max(pack(date, status)).alias("_latest"),
        *(extra or []),
    ).withColumn("latest_status", unpack_int("_latest", 0, 1)).drop("_latest")
