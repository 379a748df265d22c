"""Exact and approximate quantiles per group, without one task per group.

A group here can be very large (all cases of one rule code), so an exact
quantile never orders a whole group in one place. Values are first counted
per ``(group, value)`` (partial aggregation, which also folds ties). Each
value then gets a fine bucket index ``f`` within its group's range, split
into ``levels`` nested digits of ``fanout`` buckets each. Level by level, a
running count over at most ``fanout`` bucket rows per group finds the one
bucket holding the target rank and keeps only its values. The last bucket
spans ``range / fanout ** levels``; only its distinct values are ordered.
Because coarser buckets are integer divisions of ``f``, the levels nest
exactly, whatever the floating-point rounding of ``f``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditspark.operators.broadcast import bounded_broadcast

GROUP = "_g"
DEFAULT_FANOUT = 65536
DEFAULT_LEVELS = 2


def _target_bucket(rows: DataFrame, bucket, limits: DataFrame) -> DataFrame:
    """Per group, the bucket where the running count first reaches ``_need``."""
    counts = rows.groupBy(GROUP, bucket.alias("_b")).agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(GROUP).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.join(limits, GROUP).withColumn("_cum", F.col("_before") + F.sum("_bc").over(upto))
    hit = counts.where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_bc") < F.col("_need")))
    return hit.select(GROUP, F.col("_b").alias("_t"), (F.col("_cum") - F.col("_bc")).alias("_before"), "_need")


def lower_quantile(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    q: float,
    alias: str = "quantile",
    fanout: int = DEFAULT_FANOUT,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Smallest value ``v`` of each group with ``count(value <= v) >= q * n``.

    ``q = 0.5`` gives the lower median. NULL values are ignored. Output: the
    group columns and ``alias``.
    """
    g = df.where(F.col(value).isNotNull()).select(F.struct(*groups).alias(GROUP), F.col(value).alias("_v"))
    distinct = g.groupBy(GROUP, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranges = distinct.groupBy(GROUP).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_c").alias("_n")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    cells = fanout ** levels
    span = F.col("_hi") - F.col("_lo")
    fine = F.when(span > 0, F.least(
        F.floor((F.col("_v") - F.col("_lo")) / span * F.lit(float(cells))), F.lit(cells - 1)
    )).otherwise(F.lit(0)).cast("long")
    indexed = (
        distinct.join(bounded_broadcast(ranges), GROUP).withColumn("_f", fine).select(GROUP, "_v", "_c", "_f")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    limits = ranges.select(GROUP, F.lit(0).cast("long").alias("_before"), (F.lit(q) * F.col("_n")).alias("_need"))
    rows = indexed
    for level in range(1, levels + 1):
        digit = F.floor(F.col("_f") / F.lit(fanout ** (levels - level))).cast("long")
        # One row per group; kept so later levels do not derive it again.
        target = _target_bucket(rows, digit, limits).persist(StorageLevel.MEMORY_AND_DISK)
        rows = rows.join(bounded_broadcast(target.select(GROUP, "_t")), GROUP).where(digit == F.col("_t")).drop("_t")
        limits = target.select(GROUP, "_before", "_need")
    running = Window.partitionBy(GROUP).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (
        rows.join(bounded_broadcast(limits), GROUP)
        .withColumn("_run", F.col("_before") + F.sum("_c").over(running))
        .where(F.col("_run") >= F.col("_need"))
    )
    out = hits.groupBy(GROUP).agg(F.min("_v").alias(alias))
    return out.select(*[F.col(f"{GROUP}.{c}").alias(c) for c in groups], alias)


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``percentile_approx`` per group: a mergeable sketch, one value per ``q``.

    Each returned value is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    p = F.percentile_approx(value, list(qs), accuracy).alias("_p")
    out = df.groupBy(*groups).agg(p)
    return out.select(*groups, *[F.col("_p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])
