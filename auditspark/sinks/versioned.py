"""Report outputs that keep their previous version as a dated snapshot.

An output lives in ``<base>/current``. Writing again with archiving on
first copies the current output to ``<base>/<stamp>``, where the stamp is
the current output's last write time as ``yyyyMMddHHmmss`` (with ``-2`` and
so on if there is such a snapshot already), then replaces
``current``. With archiving off, ``current`` is simply replaced. The copy is
a Spark job, so it runs on the executors and scales with the output; no
file is renamed or deleted by hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditspark.functions.timefmt import SNAPSHOT_STAMP_PATTERN
from auditspark.sinks.csv import read_csv, write_csv

CURRENT = "current"


def file_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of the data files below ``path``.

    Uses the ``binaryFile`` source without its ``content`` column, so only
    file metadata is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "modificationTime", "length")


def last_write_stamp(spark: SparkSession, path: str) -> str | None:
    """Latest modification time of an output's files as a stamp, None if absent."""
    try:
        stamp = F.date_format(F.max("modificationTime"), SNAPSHOT_STAMP_PATTERN)
        row = file_listing(spark, path).agg(stamp).first()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise
    return row[0] if row is not None else None


def snapshot_name(spark: SparkSession, base: str, current: str = CURRENT) -> str | None:
    """A free name for a snapshot of the current output, None if there is none."""
    stamp = last_write_stamp(spark, f"{base}/{current}")
    name, n = stamp, 1
    while name is not None and last_write_stamp(spark, f"{base}/{name}") is not None:
        n += 1
        name = f"{stamp}-{n}"
    return name


def write_versioned(
    df: DataFrame,
    base: str,
    archive: bool,
    writer: Callable[[DataFrame, str], int] = write_csv,
) -> str | None:
    """Write ``df`` as the current output of ``base``; return the kept snapshot's stamp."""
    spark = df.sparkSession
    kept = None
    if archive:
        kept = snapshot_name(spark, base)
        if kept is not None:
            previous = read_csv(spark, f"{base}/{CURRENT}", df.schema)
            writer(previous, f"{base}/{kept}")
    writer(df, f"{base}/{CURRENT}")
    return kept


def snapshot_counts(spark: SparkSession, base: str, schema: T.StructType, snapshots: list[str]) -> DataFrame:
    """Rows readable in each named snapshot of ``base``."""
    rows = [(name, read_csv(spark, f"{base}/{name}", schema).count()) for name in snapshots]
    return spark.createDataFrame(rows, "snapshot string, rows bigint")
