"""CSV exports that read back exactly.

Spark's CSV defaults trim blanks, escape quotes with a backslash, write NULL
and '' alike and keep only milliseconds. The options here quote every
field, double embedded quotes, keep blanks, write NULL as a marker distinct
from the empty string and keep microseconds, so that reading an export back
with the table's schema gives exactly the rows written: leading zeros,
commas, semicolons, quotes, line breaks inside fields and accents included.

Exports are datasets (a folder of part files, each with a header), written
in parallel by the executors. Small reports can ask for a single part file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written for NULL; any other text, the empty string included, is data. A text
# of backslashes and an N is written with one more backslash.
NULL_MARKER = "\\N"

# Fields may hold line breaks, so one task reads a whole file; this keeps files small.
FILE_ROWS = 1 << 18

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {**_COMMON, "quoteAll": "true", "emptyValue": '""'}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}


def _texts(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in without]


def _marked(df: DataFrame, without: Sequence[str]) -> DataFrame:
    """Tell texts that look like the NULL marker from it."""
    def text(name: str):
        c = F.col(f"`{name}`")
        return F.when(c.startswith("\\") & c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)

    return df.withColumns({name: text(name) for name in _texts(df, without)})


def _unmarked(df: DataFrame) -> DataFrame:
    def text(name: str):
        c = F.col(f"`{name}`")
        return F.when(c.startswith("\\") & c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 2**31 - 1)).otherwise(c)

    return df.withColumns({name: text(name) for name in _texts(df)})


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    compression: str | None = None,
    mode: str = "overwrite",
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` as CSV and return the number of rows written.

    The count is observed while writing, so the data is not read twice.
    ``single_file`` writes one part file (one header) and is meant for
    small reports only. With ``partition_by``, an overwrite replaces only
    the partitions present in ``df`` (dynamic partition overwrite), so a
    rerun for one year leaves the other years in place.
    """
    observation = Observation()
    out = _marked(df, partition_by).observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", FILE_ROWS)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)
    return int(observation.get.get("rows", 0))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read an export written by :func:`write_csv` with the table's schema."""
    return _unmarked(spark.read.options(**READ_OPTIONS).option("sep", sep).schema(schema).csv(path))


@dataclass
class RoundTrip:
    rows_written: int
    rows_read_back: int
    equal: bool


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality, computed by the executors (both differences empty)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def round_trip(
    df: DataFrame, path: str, sep: str = ",", compression: str | None = None, single_file: bool = False
) -> RoundTrip:
    """Write ``df``, read it back with its schema and compare the rows."""
    written = write_csv(df, path, sep=sep, compression=compression, single_file=single_file)
    back = read_csv(df.sparkSession, path, df.schema, sep=sep)
    return RoundTrip(written, back.count(), same_rows(df, back))
