"""Reports published as CSV into one folder that can be refreshed year by year.

``<root>/<report>/<year>/current`` holds a report of one fiscal year, and
``<root>/<report>/all/current`` one that has no year. A replaced report stays
beside it under its last write time if archiving is on. Only the reports given
to a run are touched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.sinks.csv import READ_OPTIONS, write_csv
from auditspark.sinks.versioned import CURRENT, file_listing, write_versioned

NO_YEAR = "all"

# A report's name and fiscal year, None for reports without one.
Key = tuple[str, int | None]


def _with_header(df: DataFrame, path: str) -> int:
    """Write a report that has a header even without rows."""
    return write_csv(df, path) or write_csv(df.limit(0), path, single_file=True)


def publish(reports: Mapping[Key, DataFrame], root: str, archive: bool = False) -> None:
    """Write each report as the current one of its name and year."""
    for (name, year), df in reports.items():
        write_versioned(df, f"{root}/{name}/{year or NO_YEAR}", archive, writer=_with_header)


def published(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every report below ``root``: report, fiscal_year, version (current or archived) and rows."""
    place = F.regexp_extract("path", r"^(.*)/[^/]+$", 1)
    versions = file_listing(spark, root, "part-*").select(place.alias("place")).distinct().orderBy("place").collect()
    rows = []
    for (path,) in versions:
        name, year, version = path.rsplit("/", 3)[1:]
        n = spark.read.options(**READ_OPTIONS).csv(path).count()
        rows.append((name, None if year == NO_YEAR else int(year), version if version == CURRENT else "archived", n))
    return spark.createDataFrame(rows, "report string, fiscal_year int, version string, rows bigint")
