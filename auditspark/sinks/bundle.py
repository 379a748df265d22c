"""Compressed bundles of table exports, database dumps and fixed extracts.

A bundle is one folder holding a gzip-compressed CSV dataset per table.
Executors compress while they write, so no uncompressed copy ever exists.
Only table names travel through Spark's driver.

Every dump of a database writes a new bundle, named by its write time, and
then adds one row to a small record beside the bundles. The newest recorded
bundle is the current one, so a dump that fails changes nothing, and a bundle
never holds a table of the one before. The previous bundle stays as a snapshot
if archiving is on; else it counts as replaced, and :func:`bundles` tells its
owner that it can go.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditspark.functions.text import dashed_name
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.sinks.csv import read_csv, same_rows, write_csv
from auditspark.sources.catalog import TABLE_KEYS

COMPRESSION = "gzip"
RECORD = "bundles"
RECORD_SCHEMA = "database string, bundle string, keeps_previous boolean, dumps array<struct<dump_name:string,rows_written:bigint>>"

# Folders of the tables that one pass over all databases writes.
DUMP_FOLDERS = ("database", "bundle", "schema", "table")


@dataclass
class Written:
    table_name: str
    rows_written: int
    column_count: int


def write_bundle(tables: Mapping[str, DataFrame], bundle: str, folder: Callable[[str], str] = str) -> list[Written]:
    """Write each table as gzip CSV into ``bundle/<folder(name)>``."""
    out = []
    for name, df in tables.items():
        n = write_csv(df, f"{bundle}/{folder(name)}", compression=COMPRESSION)
        out.append(Written(name, n, len(df.columns)))
    return out


def verify_bundle(tables: Mapping[str, DataFrame], bundle: str, folder: Callable[[str], str] = str):
    """Per table: rows in the bundle and whether they equal the table's rows."""
    result = []
    for name, df in tables.items():
        back = read_csv(df.sparkSession, f"{bundle}/{folder(name)}", df.schema)
        result.append((name, back.count(), same_rows(df, back)))
    return result


def dump_folder(database: str, schema: str) -> Callable[[str], str]:
    """Dump folder naming: ``database-schema-table``."""
    return lambda table: f"{database}-{schema}-{table}"


def _new_bundle() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def _record(spark: SparkSession, root: str, bundle: str, archive: bool, dumps: Mapping[str, Sequence[tuple[str, int]]]) -> None:
    """Make ``bundle`` the current one of each database; ``dumps`` has names and row counts."""
    rows = [(database, bundle, archive, list(written)) for database, written in dumps.items()]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{RECORD}")


def bundles(spark: SparkSession, root: str) -> DataFrame:
    """``database``, ``bundle``, ``state`` and ``dumps`` of every complete bundle below ``root``.

    The state is ``current``, ``archived`` or, for one that was not to be
    kept, ``replaced``.
    """
    newer = F.lead("keeps_previous").over(Window.partitionBy("database").orderBy("bundle"))
    state = F.when(F.col("newer").isNull(), "current").when(F.col("newer"), "archived").otherwise("replaced")
    record = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/{RECORD}")
    return record.withColumn("newer", newer).select("database", "bundle", state.alias("state"), "dumps")


def dump_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    database: str,
    schema: str,
    archive: bool = False,
) -> list[Written]:
    """Dump tables into a new bundle ``root/<database>/<bundle>``, the database's current one from then on."""
    if not tables:
        return []
    folder, bundle = dump_folder(database, schema), _new_bundle()
    written = write_bundle(tables, f"{root}/{database}/{bundle}", folder)
    spark = next(iter(tables.values())).sparkSession
    _record(spark, root, bundle, archive, {database: [(folder(w.table_name), w.rows_written) for w in written]})
    return written


def dump_listed(content: DataFrame, listed: DataFrame, root: str, archive: bool = False) -> DataFrame:
    """Dump all ``listed`` tables in one pass, into one bundle for each of their databases.

    ``content`` holds the rows of all tables with the names of their database,
    schema and table, which ``listed`` also has. Names are compared exactly.
    Returns one row per listed table: its names, ``dump_name``,
    ``rows_written`` and ``status`` (``no_data`` if it has no rows; then no
    dump is written). Databases without any dump get no bundle.
    """
    spark, bundle = content.sparkSession, _new_bundle()
    listed = listed.select(*TABLE_KEYS).distinct()
    counts = content.groupBy(*TABLE_KEYS).agg(F.count(F.lit(1)).alias("rows_written"))
    manifest = listed.join(counts, TABLE_KEYS, "left").select(
        *TABLE_KEYS,
        dashed_name(*TABLE_KEYS).alias("dump_name"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.when(F.col("rows_written").isNull(), "no_data").otherwise("dumped").alias("status"),
    )
    # One short row per table; the dumps, the record and the result agree on them.
    names = manifest.collect()
    manifest = spark.createDataFrame(names, manifest.schema)
    dumped: dict[str, list[tuple[str, int]]] = {row.database_name: [] for row in names if row.rows_written}
    if dumped:
        folders = [F.col("database_name"), F.lit(bundle), F.col("schema_name"), F.col("table_name")]
        rows = content.join(bounded_broadcast(listed), TABLE_KEYS, "left_semi")
        rows = rows.select(*content.columns, *(c.alias(name) for c, name in zip(folders, DUMP_FOLDERS, strict=True)))
        write_csv(rows.hint("rebalance", *DUMP_FOLDERS), f"{root}/dumps", compression=COMPRESSION, mode="append", partition_by=DUMP_FOLDERS)
        for row in names:
            if row.rows_written:
                dumped[row.database_name].append((row.dump_name, row.rows_written))
        _record(spark, root, bundle, archive, dumped)
    return manifest


def read_dumps(spark: SparkSession, root: str, schema: T.StructType, database: str, bundle: str) -> DataFrame:
    """The rows of all tables in a bundle written by :func:`dump_listed`; filter by schema_name and table_name for one."""
    folders = T.StructType([T.StructField(name, T.StringType()) for name in DUMP_FOLDERS])
    rows = read_csv(spark, f"{root}/dumps", T.StructType([*schema.fields, *folders.fields]))
    return rows.where((F.col("database") == database) & (F.col("bundle") == bundle)).drop(*DUMP_FOLDERS)


@dataclass
class Extract:
    """A named selection of one table: ``name``, the table and a row filter."""

    name: str
    table: str
    condition: Column | None = None


def write_extracts(
    spark: SparkSession, read: Callable[[str], DataFrame], extracts: Sequence[Extract], target: str
) -> list[tuple[str, int]]:
    """Write each extract as CSV with a header into ``target/<name>``."""
    out = []
    for e in extracts:
        df = read(e.table)
        if e.condition is not None:
            df = df.where(e.condition)
        out.append((e.name, write_csv(df, f"{target}/{e.name}")))
    return out
