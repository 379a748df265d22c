"""Export jobs: CSV sinks, versioned outputs, bundles, dumps and extracts.

Outputs go to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``); each job returns what it wrote, read back.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.plans.logs import report_configuration as _sorted_configuration
from auditspark.session import run_dir
from auditspark.sinks.bundle import Extract, dump_listed, dump_tables, verify_bundle, write_bundle, write_extracts
from auditspark.sinks.csv import read_csv, write_csv
from auditspark.sinks.versioned import CURRENT, snapshot_counts, write_versioned
from auditspark.sources.catalog import FISCAL_DATABASES, MASTER_ALLOW_LIST, table_inventory
from auditspark.sources.tables import CONTROL_ACTIONS, DATA_SET_TABLES, TABLE_SCHEMAS, Tables


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All control actions written as quoted CSV, read back with the table's schema."""
    path = f"{run_dir(spark, 'control-actions-csv')}/control_actions"
    write_csv(Tables(spark, data_dir).control_actions, path)
    return read_csv(spark, path, CONTROL_ACTIONS)


def sink_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report configuration as one semicolon-separated file, read back."""
    path = f"{run_dir(spark, 'report-config-csv')}/report_config"
    write_csv(Tables(spark, data_dir).report_config, path, sep=";", single_file=True)
    return read_csv(spark, path, TABLE_SCHEMAS["report_config"], sep=";")


def report_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report configuration sorted by code, written as a CSV report and read back."""
    path = f"{run_dir(spark, 'report-configuration')}/report_configuration"
    write_csv(_sorted_configuration(Tables(spark, data_dir).report_config), path, single_file=True)
    return _sorted_configuration(read_csv(spark, path, TABLE_SCHEMAS["report_config"]))


def sink_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report configuration twice with archiving; list the snapshots kept."""
    base = run_dir(spark, "versioned-report")
    config = Tables(spark, data_dir).report_config
    write_versioned(config, base, archive=True)
    kept = write_versioned(config, base, archive=True)
    snapshots = [CURRENT] + ([kept] if kept else [])
    return snapshot_counts(spark, base, config.schema, snapshots)


BUNDLED_TABLES = ("build_log", "import_history", "report_config")


def sink_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, history and configuration tables as one gzip CSV bundle, verified."""
    t = Tables(spark, data_dir)
    tables = {name: t.get(name) for name in BUNDLED_TABLES}
    bundle = run_dir(spark, "bundle")
    written = {w.table_name: w.rows_written for w in write_bundle(tables, bundle)}
    rows = [(name, written[name], back, equal) for name, back, equal in verify_bundle(tables, bundle)]
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read_back bigint, equal boolean"
    )


def dump_database(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = DATA_SET_TABLES,
    bundle: str = "control",
    archive: bool = False,
    output_root: str | None = None,
) -> DataFrame:
    """Dump the listed tables into one gzip CSV bundle; return the manifest.

    The bundle lies in ``output_root``, by default in a fresh folder, and
    becomes the current one there. With ``archive``, the one before is kept as
    a dated snapshot; else it is marked as replaced.
    """
    t = Tables(spark, data_dir)
    written = dump_tables({name: t.get(name) for name in tables}, output_root or run_dir(spark, "dump"), bundle, "dbo", archive)
    return spark.createDataFrame(
        [(w.table_name, w.rows_written, w.column_count) for w in written],
        "table_name string, rows_written bigint, column_count int",
    )


def dump_inventory(
    spark: SparkSession,
    data_dir: str,
    databases: Sequence[str] = (*FISCAL_DATABASES, "warehouse", "master"),
    archive: bool = False,
    output_root: str | None = None,
) -> DataFrame:
    """Dump every user table that the catalogue lists, one bundle per database; return the manifest.

    Of the master database only the allow-listed tables are dumped. Tables
    without rows in the control actions are reported as such.
    """
    t = Tables(spark, data_dir)
    inventories = [table_inventory(t.catalog_units, name, MASTER_ALLOW_LIST if name == "master" else None) for name in databases]
    listed = functools.reduce(DataFrame.union, inventories)
    return dump_listed(t.control_actions, listed, output_root or run_dir(spark, "dump-inventory"), archive)


def fixed_extracts() -> list[Extract]:
    """The three fixed extracts: one source table, one schema's catalog, one log module."""
    return [
        Extract(
            "fy2022-0042-T_FI01_CCS",
            "control_actions",
            (F.col("database_name") == "fy2022") & (F.col("schema_name") == "0042")
            & (F.col("table_name") == "T_FI01_CCS"),
        ),
        Extract(
            "fy2022-0042-catalog",
            "catalog_units",
            (F.col("database_name") == "fy2022") & (F.col("schema_name") == "0042"),
        ),
        Extract("build_log-IMPORT", "build_log", F.col("log_module") == F.lit("IMPORT")),
    ]


def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixed extracts as CSV; one row per extract with its row count."""
    t = Tables(spark, data_dir)
    rows = write_extracts(spark, t.get, fixed_extracts(), run_dir(spark, "extracts"))
    return spark.createDataFrame(rows, "extract string, rows_written bigint")


SINK_CSV_SQL = "SELECT * FROM control_actions"

SINK_CSV_SEMICOLON_SQL = "SELECT * FROM report_config"

REPORT_CONFIGURATION_SQL = "SELECT * FROM report_config ORDER BY rpt_code"

SINK_COMPRESSED_SQL = """
SELECT 'build_log' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back, TRUE AS equal FROM build_log
UNION ALL SELECT 'import_history', count(*), count(*), TRUE FROM import_history
UNION ALL SELECT 'report_config', count(*), count(*), TRUE FROM report_config"""

DUMP_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written, {len(TABLE_SCHEMAS[name])} AS column_count FROM {name}"
    for name in DATA_SET_TABLES
)

EXTRACT_TABLES_SQL = """
SELECT 'fy2022-0042-T_FI01_CCS' AS extract, count(*) AS rows_written FROM control_actions
  WHERE database_name = 'fy2022' AND schema_name = '0042' AND table_name = 'T_FI01_CCS'
UNION ALL SELECT 'fy2022-0042-catalog', count(*) FROM catalog_units
  WHERE database_name = 'fy2022' AND schema_name = '0042'
UNION ALL SELECT 'build_log-IMPORT', count(*) FROM build_log WHERE log_module = 'IMPORT'"""

DUMP_INVENTORY_SQL = """
WITH listed AS (
  SELECT DISTINCT database_name, schema_name, table_name FROM catalog_units
  WHERE type = 'U' AND (database_name IN ('fy2021', 'fy2022', 'fy2023', 'warehouse') OR database_name = 'master'
    AND table_name IN ('__migrations_history', 'control', 'model_import', 'model_control'))
),
held AS (SELECT database_name, schema_name, table_name, count(*) AS n FROM control_actions GROUP BY ALL)
SELECT l.*, l.database_name || '-' || l.schema_name || '-' || l.table_name AS dump_name,
       COALESCE(n, 0) AS rows_written, CASE WHEN n IS NULL THEN 'no_data' ELSE 'dumped' END AS status
FROM listed l LEFT JOIN held USING (database_name, schema_name, table_name)"""
