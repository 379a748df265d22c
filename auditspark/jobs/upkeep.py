"""Table-retention jobs over a data folder.

Survivors are written below the session's shared folder, never next to the
source tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from auditspark.functions.timefmt import DEFAULT_AS_OF, months_before
from auditspark.session import run_dir
from auditspark.sources.tables import TABLE_SCHEMAS, Tables
from auditspark.upkeep.retention import apply_policies, current_snapshot, new_snapshot_path, roll_retention, write_retained

RETENTION_MONTHS = 13


def retention_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-log rows that survive a 13-month retention cut, read from the new snapshot.

    The deleted count is checked against the rows before and kept, and logged.
    """
    root = run_dir(spark, "retention")
    cutoff = months_before(DEFAULT_AS_OF, RETENTION_MONTHS)
    write_retained(Tables(spark, data_dir).build_log, "log_date", cutoff, new_snapshot_path(root, "build_log"))
    return current_snapshot(spark, root, "build_log").select(*TABLE_SCHEMAS["build_log"].fieldNames())


def retention_policy(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Apply the five-table retention policy; one audit row per table.

    A run goes on from the snapshots that earlier runs left in
    ``output_root``. By default each run has a folder of its own.
    """
    t = Tables(spark, data_dir)
    root = output_root or run_dir(spark, "retention-policy")

    def read(table: str) -> DataFrame:
        try:
            return current_snapshot(spark, root, table)
        except (AnalysisException, FileNotFoundError):  # no run has kept it yet
            return t.get(table)

    return apply_policies(spark, read, lambda table: new_snapshot_path(root, table)).drop("reason")


# The first of each month up to the default run time.
RUN_DATES = tuple(months_before(DEFAULT_AS_OF, months) for months in range(6, -1, -1))


def rolling_retention(
    spark: SparkSession, data_dir: str, output_root: str | None = None, run_dates: Sequence[dt.datetime] = RUN_DATES
) -> DataFrame:
    """Monthly retention runs on stored tables, each from what the last one left, with the reasons of failures.

    The store lies in ``output_root``, by default in a fresh folder; it starts
    as a copy of the build log and the import history.
    """
    t = Tables(spark, data_dir)
    stored = {name: t.get(name) for name in ("build_log", "import_history")}
    runs = roll_retention(spark, stored, output_root or run_dir(spark, "rolling-retention"), run_dates)
    return runs.select("run_date", "table_name", "cutoff", "rows_before", "rows_deleted", "status", "reason")


RETENTION_DELETE_SQL = """
SELECT * FROM build_log WHERE log_date >= TIMESTAMP '2023-06-01 00:00:00' OR log_date IS NULL"""

RETENTION_POLICY_SQL = """
SELECT 'mailbox' AS table_name, 'ebx_creation' AS date_column, 13 AS months,
       TIMESTAMP '2023-06-01 00:00:00' AS cutoff, CAST(NULL AS BIGINT) AS rows_before,
       CAST(NULL AS BIGINT) AS rows_deleted, 'failed' AS status
UNION ALL SELECT 'build_log', 'log_date', 13, TIMESTAMP '2023-06-01 00:00:00', count(*),
       count(*) FILTER (WHERE log_date < TIMESTAMP '2023-06-01 00:00:00'), 'ok' FROM build_log
UNION ALL SELECT 'site_log', 'log_date', 13, TIMESTAMP '2023-06-01 00:00:00', NULL, NULL, 'failed'
UNION ALL SELECT 'tasks', 'tsk_create', 13, TIMESTAMP '2023-06-01 00:00:00', NULL, NULL, 'failed'
UNION ALL SELECT 'import_history', 'htr_date_import', 26, TIMESTAMP '2022-05-01 00:00:00', count(*),
       count(*) FILTER (WHERE htr_date_import < TIMESTAMP '2022-05-01 00:00:00'), 'ok' FROM import_history"""


# Each run finds the rows that the run a month earlier left: those at or after that run's cutoff, or undated.
ROLLING_RETENTION_SQL = """
WITH runs AS (
  SELECT CAST(range AS TIMESTAMP) AS run_date
  FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-07-02 00:00:00', INTERVAL 1 MONTH)
),
dated AS (
  SELECT 'build_log' AS table_name, 13 AS months, log_date AS d FROM build_log
  UNION ALL SELECT 'import_history', 26, htr_date_import FROM import_history
),
kept AS (
  SELECT run_date, table_name, run_date - to_months(CAST(months AS INTEGER)) AS cutoff, d
  FROM runs JOIN dated ON d IS NULL OR run_date = TIMESTAMP '2024-01-01 00:00:00'
    OR d >= run_date - to_months(CAST(months + 1 AS INTEGER))
)
SELECT run_date, table_name, cutoff, count(*) AS rows_before, count(*) FILTER (WHERE d < cutoff) AS rows_deleted,
       'ok' AS status, CAST(NULL AS VARCHAR) AS reason
FROM kept GROUP BY ALL
UNION ALL
SELECT run_date, name, run_date - INTERVAL 13 MONTH, NULL, NULL, 'failed', 'table ' || name || ' is missing'
FROM runs, (VALUES ('mailbox'), ('site_log'), ('tasks')) AS missing(name)"""
