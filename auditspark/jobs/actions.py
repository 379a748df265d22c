"""Staging and action-report jobs over a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditspark.jobs.common import CASED_CTE, STAGED_ACTIONS_CTE, staging
from auditspark.operators.staging import STAGED_COLUMNS
from auditspark.operators.staging import drop_placeholders as _drop_placeholders
from auditspark.operators.upsert import merge_batches, merged, monthly_batches
from auditspark.plans import action_reports, fiscal_year
from auditspark.session import run_dir
from auditspark.sinks.csv import read_csv, write_csv
from auditspark.sources.catalog import FISCAL_DATABASES
from auditspark.sources.tables import CONTROL_ACTIONS, Tables, scan_table as _scan_table, table_path


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw control actions, every row, with the declared column types."""
    return _scan_table(spark, table_path(data_dir, "control_actions"), CONTROL_ACTIONS)


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw control actions without placeholder rows."""
    return _drop_placeholders(Tables(spark, data_dir).control_actions)


def stage_control_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated staged action history (accepted source tables only).

    The history (by fiscal database), the rejection report and the audit of
    rows found against rows staged are written to a fresh output folder; the
    result is the written history.
    """
    root = run_dir(spark, "staging")
    return fiscal_year.write_staging(spark, staging(spark, data_dir), root).select(*STAGED_COLUMNS)


def staging_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tables that staging rejects, with violating rows per rule."""
    return staging(spark, data_dir).rejections


def _report_by_year(spark: SparkSession, report: DataFrame, purpose: str) -> DataFrame:
    """Write a report as one quoted UTF-8 CSV per fiscal database; return it read back."""
    path = f"{run_dir(spark, purpose)}/report"
    write_csv(report, path, partition_by=("database_name",))
    return read_csv(spark, path, report.schema).drop("database_name")


def report_all_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real review action of the staged history with its rule monitoring name and status label."""
    t = Tables(spark, data_dir)
    report = action_reports.report_all_actions(
        staging(spark, data_dir).staged, t.ccm_rules, t.action_statuses, extra=("database_name",)
    )
    return _report_by_year(spark, report, "all-actions")


def fiscal_year_reports(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    archive: bool = False,
    databases: Sequence[str] = FISCAL_DATABASES,
) -> DataFrame:
    """The yearly batch for the given fiscal databases; returns the staging audit.

    Outputs go to ``output_root``, by default a fresh folder.
    """
    t = Tables(spark, data_dir)
    return fiscal_year.fiscal_year_reports(
        spark, t.control_actions, t.companies, t.ccm_rules, t.action_statuses, t.report_config,
        t.catalog_units, output_root or run_dir(spark, "fiscal-year"), archive, databases,
    )


def upsert_staged_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly batches of source rows merged into a stored history, newest version per key."""
    t = Tables(spark, data_dir)
    store = run_dir(spark, "staged-history")
    merge_batches(monthly_batches(t.control_actions, t.companies), store)
    return merged(spark, store).select(*STAGED_COLUMNS)


def report_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review case's latest real actions (all ties) with rule and status labels and the case fingerprint."""
    t = Tables(spark, data_dir)
    report = action_reports.report_last_status(
        staging(spark, data_dir).staged, t.ccm_rules, t.action_statuses, extra=("database_name",)
    )
    return _report_by_year(spark, report, "last-status")


SCAN_TABLE_SQL = "SELECT * FROM control_actions"

DROP_PLACEHOLDERS_SQL = """
SELECT * FROM control_actions
WHERE NOT (rtrim(ccs_usr_login) = '' AND ccs_status = 1)
"""

STAGE_CONTROL_ACTIONS_SQL = "WITH " + STAGED_ACTIONS_CTE + """
SELECT "schema", tablename, company, ccs_id, ccs_key, ccs_ccm_code, ccs_ccm_name,
       ccs_usr_login, ccs_usr_name, ccs_date, ccs_status, ccs_comment, ccs_file
FROM staged
"""

STAGING_REJECTIONS_SQL = "WITH " + STAGED_ACTIONS_CTE + """,
dup AS (
  SELECT database_name, schema_name, table_name, ccs_id, count(*) AS n FROM kept
  WHERE ccs_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
per_table AS (
  SELECT database_name, schema_name, table_name, any_value(tablename) AS tablename,
         count(*) FILTER (WHERE ccs_id IS NULL OR ccs_date IS NULL OR ccs_status IS NULL) AS null_rows,
         count(*) FILTER (WHERE length("schema") > 10 OR length(tablename) > 96 OR length(company) > 100
            OR length(ccs_key) > 2550 OR length(ccs_ccm_code) > 10 OR length(ccs_ccm_name) > 200
            OR length(ccs_usr_login) > 100 OR length(ccs_usr_name) > 200) AS too_long_rows
  FROM kept GROUP BY ALL
)
SELECT p.tablename, p.null_rows, COALESCE(d.n, 0) AS duplicate_id_rows, p.too_long_rows
FROM per_table p LEFT JOIN (
  SELECT database_name, schema_name, table_name, sum(n) AS n FROM dup GROUP BY ALL
) d USING (database_name, schema_name, table_name)
WHERE p.null_rows + COALESCE(d.n, 0) + p.too_long_rows > 0
"""

_LABELLED = """
  s."schema", s.tablename, s.company, s.ccs_id, s.ccs_key || ' :' AS ccs_key, s.ccs_ccm_code,
  s.ccs_ccm_name, r.ccm_monitoring_name, s.ccs_usr_login, s.ccs_usr_name,
  strftime(s.ccs_date, '%Y-%m-%d %I:%M:%S') AS ccs_date, s.ccs_status, st.csa_status, s.ccs_comment
"""

_LOOKUPS = """
LEFT JOIN ccm_rules r ON lower(rtrim(s."schema")) = lower(rtrim(r.ccm_xcpy))
  AND lower(rtrim(s.ccs_ccm_code)) = lower(rtrim(r.ccm_code))
  AND lower(rtrim(s.ccs_ccm_name)) = lower(rtrim(r.ccm_name))
LEFT JOIN action_statuses st ON s.ccs_status = st.csa_id
"""

REPORT_ALL_ACTIONS_SQL = "WITH " + STAGED_ACTIONS_CTE + "\nSELECT " + _LABELLED + ", s.ccs_file FROM staged s" + _LOOKUPS

REPORT_LAST_STATUS_SQL = "WITH " + CASED_CTE + """,
latest AS (
  SELECT * FROM cased QUALIFY ccs_date = max(ccs_date) OVER (PARTITION BY ct, ck, cc, cn)
)
SELECT """ + _LABELLED + """, 1 AS current_rank,
  sha1(s.tablename || ':' || s.ccs_key || ':' || s.ccs_ccm_name) AS myhash
FROM latest s""" + _LOOKUPS

FISCAL_YEAR_REPORTS_SQL = "WITH " + STAGED_ACTIONS_CTE + """
SELECT s.database_name, s.tablename, count(*) AS rows_found,
       CASE WHEN b.database_name IS NULL THEN count(*) FILTER (WHERE s.keep) ELSE 0 END AS rows_staged,
       b.database_name IS NULL AS accepted
FROM src s LEFT JOIN bad b ON s.database_name = b.database_name AND s.schema_name = b.schema_name
  AND s.table_name = b.table_name
GROUP BY s.database_name, s.schema_name, s.table_name, s.tablename, b.database_name
"""
