"""Publishing jobs: all reports of a data folder in one output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.jobs.access import REPORT_USER_ACCESS_SQL
from auditspark.jobs.catalog import REPORT_IMPORT_COVERAGE_SQL
from auditspark.jobs.common import STAGED_ACTIONS_CTE, staging
from auditspark.jobs.logs import REPORT_ERROR_LOG_SQL
from auditspark.plans import access, action_reports, fiscal_year, imports, logs
from auditspark.plans.publishing import publish, published
from auditspark.session import run_dir
from auditspark.sources.tables import Tables

YEARS = (2021, 2022, 2023)


def refresh_reports(
    spark: SparkSession, data_dir: str, output_root: str, years: Sequence[int] = YEARS, shared: bool = True, archive: bool = False
) -> DataFrame:
    """Publish the reports of the given fiscal years, and with ``shared`` also those without a year.

    Returns every report version then in ``output_root``. The actions are
    staged once and written; each year's reports read only that year.
    """
    t = Tables(spark, data_dir)
    databases = {year: f"fy{year}" for year in years}
    reports = {}
    if databases:
        names = list(databases.values())
        history = fiscal_year.write_staging(spark, staging(spark, data_dir, names), run_dir(spark, "publish-staging"), names)
        coverage = imports.report_import_coverage(t.report_config, t.catalog_units, t.companies, names)
        for year, name in databases.items():
            actions = history.where(F.col("database_name") == name).drop("database_name")
            reports["all_actions", year] = action_reports.report_all_actions(actions, t.ccm_rules, t.action_statuses)
            reports["last_status", year] = action_reports.report_last_status(actions, t.ccm_rules, t.action_statuses)
            reports["import_coverage", year] = coverage.where(F.col("database_name") == name)
    if shared:
        reports["configuration", None] = logs.report_configuration(t.report_config)
        reports["error_log", None] = logs.report_error_log(t.build_log, t.import_history)
        reports["users", None] = access.report_user_access(t.app_users, t.profiles, t.profile_companies, t.companies, t.user_assignments, t.ccm_rules)
    publish(reports, output_root, archive)
    return published(spark, output_root)


def publish_reports(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish all reports, then refresh the last year's and keep those that this replaces.

    The reports go to ``output_root``, by default a fresh folder; the result
    lists all versions there with their number of rows.
    """
    root = output_root or run_dir(spark, "reports")
    refresh_reports(spark, data_dir, root)
    return refresh_reports(spark, data_dir, root, YEARS[-1:], shared=False, archive=True)


# Rows of each report. Looking up rules defined twice repeats an action.
PUBLISH_REPORTS_SQL = "WITH " + STAGED_ACTIONS_CTE + f""",
labelled AS (
  SELECT s.*, max(s.ccs_date) OVER (PARTITION BY lower(rtrim(s.tablename)), lower(rtrim(s.ccs_key)),
           lower(rtrim(s.ccs_ccm_code)), lower(rtrim(s.ccs_ccm_name))) AS last_date
  FROM staged s
),
looked_up AS (
  SELECT l.* FROM labelled l LEFT JOIN ccm_rules r ON lower(rtrim(l."schema")) = lower(rtrim(r.ccm_xcpy))
    AND lower(rtrim(l.ccs_ccm_code)) = lower(rtrim(r.ccm_code)) AND lower(rtrim(l.ccs_ccm_name)) = lower(rtrim(r.ccm_name))
),
years AS (SELECT range AS y FROM range(2021, 2024)),
reports AS (
  SELECT 'all_actions' AS report, CAST(y AS INTEGER) AS fiscal_year, count(ccs_id) AS "rows"
  FROM years LEFT JOIN looked_up ON database_name = 'fy' || y GROUP BY y
  UNION ALL
  SELECT 'last_status', CAST(y AS INTEGER), count(ccs_id) FILTER (WHERE ccs_date = last_date)
  FROM years LEFT JOIN looked_up ON database_name = 'fy' || y GROUP BY y
  UNION ALL SELECT 'import_coverage', CAST(y AS INTEGER), (SELECT count(*) FROM ({REPORT_IMPORT_COVERAGE_SQL}) WHERE database_name = 'fy' || y) FROM years
  UNION ALL SELECT 'configuration', NULL, count(*) FROM report_config
  UNION ALL SELECT 'error_log', NULL, count(*) FROM ({REPORT_ERROR_LOG_SQL})
  UNION ALL SELECT 'users', NULL, count(*) FROM ({REPORT_USER_ACCESS_SQL})
)
SELECT report, fiscal_year, 'current' AS version, "rows" FROM reports
UNION ALL SELECT report, fiscal_year, 'archived', "rows" FROM reports WHERE fiscal_year = 2023"""
