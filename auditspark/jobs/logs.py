"""Log, import-history and data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.jobs.common import STAGED_ACTIONS_CTE, staging
from auditspark.plans import logs, quality
from auditspark.sources.tables import Tables


def report_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most recent non-informational log entries of the last 30 days, with their import runs."""
    t = Tables(spark, data_dir)
    return logs.report_error_log(t.build_log, t.import_history)


def error_counts_by_module_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries per module, day and normalised level."""
    return logs.error_counts_by_module_day(Tables(spark, data_dir).build_log)


def log_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors that differ only in their numbers: how often, since when and in how many import runs."""
    return logs.log_error_patterns(Tables(spark, data_dir).build_log)


def errors_per_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and warning entries per import run, unknown runs included."""
    t = Tables(spark, data_dir)
    return logs.errors_per_import(t.build_log, t.import_history)


def import_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import runs, failures and mean duration per target system and month."""
    return logs.import_durations(Tables(spark, data_dir).import_history)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions whose company, status or reviewer login refers to nothing."""
    t = Tables(spark, data_dir)
    return quality.orphan_references(t.control_actions, t.companies, t.action_statuses, t.app_users)


def duplicate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used more than once within a source table, with the number of distinct rows."""
    return quality.duplicate_source_rows(Tables(spark, data_dir).control_actions)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and rule: rule definitions and matching actions, with a coverage status."""
    return quality.rule_coverage(staging(spark, data_dir).staged, Tables(spark, data_dir).ccm_rules)


def rejected_rows_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violating row of each rejected source table, with the rules it breaks."""
    t = Tables(spark, data_dir)
    return quality.rejected_rows_detail(t.control_actions, t.companies)


def rule_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes cited by rules or configured, with rule counts and link status."""
    t = Tables(spark, data_dir)
    return quality.rule_report_links(t.ccm_rules, t.report_config)


REPORT_ERROR_LOG_SQL = """
SELECT b.log_id, b.log_date, b.log_module, b.log_message, b.log_type, h.htr_id, h.htr_warning,
       h.htr_message, h.htr_date_start, h.htr_date_end, h.htr_date_import, h.htr_time_import,
       h.htr_idsyst_target, h.htr_mandant_target
FROM build_log b LEFT JOIN import_history h ON b.fk_htr_id = h.htr_id
WHERE lower(rtrim(b.log_type)) <> 'info' AND b.log_date > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 30 DAY
ORDER BY b.log_id DESC LIMIT 1000"""

ERROR_COUNTS_BY_MODULE_DAY_SQL = """
SELECT upper(rtrim(log_module)) AS module, CAST(log_date AS DATE) AS day, upper(rtrim(log_type)) AS level,
       count(*) AS entries, count(fk_htr_id) AS with_import
FROM build_log WHERE log_date IS NOT NULL GROUP BY ALL"""

ERRORS_PER_IMPORT_SQL = """
WITH c AS (
  SELECT fk_htr_id, count(*) FILTER (WHERE upper(rtrim(log_type)) = 'ERROR') AS errors,
         count(*) FILTER (WHERE upper(rtrim(log_type)) = 'WARNING') AS warnings
  FROM build_log WHERE upper(rtrim(log_type)) IN ('ERROR', 'WARNING') GROUP BY fk_htr_id
)
SELECT c.fk_htr_id, c.errors, c.warnings, h.htr_id IS NOT NULL AS known, h.htr_date_start
FROM c LEFT JOIN import_history h ON c.fk_htr_id = h.htr_id"""

IMPORT_DURATIONS_SQL = """
SELECT upper(rtrim(htr_idsyst_target)) AS system, strftime(htr_date_start, '%Y-%m') AS month,
       count(*) AS runs, count(*) FILTER (WHERE htr_date_end IS NULL) AS unfinished,
       count(*) FILTER (WHERE htr_date_end < htr_date_start) AS inconsistent,
       count(*) FILTER (WHERE htr_warning = 1) AS warnings,
       avg(date_diff('microsecond', htr_date_start, htr_date_end) / 1e6)
         FILTER (WHERE htr_date_end >= htr_date_start) AS mean_seconds
FROM import_history GROUP BY ALL"""

ORPHAN_REFERENCES_SQL = """
WITH a AS (
  SELECT schema_name, ccs_status, lower(rtrim(ccs_usr_login)) AS login,
         schema_name NOT IN (SELECT cpy_code FROM companies) AS bad_cpy,
         ccs_status IS NOT NULL AND ccs_status NOT IN (SELECT csa_id FROM action_statuses) AS bad_sts,
         lower(rtrim(ccs_usr_login)) <> ''
           AND lower(rtrim(ccs_usr_login)) NOT IN (SELECT lower(rtrim(usr_login)) FROM app_users) AS bad_login
  FROM control_actions
)
SELECT 'company' AS kind, count(*) FILTER (WHERE bad_cpy) AS rows,
       count(DISTINCT schema_name) FILTER (WHERE bad_cpy) AS distinct_values FROM a
UNION ALL SELECT 'status', count(*) FILTER (WHERE bad_sts), count(DISTINCT ccs_status) FILTER (WHERE bad_sts) FROM a
UNION ALL SELECT 'login', count(*) FILTER (WHERE bad_login), count(DISTINCT login) FILTER (WHERE bad_login) FROM a"""

DUPLICATE_SOURCE_ROWS_SQL = """
SELECT database_name, schema_name, table_name, ccs_id, count(*) AS occurrences,
       count(DISTINCT (database_name, schema_name, table_name, ccs_id, ccs_key, ccs_ccm_code, ccs_ccm_name,
                       ccs_usr_login, ccs_usr_name, ccs_date, ccs_status, ccs_comment, ccs_file)) AS variants
FROM control_actions WHERE ccs_id IS NOT NULL
GROUP BY database_name, schema_name, table_name, ccs_id HAVING count(*) > 1"""

RULE_COVERAGE_SQL = f"""WITH {STAGED_ACTIONS_CTE},
acts AS (
  SELECT lower(rtrim("schema")) AS company_code, lower(rtrim(ccs_ccm_code)) AS rule_code,
         lower(rtrim(ccs_ccm_name)) AS rule_name, count(*) AS actions
  FROM staged WHERE "schema" IS NOT NULL AND ccs_ccm_code IS NOT NULL AND ccs_ccm_name IS NOT NULL
  GROUP BY ALL
),
defs AS (
  SELECT lower(rtrim(ccm_xcpy)) AS company_code, lower(rtrim(ccm_code)) AS rule_code,
         lower(rtrim(ccm_name)) AS rule_name, count(*) AS rule_count
  FROM ccm_rules WHERE ccm_xcpy IS NOT NULL AND ccm_code IS NOT NULL AND ccm_name IS NOT NULL
  GROUP BY ALL
),
b AS (
  SELECT company_code, rule_code, rule_name, COALESCE(d.rule_count, 0) AS rule_count,
         COALESCE(a.actions, 0) AS actions
  FROM defs d FULL JOIN acts a USING (company_code, rule_code, rule_name)
)
SELECT *, CASE WHEN actions = 0 THEN 'no_actions' WHEN rule_count = 0 THEN 'no_rule'
               WHEN rule_count > 1 THEN 'duplicate_rule' ELSE 'ok' END AS status
FROM b"""

RULE_REPORT_LINKS_SQL = """
WITH cited AS (
  SELECT ccm_xrpt AS report_code, count(*) AS rules, count(*) FILTER (WHERE ccm_active) AS active_rules
  FROM ccm_rules WHERE ccm_xrpt IS NOT NULL GROUP BY 1
),
b AS (
  SELECT report_code, COALESCE(c.rules, 0) AS rules, COALESCE(c.active_rules, 0) AS active_rules,
         r.rpt_code IS NOT NULL AS in_config, r.rpt_selected AS selected
  FROM cited c FULL JOIN (SELECT rpt_code AS report_code, rpt_code, rpt_selected FROM report_config) r
    USING (report_code)
)
SELECT *, CASE WHEN NOT in_config THEN 'unknown_report' WHEN rules = 0 THEN 'unused_report' ELSE 'ok' END AS status
FROM b"""

REJECTED_ROWS_DETAIL_SQL = f"""WITH {STAGED_ACTIONS_CTE},
dup AS (
  SELECT database_name, schema_name, table_name, ccs_id FROM kept WHERE ccs_id IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
),
f AS (
  SELECT k.*, concat_ws(',',
    CASE WHEN k.ccs_id IS NULL OR k.ccs_date IS NULL OR k.ccs_status IS NULL THEN 'null' END,
    CASE WHEN d.ccs_id IS NOT NULL THEN 'duplicate_id' END,
    CASE WHEN length(k."schema") > 10 OR length(k.tablename) > 96 OR length(k.company) > 100
           OR length(k.ccs_key) > 2550 OR length(k.ccs_ccm_code) > 10 OR length(k.ccs_ccm_name) > 200
           OR length(k.ccs_usr_login) > 100 OR length(k.ccs_usr_name) > 200 THEN 'too_long' END) AS rules
  FROM kept k LEFT JOIN dup d ON k.database_name = d.database_name AND k.schema_name = d.schema_name
    AND k.table_name = d.table_name AND k.ccs_id = d.ccs_id
)
SELECT tablename, ccs_id, ccs_key, ccs_ccm_code, ccs_usr_login, ccs_date, ccs_status, rules
FROM f WHERE rules <> ''"""


LOG_ERROR_PATTERNS_SQL = """
SELECT upper(rtrim(log_module)) AS module, regexp_replace(regexp_extract(log_message, '^[^\\r\\n]*'), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS entries, count(DISTINCT fk_htr_id) AS imports, min(log_date) AS first_date, max(log_date) AS last_date
FROM build_log WHERE upper(rtrim(log_type)) = 'ERROR' AND log_message IS NOT NULL GROUP BY ALL"""
