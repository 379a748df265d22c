"""User-access audit jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.jobs.common import STAGED_ACTIONS_CTE, staging
from auditspark.plans import access
from auditspark.session import run_dir
from auditspark.sinks.csv import read_csv, write_csv
from auditspark.sources.tables import Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return (t.app_users, t.profiles, t.profile_companies, t.companies, t.user_assignments, t.ccm_rules)


def report_user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and role: profile, profile companies, and companies and reports supervised or controlled.

    Written as a CSV report with a header; the result is the report read back.
    """
    report = access.report_user_access(*_inputs(spark, data_dir))
    path = f"{run_dir(spark, 'user-access')}/report"
    write_csv(report, path)
    return read_csv(spark, path, report.schema)


def unused_rule_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule assignments whose holder made no review action on the rule in the last 12 months."""
    t = Tables(spark, data_dir)
    return access.unused_rule_assignments(staging(spark, data_dir).staged, t.user_assignments, t.app_users, t.ccm_rules)


def user_access_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user access report with each company and report listed once per list."""
    return access.user_access_dedup(*_inputs(spark, data_dir))


def users_missing_from_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users the access report leaves out, with the first reason that applies."""
    return access.users_missing_from_access(*_inputs(spark, data_dir))


def user_directory_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user directory with the password masked on every row (the column is never read)."""
    return access.masked_users(Tables(spark, data_dir).app_users)


def normalize_company_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company labels with every spelling of the group name rewritten to one abbreviation."""
    return access.normalize_company_labels(Tables(spark, data_dir).companies)


def profile_company_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: company codes and rewritten company names in code order."""
    t = Tables(spark, data_dir)
    return access.profile_company_lists(t.profile_companies, t.companies)


def user_role_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and role: the companies and reports covered by the user's rule assignments."""
    t = Tables(spark, data_dir)
    return access.user_role_lists(t.user_assignments, t.ccm_rules)


def dual_role_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who both supervise and control rules of the same company."""
    t = Tables(spark, data_dir)
    return access.dual_role_users(t.user_assignments, t.ccm_rules, t.app_users)


def inactive_users_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive users who still hold rule assignments, with the extent of that access."""
    t = Tables(spark, data_dir)
    return access.inactive_users_with_access(t.app_users, t.user_assignments, t.ccm_rules)


def reviewers_without_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions by known users in companies where they hold no rule assignment."""
    t = Tables(spark, data_dir)
    return access.reviewers_without_assignment(
        staging(spark, data_dir).staged, t.app_users, t.user_assignments, t.ccm_rules
    )


_LABEL = (
    "regexp_replace(regexp_replace(regexp_replace(cpy_label, '(?i)kSt', 'KST', 'g'),"
    " '(?i)Kestrelia', 'KST', 'g'), '(?i)Kestrélia', 'KST', 'g')"
)

_USER_COLUMNS = """usr_id, usr_xpfl, usr_login, usr_sname, usr_fname, '***' AS usr_pwd, usr_pwdinit,
  usr_pwddate, usr_active, usr_langage, usr_virtualpath, usr_physicalpath, usr_isuser, usr_isadmin,
  usr_email, usr_isfunctional"""

USER_DIRECTORY_MASKED_SQL = f"SELECT {_USER_COLUMNS} FROM app_users"

NORMALIZE_COMPANY_LABELS_SQL = f"SELECT cpy_code, cpy_label, {_LABEL} AS normalized_label FROM companies"

_PROFILE_LISTS = f"""
pc AS (
  SELECT pcp_xpfl, string_agg(pcp_xcpy, ', ' ORDER BY pcp_xcpy) AS cpy_codes,
         string_agg({_LABEL}, ', ' ORDER BY pcp_xcpy) AS cpy_names
  FROM profile_companies JOIN companies ON pcp_xcpy = cpy_code GROUP BY pcp_xpfl
)"""

PROFILE_COMPANY_LISTS_SQL = f"WITH {_PROFILE_LISTS} SELECT * FROM pc"

# Distinct companies and reports per (user, role), joined pairwise as the
# classic statement of the report does.
_ROLE_PAIRS = """
d1 AS (SELECT DISTINCT cus_xusr, cus_xpfc, ccm_xcpy FROM user_assignments JOIN ccm_rules ON cus_xccm = ccm_id),
d2 AS (SELECT DISTINCT cus_xusr, cus_xpfc, ccm_xrpt FROM user_assignments JOIN ccm_rules ON cus_xccm = ccm_id),
pairs AS (SELECT d1.cus_xusr, d1.cus_xpfc, ccm_xcpy, ccm_xrpt FROM d1 JOIN d2 USING (cus_xusr, cus_xpfc))"""

USER_ROLE_LISTS_SQL = f"""WITH {_ROLE_PAIRS}
SELECT cus_xusr, cus_xpfc, string_agg(ccm_xcpy, ', ' ORDER BY ccm_xcpy) AS companies,
       string_agg(ccm_xrpt, ', ' ORDER BY ccm_xrpt) AS reports
FROM pairs GROUP BY cus_xusr, cus_xpfc"""


def _access_sql(distinct: str) -> str:
    def agg(col: str, role: int) -> str:
        return f"string_agg({distinct}CASE WHEN cus_xpfc = {role} THEN {col} END, ', ' ORDER BY CASE WHEN cus_xpfc = {role} THEN {col} END)"

    return f"""WITH {_PROFILE_LISTS}, {_ROLE_PAIRS},
roles AS (
  SELECT cus_xusr, cus_xpfc,
         {agg('ccm_xcpy', 2)} AS controler_on_cpy, {agg('ccm_xrpt', 2)} AS controler_on_rpt,
         {agg('ccm_xcpy', 1)} AS supervisor_on_cpy, {agg('ccm_xrpt', 1)} AS supervisor_on_rpt
  FROM pairs GROUP BY cus_xusr, cus_xpfc
)
SELECT {_USER_COLUMNS}, pfl_code AS profil_code, pfl_label AS profil_name,
       pc.cpy_codes AS profil_subsidiaries_code, pc.cpy_names AS profil_subsidiaries_name,
       r.controler_on_cpy, r.controler_on_rpt, r.supervisor_on_cpy, r.supervisor_on_rpt
FROM app_users JOIN profiles ON usr_xpfl = pfl_id JOIN pc ON pc.pcp_xpfl = usr_xpfl
JOIN roles r ON r.cus_xusr = usr_id"""


REPORT_USER_ACCESS_SQL = _access_sql("")

USER_ACCESS_DEDUP_SQL = f"""SELECT usr_id, usr_login, usr_pwd, profil_code, profil_name,
  profil_subsidiaries_code, profil_subsidiaries_name, controler_on_cpy, controler_on_rpt,
  supervisor_on_cpy, supervisor_on_rpt FROM ({_access_sql("DISTINCT ")})"""

USERS_MISSING_FROM_ACCESS_SQL = """
SELECT usr_id, usr_login, usr_active,
  CASE WHEN NOT EXISTS (SELECT 1 FROM profiles WHERE pfl_id = usr_xpfl) THEN 'no_profile'
       WHEN NOT EXISTS (SELECT 1 FROM profile_companies JOIN companies ON pcp_xcpy = cpy_code
                        WHERE pcp_xpfl = usr_xpfl) THEN 'no_profile_company'
       WHEN NOT EXISTS (SELECT 1 FROM user_assignments JOIN ccm_rules ON cus_xccm = ccm_id
                        WHERE cus_xusr = usr_id) THEN 'no_assignment' END AS reason
FROM app_users WHERE reason IS NOT NULL"""

_ASSIGNED = """a AS (SELECT DISTINCT cus_xusr, cus_xpfc, cus_xccm, ccm_xcpy
  FROM user_assignments JOIN ccm_rules ON cus_xccm = ccm_id)"""

DUAL_ROLE_USERS_SQL = f"""WITH {_ASSIGNED},
per AS (
  SELECT cus_xusr, ccm_xcpy AS company_code,
         count(DISTINCT cus_xccm) FILTER (WHERE cus_xpfc = 1) AS supervised_rules,
         count(DISTINCT cus_xccm) FILTER (WHERE cus_xpfc = 2) AS controlled_rules
  FROM a GROUP BY ALL
)
SELECT cus_xusr, company_code, usr_login, usr_active, supervised_rules, controlled_rules
FROM per LEFT JOIN app_users ON usr_id = cus_xusr
WHERE supervised_rules > 0 AND controlled_rules > 0"""

INACTIVE_USERS_WITH_ACCESS_SQL = f"""WITH {_ASSIGNED}
SELECT usr_id, usr_login, count(DISTINCT cus_xpfc) AS roles, count(DISTINCT ccm_xcpy) AS companies,
       count(DISTINCT cus_xccm) AS rules
FROM a JOIN app_users ON usr_id = cus_xusr WHERE usr_active = FALSE GROUP BY usr_id, usr_login"""

REVIEWERS_WITHOUT_ASSIGNMENT_SQL = f"""WITH {STAGED_ACTIONS_CTE}, {_ASSIGNED}
SELECT u.usr_id, u.usr_login, s."schema", count(*) AS actions, min(s.ccs_date) AS first_date,
       max(s.ccs_date) AS last_date
FROM staged s JOIN app_users u ON lower(rtrim(s.ccs_usr_login)) = lower(rtrim(u.usr_login))
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.cus_xusr = u.usr_id AND a.ccm_xcpy = s."schema")
GROUP BY u.usr_id, u.usr_login, s."schema\""""


UNUSED_RULE_ASSIGNMENTS_SQL = "WITH " + STAGED_ACTIONS_CTE + """,
held AS (
  SELECT DISTINCT usr_id, cus_xpfc AS role, ccm_id, usr_login, ccm_xcpy, ccm_code, ccm_name
  FROM user_assignments JOIN app_users ON cus_xusr = usr_id JOIN ccm_rules ON cus_xccm = ccm_id
)
SELECT usr_id, role, ccm_id, usr_login, ccm_xcpy, max(ccs_date) AS last_used
FROM held LEFT JOIN staged s ON lower(rtrim(ccs_usr_login)) = lower(rtrim(usr_login)) AND lower(rtrim(s."schema")) = lower(rtrim(ccm_xcpy))
  AND lower(rtrim(ccs_ccm_code)) = lower(rtrim(ccm_code)) AND lower(rtrim(ccs_ccm_name)) = lower(rtrim(ccm_name))
  AND ccs_date <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY ALL HAVING max(ccs_date) IS NULL OR max(ccs_date) < TIMESTAMP '2023-07-01 00:00:00'"""
