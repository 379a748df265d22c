"""Follow-up jobs over a data folder: worklists, closing times and report readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.jobs.common import CASED_CTE, staging
from auditspark.plans import follow_up, readiness
from auditspark.session import run_dir
from auditspark.sources.tables import Tables


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of cases per rule code closed within 7, 30, 90 and 365 days."""
    return follow_up.time_to_close(staging(spark, data_dir).staged)


def reviewer_worklists(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Open cases for each supervisor and controller, and those without either.

    The lists go to ``output_root``, by default a fresh folder, with one
    folder for each user; the result is what was written.
    """
    t = Tables(spark, data_dir)
    lists = follow_up.reviewer_worklists(staging(spark, data_dir).staged, t.user_assignments, t.app_users, t.ccm_rules)
    return follow_up.write_worklists(spark, lists, output_root or run_dir(spark, "worklists"))


def report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal database, company and selected report: required tables that are missing."""
    t = Tables(spark, data_dir)
    return readiness.report_readiness(t.report_config, t.catalog_units, t.companies, t.ccm_rules)


_CASE = "ct, ck, cc, cn"

# The product of the shares that stay open, taken over the days up to each limit.
TIME_TO_CLOSE_SQL = f"""WITH {CASED_CTE},
per_case AS (
  SELECT {_CASE}, min(ccs_date) AS first_date, min(ccs_date) FILTER (WHERE ccs_status = 5) AS closed_at
  FROM cased WHERE ccs_date <= TIMESTAMP '2024-07-01 00:00:00' GROUP BY {_CASE}
),
lengths AS (
  SELECT cc, closed_at IS NOT NULL AS ended,
         date_diff('microsecond', first_date, COALESCE(closed_at, TIMESTAMP '2024-07-01 00:00:00')) // 86400000000 AS len
  FROM per_case
),
ends AS (
  SELECT a.cc, a.len, count(*) FILTER (WHERE a.ended) AS ended,
         (SELECT count(*) FROM lengths b WHERE b.cc IS NOT DISTINCT FROM a.cc AND b.len >= a.len) AS at_risk
  FROM lengths a GROUP BY a.cc, a.len
)
SELECT cc AS case_code, days,
       (SELECT count(*) FROM lengths b WHERE b.cc IS NOT DISTINCT FROM e.cc) AS cases,
       CAST(COALESCE(sum(ended) FILTER (WHERE len <= days), 0) AS BIGINT) AS closed,
       1 - COALESCE(product(1 - ended / at_risk) FILTER (WHERE len <= days), 1) AS closed_share
FROM ends e, (SELECT unnest([7, 30, 90, 365]) AS days) GROUP BY cc, days"""

REVIEWER_WORKLISTS_SQL = f"""WITH {CASED_CTE},
open_cases AS (
  SELECT {_CASE}, lower(rtrim("schema")) AS company, max(ccs_date) AS last_date, max((ccs_date, ccs_status))[2] AS latest_status
  FROM cased GROUP BY ALL HAVING latest_status <> 5
),
responsible AS (
  SELECT DISTINCT usr_id, usr_login, cus_xpfc AS role, lower(rtrim(ccm_xcpy)) AS company, lower(rtrim(ccm_code)) AS code, lower(rtrim(ccm_name)) AS name
  FROM user_assignments JOIN app_users ON usr_id = cus_xusr JOIN ccm_rules ON ccm_id = cus_xccm
  WHERE usr_active AND cus_xpfc IN (1, 2)
)
SELECT usr_id, usr_login, role, ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name, last_date, latest_status
FROM open_cases o LEFT JOIN responsible r ON o.company = r.company AND cc = code AND cn = name"""

REPORT_READINESS_SQL = """WITH present AS (
  SELECT DISTINCT database_name, lower(rtrim(schema_name)) AS s, lower(rtrim(table_name)) AS t
  FROM catalog_units WHERE is_ms_shipped = 0 AND index_id <= 1 AND "rows" > 0
),
needs AS (
  SELECT DISTINCT rpt_code, lower(rtrim(name)) AS name
  FROM (SELECT rpt_code, unnest(string_split(rpt_import_map, '|')) AS name FROM report_config) WHERE rtrim(name) <> ''
),
places AS (
  SELECT 'fy' || y AS database_name, cpy_code, rpt_code
  FROM range(2021, 2024) years(y), companies, report_config WHERE rpt_selected = 1
),
checked AS (
  SELECT p.*, n.name, EXISTS (SELECT 1 FROM present h WHERE h.database_name = p.database_name
           AND h.s IN (lower(rtrim(p.cpy_code)), 'dbo') AND h.t IN (n.name, 't_' || n.name)) AS found
  FROM places p LEFT JOIN needs n ON n.rpt_code = p.rpt_code
)
SELECT database_name, cpy_code AS company_code, rpt_code, count(name) AS required, count(name) FILTER (WHERE NOT found) AS missing,
       string_agg(name, '|' ORDER BY name) FILTER (WHERE NOT found) AS missing_names,
       (SELECT count(*) FROM ccm_rules WHERE ccm_active AND lower(rtrim(ccm_xcpy)) = lower(rtrim(cpy_code))
          AND lower(rtrim(ccm_xrpt)) = lower(rtrim(c.rpt_code))) AS active_rules
FROM checked c GROUP BY database_name, cpy_code, c.rpt_code"""
