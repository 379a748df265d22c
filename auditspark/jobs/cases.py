"""Case-analytics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.jobs.common import CASED_CTE, STAGED_ACTIONS_CTE, staging
from auditspark.plans import case_analytics as ca
from auditspark.plans import case_changes
from auditspark.sources.tables import Tables


def case_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every real action within its case, newest first; equal times share a rank."""
    return ca.case_rank(staging(spark, data_dir).staged)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's actions at its latest date, ties kept, with the normalised case parts."""
    return ca.latest_per_key(staging(spark, data_dir).staged)


def case_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: actions, first and last date, distinct reviewers, latest status and whether it is open."""
    return ca.case_lifecycle(staging(spark, data_dir).staged)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a case moves from one status to the next across consecutive actions."""
    return ca.status_transitions(staging(spark, data_dir).staged)


def reviewer_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real actions and distinct cases per reviewer and calendar month."""
    return ca.reviewer_monthly_workload(staging(spark, data_dir).staged)


def latest_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per company, rule code and latest status, with labels."""
    t = Tables(spark, data_dir)
    return ca.latest_status_distribution(staging(spark, data_dir).staged, t.companies, t.action_statuses)


def review_turnaround_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule code: cases and mean, median and maximum review duration in hours."""
    return ca.review_turnaround_stats(staging(spark, data_dir).staged)


def approx_review_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule code: case count and estimated 50th, 90th and 99th percentile durations."""
    return ca.approx_review_lag_quantiles(staging(spark, data_dir).staged)


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real actions dated outside the fiscal year of their database, with the offset in days."""
    return ca.late_actions(staging(spark, data_dir).staged)


def yearly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cases per company, rule code and fiscal year, with last year's count."""
    return ca.yearly_case_counts(staging(spark, data_dir).staged)


def case_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document keys spelled several ways (case, trailing blanks) within one source table."""
    return ca.case_key_collisions(Tables(spark, data_dir).control_actions)


def case_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case fingerprint of every staged action."""
    return ca.case_fingerprints(staging(spark, data_dir).staged)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case fingerprints shared by different cases (the fingerprint omits the rule code)."""
    return ca.fingerprint_collisions(staging(spark, data_dir).staged)


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cases per fiscal database and company."""
    return ca.approx_distinct_cases(staging(spark, data_dir).staged)


def approx_top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 reviewers with the most real actions, with their counts."""
    return ca.top_reviewers(staging(spark, data_dir).staged)


def open_case_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases per company, rule code and age band at the run date."""
    return ca.open_case_aging(staging(spark, data_dir).staged, Tables(spark, data_dir).companies)


def reviewer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and rule code: actions, reviewers and the busiest reviewer's share."""
    return ca.reviewer_concentration(staging(spark, data_dir).staged)


def overdue_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases with no action for more than 30 days before the run date, with their last reviewer."""
    return ca.overdue_open_cases(staging(spark, data_dir).staged)


def overdue_by_rule_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases whose last action is older than their rule code's service level, with their last reviewer."""
    return ca.overdue_by_rule_sla(staging(spark, data_dir).staged, Tables(spark, data_dir).rule_service_levels)


def last_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose latest status a year ago differs from today's: new, closed, reopened or changed."""
    return case_changes.last_status_changes(staging(spark, data_dir).staged)


def monthly_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and month: new cases, and those open and closed by the month's end."""
    return case_changes.monthly_case_backlog(staging(spark, data_dir).staged)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random sample of closed cases per company and rule code."""
    return case_changes.audit_sample(staging(spark, data_dir).staged)


_CASE = "ct, ck, cc, cn"

# Staged actions with the last date of their case, ``last_d``.
_LAST_CTE = CASED_CTE + f""",
lc AS (SELECT *, max(ccs_date) OVER (PARTITION BY {_CASE}) AS last_d FROM cased)"""

CASE_RANK_SQL = f"""WITH {CASED_CTE}
SELECT tablename, ccs_id, ccs_date,
       CAST(rank() OVER (PARTITION BY {_CASE} ORDER BY ccs_date DESC) AS INTEGER) AS rank
FROM cased"""

LATEST_PER_KEY_SQL = f"""WITH {CASED_CTE}
SELECT tablename, ccs_id, ck AS case_key, cc AS case_code, cn AS case_name, ccs_date, ccs_status
FROM cased QUALIFY ccs_date = max(ccs_date) OVER (PARTITION BY {_CASE})"""

CASE_LIFECYCLE_SQL = f"""WITH {_LAST_CTE}
SELECT ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name,
       count(*) AS actions, min(ccs_date) AS first_date, max(ccs_date) AS last_date,
       count(DISTINCT lower(rtrim(ccs_usr_login))) AS reviewers,
       max(ccs_status) FILTER (WHERE ccs_date = last_d) AS latest_status,
       max(ccs_status) FILTER (WHERE ccs_date = last_d) <> 5 AS open
FROM lc GROUP BY {_CASE}"""

STATUS_TRANSITIONS_SQL = f"""WITH {CASED_CTE},
o AS (
  SELECT lag(ccs_status) OVER w AS from_status, ccs_status AS to_status, row_number() OVER w AS rn
  FROM cased WINDOW w AS (PARTITION BY {_CASE} ORDER BY ccs_date, ccs_id)
)
SELECT from_status, to_status, count(*) AS transitions FROM o WHERE rn > 1 GROUP BY ALL"""

REVIEWER_MONTHLY_WORKLOAD_SQL = f"""WITH {CASED_CTE}
SELECT lower(rtrim(ccs_usr_login)) AS reviewer, strftime(ccs_date, '%Y-%m') AS month,
       count(*) AS actions, count(DISTINCT ({_CASE})) AS cases
FROM cased GROUP BY ALL"""

LATEST_STATUS_DISTRIBUTION_SQL = f"""WITH {_LAST_CTE},
per_case AS (
  SELECT "schema", cc, max(ccs_status) FILTER (WHERE ccs_date = last_d) AS latest_status
  FROM lc GROUP BY {_CASE}, "schema"
)
SELECT p."schema", c.cpy_label AS company, p.cc AS case_code, p.latest_status, s.csa_status,
       count(*) AS cases
FROM per_case p LEFT JOIN companies c ON p."schema" = c.cpy_code
LEFT JOIN action_statuses s ON p.latest_status = s.csa_id
GROUP BY ALL"""

_DURATIONS_CTE = CASED_CTE + f""",
d AS (
  SELECT cc AS case_code, date_diff('microsecond', min(ccs_date), max(ccs_date)) / 3.6e9 AS hours
  FROM cased GROUP BY {_CASE}
)"""

REVIEW_TURNAROUND_STATS_SQL = f"""WITH {_DURATIONS_CTE},
r AS (
  SELECT case_code, hours, count(*) OVER (PARTITION BY case_code) AS n,
         row_number() OVER (PARTITION BY case_code ORDER BY hours) AS rn
  FROM d
)
SELECT case_code, count(*) AS cases, avg(hours) AS mean_hours,
       min(hours) FILTER (WHERE rn * 2 >= n) AS median_hours, max(hours) AS max_hours
FROM r GROUP BY case_code"""

# Exact durations per rule code, to check the approximate quantiles against.
CASE_DURATIONS_SQL = f"WITH {_DURATIONS_CTE} SELECT case_code, hours FROM d"

LATE_ACTIONS_SQL = f"""WITH {STAGED_ACTIONS_CTE},
f AS (SELECT *, CAST(regexp_extract(database_name, '^fy(\\d+)', 1) AS INTEGER) AS fy FROM staged)
SELECT tablename, ccs_id, ccs_date, fy AS fiscal_year,
       CAST(floor(date_diff('microsecond',
            CASE WHEN year(ccs_date) > fy THEN make_timestamp(fy + 1, 1, 1, 0, 0, 0)
                 ELSE make_timestamp(fy, 1, 1, 0, 0, 0) END, ccs_date) / 86400000000.0) AS INTEGER)
         AS offset_days
FROM f WHERE year(ccs_date) <> fy"""

YEARLY_CASE_COUNTS_SQL = f"""WITH {CASED_CTE},
y AS (
  SELECT "schema", cc AS case_code,
         CAST(regexp_extract(database_name, '^fy(\\d+)', 1) AS INTEGER) AS fiscal_year,
         count(DISTINCT ({_CASE})) AS cases
  FROM cased GROUP BY ALL
)
SELECT a."schema", a.case_code, a.fiscal_year, a.cases, b.cases AS prev_cases
FROM y a LEFT JOIN y b ON a."schema" = b."schema" AND a.case_code IS NOT DISTINCT FROM b.case_code
  AND a.fiscal_year = b.fiscal_year + 1"""

CASE_KEY_COLLISIONS_SQL = """
SELECT '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS tablename,
       lower(rtrim(ccs_key)) AS case_key, count(DISTINCT ccs_key) AS spellings, count(*) AS rows
FROM control_actions WHERE ccs_key IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT ccs_key) >= 2"""

CASE_FINGERPRINTS_SQL = f"""WITH {STAGED_ACTIONS_CTE}
SELECT tablename, ccs_id, sha1(tablename || ':' || ccs_key || ':' || ccs_ccm_name) AS myhash
FROM staged"""

FINGERPRINT_COLLISIONS_SQL = f"""WITH {CASED_CTE},
fp AS (SELECT *, sha1(tablename || ':' || ccs_key || ':' || ccs_ccm_name) AS fingerprint FROM cased)
SELECT fingerprint, count(DISTINCT ({_CASE})) AS cases, count(*) AS actions
FROM fp WHERE fingerprint IS NOT NULL
GROUP BY fingerprint HAVING count(DISTINCT ({_CASE})) >= 2"""

# Exact distinct cases per database and schema, to check the estimate against.
DISTINCT_CASES_SQL = f"""WITH {CASED_CTE}
SELECT database_name, "schema", count(DISTINCT ({_CASE})) AS cases FROM cased GROUP BY ALL"""

APPROX_TOP_REVIEWERS_SQL = f"""WITH {STAGED_ACTIONS_CTE}
SELECT lower(rtrim(ccs_usr_login)) AS reviewer, count(*) AS approx_actions
FROM staged
WHERE lower(rtrim(ccs_usr_login)) IS NOT NULL AND lower(rtrim(ccs_usr_login)) <> ''
GROUP BY 1 ORDER BY approx_actions DESC, reviewer LIMIT 20"""

OPEN_CASE_AGING_SQL = f"""WITH {_LAST_CTE},
per_case AS (
  SELECT "schema", cc, min(ccs_date) AS first_d,
         max(ccs_status) FILTER (WHERE ccs_date = last_d) AS latest_status
  FROM lc GROUP BY {_CASE}, "schema"
),
aged AS (
  SELECT *, CAST(floor(date_diff('microsecond', first_d, TIMESTAMP '2024-07-01 00:00:00') / 86400000000.0) AS BIGINT) AS age
  FROM per_case WHERE latest_status <> 5
)
SELECT a."schema", c.cpy_label AS company, a.cc AS case_code,
       CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 90 THEN '31-90'
            WHEN age BETWEEN 91 AND 365 THEN '91-365' ELSE '>365' END AS age_band,
       count(*) AS open_cases, CAST(max(age) AS INTEGER) AS oldest_days
FROM aged a LEFT JOIN companies c ON a."schema" = c.cpy_code
GROUP BY ALL"""

REVIEWER_CONCENTRATION_SQL = f"""WITH {STAGED_ACTIONS_CTE},
per AS (
  SELECT "schema", lower(rtrim(ccs_ccm_code)) AS case_code, lower(rtrim(ccs_usr_login)) AS reviewer, count(*) AS n
  FROM staged WHERE lower(rtrim(ccs_usr_login)) IS NOT NULL AND lower(rtrim(ccs_usr_login)) <> ''
  GROUP BY ALL
)
SELECT "schema", case_code, sum(n) AS actions, count(*) AS reviewers, max(n) AS top_reviewer_actions,
       max(n) / sum(n) AS top_reviewer_share
FROM per GROUP BY "schema", case_code"""

OVERDUE_OPEN_CASES_SQL = f"""WITH {_LAST_CTE},
per_case AS (
  SELECT ct, ck, cc, cn, max(ccs_date) AS last_date,
         max(ccs_status) FILTER (WHERE ccs_date = last_d) AS latest_status,
         max(lower(rtrim(ccs_usr_login))) FILTER (WHERE ccs_date = last_d) AS last_reviewer
  FROM lc GROUP BY {_CASE}
),
aged AS (
  SELECT *, CAST(floor(date_diff('microsecond', last_date, TIMESTAMP '2024-07-01 00:00:00') / 86400000000.0) AS INTEGER) AS days_since_last
  FROM per_case
)
SELECT ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name, last_date, days_since_last,
       latest_status, last_reviewer
FROM aged WHERE latest_status <> 5 AND last_date < TIMESTAMP '2024-06-01 00:00:00'"""

OVERDUE_BY_RULE_SLA_SQL = f"""WITH {_LAST_CTE},
per_case AS (
  SELECT ct, ck, cc, cn, max(ccs_date) AS last_date,
         max(ccs_status) FILTER (WHERE ccs_date = last_d) AS latest_status,
         max(lower(rtrim(ccs_usr_login))) FILTER (WHERE ccs_date = last_d) AS last_reviewer
  FROM lc GROUP BY {_CASE}
),
levels AS (
  SELECT lower(rtrim(rsl_code)) AS code, min(rsl_days) AS sla_days FROM rule_service_levels GROUP BY ALL
)
SELECT ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name, sla_days, last_date,
       CAST(floor(date_diff('microsecond', last_date, TIMESTAMP '2024-07-01 00:00:00') / 86400000000.0) AS INTEGER) AS days_since,
       latest_status, last_reviewer
FROM per_case JOIN levels ON cc = code
WHERE latest_status <> 5 AND last_date < TIMESTAMP '2024-07-01 00:00:00' - to_days(sla_days)"""


LAST_STATUS_CHANGES_SQL = f"""WITH {CASED_CTE},
seen AS (SELECT * FROM cased WHERE ccs_date <= TIMESTAMP '2024-07-01 00:00:00'),
ends AS (
  SELECT {_CASE}, max(ccs_date) AS last_date,
         max((ccs_date, ccs_status)) FILTER (WHERE ccs_date <= TIMESTAMP '2023-07-01 00:00:00')[2] AS status_before,
         max((ccs_date, ccs_status))[2] AS status_after
  FROM seen GROUP BY {_CASE}
)
SELECT ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name, status_before, status_after,
       CASE WHEN status_before IS NULL THEN 'new' WHEN status_after = 5 THEN 'closed'
            WHEN status_before = 5 THEN 'reopened' ELSE 'changed' END AS change, last_date
FROM ends WHERE status_before IS DISTINCT FROM status_after"""

MONTHLY_CASE_BACKLOG_SQL = f"""WITH {CASED_CTE},
seen AS (SELECT *, lower(rtrim("schema")) AS company_code FROM cased WHERE ccs_date < TIMESTAMP '2024-07-01 00:00:00'),
spans AS (SELECT company_code, date_trunc('month', min(ccs_date)) AS first_month FROM seen GROUP BY ALL),
months AS (
  SELECT company_code, unnest(generate_series(first_month, TIMESTAMP '2024-06-01 00:00:00', INTERVAL 1 MONTH)) AS m FROM spans
),
states AS (
  SELECT m.company_code, m, {_CASE}, min(ccs_date) >= m AS is_new, max((ccs_date, ccs_status))[2] = 5 AS is_closed
  FROM months m JOIN seen s ON s.company_code = m.company_code AND s.ccs_date < m + INTERVAL 1 MONTH
  GROUP BY m.company_code, m, {_CASE}
)
SELECT company_code, strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE is_new) AS new_cases,
       count(*) FILTER (WHERE NOT is_closed) AS open_cases, count(*) FILTER (WHERE is_closed) AS closed_cases
FROM states GROUP BY company_code, m"""

AUDIT_SAMPLE_SQL = f"""WITH {CASED_CTE},
closed AS (
  SELECT lower(rtrim("schema")) AS company_code, {_CASE}, sha1('2024|' || ct || '|' || COALESCE(ck, '') || '|' || COALESCE(cc, '') || '|' || COALESCE(cn, '')) AS draw
  FROM cased GROUP BY lower(rtrim("schema")), {_CASE} HAVING max((ccs_date, ccs_status))[2] = 5
)
SELECT company_code, ct AS tablename, ck AS case_key, cc AS case_code, cn AS case_name, draw,
       count(*) OVER (PARTITION BY company_code, cc) AS population
FROM closed QUALIFY row_number() OVER (PARTITION BY company_code, cc ORDER BY draw, ct, ck NULLS FIRST, cc NULLS FIRST, cn NULLS FIRST) <= 25"""
