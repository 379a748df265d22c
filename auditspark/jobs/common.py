"""Shared bindings of the jobs to a data folder, and shared DuckDB statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from auditspark.operators.staging import Staging, stage_actions
from auditspark.sources.tables import Tables


def staging(spark: SparkSession, data_dir: str, databases: Sequence[str] | None = None) -> Staging:
    """Stage the control actions of ``data_dir``, all or those of the given databases."""
    t = Tables(spark, data_dir)
    actions = t.control_actions
    if databases is not None:
        actions = actions.where(F.col("database_name").isin(list(databases)))
    return stage_actions(actions, t.companies)


# DuckDB statement of staging, as common table expressions over the tables
# registered under their own names. It ends with the ``staged`` relation.
STAGED_ACTIONS_CTE = """
src AS (
  SELECT a.*, a.schema_name AS "schema",
         '[' || a.database_name || '].[' || a.schema_name || '].[' || a.table_name || ']' AS tablename,
         c.cpy_label AS company,
         COALESCE(NOT (rtrim(a.ccs_usr_login) = '' AND a.ccs_status = 1), FALSE) AS keep
  FROM control_actions a LEFT JOIN companies c ON a.schema_name = c.cpy_code
  WHERE a.table_name ILIKE 'T_%_CCS'
),
kept AS (SELECT * FROM src WHERE keep),
bad AS (
  SELECT DISTINCT database_name, schema_name, table_name FROM kept
  WHERE ccs_id IS NULL OR ccs_date IS NULL OR ccs_status IS NULL
     OR length("schema") > 10 OR length(tablename) > 96 OR length(company) > 100
     OR length(ccs_key) > 2550 OR length(ccs_ccm_code) > 10 OR length(ccs_ccm_name) > 200
     OR length(ccs_usr_login) > 100 OR length(ccs_usr_name) > 200
  UNION
  SELECT database_name, schema_name, table_name FROM kept WHERE ccs_id IS NOT NULL
  GROUP BY database_name, schema_name, table_name, ccs_id HAVING count(*) > 1
),
staged AS (
  SELECT k.* FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.database_name = k.database_name
                    AND b.schema_name = k.schema_name AND b.table_name = k.table_name)
)"""

# Staged actions with the normalised case parts ct, ck, cc, cn.
CASED_CTE = STAGED_ACTIONS_CTE + """,
cased AS (
  SELECT *, lower(rtrim(tablename)) AS ct, lower(rtrim(ccs_key)) AS ck,
         lower(rtrim(ccs_ccm_code)) AS cc, lower(rtrim(ccs_ccm_name)) AS cn
  FROM staged
)"""
