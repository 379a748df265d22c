"""Catalog and import-reconciliation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.plans import imports, storage
from auditspark.sources import catalog
from auditspark.sources.tables import Tables


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All user tables of the warehouse database."""
    return catalog.table_inventory(Tables(spark, data_dir).catalog_units, "warehouse")


def master_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow-listed user tables of the master database."""
    return catalog.table_inventory(
        Tables(spark, data_dir).catalog_units, "master", catalog.MASTER_ALLOW_LIST
    )


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty status tables of each fiscal database by name pattern, with company and row count."""
    t = Tables(spark, data_dir)
    return catalog.discover_tables(t.catalog_units, t.companies)


def table_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and allocated, used and unused space of every non-empty user table."""
    t = Tables(spark, data_dir)
    return catalog.table_storage_stats(t.catalog_units, t.companies)


def storage_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables, rows and allocated space of non-empty user tables per database and company."""
    t = Tables(spark, data_dir)
    return storage.storage_by_company(t.catalog_units, t.companies)


def top_tables_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest non-empty user tables of each database by allocated space."""
    return storage.top_tables_by_size(Tables(spark, data_dir).catalog_units)


def required_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct imported-table names that the selected reports require."""
    return imports.required_names(Tables(spark, data_dir).report_config).select("refquery")


def import_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each required name with every non-empty table named by it, bare or with the T_ prefix."""
    t = Tables(spark, data_dir)
    return imports.import_name_matches(t.report_config, t.catalog_units)


def report_import_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal database, each required name with its tables, or one row showing it missing."""
    t = Tables(spark, data_dir)
    return imports.report_import_coverage(t.report_config, t.catalog_units, t.companies)


def missing_imports_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal database, the required names that no company has loaded."""
    t = Tables(spark, data_dir)
    return imports.missing_imports_by_year(t.report_config, t.catalog_units)


def config_token_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious names in report import maps: empty, blank, case variants, never imported."""
    t = Tables(spark, data_dir)
    return imports.config_token_anomalies(t.report_config, t.catalog_units)


TABLE_INVENTORY_SQL = """
SELECT DISTINCT schema_name, table_name, 'warehouse' AS database_name,
       '[warehouse].[' || schema_name || '].[' || table_name || ']' AS express
FROM catalog_units WHERE database_name = 'warehouse' AND type = 'U'
ORDER BY schema_name, table_name"""

MASTER_INVENTORY_SQL = """
SELECT DISTINCT schema_name, table_name, 'master' AS database_name,
       '[master].[' || schema_name || '].[' || table_name || ']' AS express
FROM catalog_units WHERE database_name = 'master' AND type = 'U'
  AND table_name IN ('__migrations_history', 'control', 'model_import', 'model_control')
ORDER BY schema_name, table_name"""

# Per table of the filtered units ``u``: true rows and pages over index 0/1.
_SIZES = """
once AS (
  SELECT database_name, schema_name, table_name, object_id, index_id, partition_number, unit_type,
         max(rows) AS rows, max(total_pages) AS total_pages, max(used_pages) AS used_pages
  FROM u WHERE index_id <= 1 GROUP BY ALL
),
part AS (
  SELECT database_name, schema_name, table_name, object_id, index_id, partition_number,
         max(rows) AS rows, sum(total_pages) AS total_pages, sum(used_pages) AS used_pages
  FROM once GROUP BY ALL
),
sizes AS (
  SELECT database_name, schema_name, table_name, sum(rows) AS row_counts,
         sum(total_pages) AS total_pages, sum(used_pages) AS used_pages
  FROM part GROUP BY ALL HAVING sum(rows) > 0
)"""

_USER_SIZES = "u AS (SELECT * FROM catalog_units WHERE is_ms_shipped = 0)," + _SIZES

DISCOVER_TABLES_SQL = """WITH u AS (
  SELECT * FROM catalog_units WHERE type = 'U' AND database_name IN ('fy2021', 'fy2022', 'fy2023')
    AND table_name ILIKE 'T_%_CCS'
),""" + _SIZES + """
SELECT s.database_name, '[' || s.database_name || '].[' || s.schema_name || '].[' || s.table_name || ']' AS fullname,
       s.schema_name AS schemaname, s.table_name AS tablename, c.cpy_code, c.cpy_label, s.row_counts AS rows_count
FROM sizes s LEFT JOIN companies c ON s.schema_name = c.cpy_code
ORDER BY s.database_name, s.schema_name, s.table_name"""

TABLE_STORAGE_STATS_SQL = "WITH " + _USER_SIZES + """
SELECT c.cpy_label AS company, s.database_name, s.schema_name, s.table_name, s.row_counts,
       s.total_pages * 8 AS total_space_kb, s.used_pages * 8 AS used_space_kb,
       (s.total_pages - s.used_pages) * 8 AS unused_space_kb
FROM sizes s LEFT JOIN companies c ON s.schema_name = c.cpy_code"""

STORAGE_BY_COMPANY_SQL = "WITH " + _USER_SIZES + """
SELECT s.database_name, s.schema_name, any_value(c.cpy_label) AS company, count(*) AS tables,
       sum(s.row_counts) AS row_counts, sum(s.total_pages) * 8 AS total_space_kb
FROM sizes s LEFT JOIN companies c ON s.schema_name = c.cpy_code
GROUP BY s.database_name, s.schema_name"""

TOP_TABLES_BY_SIZE_SQL = "WITH " + _USER_SIZES + """
SELECT database_name, CAST(position AS INTEGER) AS position, schema_name, table_name, total_space_kb, row_counts
FROM (
  SELECT *, total_pages * 8 AS total_space_kb,
         row_number() OVER (PARTITION BY database_name
                            ORDER BY total_pages DESC, schema_name, table_name) AS position
  FROM sizes
) WHERE position <= 20"""

# Required names (selected maps, split, merged on lower(rtrim(x))).
_REQUIRED = """
tok AS (
  SELECT unnest(string_split(rpt_import_map, '|')) AS token
  FROM report_config WHERE rpt_selected = 1 AND rpt_import_map IS NOT NULL
),
req AS (SELECT lower(rtrim(token)) AS k, min(token) AS refquery FROM tok GROUP BY 1)"""

REQUIRED_TOKENS_SQL = "WITH " + _REQUIRED + "\nSELECT refquery FROM req"

_MATCH = "(lower(rtrim(s.table_name)) = r.k OR lower(rtrim(s.table_name)) = 't_' || r.k)"

IMPORT_NAME_MATCHES_SQL = "WITH " + _REQUIRED + ",\n" + _USER_SIZES + f"""
SELECT r.refquery, s.database_name, s.schema_name, s.table_name,
       lower(rtrim(s.table_name)) <> r.k AS prefixed, s.row_counts
FROM req r JOIN sizes s ON {_MATCH}"""

REPORT_IMPORT_COVERAGE_SQL = "WITH " + _REQUIRED + ",\n" + _USER_SIZES + f""",
dbs AS (SELECT unnest(['fy2021', 'fy2022', 'fy2023']) AS database_name),
rd AS (SELECT * FROM req, dbs)
SELECT r.refquery, c.cpy_label AS company, r.database_name, s.schema_name, s.table_name,
       s.row_counts, s.total_pages * 8 AS total_space_kb
FROM rd r LEFT JOIN sizes s ON s.database_name = r.database_name AND {_MATCH}
LEFT JOIN companies c ON s.schema_name = c.cpy_code
ORDER BY r.database_name, s.schema_name NULLS FIRST, r.refquery, s.table_name NULLS FIRST"""

MISSING_IMPORTS_BY_YEAR_SQL = "WITH " + _REQUIRED + ",\n" + _USER_SIZES + f""",
dbs AS (SELECT unnest(['fy2021', 'fy2022', 'fy2023']) AS database_name)
SELECT d.database_name, r.refquery FROM req r, dbs d
WHERE NOT EXISTS (SELECT 1 FROM sizes s WHERE s.database_name = d.database_name AND {_MATCH})"""

CONFIG_TOKEN_ANOMALIES_SQL = """
WITH arr AS (
  SELECT rpt_code, string_split(rpt_import_map, '|') AS a FROM report_config
  WHERE rpt_import_map IS NOT NULL
),
tok AS (
  SELECT rpt_code, CAST(generate_subscripts(a, 1) AS INTEGER) AS position, unnest(a) AS token FROM arr
),
known AS (SELECT DISTINCT lower(rtrim(table_name)) AS t FROM catalog_units),
flagged AS (
  SELECT rpt_code, position, token, concat_ws(',',
    CASE WHEN token = '' THEN 'empty' END,
    CASE WHEN token <> trim(token) THEN 'blank' END,
    CASE WHEN token <> upper(token) THEN 'case' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM known WHERE t = lower(rtrim(token))
                          OR t = 't_' || lower(rtrim(token))) THEN 'unknown' END) AS problems
  FROM tok
)
SELECT * FROM flagged WHERE problems <> ''"""
