import pytest

from auditspark.jobs import catalog
from tests.duckdb_check import assert_same

UNORDERED = [
    ("table_storage_stats", catalog.TABLE_STORAGE_STATS_SQL),
    ("storage_by_company", catalog.STORAGE_BY_COMPANY_SQL),
    ("top_tables_by_size", catalog.TOP_TABLES_BY_SIZE_SQL),
    ("required_tokens", catalog.REQUIRED_TOKENS_SQL),
    ("import_name_matches", catalog.IMPORT_NAME_MATCHES_SQL),
    ("missing_imports_by_year", catalog.MISSING_IMPORTS_BY_YEAR_SQL),
    ("config_token_anomalies", catalog.CONFIG_TOKEN_ANOMALIES_SQL),
]

ORDERED = [
    ("table_inventory", catalog.TABLE_INVENTORY_SQL),
    ("discover_tables", catalog.DISCOVER_TABLES_SQL),
    ("report_import_coverage", catalog.REPORT_IMPORT_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_matches_duckdb(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_matches_duckdb_in_order(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck_sf001, sql, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED + ORDERED, ids=[c[0] for c in UNORDERED + ORDERED])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd_dir), duck_odd, sql)


def test_name_match_is_an_equi_join(spark, sf001):
    plan = catalog.report_import_coverage(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_master_inventory_uses_allow_list(spark, sf001):
    rows = catalog.master_inventory(spark, sf001).collect()
    assert {r["table_name"] for r in rows} <= {
        "__migrations_history", "control", "model_import", "model_control"
    }
    assert all(r["express"].startswith("[master].[") for r in rows)
