import pytest

from auditspark.jobs import actions
from tests.duckdb_check import assert_same

CASES = [
    ("scan_table", actions.SCAN_TABLE_SQL),
    ("drop_placeholders", actions.DROP_PLACEHOLDERS_SQL),
    ("stage_control_actions", actions.STAGE_CONTROL_ACTIONS_SQL),
    ("staging_rejections", actions.STAGING_REJECTIONS_SQL),
    ("report_all_actions", actions.REPORT_ALL_ACTIONS_SQL),
    ("report_last_status", actions.REPORT_LAST_STATUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(actions, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(actions, name)(spark, odd_dir), duck_odd, sql)
