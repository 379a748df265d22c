"""Worklists, closing times and report readiness, by hand and against DuckDB."""

import os

import pytest

from auditspark.jobs import follow_up as jobs
from auditspark.plans.follow_up import reviewer_worklists, time_to_close, write_worklists
from auditspark.plans.readiness import report_readiness
from tests.duckdb_check import assert_same
from tests.test_case_changes import history


@pytest.mark.parametrize("name", ["time_to_close", "reviewer_worklists", "report_readiness"])
def test_jobs_match_duckdb(spark, odd_dir, duck_odd, sf0001, duck_sf0001, name):
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, odd_dir), duck_odd, sql)
    assert_same(getattr(jobs, name)(spark, sf0001), duck_sf0001, sql)


def test_open_cases_count_while_they_are_watched(spark):
    staged = history(
        spark,
        ("ten", "2024-01-01", 1), ("TEN ", "2024-01-11 23:00:00", 5), ("ten", "2024-02-01", 2),
        ("open", "2024-06-11", 1),
        ("forty", "2024-01-01", 2), ("forty", "2024-02-10", 5),
        ("later", "2024-07-02", 5),
        ("none", "2024-06-30", 2, {"ccs_ccm_code": None}),
    )
    found = {(r.case_code, r.days): (r.cases, r.closed, round(r.closed_share, 9)) for r in time_to_close(staged, days=(9, 30, 90)).collect()}
    third = round(1 / 3, 9)
    assert found == {("c1", 9): (3, 0, 0.0), ("c1", 30): (3, 1, third), ("c1", 90): (3, 2, 1.0), **{(None, d): (1, 0, 0.0) for d in (9, 30, 90)}}


def test_every_open_case_is_on_a_list(spark, scratch):
    users = spark.createDataFrame([(1, "Ann ", True), (2, "bob", True), (3, "gone", False)], "usr_id long, usr_login string, usr_active boolean")
    rules = spark.createDataFrame([(10, "0042", "c1", "NAME "), (11, "0042", "C1", "Name"), (12, "0042", "C2", None)], "ccm_id long, ccm_xcpy string, ccm_code string, ccm_name string")
    assigned = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 1, 11), (1, 2, 11), (2, 3, 10), (3, 1, 10), (2, 1, 12)], "cus_xusr long, cus_xpfc int, cus_xccm long")
    staged = history(spark, ("a", "2024-01-01", 2), ("b", "2024-01-01", 5), ("c", "2024-01-01", 2, {"ccs_ccm_code": "C2", "ccs_ccm_name": None}))
    written = write_worklists(spark, reviewer_worklists(staged, assigned, users, rules), f"{scratch}/lists")
    assert {(r.usr_id, r.usr_login, r.role, r.case_key) for r in written.collect()} == {(1, "Ann ", 1, "a"), (1, "Ann ", 2, "a"), (None, None, None, "c")}
    assert written.count() == 3
    assert [f for f in os.listdir(f"{scratch}/lists/assigned") if f.startswith("usr_id")] == ["usr_id=1"]


def test_worklists_without_any_case(spark, scratch):
    users = spark.createDataFrame([], "usr_id long, usr_login string, usr_active boolean")
    rules = spark.createDataFrame([], "ccm_id long, ccm_xcpy string, ccm_code string, ccm_name string")
    assigned = spark.createDataFrame([], "cus_xusr long, cus_xpfc int, cus_xccm long")
    lists = reviewer_worklists(history(spark, ("b", "2024-01-01", 5)), assigned, users, rules)
    assert write_worklists(spark, lists, f"{scratch}/lists").collect() == []


def test_missing_tables_of_each_company(spark):
    reports = spark.createDataFrame([("R1", 1, "AAA|bbb ||Aaa|CCC"), ("R2", 1, None), ("R3", 0, "DDD")], "rpt_code string, rpt_selected int, rpt_import_map string")
    companies = spark.createDataFrame([("0042",), ("0007",)], "cpy_code string")
    rules = spark.createDataFrame([("0042", "r1 ", True), ("0042", "R1", False), ("0042", "R1", True)], "ccm_xcpy string, ccm_xrpt string, ccm_active boolean")
    units = [("fy2021", "0042", "T_AAA", 5), ("fy2021", "DBO", "bbb", 1), ("fy2021", "0007", "CCC", 0), ("fy2022", "0042", "CCC", 1)]
    catalog = spark.createDataFrame([(d, s, t, k, "U", 0, 0, 1, n, 8, 8, "IN_ROW_DATA") for k, (d, s, t, n) in enumerate(units)],
        "database_name string, schema_name string, table_name string, object_id long, type string, is_ms_shipped int, index_id int, partition_number int, rows long, total_pages long, used_pages long, unit_type string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in report_readiness(reports, catalog, companies, rules, ["fy2021"]).collect()}
    assert found == {
        ("fy2021", "0042", "R1"): (3, 1, "ccc", 2),
        ("fy2021", "0007", "R1"): (3, 2, "aaa|ccc", 0),
        ("fy2021", "0042", "R2"): (0, 0, None, 0),
        ("fy2021", "0007", "R2"): (0, 0, None, 0),
    }
