"""Case histories with results worked out by hand, and reports published year by year."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from auditspark.jobs import logs, publishing
from auditspark.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA
from auditspark.plans.access import unused_rule_assignments
from auditspark.plans.case_changes import audit_sample, last_status_changes, monthly_case_backlog
from auditspark.plans.publishing import publish, published
from auditspark.sinks.csv import read_csv, same_rows
from tests.duckdb_check import assert_same


def history(spark, *actions):
    """Made-up staged actions from (key, date, status) and further columns by name."""
    base = {"schema": "0042", "tablename": "T ", "ccs_ccm_code": "C1", "ccs_ccm_name": "Name", "ccs_usr_login": "ann"}
    rows = []
    for k, (key, date, status, *more) in enumerate(actions):
        row = {**base, "ccs_id": k, "ccs_key": key, "ccs_date": dt.datetime.fromisoformat(date), "ccs_status": status, **(more[0] if more else {})}
        rows.append(tuple(row.get(c) for c in STAGED_COLUMNS))
    return spark.createDataFrame(rows, STAGED_SCHEMA).repartition(3)


CASES = (
    ("stays", "2023-01-01", 2), ("stays", "2023-09-01", 5), ("stays", "2023-10-01", 2),
    ("Closes", "2023-07-01 00:00:00", 1), ("closes  ", "2024-07-01 00:00:00", 5), ("closes", "2024-07-01 00:00:01", 2),
    ("reopens", "2023-02-01", 2), ("reopens", "2023-02-01", 5), ("reopens", "2024-05-31 23:59:59", 3),
    ("new", "2023-07-01 00:00:01", 5), (None, "2023-03-01", 2), (None, "2023-08-01", 4),
    ("too late", "2024-08-01", 2),
)


def test_status_changes_between_two_dates(spark):
    found = {r.case_key: (r.tablename, r.status_before, r.status_after, r.change) for r in last_status_changes(history(spark, *CASES)).collect()}
    assert found == {"closes": ("t", 1, 5, "closed"), "reopens": ("t", 5, 3, "reopened"), "new": ("t", None, 5, "new"), None: ("t", 2, 4, "changed")}


def test_backlog_month_by_month(spark):
    other = {"schema": "0007 "}
    staged = history(spark, ("a", "2024-01-31 23:59:59", 2), ("a", "2024-03-01", 5), ("a", "2024-05-02", 3), ("b", "2024-03-09", 5), ("b", "2024-03-09", 1), ("b", "2024-07-01", 2), ("c", "2024-06-30", 2, other))
    found = [tuple(r) for r in monthly_case_backlog(staged).orderBy("company_code", "month").collect()]
    assert found == [
        ("0007", "2024-06", 1, 1, 0),
        ("0042", "2024-01", 1, 1, 0),
        ("0042", "2024-02", 0, 1, 0),
        ("0042", "2024-03", 1, 0, 2),
        ("0042", "2024-04", 0, 0, 2),
        ("0042", "2024-05", 0, 1, 1),
        ("0042", "2024-06", 0, 1, 1),
    ]


def test_samples_are_the_smallest_draws(spark):
    closed = [(f"k{n}", "2024-01-01", 5) for n in range(40)] + [("none", "2024-01-01", 5, {"ccs_ccm_code": None}), ("open", "2024-01-01", 2)]
    found = audit_sample(history(spark, *closed), size=3).collect()
    draws = sorted((hashlib.sha1(f"2024|t|k{n}|c1|name".encode()).hexdigest(), f"k{n}") for n in range(40))
    assert sorted((r.draw, r.case_key) for r in found if r.case_code) == draws[:3]
    assert sorted((r.case_code or "", r.population) for r in found) == [("", 1)] + [("c1", 40)] * 3
    assert found and sorted(found) == sorted(audit_sample(history(spark, *closed[::-1]), size=3).collect())


def test_assignments_without_recent_use(spark):
    users = spark.createDataFrame([(1, "Ann "), (2, "bob")], "usr_id long, usr_login string")
    rules = spark.createDataFrame([(10, "0042", "c1", "NAME "), (11, "0042", "C2", "Name"), (12, "0043", "C1", "Name")], "ccm_id long, ccm_xcpy string, ccm_code string, ccm_name string")
    assigned = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 2, 11), (1, 2, 12), (2, 1, 10), (3, 1, 10), (1, 1, 99)], "cus_xusr long, cus_xpfc int, cus_xccm long")
    staged = history(spark, ("k", "2023-07-01", 2), ("k", "2023-06-30 23:59:59", 2, {"ccs_ccm_code": "C2"}), ("k", "2024-07-02", 2, {"ccs_usr_login": "bob"}), ("k", "2024-06-01", 2, {"ccs_usr_login": None}))
    found = {(r.usr_id, r.role, r.ccm_id): r.last_used for r in unused_rule_assignments(staged, assigned, users, rules).collect()}
    assert found == {(1, 2, 11): dt.datetime(2023, 6, 30, 23, 59, 59), (1, 2, 12): None, (2, 1, 10): None}


def test_published_reports_match_duckdb(spark, odd_dir, duck_odd, scratch):
    assert_same(publishing.publish_reports(spark, odd_dir, scratch), duck_odd, publishing.PUBLISH_REPORTS_SQL)
    assert sorted(os.listdir(f"{scratch}/last_status")) == ["2021", "2022", "2023"]
    assert [len(os.listdir(f"{scratch}/last_status/{year}")) for year in (2021, 2022, 2023)] == [1, 1, 2]


def test_publishing_touches_only_its_reports(spark, scratch):
    def report(*values):
        return spark.createDataFrame([(v,) for v in values], "value string")

    publish({("a", 2022): report("1\n2", "3"), ("a", 2023): report("4"), ("b", None): report()}, scratch)
    publish({("a", 2023): report()}, scratch)
    publish({("a", 2023): report("5", "6")}, scratch, archive=True)
    found = {(r.report, r.fiscal_year, r.version): r.rows for r in published(spark, scratch).collect()}
    assert found == {("a", 2022, "current"): 2, ("a", 2023, "archived"): 0, ("a", 2023, "current"): 2, ("b", None, "current"): 0}


def test_large_published_reports_are_split_into_files(spark, scratch, monkeypatch):
    """One task reads a whole file, so a file has a limited number of rows, also in an archived report."""
    monkeypatch.setattr("auditspark.sinks.csv.FILE_ROWS", 100)
    report = spark.range(0, 250, 1, 1).selectExpr("concat('line\n', id) AS value")
    for archive in (False, True):
        publish({("a", 2023): report}, scratch, archive)
    versions = os.listdir(f"{scratch}/a/2023")
    assert len(versions) == 2
    for version in versions:
        back = read_csv(spark, f"{scratch}/a/2023/{version}", report.schema)
        assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == 100
        assert same_rows(report, back)


def test_error_patterns_match_duckdb(spark, odd_dir, duck_odd, sf001, duck_sf001):
    assert_same(logs.log_error_patterns(spark, odd_dir), duck_odd, logs.LOG_ERROR_PATTERNS_SQL)
    assert_same(logs.log_error_patterns(spark, sf001), duck_sf001, logs.LOG_ERROR_PATTERNS_SQL)
