"""Hand-built inputs with results worked out by hand.

All rows here are made up for the tests: company names, logins, keys and
dates only exercise the rules (placeholders, ties, 12-hour dates, case and
blank folding, whole-table rejection, list repeats, name variants, cutoffs).
"""

import datetime as dt

import pytest

from auditspark.functions.timefmt import months_before
from auditspark.operators.staging import stage_actions
from auditspark.plans import access, action_reports, imports, logs
from auditspark.sources.tables import TABLE_SCHEMAS
from auditspark.upkeep.retention import retain

D = dt.datetime


@pytest.fixture(scope="module")
def dims(spark):
    companies = spark.createDataFrame(
        [("0042", "Acme France"), ("0043", "ACME Corp Italia")], TABLE_SCHEMAS["companies"]
    )
    statuses = spark.createDataFrame([(1, "New"), (2, "In review"), (3, "Closed")], TABLE_SCHEMAS["action_statuses"])
    rules = spark.createDataFrame(
        [(1, "0042", "D1", "Duplicates", "Duplicate invoices", "RP1", True),
         (2, "0043", "D2", "Vendors", "Vendor changes", "RP2", True)],
        TABLE_SCHEMAS["ccm_rules"],
    )
    return companies, statuses, rules


def _action(db, schema, table, i, key, login, date, status, code="D1", name="Duplicates"):
    return (db, schema, table, i, key, code, name, login, "User", date, status, "comment", "file")


CASE_ROWS = [
    (1, "A", "", D(2022, 3, 1, 8), 1),
    (2, "A", "u1", D(2022, 3, 2, 9), 2),
    (3, "A", "u2", D(2022, 3, 2, 15, 4, 5), 3),
    (4, "A", "", D(2022, 3, 9, 8), 1),
    (5, "B", "u1", D(2022, 3, 3), 2),
    (6, "B", "u2", D(2022, 3, 3), 9),
    (7, "b ", "u1", D(2022, 3, 1, 10), 2),
    (8, "C", None, D(2022, 3, 4, 10), 1),
    (9, None, None, D(2022, 3, 5, 10), 2),
    (10, "D", "  ", D(2022, 3, 6, 10), 1),
]


@pytest.fixture(scope="module")
def actions(spark):
    rows = [_action("fy2022", "0042", "T_FI01_CCS", *r) for r in CASE_ROWS]
    rows += [
        _action("fy2022", "0042", "TAXCCS", 1, "K", "u1", D(2022, 5, 1), 2),
        _action("fy2022", "0042", "T_CCS", 1, "K", "u1", D(2022, 5, 1), 2),
        _action("fy2022", "0099", "T_FI01_CCS", 1, "K", "u1", D(2022, 5, 1), 2),
        _action("fy2022", "0043", "T_FI03_CCS", 1, "K", "u1", D(2022, 5, 1), 2),
        _action("fy2022", "0043", "T_FI03_CCS", 1, "L", "u2", D(2022, 5, 2), 3),
        _action("fy2022", "0043", "T_FI04_CCS", 1, "K", "u1", D(2022, 5, 1), 2, code="D123456789X"),
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["control_actions"])


def test_staging_finds_rejects_and_labels(actions, dims):
    companies, _, _ = dims
    staging = stage_actions(actions, companies)
    audit = {r["tablename"]: r for r in staging.audit.collect()}
    main = audit["[fy2022].[0042].[T_FI01_CCS]"]
    assert (main["rows_found"], main["rows_staged"], main["accepted"]) == (10, 6, True)
    assert audit["[fy2022].[0042].[TAXCCS]"]["accepted"]
    assert "[fy2022].[0042].[T_CCS]" not in audit
    assert not audit["[fy2022].[0043].[T_FI03_CCS]"]["accepted"]
    assert not audit["[fy2022].[0043].[T_FI04_CCS]"]["accepted"]
    staged = staging.staged.collect()
    assert {r["company"] for r in staged if r["schema"] == "0099"} == {None}
    rejected = {r["tablename"]: r for r in staging.rejections.collect()}
    assert rejected["[fy2022].[0043].[T_FI03_CCS]"]["duplicate_id_rows"] == 2
    assert rejected["[fy2022].[0043].[T_FI04_CCS]"]["too_long_rows"] == 1


def _main_table(df):
    return df.where("tablename = '[fy2022].[0042].[T_FI01_CCS]'")


def test_all_actions_and_last_status(actions, dims):
    companies, statuses, rules = dims
    staged = stage_actions(actions, companies).staged
    all_rows = {r["ccs_id"]: r for r in _main_table(action_reports.report_all_actions(staged, rules, statuses)).collect()}
    assert set(all_rows) == {2, 3, 5, 6, 7, 9}
    assert all_rows[3]["ccs_date"] == "2022-03-02 03:04:05"
    assert all_rows[5]["ccs_date"] == "2022-03-03 12:00:00"
    assert all_rows[3]["ccs_key"] == "A :" and all_rows[9]["ccs_key"] is None
    assert all_rows[3]["ccm_monitoring_name"] == "Duplicate invoices"
    assert all_rows[6]["csa_status"] is None and all_rows[2]["csa_status"] == "In review"

    last = {r["ccs_id"]: r for r in _main_table(action_reports.report_last_status(staged, rules, statuses)).collect()}
    assert set(last) == {3, 5, 6, 9}
    assert last[3]["myhash"] == "73ae82f7702812707bcdeec48be7bafcb9098e4f"
    assert last[5]["myhash"] == last[6]["myhash"] == "3b7ca5eb0baa0bf8e998e01b1ee631b840720dc6"
    assert last[9]["myhash"] is None
    assert {r["current_rank"] for r in last.values()} == {1}


def test_user_access_lists(spark, dims):
    companies, _, rules = dims
    users = spark.createDataFrame(
        [(u, 10, f"user{u}", "S", "F", "secret", False, None, True, "FR", "v", "p", True, False, None, False)
         for u in (1, 2, 3)],
        TABLE_SCHEMAS["app_users"],
    )
    profiles = spark.createDataFrame([(10, "P10", "Profile ten")], TABLE_SCHEMAS["profiles"])
    profile_companies = spark.createDataFrame([(10, "0042"), (10, "0043")], TABLE_SCHEMAS["profile_companies"])
    assignments = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 1), (3, 3, 1)], TABLE_SCHEMAS["user_assignments"])
    pairs = (("Acme Corp", "ACM"), ("Acme", "ACM"))
    args = (users, profiles, profile_companies, companies, assignments, rules, pairs)

    rows = {(r["usr_id"], r["supervisor_on_cpy"] is not None, r["controler_on_cpy"] is not None): r
            for r in access.report_user_access(*args).collect()}
    assert {k[0] for k in rows} == {1, 3}
    sup = rows[(1, True, False)]
    assert (sup["supervisor_on_cpy"], sup["supervisor_on_rpt"]) == ("0042, 0042, 0043, 0043", "RP1, RP1, RP2, RP2")
    ctl = rows[(1, False, True)]
    assert (ctl["controler_on_cpy"], ctl["controler_on_rpt"]) == ("0042", "RP1")
    other = rows[(3, False, False)]
    assert other["supervisor_on_rpt"] is None and other["controler_on_rpt"] is None
    for r in rows.values():
        assert r["usr_pwd"] == "***"
        assert r["profil_subsidiaries_code"] == "0042, 0043"
        assert r["profil_subsidiaries_name"] == "ACM France, ACM Italia"

    dedup = [r for r in access.user_access_dedup(*args).collect() if r["supervisor_on_cpy"] is not None]
    assert [(r["supervisor_on_cpy"], r["supervisor_on_rpt"]) for r in dedup] == [("0042, 0043", "RP1, RP2")]


def test_import_coverage_lists_missing_names_first(spark, dims):
    companies, _, _ = dims
    reports = spark.createDataFrame(
        [("RP1", "l", "m", 1, "AAA|BBB", 1, None), ("RP2", "l", "m", 1, "BBB|CCC|", 2, None),
         ("RP3", "l", "m", 0, "DDD", 3, None), ("RP4", "l", "m", 1, None, 4, None)],
        TABLE_SCHEMAS["report_config"],
    )
    tables = [("0042", "AAA", 5), ("0042", "T_AAA", 7), ("0043", "T_BBB", 3), ("0042", "CCC", 0), ("0042", "DDD", 9)]
    catalog = spark.createDataFrame(
        [("fy2022", s, t, i, "U", 0, 0, 1, n, 10, 9, "IN_ROW_DATA") for i, (s, t, n) in enumerate(tables)],
        TABLE_SCHEMAS["catalog_units"],
    )
    got = [(r["refquery"], r["schema_name"], r["table_name"], r["row_counts"])
           for r in imports.report_import_coverage(reports, catalog, companies, ["fy2022"]).collect()]
    assert got == [
        ("", None, None, None),
        ("CCC", None, None, None),
        ("AAA", "0042", "AAA", 5),
        ("AAA", "0042", "T_AAA", 7),
        ("BBB", "0043", "T_BBB", 3),
    ]


def test_error_log_window_and_cap(spark):
    as_of = D(2024, 3, 31, 10)
    cutoff = D(2024, 3, 1, 10)
    rows = [(1, cutoff, "IMPORT", "m", "ERROR", None), (2, cutoff + dt.timedelta(seconds=1), "IMPORT", "m", "ERROR", 7),
            (3, D(2024, 3, 20), "IMPORT", "m", "INFO", None), (4, D(2024, 3, 20), "IMPORT", "m", "info", None),
            (5, D(2024, 3, 20), "IMPORT", "m", None, None)]
    rows += [(100 + i, D(2024, 3, 25), "IMPORT", "m", "WARNING", None) for i in range(1000)]
    log = spark.createDataFrame(rows, TABLE_SCHEMAS["build_log"])
    history = spark.createDataFrame([], TABLE_SCHEMAS["import_history"])
    ids = [r["log_id"] for r in logs.report_error_log(log, history, as_of=as_of).collect()]
    assert len(ids) == 1000 and 2 not in ids and ids == sorted(ids, reverse=True)
    few = logs.report_error_log(log.where("log_id < 100"), history, as_of=as_of).collect()
    assert [r["log_id"] for r in few] == [2] and few[0]["htr_id"] is None


def test_retention_cutoffs(spark):
    as_of = D(2024, 3, 31, 10)
    assert months_before(as_of, 13) == D(2023, 2, 28, 10)
    assert months_before(as_of, 26) == D(2022, 1, 31, 10)
    cutoff = months_before(as_of, 13)
    df = spark.createDataFrame(
        [(1, cutoff - dt.timedelta(seconds=1)), (2, cutoff), (3, None)], "id int, ts timestamp_ntz"
    )
    assert sorted(r["id"] for r in retain(df, "ts", cutoff).collect()) == [2, 3]


def test_report_date_uses_a_12_hour_clock_without_marker(spark):
    from auditspark.functions.timefmt import report_date

    stamps = [D(2022, 3, 2, h, 4, 5) for h in range(24)]
    df = spark.createDataFrame([(s,) for s in stamps], "d timestamp_ntz")
    got = [r[0] for r in df.select(report_date("d")).collect()]
    assert got == [s.strftime("%Y-%m-%d %I:%M:%S") for s in stamps]
