"""Jobs that run again, receive late rows or meet odd texts lose nothing."""

import datetime as dt
import glob
import os

from auditspark.jobs import actions, exports, upkeep
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA
from auditspark.operators.upsert import merge_batches, merged
from auditspark.plans.case_analytics import open_case_aging, overdue_open_cases
from auditspark.plans.fiscal_year import fiscal_year_reports
from auditspark.sinks.bundle import bundles, dump_tables
from auditspark.sinks.csv import read_csv, write_csv
from auditspark.sinks.versioned import write_versioned
from auditspark.sources.tables import TABLE_SCHEMAS, Tables
from auditspark.streaming import errors
from auditspark.upkeep import logfiles
from pyspark.sql import functions as F

AS_OF = dt.datetime(2024, 7, 1)


def test_late_log_entries_count_at_any_age(spark, scratch):
    schema = TABLE_SCHEMAS["build_log"]
    names = schema.fieldNames()

    def deliver(n, dates):
        rows = [tuple({"log_id": k, "log_date": d, "log_module": "Import", "log_type": "ERROR"}.get(c) for c in names) for k, d in enumerate(dates)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        errors.start_error_counts(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    late = AS_OF - dt.timedelta(days=93)
    deliver(1, [AS_OF, late])
    deliver(2, [AS_OF, late, late])
    found = {r.window_start: r.errors for r in errors.error_counts(spark, f"{scratch}/out").collect()}
    assert found == {AS_OF: 2, late: 3}


def write_log(root, day, lines):
    folder = os.path.join(root, day)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "app.log")
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (1.7e9, 1.7e9))
    return path


def archived(spark, archive):
    return sorted(r.line for r in spark.read.schema(logfiles.ARCHIVE_SCHEMA).parquet(archive).collect())


def test_compaction_keeps_lines_of_recreated_folders(spark, scratch):
    root, archive = f"{scratch}/logs", f"{scratch}/archive"

    def remove(folders):
        for file in glob.glob(f"{root}/*/*"):
            os.unlink(file)

    write_log(root, "20231101", ["a", "b"])
    logfiles.compact_logs(spark, root, archive, remove=remove)
    write_log(root, "20231101", ["a", "late"])
    report = logfiles.compact_logs(spark, root, archive, remove=remove).report
    assert archived(spark, archive) == ["a", "a", "b", "late"]
    assert [tuple(r) for r in report.collect()] == [("202311", 1, 2)]


def test_compaction_adds_what_a_file_gained(spark, scratch):
    root, archive = f"{scratch}/logs", f"{scratch}/archive"
    write_log(root, "20231101", ["a", "b", "b"])
    logfiles.compact_logs(spark, root, archive)  # nothing is removed
    write_log(root, "20231101", ["a", "b", "b", "b", "c"])
    logfiles.compact_logs(spark, root, archive)
    logfiles.compact_logs(spark, root, archive)
    assert archived(spark, archive) == ["a", "b", "b", "b", "c"]


def test_compaction_survives_any_order_of_removals(spark, scratch):
    """Made-up logs whose removal fails for one folder after another."""
    root, archive = f"{scratch}/logs", f"{scratch}/archive"

    def remove_only(*days):
        def remove(folders):
            for day in days:
                for file in glob.glob(f"{root}/{day}/*"):
                    os.unlink(file)
            raise OSError("disk is read-only")

        return remove

    def compact(*removed):
        try:
            logfiles.compact_logs(spark, root, archive, remove=remove_only(*removed))
        except OSError:
            pass

    write_log(root, "20231101", ["x1", "x2"])
    write_log(root, "20231102", ["y1", "y2"])
    compact()
    compact("20231101")
    compact()
    assert archived(spark, archive) == ["x1", "x2", "y1", "y2"]
    write_log(root, "20231101", ["x1", "x3"])  # a new file at the old path
    compact("20231102")
    compact()
    compact("20231101")
    for day in ("20231101", "20231102"):
        assert not glob.glob(f"{root}/{day}/*")
    assert logfiles.compact_logs(spark, root, archive).report.count() == 0
    assert archived(spark, archive) == ["x1", "x1", "x2", "x3", "y1", "y2"]


def test_two_deliveries_for_a_month_both_stay(spark, scratch):
    def delivery(ids, status):
        rows = [tuple({"ccs_id": i, "tablename": "t", "ccs_date": AS_OF, "ccs_status": status}.get(c) for c in STAGED_COLUMNS) for i in ids]
        return spark.createDataFrame(rows, STAGED_SCHEMA).withColumn("batch", F.lit("202407"))

    for ids, status, label in (([1, 2], 1, "1"), ([2, 3], 2, "2"), ([1, 2], 1, "1")):
        merge_batches(delivery(ids, status), scratch, label)
        found = {r.ccs_id: r.ccs_status for r in merged(spark, scratch).collect()}
    assert found == {1: 1, 2: 2, 3: 2}


def test_a_rejected_year_leaves_no_old_rows(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    rest = (t.companies, t.ccm_rules, t.action_statuses, t.report_config, t.catalog_units, scratch)
    years = ["fy2021", "fy2022"]
    fiscal_year_reports(spark, t.control_actions, *rest, databases=years)
    assert not glob.glob(f"{scratch}/all_actions/current/database_name=fy2023")
    bad = t.control_actions.withColumn("ccs_status", F.when(F.col("database_name") != "fy2021", F.col("ccs_status")))
    bad = bad.withColumn("ccs_usr_login", F.when(F.col("database_name") == "fy2021", F.lit("someone")).otherwise(F.col("ccs_usr_login")))
    audit = fiscal_year_reports(spark, bad, *rest, databases=years, archive=True)
    assert audit.where("database_name = 'fy2021'").agg(F.sum("rows_staged")).first()[0] == 0
    (part,) = glob.glob(f"{scratch}/all_actions/current/database_name=fy2021/part-*")
    assert open(part).read().count("\n") == 1  # the header
    assert len(os.listdir(f"{scratch}/rejections")) == 2
    nothing = fiscal_year_reports(spark, bad.where("false"), *rest, databases=["fy2021"])
    assert nothing.count() == 0


def test_a_rerun_leaves_rejections_of_other_years(spark, sf0001, scratch):
    def rejected():
        files = f"{scratch}/{{}}/database_name=*/part-*"
        return [{os.path.dirname(f).rsplit("=")[-1]: open(f).read().count("\n") - 1 for f in sorted(glob.glob(files.format(path)))} for path in ("rejections/current", "staging/rejections")]

    t = Tables(spark, sf0001)
    bad = t.control_actions.withColumn("ccs_status", F.when(F.col("ccs_id") > 3, F.col("ccs_status")))
    rest = (t.companies, t.ccm_rules, t.action_statuses, t.report_config, t.catalog_units, scratch)
    fiscal_year_reports(spark, bad, *rest)
    before = rejected()
    assert before[0] == before[1] and len(before[0]) == 3 and min(before[0].values()) > 0
    fiscal_year_reports(spark, t.control_actions.where("false"), *rest, databases=["fy2022"])
    assert rejected() == [{**years, "fy2022": 0} for years in before]


def test_texts_like_the_null_marker_survive(spark, scratch):
    rows = [(None,), ("\\N",), ("\\\\N",), ("\\N\n",), ("N",), ("\\",), ("",)]
    df = spark.createDataFrame(rows, "value string")
    write_csv(df, scratch)
    assert sorted(map(repr, read_csv(spark, scratch, df.schema).collect())) == sorted(map(repr, df.collect()))


def test_quick_writes_keep_every_snapshot(spark, scratch):
    df = spark.createDataFrame([(1,)], "value int")
    kept = [write_versioned(df, scratch, archive=True) for _ in range(6)]
    assert kept[0] is None and len(set(kept)) == 6
    assert len(os.listdir(scratch)) == 6


def test_dumps_hold_only_their_own_tables(spark, scratch):
    a, b = spark.createDataFrame([("x", 1)], "t string, n int"), spark.createDataFrame([("\\N",)], "u string")
    dump_tables({"a": a}, scratch, "db", "dbo", archive=True)
    dump_tables({"a": a, "b": b}, scratch, "db", "dbo", archive=True)
    dump_tables({"b": b}, scratch, "db", "dbo", archive=True)
    dump_tables({"a": a}, scratch, "db", "dbo")  # replaces the one before
    found = bundles(spark, scratch).orderBy("bundle").collect()
    assert [r.state for r in found] == ["archived", "archived", "replaced", "current"]
    held = [sorted(os.listdir(f"{scratch}/db/{r.bundle}")) for r in found]
    assert held == [["db-dbo-a"], ["db-dbo-a", "db-dbo-b"], ["db-dbo-b"], ["db-dbo-a"]]
    assert [[d.dump_name for d in r.dumps] for r in found] == held


def test_jobs_go_on_from_their_output_folder(spark, sf0001, scratch):
    first = upkeep.retention_policy(spark, sf0001, f"{scratch}/retention").collect()
    second = upkeep.retention_policy(spark, sf0001, f"{scratch}/retention").collect()
    assert sum(r.rows_deleted or 0 for r in first) > 0
    assert sum(r.rows_deleted or 0 for r in second) == 0
    for _ in range(2):
        exports.dump_database(spark, sf0001, ["companies"], archive=True, output_root=scratch)
    assert sorted(r.state for r in bundles(spark, scratch).collect()) == ["archived", "current"]


def test_open_cases_at_their_boundaries(spark):
    def staged(*ages):
        rows = [tuple({"schema": "0042", "tablename": "t", "ccs_id": k, "ccs_key": str(k), "ccs_ccm_code": "c", "ccs_ccm_name": "n", "ccs_usr_login": "u", "ccs_date": AS_OF - age, "ccs_status": 2}.get(c) for c in STAGED_COLUMNS) for k, age in enumerate(ages)]
        return spark.createDataFrame(rows, STAGED_SCHEMA)

    days = dt.timedelta(days=1)
    found = overdue_open_cases(staged(30 * days, 30.5 * days, 31 * days, -5 * days), AS_OF)
    assert {(r.case_key, r.days_since_last) for r in found.collect()} == {("1", 30), ("2", 31)}
    companies = spark.createDataFrame([("0042", "Acme")], "cpy_code string, cpy_label string")
    bands = open_case_aging(staged(-5 * days, 30 * days, 31 * days, 366 * days), companies, AS_OF)
    assert {(r.age_band, r.open_cases) for r in bands.collect()} == {("0-30", 1), ("31-90", 1), (">365", 1)}


def test_size_check_counts_in_every_task(spark):
    small, large = spark.range(10), spark.range(100)
    assert "Broadcast" in small.join(bounded_broadcast(large, 100), "id")._jdf.queryExecution().toString()
    assert "ResolvedHint" not in bounded_broadcast(large, 99)._jdf.queryExecution().toString()


def test_yearly_batch_is_reachable_from_the_job(spark, sf0001, scratch):
    actions.fiscal_year_reports(spark, sf0001, scratch, databases=["fy2022"])
    assert [os.path.basename(p) for p in glob.glob(f"{scratch}/*/current/database_name=*")] == ["database_name=fy2022"] * 4
