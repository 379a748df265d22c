import datetime as dt
import os

from auditspark.jobs import upkeep
from auditspark.upkeep.retention import Policy, apply_policies, write_retained
from tests.duckdb_check import assert_same


def test_retention_delete_matches_duckdb(spark, sf001, duck_sf001):
    assert_same(upkeep.retention_delete(spark, sf001), duck_sf001, upkeep.RETENTION_DELETE_SQL)


def test_retention_policy_matches_duckdb(spark, odd_dir, duck_odd):
    assert_same(upkeep.retention_policy(spark, odd_dir), duck_odd, upkeep.RETENTION_POLICY_SQL)


def test_boundaries_and_idempotence(spark, scratch):
    cutoff = dt.datetime(2023, 2, 28, 10, 0, 0)
    rows = [
        (1, dt.datetime(2023, 2, 28, 9, 59, 59, 999999)),  # one microsecond early: deleted
        (2, cutoff),  # at the cutoff: kept
        (3, None),  # no date: kept
        (4, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    first = write_retained(df, "ts", cutoff, os.path.join(scratch, "v1"))
    assert (first.rows_before, first.rows_deleted, first.rows_kept) == (4, 1, 3)
    kept = spark.read.parquet(first.snapshot)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3, 4]
    second = write_retained(kept, "ts", cutoff, os.path.join(scratch, "v2"))
    assert second.rows_deleted == 0 and second.rows_kept == 3


def test_failed_policy_does_not_stop_the_others(spark, sf001, scratch):
    from auditspark.sources.tables import Tables

    t = Tables(spark, sf001)
    policies = [Policy("build_log", "no_such_column", 13), Policy("missing", "x", 13),
                Policy("import_history", "htr_date_import", 26)]
    out = {r["table_name"]: r for r in apply_policies(
        spark, t.get, lambda name: os.path.join(scratch, name), policies).collect()}
    assert out["build_log"]["status"] == "failed" and out["build_log"]["rows_before"] is None
    assert out["missing"]["status"] == "failed"
    assert out["import_history"]["status"] == "ok"
    assert out["import_history"]["cutoff"] == dt.datetime(2022, 5, 1)


def test_second_run_from_the_current_snapshot_deletes_nothing(spark, sf001, scratch):
    from auditspark.sources.tables import Tables
    from auditspark.upkeep.retention import current_snapshot, new_snapshot_path

    t = Tables(spark, sf001)
    policies = [Policy("build_log", "log_date", 13), Policy("import_history", "htr_date_import", 26)]
    first = {r["table_name"]: r for r in apply_policies(
        spark, t.get, lambda name: new_snapshot_path(scratch, name), policies).collect()}
    second = {r["table_name"]: r for r in apply_policies(
        spark, lambda name: current_snapshot(spark, scratch, name),
        lambda name: new_snapshot_path(scratch, name), policies).collect()}
    for name in ("build_log", "import_history"):
        assert second[name]["rows_deleted"] == 0
        assert second[name]["rows_before"] == first[name]["rows_before"] - first[name]["rows_deleted"]
        assert len(os.listdir(os.path.join(scratch, name))) == 2
    assert current_snapshot(spark, scratch, "build_log").count() == second["build_log"]["rows_before"]


def test_months_before_matches_spark_month_arithmetic(spark):
    import random

    from auditspark.functions.timefmt import months_before

    rnd = random.Random(5)
    days = [dt.datetime(2024, 3, 31, 10), dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2023, 12, 31),
            dt.datetime(2024, 7, 1)]
    days += [dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 3_000_000)) for _ in range(200)]
    cases = [(d, m) for d in days for m in (0, 1, 12, 13, 26)]
    df = spark.createDataFrame(cases, "d timestamp_ntz, m int")
    got = df.selectExpr("d", "m", "timestampadd(MONTH, -m, d) AS cut").collect()
    assert all(months_before(r["d"], r["m"]) == r["cut"] for r in got)


def test_rolling_retention_matches_duckdb(spark, odd_dir, duck_odd):
    assert_same(upkeep.rolling_retention(spark, odd_dir), duck_odd, upkeep.ROLLING_RETENTION_SQL)


def test_rolling_runs_go_on_from_the_store(spark, sf0001, scratch):
    runs = upkeep.rolling_retention(spark, sf0001, scratch).where("table_name = 'build_log'").orderBy("run_date").collect()
    for before, after in zip(runs, runs[1:]):
        assert after.rows_before == before.rows_before - before.rows_deleted
    (again,) = upkeep.rolling_retention(spark, sf0001, scratch, upkeep.RUN_DATES[-1:]).where("table_name = 'build_log'").collect()
    assert (again.rows_before, again.rows_deleted) == (runs[-1].rows_before - runs[-1].rows_deleted, 0)
