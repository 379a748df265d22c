import datetime as dt
import glob
import os

from auditspark.jobs import actions
from auditspark.operators.staging import STAGED_COLUMNS
from auditspark.operators.upsert import UNDATED_BATCH, merge_batches, merged
from tests.duckdb_check import assert_same


def test_fiscal_year_audit_matches_duckdb(spark, odd_dir, duck_odd):
    assert_same(actions.fiscal_year_reports(spark, odd_dir), duck_odd, actions.FISCAL_YEAR_REPORTS_SQL)


def test_fiscal_year_outputs_per_year_and_rerun_replaces(spark, sf001, duck_sf001, scratch):
    from auditspark.plans.fiscal_year import fiscal_year_reports
    from auditspark.sinks.csv import read_csv
    from auditspark.sources.tables import Tables

    t = Tables(spark, sf001)
    args = (t.control_actions, t.companies, t.ccm_rules, t.action_statuses, t.report_config, t.catalog_units)
    fiscal_year_reports(spark, *args, scratch)
    fiscal_year_reports(spark, *args, scratch, archive=True)
    current = os.path.join(scratch, "all_actions", "current")
    years = sorted(os.path.basename(p) for p in glob.glob(os.path.join(current, "database_name=*")))
    assert years == ["database_name=fy2021", "database_name=fy2022", "database_name=fy2023"]
    snapshots = [d for d in os.listdir(os.path.join(scratch, "all_actions")) if d != "current"]
    assert len(snapshots) == 1 and snapshots[0].isdigit()
    report = actions.report_all_actions(spark, sf001)
    back = read_csv(spark, current, report.schema.add("database_name", "string"))
    assert back.count() == report.count()
    coverage = os.path.join(scratch, "import_coverage", "current")
    assert sorted(os.listdir(coverage))[:3] == years
    for name in ("last_status", "rejections"):
        assert os.path.isdir(os.path.join(scratch, name, "current"))


def _replay(batches):
    """Apply batches one after another, as a sequence of upserts would."""
    table = {}
    for _, rows in sorted(batches.items(), key=lambda kv: (kv[0] == UNDATED_BATCH, kv[0])):
        winners = {}
        for row in rows:
            key = (row["tablename"], row["ccs_id"])
            best = winners.get(key)
            if best is None or (row["ccs_date"] or dt.datetime.min) > (best["ccs_date"] or dt.datetime.min):
                winners[key] = row
        table.update(winners)
    return table


def test_upsert_equals_sequential_replay(spark, scratch):
    # Made-up rows: updates across months, an exact repeat, an undated row that
    # arrives last and wins, and a key seen only once.
    cols = STAGED_COLUMNS
    base = dict(zip(cols, ["0042", "[fy2022].[0042].[T_FI01_CCS]", "Acme", 1, "K", "D1", "Dup",
                           "u1", "User", None, 2, "c", "f"]))

    def row(**kw):
        r = dict(base)
        r.update(kw)
        return r

    rows = [
        row(ccs_id=1, ccs_date=dt.datetime(2022, 1, 5), ccs_status=1),
        row(ccs_id=1, ccs_date=dt.datetime(2022, 1, 9), ccs_status=2),
        row(ccs_id=1, ccs_date=dt.datetime(2022, 3, 1), ccs_status=3),
        row(ccs_id=2, ccs_date=dt.datetime(2022, 2, 1), ccs_status=2),
        row(ccs_id=2, ccs_date=dt.datetime(2022, 2, 1), ccs_status=2),
        row(ccs_id=2, ccs_date=None, ccs_status=5),
        row(ccs_id=3, ccs_date=dt.datetime(2021, 12, 31, 23, 59, 59), ccs_status=4),
    ]
    schema = ("schema string, tablename string, company string, ccs_id int, ccs_key string, "
              "ccs_ccm_code string, ccs_ccm_name string, ccs_usr_login string, ccs_usr_name string, "
              "ccs_date timestamp_ntz, ccs_status int, ccs_comment string, ccs_file string")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    from auditspark.operators.upsert import batch_label

    batched = df.withColumn("batch", batch_label())
    store = os.path.join(scratch, "store")
    merge_batches(batched, store)
    merge_batches(batched.where("batch = '202202'"), store)  # a replayed batch changes nothing
    got = {(r["tablename"], r["ccs_id"]): r.asDict() for r in merged(spark, store).collect()}
    by_batch = {}
    for r in rows:
        label = r["ccs_date"].strftime("%Y%m") if r["ccs_date"] else UNDATED_BATCH
        by_batch.setdefault(label, []).append(r)
    want = _replay(by_batch)
    assert set(got) == set(want)
    for k in want:
        assert got[k]["ccs_status"] == want[k]["ccs_status"], k
        assert got[k]["ccs_date"] == want[k]["ccs_date"], k


def test_upsert_on_tables_keeps_one_row_per_key_with_newest_date(spark, sf001, duck_sf001):
    got = actions.upsert_staged_actions(spark, sf001)
    assert got.count() == got.select("tablename", "ccs_id").distinct().count()
    want = duck_sf001.execute("""
        SELECT count(*) FROM (
          SELECT DISTINCT database_name, schema_name, table_name, ccs_id FROM control_actions
          WHERE table_name ILIKE 'T_%_CCS' AND ccs_id IS NOT NULL
            AND NOT (rtrim(ccs_usr_login) = '' AND ccs_status = 1))""").fetchall()[0][0]
    assert got.count() == want
