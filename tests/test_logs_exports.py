import glob
import os

import pytest
from pyspark.sql import functions as F

from auditspark.jobs import exports, logs
from auditspark.sinks.csv import read_csv, same_rows, write_csv
from tests.duckdb_check import assert_same

LOGS = [
    ("report_error_log", logs.REPORT_ERROR_LOG_SQL, True),
    ("error_counts_by_module_day", logs.ERROR_COUNTS_BY_MODULE_DAY_SQL, False),
    ("errors_per_import", logs.ERRORS_PER_IMPORT_SQL, False),
    ("import_durations", logs.IMPORT_DURATIONS_SQL, False),
    ("orphan_references", logs.ORPHAN_REFERENCES_SQL, False),
    ("duplicate_source_rows", logs.DUPLICATE_SOURCE_ROWS_SQL, False),
    ("rule_coverage", logs.RULE_COVERAGE_SQL, False),
    ("rule_report_links", logs.RULE_REPORT_LINKS_SQL, False),
    ("rejected_rows_detail", logs.REJECTED_ROWS_DETAIL_SQL, False),
]

EXPORTS = [
    ("sink_csv", exports.SINK_CSV_SQL, False),
    ("sink_csv_semicolon", exports.SINK_CSV_SEMICOLON_SQL, False),
    ("report_configuration", exports.REPORT_CONFIGURATION_SQL, True),
    ("sink_compressed", exports.SINK_COMPRESSED_SQL, False),
    ("dump_database", exports.DUMP_DATABASE_SQL, False),
    ("extract_tables", exports.EXTRACT_TABLES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", LOGS, ids=[c[0] for c in LOGS])
def test_logs_match_duckdb(spark, sf001, duck_sf001, name, sql, ordered):
    assert_same(getattr(logs, name)(spark, sf001), duck_sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", LOGS, ids=[c[0] for c in LOGS])
def test_logs_match_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql, ordered):
    assert_same(getattr(logs, name)(spark, odd_dir), duck_odd, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", EXPORTS, ids=[c[0] for c in EXPORTS])
def test_exports_match_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql, ordered):
    assert_same(getattr(exports, name)(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_versioned_output_keeps_a_dated_snapshot(spark, sf001, duck_sf001):
    rows = {r["snapshot"]: r["rows"] for r in exports.sink_versioned(spark, sf001).collect()}
    n = duck_sf001.execute("SELECT count(*) FROM report_config").fetchall()[0][0]
    assert rows.pop("current") == n
    (stamp, count), = rows.items()
    assert len(stamp) == 14 and stamp.isdigit() and count == n


def test_versioned_output_without_archiving_replaces(spark, sf001, scratch):
    from auditspark.sinks.versioned import write_versioned
    from auditspark.sources.tables import Tables

    config = Tables(spark, sf001).report_config
    base = os.path.join(scratch, "out")
    assert write_versioned(config, base, archive=False) is None
    assert write_versioned(config, base, archive=False) is None
    assert sorted(os.listdir(base)) == ["current"]


def test_dump_is_compressed_and_reads_back(spark, odd_dir, scratch):
    from auditspark.sinks.bundle import bundles, dump_folder, dump_tables, verify_bundle
    from auditspark.sources.tables import Tables

    t = Tables(spark, odd_dir)
    tables = {name: t.get(name) for name in ("companies", "report_config", "build_log")}
    written = dump_tables(tables, scratch, "control", "dbo", archive=True)
    assert {w.table_name for w in written} == set(tables)
    (bundle,) = bundles(spark, scratch).collect()
    current = os.path.join(scratch, "control", bundle.bundle)
    assert sorted(os.listdir(current)) == ["control-dbo-build_log", "control-dbo-companies", "control-dbo-report_config"]
    parts = glob.glob(os.path.join(current, "*", "part-*"))
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    assert all(equal for _, _, equal in verify_bundle(tables, current, dump_folder("control", "dbo")))
    dump_tables(tables, scratch, "control", "dbo", archive=True)
    assert [r.bundle for r in bundles(spark, scratch).where("state = 'archived'").collect()] == [bundle.bundle]


def test_semicolon_export_has_one_header_even_when_empty(spark, sf001, scratch):
    from auditspark.sinks.csv import write_csv
    from auditspark.sources.tables import Tables

    empty = Tables(spark, sf001).report_config.limit(0)
    path = os.path.join(scratch, "empty")
    assert write_csv(empty, path, sep=";", single_file=True) == 0
    (part,) = glob.glob(os.path.join(path, "part-*"))
    text = open(part, encoding="utf-8").read()
    assert text.count("\n") == 1 and text.startswith('"rpt_code";')


def test_dump_inventory_matches_duckdb(spark, odd_dir, duck_odd):
    assert_same(exports.dump_inventory(spark, odd_dir), duck_odd, exports.DUMP_INVENTORY_SQL)


def test_listed_dumps_read_back_exactly(spark, scratch):
    from auditspark.sinks.bundle import bundles, dump_listed, read_dumps

    names = "database_name string, schema_name string, table_name string"
    rows = [("d1", "007", "T-a b", "x,\n\"y\""), ("d1", "007", "T-a b", None), ("d1", "007", "t-a b", ""), ("d2", "s", "U", "z"), ("d2", "s", "not listed", "z")]
    content = spark.createDataFrame(rows, f"{names}, value string")
    listed = spark.createDataFrame([("d1", "007", "T-a b"), ("d1", "007", "t-a b"), ("d1", "7", "T-a b"), ("d2", "s", "U"), ("d3", "s", "U")], names)
    manifest = {(r.dump_name, r.rows_written, r.status) for r in dump_listed(content, listed, scratch, archive=True).collect()}
    assert manifest == {("d1-007-T-a b", 2, "dumped"), ("d1-007-t-a b", 1, "dumped"), ("d1-7-T-a b", 0, "no_data"), ("d2-s-U", 1, "dumped"), ("d3-s-U", 0, "no_data")}
    dump_listed(content, listed.where("table_name = 'U'"), scratch)
    dump_listed(content.where("database_name = 'd1'"), listed.where("table_name = 't-a b'"), scratch, archive=True)
    held = {(r.database, r.state): r for r in bundles(spark, scratch).collect()}
    assert {key: [d.dump_name for d in r.dumps] for key, r in held.items() if key[1] != "archived"} == {("d1", "current"): ["d1-007-t-a b"], ("d2", "replaced"): ["d2-s-U"], ("d2", "current"): ["d2-s-U"]}
    first = read_dumps(spark, scratch, content.schema, "d1", held["d1", "archived"].bundle)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, content.where("database_name = 'd1'").collect()))
    assert read_dumps(spark, scratch, content.schema, "d1", held["d1", "current"].bundle).count() == 1


def test_large_exports_are_split_into_files(spark, scratch, monkeypatch):
    """One task reads a whole file, so a file has a limited number of rows."""
    monkeypatch.setattr("auditspark.sinks.csv.FILE_ROWS", 100)
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line\n', id) AS text")
    assert write_csv(df, f"{scratch}/split") == 1000
    back = read_csv(spark, f"{scratch}/split", df.schema)
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) == 10 and max(per_file) == 100
    assert same_rows(df, back)
