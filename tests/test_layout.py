import os

from auditspark.operators.staging import stage_actions
from auditspark.sources.layout import read_partitioned, write_partitioned
from auditspark.sources.tables import Tables
from auditspark.sinks.csv import same_rows


def test_partitioned_store_reads_back_and_prunes(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    root = os.path.join(scratch, "actions")
    write_partitioned(t.control_actions, root)
    back = read_partitioned(spark, root)
    assert same_rows(back, t.control_actions)
    assert back.where("schema_name = '0042'").count() > 0

    pruned = read_partitioned(spark, root, pattern="T_%_CCS", databases=["fy2022"])
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = pruned._jdf.queryExecution().explainString(mode)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "t_%_ccs" in filters[0].lower() and "fy2022" in filters[0]
    staged_all = stage_actions(t.control_actions, t.companies).staged.where("database_name = 'fy2022'")
    staged_pruned = stage_actions(pruned, t.companies).staged
    assert same_rows(staged_all, staged_pruned)
