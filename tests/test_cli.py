import os

from auditspark.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_purpose(capsys):
    jobs = available_jobs()
    assert {"report_last_status", "stage_control_actions", "report_import_coverage", "sink_csv"} <= set(jobs)
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(jobs) and all(line.split(": ", 1)[1] for line in lines)


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "lifecycle")
    assert main(["run", "case_lifecycle", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
