"""Who has to act on open cases, and how long cases take to close."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditspark.functions.text import norm
from auditspark.functions.timefmt import DEFAULT_AS_OF, micros_between, ts_literal
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.operators.cases import CASE, case_summary, with_case
from auditspark.plans.access import CONTROLLER, SUPERVISOR
from auditspark.plans.case_analytics import CLOSED_STATUS

CLOSING_DAYS = (7, 30, 90, 365)
DAY_MICROS = 86_400_000_000


def time_to_close(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: Sequence[int] = CLOSING_DAYS) -> DataFrame:
    """Estimated share of cases per rule code that are closed within some days.

    This is the Kaplan-Meier estimate: a case that is still open counts among
    those at risk for as long as it has been watched. A case starts with its
    first action and ends with the first that closes it, even if it is
    reopened. Cases are reduced to counts per code and whole day before any
    window, so a frequent code costs no more than its number of distinct days.
    """
    closing = F.min(F.when(F.col("ccs_status") == CLOSED_STATUS, F.col("ccs_date"))).alias("closed_at")
    cases = case_summary(with_case(staged.where(F.col("ccs_date") <= ts_literal(as_of))), extra=[closing])
    length = F.floor(micros_between("first_date", F.coalesce("closed_at", ts_literal(as_of))) / F.lit(DAY_MICROS))
    by_length = cases.groupBy(F.col(f"{CASE}.case_code").alias("case_code"), length.alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("ended"))
    at_risk = F.sum("n").over(Window.partitionBy("case_code").orderBy(F.col("length").desc()))
    steps = by_length.withColumn("stay_open", 1 - F.col("ended") / at_risk).withColumn("days", F.explode(F.array(*(F.lit(d) for d in days))))
    within = F.col("length") <= F.col("days")
    return steps.groupBy("case_code", "days").agg(
        F.sum("n").alias("cases"),
        F.sum(F.when(within, F.col("ended")).otherwise(0)).alias("closed"),
        (1 - F.product(F.when(within, F.col("stay_open")).otherwise(1.0))).alias("closed_share"),
    )


def reviewer_worklists(staged: DataFrame, assignments: DataFrame, users: DataFrame, rules: DataFrame) -> DataFrame:
    """Each open case once for every active supervisor and controller of its rule.

    Cases that nobody is responsible for have NULL in ``usr_id``,
    ``usr_login`` and ``role``.
    """
    keys = ["_company", "_code", "_name"]
    cases = case_summary(with_case(staged.withColumn("_company", norm("schema"))), keys=("_company",)).where(F.col("latest_status") != CLOSED_STATUS)
    rule_keys = rules.select(F.col("ccm_id").alias("cus_xccm"), norm("ccm_xcpy").alias("_company"), norm("ccm_code").alias("_code"), norm("ccm_name").alias("_name"))
    responsible = (
        assignments.where(F.col("cus_xpfc").isin(SUPERVISOR, CONTROLLER))
        .join(users.where("usr_active").select(F.col("usr_id").alias("cus_xusr"), "usr_login"), "cus_xusr")
        .join(bounded_broadcast(rule_keys), "cus_xccm")
        .select(F.col("cus_xusr").alias("usr_id"), "usr_login", F.col("cus_xpfc").alias("role"), *keys)
        .distinct()
    )
    parts = {"case_table": "tablename", "case_key": "case_key", "case_code": "case_code", "case_name": "case_name"}
    open_cases = cases.select("_company", F.col(f"{CASE}.case_code").alias("_code"), F.col(f"{CASE}.case_name").alias("_name"), *(F.col(f"{CASE}.{k}").alias(v) for k, v in parts.items()), "last_date", "latest_status")
    return open_cases.join(responsible, keys, "left").select("usr_id", "usr_login", "role", *parts.values(), "last_date", "latest_status")


def write_worklists(spark: SparkSession, worklists: DataFrame, root: str) -> DataFrame:
    """Write worklists below ``root``, a new folder, and return what was written.

    ``assigned/`` has a folder for each user, which holds that user's cases
    and no others; ``unassigned/`` has the cases that nobody is responsible
    for. The rebalance hint gathers a user's rows into few files and splits
    those of a user with very many.
    """
    worklists.where("usr_id IS NOT NULL").hint("rebalance", "usr_id").write.partitionBy("usr_id").parquet(f"{root}/assigned")
    worklists.where("usr_id IS NULL").drop("usr_id", "usr_login", "role").write.parquet(f"{root}/unassigned")
    assigned = spark.read.schema(worklists.schema).parquet(f"{root}/assigned")
    return assigned.unionByName(spark.read.parquet(f"{root}/unassigned"), allowMissingColumns=True).select(worklists.columns)
