"""Analytics over review cases of the staged history.

Every function takes the staged actions (``stage_actions(...).staged``) and
returns one report. Case keys are compared on ``lower(rtrim(x))`` with NULLs
grouping together; per-case outputs print the normalised parts. Per-case
work is partial aggregation, and ordered work is split by time bucket (see
:mod:`auditspark.operators.cases`), so a case holding a large share of all
actions never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditspark.functions.hashing import case_fingerprint
from auditspark.functions.text import norm, qualified_name
from auditspark.functions.timefmt import DEFAULT_AS_OF, days_before, hours_between, micros_between, ts_literal
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.operators.cases import (
    CASE,
    case_summary,
    consecutive_pairs,
    latest_per_case,
    rank_in_case,
    with_case,
)
from auditspark.operators.lookups import join_company_label, join_statuses
from auditspark.operators.quantiles import approx_quantiles, lower_quantile

CLOSED_STATUS = 5


def case_rank(staged: DataFrame) -> DataFrame:
    """Every action with ``rank`` = 1 + the number of later actions of its case."""
    return rank_in_case(with_case(staged)).select("tablename", "ccs_id", "ccs_date", "rank")


def latest_per_key(staged: DataFrame) -> DataFrame:
    """Each case's actions at its greatest date, all ties kept."""
    latest = latest_per_case(with_case(staged))
    return latest.select(
        "tablename",
        "ccs_id",
        F.col(f"{CASE}.case_key").alias("case_key"),
        F.col(f"{CASE}.case_code").alias("case_code"),
        F.col(f"{CASE}.case_name").alias("case_name"),
        "ccs_date",
        "ccs_status",
    )


def case_lifecycle(staged: DataFrame) -> DataFrame:
    """One row per case: actions, first/last date, reviewers, latest status, open."""
    summary = case_summary(
        with_case(staged), extra=[F.count_distinct(norm("ccs_usr_login")).alias("reviewers")]
    )
    return summary.select(
        F.col(f"{CASE}.case_table").alias("tablename"),
        F.col(f"{CASE}.case_key").alias("case_key"),
        F.col(f"{CASE}.case_code").alias("case_code"),
        F.col(f"{CASE}.case_name").alias("case_name"),
        "actions",
        "first_date",
        "last_date",
        "reviewers",
        F.col("latest_status").cast("int").alias("latest_status"),
        (F.col("latest_status") != F.lit(CLOSED_STATUS)).alias("open"),
    )


def status_transitions(staged: DataFrame) -> DataFrame:
    """Counts of ``(from_status, to_status)`` over consecutive actions of a case."""
    pairs = consecutive_pairs(with_case(staged), "ccs_status")
    return pairs.groupBy(
        F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def reviewer_monthly_workload(staged: DataFrame) -> DataFrame:
    """Actions and distinct cases per reviewer and calendar month."""
    return (
        with_case(staged)
        .groupBy(norm("ccs_usr_login").alias("reviewer"), F.date_format("ccs_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct(CASE).alias("cases"))
    )


def latest_status_distribution(staged: DataFrame, companies: DataFrame, statuses: DataFrame) -> DataFrame:
    """Cases per company schema, rule code and latest status, with labels.

    A case's table fixes its schema, so the schema is grouped on next to
    the case.
    """
    per_case = case_summary(with_case(staged), keys=("schema",))
    counts = per_case.groupBy(
        "schema", F.col(f"{CASE}.case_code").alias("case_code"), "latest_status"
    ).agg(F.count(F.lit(1)).alias("cases"))
    labelled = join_statuses(join_company_label(counts, companies, "schema"), statuses, "latest_status")
    return labelled.select("schema", "company", "case_code", "latest_status", "csa_status", "cases")


def _case_durations(staged: DataFrame) -> DataFrame:
    summary = case_summary(with_case(staged))
    return summary.select(
        F.col(f"{CASE}.case_code").alias("case_code"),
        hours_between("first_date", "last_date").alias("hours"),
    )


def review_turnaround_stats(staged: DataFrame) -> DataFrame:
    """Per rule code: cases, mean, lower median and max case duration in hours."""
    durations = _case_durations(staged)
    stats = durations.groupBy("case_code").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    median = lower_quantile(durations, ["case_code"], "hours", 0.5, alias="median_hours")
    return stats.join(median, stats["case_code"].eqNullSafe(median["case_code"])).select(
        stats["case_code"], "cases", "mean_hours", "median_hours", "max_hours"
    )


def approx_review_lag_quantiles(staged: DataFrame) -> DataFrame:
    """Per rule code: exact case count and approximate p50, p90, p99 durations."""
    durations = _case_durations(staged)
    counts = durations.groupBy("case_code").agg(F.count(F.lit(1)).alias("cases"))
    qs = approx_quantiles(durations, ["case_code"], "hours", [0.5, 0.9, 0.99])
    return counts.join(qs, counts["case_code"].eqNullSafe(qs["case_code"])).select(
        counts["case_code"], "cases",
        F.col("p50").cast("double").alias("p50"),
        F.col("p90").cast("double").alias("p90"),
        F.col("p99").cast("double").alias("p99"),
    )


def fiscal_year(database_name: str = "database_name"):
    """The number after ``fy`` in a fiscal database's name."""
    return F.regexp_extract(F.col(database_name), r"(?i)^fy(\d+)", 1).cast("int")


def late_actions(staged: DataFrame) -> DataFrame:
    """Actions dated outside the fiscal year of their database, with the offset in days."""
    fy = fiscal_year()
    year = F.year("ccs_date")
    boundary = F.when(year > fy, F.make_timestamp_ntz(fy + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))).otherwise(
        F.make_timestamp_ntz(fy, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    )
    micros_per_day = F.lit(86_400_000_000)
    offset = F.floor(micros_between(boundary, "ccs_date") / micros_per_day)
    return staged.where(year != fy).select(
        "tablename", "ccs_id", "ccs_date", fy.alias("fiscal_year"), offset.cast("int").alias("offset_days")
    )


def yearly_case_counts(staged: DataFrame) -> DataFrame:
    """Distinct cases per schema, rule code and fiscal year, with last year's count."""
    counts = (
        with_case(staged)
        .groupBy("schema", F.col(f"{CASE}.case_code").alias("case_code"), fiscal_year().alias("fiscal_year"))
        .agg(F.count_distinct(CASE).alias("cases"))
    )
    years = Window.partitionBy("schema", "case_code").orderBy("fiscal_year")
    before = F.lag(F.struct("fiscal_year", "cases")).over(years)
    prev = F.when(before["fiscal_year"] == F.col("fiscal_year") - 1, before["cases"])
    return counts.select("schema", "case_code", "fiscal_year", "cases", prev.alias("prev_cases"))


def case_key_collisions(actions: DataFrame) -> DataFrame:
    """Keys spelled several ways (case, trailing blanks) within one source table.

    Reads the raw actions: repeats and placeholders count.
    """
    rows = actions.where(F.col("ccs_key").isNotNull()).select(
        qualified_name("database_name", "schema_name", "table_name").alias("tablename"),
        norm("ccs_key").alias("case_key"),
        "ccs_key",
    )
    return (
        rows.groupBy("tablename", "case_key")
        .agg(F.count_distinct("ccs_key").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def case_fingerprints(staged: DataFrame) -> DataFrame:
    """Each staged action with its case fingerprint."""
    return staged.select(
        "tablename", "ccs_id", case_fingerprint("tablename", "ccs_key", "ccs_ccm_name").alias("myhash")
    )


def fingerprint_collisions(staged: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more distinct cases."""
    fp = with_case(staged).withColumn(
        "fingerprint", case_fingerprint("tablename", "ccs_key", "ccs_ccm_name")
    ).where(F.col("fingerprint").isNotNull())
    return (
        fp.groupBy("fingerprint")
        .agg(F.count_distinct(CASE).alias("cases"), F.count(F.lit(1)).alias("actions"))
        .where(F.col("cases") >= 2)
    )


def approx_distinct_cases(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cases per fiscal database and schema."""
    return (
        with_case(staged)
        .groupBy("database_name", "schema")
        .agg(F.approx_count_distinct(CASE, rsd).alias("approx_cases"))
    )


def top_reviewers(staged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` reviewers with the most actions (ties by name).

    Counts are exact: one partial aggregate per reviewer, whose number is
    bounded by the user directory, then a top-``n`` that keeps ``n`` rows
    per task. They satisfy any error bound an estimate would.
    """
    reviewer = norm("ccs_usr_login")
    counts = (
        staged.where(reviewer.isNotNull() & (reviewer != F.lit("")))
        .groupBy(reviewer.alias("reviewer"))
        .agg(F.count(F.lit(1)).alias("approx_actions"))
    )
    return counts.orderBy(F.col("approx_actions").desc(), F.col("reviewer").asc()).limit(n)


# Age bands of open cases, in days since the case's first action.
AGE_BANDS = ((0, 30, "0-30"), (31, 90, "31-90"), (91, 365, "91-365"))
OLDEST_BAND = ">365"


def open_case_aging(staged: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open cases (latest status not Closed) per schema, rule code and age band.

    Age is whole days from the case's first action to ``as_of``; later actions
    are left out.
    """
    summary = case_summary(with_case(staged.where(F.col("ccs_date") <= ts_literal(as_of))), keys=("schema",))
    open_cases = summary.where(F.col("latest_status") != F.lit(CLOSED_STATUS))
    age = F.floor(micros_between("first_date", ts_literal(as_of)) / F.lit(86_400_000_000))
    band = F.lit(OLDEST_BAND)
    for low, high, label in reversed(AGE_BANDS):
        band = F.when((age >= low) & (age <= high), F.lit(label)).otherwise(band)
    counts = open_cases.groupBy(
        "schema", F.col(f"{CASE}.case_code").alias("case_code"), band.alias("age_band")
    ).agg(F.count(F.lit(1)).alias("open_cases"), F.max(age).cast("int").alias("oldest_days"))
    return join_company_label(counts, companies, "schema").select(
        "schema", "company", "case_code", "age_band", "open_cases", "oldest_days"
    )


def reviewer_concentration(staged: DataFrame) -> DataFrame:
    """Per schema and rule code: actions, reviewers and the busiest reviewer's share.

    Counted per reviewer first (partial aggregation), so a reviewer with a
    large share of all actions adds one row per task to the second level.
    """
    reviewer = norm("ccs_usr_login")
    per_reviewer = staged.where(reviewer.isNotNull() & (reviewer != F.lit(""))).groupBy(
        "schema", norm("ccs_ccm_code").alias("case_code"), reviewer.alias("reviewer")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_reviewer.groupBy("schema", "case_code").agg(
        F.sum("n").alias("actions"),
        F.count(F.lit(1)).alias("reviewers"),
        F.max("n").alias("top_reviewer_actions"),
    ).withColumn("top_reviewer_share", F.col("top_reviewer_actions") / F.col("actions"))


DEFAULT_SLA_DAYS = 30


def _with_last_reviewer(cases: DataFrame, cased: DataFrame) -> DataFrame:
    """Add the greatest normalised login among the actions at each case's last date."""
    reviewers = latest_per_case(cased).groupBy(CASE).agg(F.max(norm("ccs_usr_login")).alias("last_reviewer"))
    return cases.join(reviewers, CASE, "left")


def overdue_by_rule_sla(staged: DataFrame, levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open cases whose last action is older than the service level of their rule code.

    ``levels`` has rsl_code and rsl_days; the smallest of several levels of a
    code holds. Cases without a code or a level are left out, and so are
    actions after ``as_of``.
    """
    cased = with_case(staged.where(F.col("ccs_date") <= ts_literal(as_of)))
    limits = levels.groupBy(norm("rsl_code").alias("_code")).agg(F.min("rsl_days").alias("sla_days")).where("sla_days IS NOT NULL")
    age, day = micros_between("last_date", ts_literal(as_of)), 86_400_000_000
    summary = case_summary(cased).where(F.col("latest_status") != F.lit(CLOSED_STATUS))
    late = summary.join(bounded_broadcast(limits), F.col(f"{CASE}.case_code") == F.col("_code")).where(age > F.col("sla_days") * F.lit(day))
    return _with_last_reviewer(late, cased).select(
        *[F.col(f"{CASE}.{c}").alias(o) for c, o in
          (("case_table", "tablename"), ("case_key", "case_key"), ("case_code", "case_code"), ("case_name", "case_name"))],
        "sla_days",
        "last_date",
        F.floor(age / F.lit(day)).cast("int").alias("days_since"),
        F.col("latest_status").cast("int").alias("latest_status"),
        "last_reviewer",
    )


def overdue_open_cases(staged: DataFrame, as_of=DEFAULT_AS_OF, sla_days: int = DEFAULT_SLA_DAYS) -> DataFrame:
    """Open cases whose last action is more than ``sla_days`` days before ``as_of``.

    Each with its last date, whole days since, latest status and last
    reviewer (the greatest normalised login among the actions at the last
    date, NULL if none has one). The reviewer comes from the latest actions
    only, found by the (case, date) semi-join, so a hot case never gathers.
    Actions after ``as_of`` are left out.
    """
    cased = with_case(staged.where(F.col("ccs_date") <= ts_literal(as_of)))
    summary = case_summary(cased)
    days = F.floor(micros_between("last_date", ts_literal(as_of)) / F.lit(86_400_000_000))
    late = summary.where((F.col("latest_status") != F.lit(CLOSED_STATUS)) & (F.col("last_date") < ts_literal(days_before(as_of, sla_days))))
    return _with_last_reviewer(late, cased).select(
        *[F.col(f"{CASE}.{c}").alias(o) for c, o in
          (("case_table", "tablename"), ("case_key", "case_key"), ("case_code", "case_code"), ("case_name", "case_name"))],
        "last_date",
        days.cast("int").alias("days_since_last"),
        F.col("latest_status").cast("int").alias("latest_status"),
        "last_reviewer",
    )
