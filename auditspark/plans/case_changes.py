"""How review cases move over time, and samples of closed ones.

A case's status at a time is the greatest status among its latest actions up
to then. It comes from the maximum of ``(date, status)`` packed into one
number, a partial hash aggregate, so a case with very many actions is never
gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.functions.ordering import pack, unpack_int
from auditspark.functions.text import norm
from auditspark.functions.timefmt import DEFAULT_AS_OF, ts_literal
from auditspark.operators.cases import CASE, case_summary, with_case
from auditspark.plans.case_analytics import CLOSED_STATUS

DEFAULT_FROM = dt.datetime(2023, 7, 1)
SAMPLE_SIZE = 25
SAMPLE_SEED = "2024"


def _case_parts() -> list[Column]:
    names = {"case_table": "tablename", "case_key": "case_key", "case_code": "case_code", "case_name": "case_name"}
    return [F.col(f"{CASE}.{part}").alias(name) for part, name in names.items()]


def last_status_changes(staged: DataFrame, from_date: dt.datetime = DEFAULT_FROM, to_date: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cases whose status at ``to_date`` differs from that at ``from_date``.

    ``change`` is ``new`` (no action yet at ``from_date``), ``closed``,
    ``reopened`` or ``changed``. What happened in between doesn't count.
    """
    action = pack("ccs_date", "ccs_status")
    ends = with_case(staged.where(F.col("ccs_date") <= ts_literal(to_date))).groupBy(CASE).agg(
        F.max(F.when(F.col("ccs_date") <= ts_literal(from_date), action)).alias("before"),
        F.max(action).alias("after"),
        F.max("ccs_date").alias("last_date"),
    )
    states = ends.select(
        *_case_parts(),
        unpack_int("before", 0, 1).alias("status_before"),
        unpack_int("after", 0, 1).alias("status_after"),
        "last_date",
    )
    change = (
        F.when(F.col("status_before").isNull(), "new")
        .when(F.col("status_after") == CLOSED_STATUS, "closed")
        .when(F.col("status_before") == CLOSED_STATUS, "reopened")
        .otherwise("changed")
    )
    changed = states.where(~F.col("status_before").eqNullSafe(F.col("status_after")))
    return changed.withColumn("change", change).select(*states.columns[:-1], "change", "last_date")


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_case_backlog(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New, open and closed cases per company and month, up to the month before ``as_of``.

    Each case adds one event for a month in which it had actions: what it
    changes in the number of open and of closed cases. Their running sums,
    over every month since the company's first action, are the backlog.
    """
    cased = with_case(staged.where(F.col("ccs_date") < ts_literal(as_of)))
    monthly = cased.groupBy(CASE, norm("schema").alias("company_code"), _month_number("ccs_date").alias("number")).agg(
        F.max(pack("ccs_date", "ccs_status")).alias("latest")
    )
    # At most one row per month of a case.
    earlier = Window.partitionBy(CASE, "company_code").orderBy("number")
    closed = (unpack_int("latest", 0, 1) == CLOSED_STATUS).cast("int")
    states = monthly.withColumn("closed", closed).withColumn("was_closed", F.lag("closed").over(earlier))
    begun, was_closed = F.col("was_closed").isNull().cast("int"), F.coalesce("was_closed", F.lit(0))
    events = states.groupBy("company_code", "number").agg(F.sum(begun).alias("new_cases"), F.sum(F.col("closed") - was_closed).alias("closed_change"))

    last = as_of.year * 12 + as_of.month - 2
    months = events.groupBy("company_code").agg(F.min("number").alias("first")).select("company_code", F.explode(F.sequence("first", F.lit(last))).alias("number"))
    until = Window.partitionBy("company_code").orderBy("number")
    closed_cases = F.sum(F.coalesce("closed_change", F.lit(0))).over(until)
    begun_cases = F.sum(F.coalesce("new_cases", F.lit(0))).over(until)
    return months.join(events, ["company_code", "number"], "left").select(
        "company_code",
        F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1).alias("month"),
        F.coalesce("new_cases", F.lit(0)).alias("new_cases"),
        (begun_cases - closed_cases).alias("open_cases"),
        closed_cases.alias("closed_cases"),
    )


def audit_sample(staged: DataFrame, size: int = SAMPLE_SIZE, seed: str = SAMPLE_SEED) -> DataFrame:
    """A repeatable random sample of closed cases per company and rule code.

    Each case draws the SHA-1 of the seed and its parts, and the smallest
    ``size`` draws of a group win, so neither the order of rows nor how often
    the job runs changes the sample. ``population`` counts the group's closed
    cases. Every task keeps only its own smallest draws before the shuffle.
    """
    cases = case_summary(with_case(staged.withColumn("company_code", norm("schema"))), keys=("company_code",))
    closed = cases.where(F.col("latest_status") == CLOSED_STATUS).select("company_code", *_case_parts())
    parts = ["tablename", "case_key", "case_code", "case_name"]
    draw = F.sha1(F.concat_ws("|", F.lit(seed), *(F.coalesce(part, F.lit("")) for part in parts)))
    # Fields of a struct that are both NULL are equal, so a missing code is a group.
    group = F.struct("company_code", "case_code")
    order = Window.partitionBy("group").orderBy("draw", *(F.col(part).asc_nulls_first() for part in parts))
    drawn = closed.withColumns({"draw": draw, "group": group}).withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    population = closed.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("population"))
    return drawn.join(population, "group").select("company_code", *parts, "draw", "population")
