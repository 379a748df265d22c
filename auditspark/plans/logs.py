"""Application-log and import-history reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import norm, upper_key
from auditspark.functions.timefmt import DEFAULT_AS_OF, days_before, micros_between, ts_literal

ERROR_LOG_COLUMNS = ["log_id", "log_date", "log_module", "log_message", "log_type"]
HISTORY_COLUMNS = [
    "htr_id", "htr_warning", "htr_message", "htr_date_start", "htr_date_end", "htr_date_import",
    "htr_time_import", "htr_idsyst_target", "htr_mandant_target",
]


def report_error_log(
    log: DataFrame,
    history: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    limit: int = 1000,
) -> DataFrame:
    """The ``limit`` highest-id non-informational entries of the last ``days`` days.

    Each entry carries its import run (NULL columns when unknown). The top
    ``limit`` is taken before the lookup: run ids are unique, so the left
    join keeps one row per entry and the join only sees ``limit`` rows.
    """
    cutoff = ts_literal(days_before(as_of, days))
    recent = log.where((F.col("log_date") > cutoff) & (norm("log_type") != F.lit("info")))
    top = recent.select(*ERROR_LOG_COLUMNS, "fk_htr_id").orderBy(F.col("log_id").desc()).limit(limit)
    runs = history.select(*HISTORY_COLUMNS)
    return (
        top.join(runs, top["fk_htr_id"] == runs["htr_id"], "left")
        .select(*ERROR_LOG_COLUMNS, *HISTORY_COLUMNS)
        .orderBy(F.col("log_id").desc())
    )


def error_counts_by_module_day(log: DataFrame) -> DataFrame:
    """Entries per module, day and level (upper-cased, trailing blanks removed)."""
    return (
        log.where(F.col("log_date").isNotNull())
        .groupBy(
            upper_key("log_module").alias("module"),
            F.to_date("log_date").alias("day"),
            upper_key("log_type").alias("level"),
        )
        .agg(F.count(F.lit(1)).alias("entries"), F.count("fk_htr_id").alias("with_import"))
    )


def errors_per_import(log: DataFrame, history: DataFrame) -> DataFrame:
    """Error and warning entries per import run, unknown runs included.

    Entries are counted per run first; the lookup then joins one row per run.
    """
    level = upper_key("log_type")
    counts = (
        log.where(level.isin("ERROR", "WARNING"))
        .groupBy("fk_htr_id")
        .agg(
            F.count_if(level == F.lit("ERROR")).alias("errors"),
            F.count_if(level == F.lit("WARNING")).alias("warnings"),
        )
    )
    runs = history.select("htr_id", "htr_date_start")
    return counts.join(runs, counts["fk_htr_id"] == runs["htr_id"], "left").select(
        "fk_htr_id", "errors", "warnings", F.col("htr_id").isNotNull().alias("known"), "htr_date_start"
    )


def import_durations(history: DataFrame) -> DataFrame:
    """Runs, unfinished and inconsistent runs, warnings and mean duration per system and month."""
    seconds = micros_between("htr_date_start", "htr_date_end") / F.lit(1e6)
    consistent = F.col("htr_date_end") >= F.col("htr_date_start")
    return history.groupBy(
        upper_key("htr_idsyst_target").alias("system"),
        F.date_format("htr_date_start", "yyyy-MM").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("htr_date_end").isNull()).alias("unfinished"),
        F.count_if(F.col("htr_date_end") < F.col("htr_date_start")).alias("inconsistent"),
        F.count_if(F.col("htr_warning") == F.lit(1)).alias("warnings"),
        F.avg(F.when(consistent, seconds)).alias("mean_seconds"),
    )


def report_configuration(reports: DataFrame) -> DataFrame:
    """The whole report configuration, sorted by report code."""
    return reports.orderBy(F.col("rpt_code").asc())


def log_error_patterns(log: DataFrame) -> DataFrame:
    """Errors whose first lines differ only in their numbers, as one pattern per module.

    Each run of digits counts as ``#``. ``imports`` counts the import runs that
    had the error. Entries are counted per run first, so a pattern that most
    entries share isn't gathered in one place.
    """
    line = F.element_at(F.split("log_message", r"[\r\n]", 2), 1)
    errors = log.where((upper_key("log_type") == "ERROR") & F.col("log_message").isNotNull())
    per_run = errors.groupBy(
        upper_key("log_module").alias("module"), F.regexp_replace(line, "[0-9]+", "#").alias("pattern"), "fk_htr_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    return per_run.groupBy("module", "pattern").agg(
        F.sum("n").alias("entries"),
        F.count("fk_htr_id").alias("imports"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
