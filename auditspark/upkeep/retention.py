"""Table retention: keep rows newer than a cutoff, as a new snapshot.

Parquet has no ``DELETE``, and a table cannot be overwritten while it is
read. Retention therefore writes the surviving rows to a new snapshot
folder, ``<root>/<table>/snapshot=v<write time>``, and reports counts
observed during that single write: rows before, rows deleted and rows kept,
which must add up. The newest snapshot is the table's current version, so
writing it is the switch; :func:`current_snapshot` reads it. Older
snapshots stay until their owner drops them.

Rows at the cutoff and rows with a NULL date are kept. Retention is
idempotent: applied again with the same ``as_of``, it deletes nothing.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditspark.functions.timefmt import DEFAULT_AS_OF, months_before, ts_literal
from auditspark.sinks.versioned import file_listing

LOG = logging.getLogger(__name__)
SNAPSHOT = "snapshot"


def new_snapshot_path(root: str, table: str) -> str:
    """A new snapshot folder of ``table``, ordered after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/{table}/{SNAPSHOT}=v{stamp}"


def current_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest snapshot of ``table`` below ``root``.

    The snapshot is found from a file listing (metadata only); only its own
    files are read.
    """
    base = f"{root.rstrip('/')}/{table}"
    name = F.regexp_extract("path", rf"/{SNAPSHOT}=(v[0-9]+)/", 1)
    latest = file_listing(spark, base).select(F.max(name)).first()[0]
    if not latest:
        raise FileNotFoundError(f"no snapshot of {table} below {root}")
    return spark.read.parquet(f"{base}/{SNAPSHOT}={latest}")


def survivors_condition(column: str, cutoff: dt.datetime) -> Column:
    return F.col(column).isNull() | (F.col(column) >= ts_literal(cutoff))


def retain(df: DataFrame, column: str, cutoff: dt.datetime) -> DataFrame:
    """Rows dated at or after ``cutoff``, and rows without a date."""
    return df.where(survivors_condition(column, cutoff))


@dataclass
class RetentionResult:
    cutoff: dt.datetime
    rows_before: int
    rows_deleted: int
    rows_kept: int
    snapshot: str


def write_retained(df: DataFrame, column: str, cutoff: dt.datetime, snapshot: str) -> RetentionResult:
    """Write the survivors of ``df`` to ``snapshot`` (Parquet) in one pass.

    Counts are observed while writing. Raises if kept + deleted != before.
    """
    before = Observation()
    after = Observation()
    deleted = ~survivors_condition(column, cutoff)
    (
        df.observe(before, F.count(F.lit(1)).alias("n"), F.count_if(deleted).alias("deleted"))
        .where(~deleted)
        .observe(after, F.count(F.lit(1)).alias("n"))
        .write.mode("errorifexists")
        .parquet(snapshot)
    )
    n_before, n_deleted = int(before.get["n"]), int(before.get["deleted"])
    n_kept = int(after.get["n"])
    if n_kept + n_deleted != n_before:
        raise RuntimeError(f"retention counts do not add up: {n_kept} + {n_deleted} != {n_before}")
    LOG.info("retention on %s before %s: %d rows, %d deleted, %d kept -> %s",
             column, cutoff, n_before, n_deleted, n_kept, snapshot)
    return RetentionResult(cutoff, n_before, n_deleted, n_kept, snapshot)


@dataclass(frozen=True)
class Policy:
    table: str
    column: str
    months: int


# Log tables and how many months of rows they keep, in the order applied.
DEFAULT_POLICIES: Sequence[Policy] = (
    Policy("mailbox", "ebx_creation", 13),
    Policy("build_log", "log_date", 13),
    Policy("site_log", "log_date", 13),
    Policy("tasks", "tsk_create", 13),
    Policy("import_history", "htr_date_import", 26),
)

POLICY_SCHEMA = (
    "table_name string, date_column string, months int, cutoff timestamp_ntz, "
    "rows_before bigint, rows_deleted bigint, status string, reason string"
)


def apply_policies(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    snapshot_path: Callable[[str], str],
    policies: Sequence[Policy] = DEFAULT_POLICIES,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply each policy; a failing policy is reported and the others go on.

    ``read(table)`` returns the current rows of a table and raises if it
    does not exist; ``snapshot_path(table)`` names the new snapshot folder.
    Returns one row per policy, with the reason if it failed.
    """
    rows = []
    for p in policies:
        cutoff = months_before(as_of, p.months)
        try:
            df = read(p.table)
            if p.column not in df.columns:
                raise LookupError(f"{p.table} has no column {p.column}")
            r = write_retained(df, p.column, cutoff, snapshot_path(p.table))
            rows.append((p.table, p.column, p.months, cutoff, r.rows_before, r.rows_deleted, "ok", None))
        except Exception as error:  # reported as a failed policy; the next policy still runs
            missing = isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"
            reason = f"table {p.table} is missing" if missing else f"{p.table}: {error}".splitlines()[0]
            LOG.warning("retention of %s failed: %s", p.table, error)
            rows.append((p.table, p.column, p.months, cutoff, None, None, "failed", reason))
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def roll_retention(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    run_dates: Iterable[dt.datetime],
    policies: Sequence[Policy] = DEFAULT_POLICIES,
) -> DataFrame:
    """Apply the policies on each of ``run_dates``, in order, to the tables stored below ``root``.

    A table that the store lacks starts as a copy of the one in ``tables``;
    from then on each run reads what the last one left. Returns one row per
    run and policy: run_date and the columns of :func:`apply_policies`.
    """
    for name, df in tables.items():
        try:
            current_snapshot(spark, root, name)
        except (AnalysisException, FileNotFoundError):  # not stored yet
            df.write.parquet(new_snapshot_path(root, name))
    runs = [
        apply_policies(spark, lambda name: current_snapshot(spark, root, name), lambda name: new_snapshot_path(root, name), policies, date)
        .withColumn("run_date", ts_literal(date))
        for date in sorted(run_dates)
    ]
    empty = spark.createDataFrame([], f"{POLICY_SCHEMA}, run_date timestamp_ntz")
    return functools.reduce(DataFrame.unionByName, runs, empty)
