"""Staging: merge the control status source tables into one validated history.

Source tables are the ``(database_name, schema_name, table_name)`` groups of
the raw action rows whose table name matches a SQL ``LIKE`` pattern
(``T_%_CCS``, case-insensitive; each ``_`` matches one character). Staging

1. drops placeholders (a blank login with status 1, under SQL three-valued
   logic, so a NULL login with status 1 is dropped too),
2. validates every remaining row against the staging table's constraints:
   ``NOT NULL`` id, date and status, a unique id per source table, and
   character limits,
3. rejects every source table with at least one violation, as one insert
   per table would fail as a whole, and keeps the others.

The checks need one pass over the rows: a single aggregation by
``(source table, ccs_id)`` feeds a second, tiny aggregation by source table.
The rejected-table list is bounded by the number of source tables and is
broadcast into a ``left_anti`` join, so the hot source table that holds a
large share of all rows is never shuffled by its table key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import is_blank, qualified_name
from auditspark.operators.broadcast import bounded_broadcast, persisted

SOURCE_TABLE_PATTERN = "T_%_CCS"

SOURCE_KEYS = ["database_name", "schema_name", "table_name"]

# Character limits of the staging table's text columns.
LENGTH_LIMITS = {
    "schema": 10,
    "tablename": 96,
    "company": 100,
    "ccs_key": 2550,
    "ccs_ccm_code": 10,
    "ccs_ccm_name": 200,
    "ccs_usr_login": 100,
    "ccs_usr_name": 200,
}

STAGED_COLUMNS = [
    "schema", "tablename", "company", "ccs_id", "ccs_key", "ccs_ccm_code", "ccs_ccm_name",
    "ccs_usr_login", "ccs_usr_name", "ccs_date", "ccs_status", "ccs_comment", "ccs_file",
]

STAGED_SCHEMA = (
    "schema string, tablename string, company string, ccs_id int, ccs_key string, ccs_ccm_code string, "
    "ccs_ccm_name string, ccs_usr_login string, ccs_usr_name string, ccs_date timestamp_ntz, "
    "ccs_status int, ccs_comment string, ccs_file string"
)


def source_rows(actions: DataFrame, pattern: str = SOURCE_TABLE_PATTERN) -> DataFrame:
    """Rows of the source tables whose name matches ``pattern`` (``ILIKE``)."""
    return actions.where(F.col("table_name").ilike(pattern))


def placeholder_condition(login: str = "ccs_usr_login", status: str = "ccs_status") -> Column:
    """True for a placeholder, NULL when unknown (NULL login or status)."""
    return is_blank(login) & (F.col(status) == F.lit(1))


def drop_placeholders(df: DataFrame, login: str = "ccs_usr_login", status: str = "ccs_status") -> DataFrame:
    """Keep rows for which ``NOT (blank login AND status = 1)`` is true.

    Rows where the condition is unknown are dropped as well, as a SQL
    ``WHERE`` does.
    """
    return df.where(~placeholder_condition(login, status))


def with_provenance(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``schema``, ``tablename`` and ``company`` to source rows.

    ``company`` is the label of the company whose code equals the schema
    name, NULL if there is none. The company table is a bounded dimension.
    """
    labels = bounded_broadcast(companies.select(F.col("cpy_code").alias("schema_name"),
                                                F.col("cpy_label").alias("company")))
    return (
        rows.join(labels, "schema_name", "left")
        .withColumn("schema", F.col("schema_name"))
        .withColumn("tablename", qualified_name("database_name", "schema_name", "table_name"))
    )


def null_violation() -> Column:
    return F.col("ccs_id").isNull() | F.col("ccs_date").isNull() | F.col("ccs_status").isNull()


def length_violation(limits: dict[str, int] = LENGTH_LIMITS) -> Column:
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | F.coalesce(F.length(name) > F.lit(limit), F.lit(False))
    return cond


def check_tables(rows: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """Per source table: rows found and staged, and violation counts.

    ``rows`` are source rows with provenance, placeholders still present.
    Output columns: the source keys, ``tablename``, ``rows_found``,
    ``rows_remaining``, ``null_rows``, ``duplicate_id_rows``,
    ``too_long_rows`` and ``accepted``.
    """
    keep = ~F.coalesce(placeholder_condition(), F.lit(True))
    flagged = rows.select(
        *SOURCE_KEYS,
        "ccs_id",
        keep.alias("_keep"),
        (keep & null_violation()).alias("_null"),
        (keep & length_violation(limits)).alias("_long"),
    )
    per_id = flagged.groupBy(*SOURCE_KEYS, "ccs_id").agg(
        F.count(F.lit(1)).alias("_found"),
        F.count_if("_keep").alias("_kept"),
        F.count_if("_null").alias("_null"),
        F.count_if("_long").alias("_long"),
    )
    duplicated = F.col("ccs_id").isNotNull() & (F.col("_kept") > 1)
    checks = per_id.groupBy(*SOURCE_KEYS).agg(
        F.sum("_found").alias("rows_found"),
        F.sum("_kept").alias("rows_remaining"),
        F.sum("_null").alias("null_rows"),
        F.sum(F.when(duplicated, F.col("_kept")).otherwise(F.lit(0))).alias("duplicate_id_rows"),
        F.sum("_long").alias("too_long_rows"),
    )
    violations = F.col("null_rows") + F.col("duplicate_id_rows") + F.col("too_long_rows")
    return checks.withColumns(
        {
            "tablename": qualified_name("database_name", "schema_name", "table_name"),
            "accepted": violations == F.lit(0),
        }
    )


@dataclass
class Staging:
    """The outputs of one staging run.

    ``staged``: accepted rows with provenance (``STAGED_COLUMNS`` plus
    ``database_name``). ``checks``: one row per source table.
    """

    staged: DataFrame
    checks: DataFrame

    @property
    def rejections(self) -> DataFrame:
        """One row per rejected table with its violation counts."""
        return self.checks.where(~F.col("accepted")).select(
            "tablename", "null_rows", "duplicate_id_rows", "too_long_rows"
        )

    @property
    def audit(self) -> DataFrame:
        """Rows found against rows staged, per source table."""
        return self.checks.select(
            "database_name",
            "tablename",
            "rows_found",
            F.when(F.col("accepted"), F.col("rows_remaining")).otherwise(F.lit(0)).alias("rows_staged"),
            "accepted",
        )


def stage_actions(
    actions: DataFrame,
    companies: DataFrame,
    pattern: str = SOURCE_TABLE_PATTERN,
    limits: dict[str, int] = LENGTH_LIMITS,
) -> Staging:
    """Stage the source tables found in ``actions``; see the module notes."""
    rows = with_provenance(source_rows(actions, pattern), companies)
    checks = persisted(check_tables(rows, limits))
    rejected = bounded_broadcast(checks.where(~F.col("accepted")).select(*SOURCE_KEYS))
    staged = (
        drop_placeholders(rows)
        .join(rejected, SOURCE_KEYS, "left_anti")
        .select(*STAGED_COLUMNS, "database_name")
    )
    return Staging(staged=staged, checks=checks)
