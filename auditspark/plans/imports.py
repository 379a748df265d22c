"""Reconciling the tables that reports need with the tables that were imported.

Each report's configuration lists the imported tables it reads as a
pipe-separated map. A required name is satisfied by a non-empty user table
named either like the name or like ``T_`` + name (case-insensitive, trailing
blanks ignored).

The ``name = table OR 'T_' + name = table`` condition is evaluated as an
equi-join: each table contributes its own normalised name and, when it
starts with ``t_``, the name without that prefix. Required names then join
on one key, so the plan is a hash join rather than a nested loop. The map
is split per row and deduplicated, never concatenated into one string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import norm
from auditspark.operators.lookups import join_company_label
from auditspark.sources.catalog import FISCAL_DATABASES, PAGE_KB, TABLE_KEYS, user_table_sizes

MAP_DELIMITER = "|"
TABLE_PREFIX = "T_"


def map_tokens(reports: DataFrame, selected_only: bool = True) -> DataFrame:
    """One row per token of each import map: ``rpt_code``, ``position``, ``token``.

    Empty tokens (from ``||`` or a trailing ``|``) are kept and nothing is
    trimmed; NULL maps give no row. Positions start at 1.
    """
    r = reports.where(F.col("rpt_import_map").isNotNull())
    if selected_only:
        r = r.where(F.col("rpt_selected") == F.lit(1))
    parts = F.split(F.col("rpt_import_map"), "\\" + MAP_DELIMITER, -1)
    return r.select("rpt_code", F.posexplode(parts).alias("_pos", "token")).select(
        "rpt_code", (F.col("_pos") + 1).cast("int").alias("position"), "token"
    )


def required_names(reports: DataFrame) -> DataFrame:
    """Distinct names that selected reports need: ``refquery`` and its key ``_name``.

    Spellings equal after ``lower(rtrim(x))`` are one name, shown by its
    smallest spelling.
    """
    tokens = map_tokens(reports)
    # The spellings of one name are few; collecting them keeps the aggregate
    # hash-based, where a string min would force a sort-based one.
    smallest = F.array_min(F.collect_set("token"))
    return tokens.groupBy(norm("token").alias("_name")).agg(smallest.alias("refquery"))


def name_candidates(tables: DataFrame, table: str = "table_name") -> DataFrame:
    """Each table once per name it can satisfy: ``_name`` and ``prefixed``.

    A table satisfies its own normalised name and, if that starts with the
    table prefix, the name without it.
    """
    key = norm(table)
    prefix = TABLE_PREFIX.lower()
    bare = F.struct(key.alias("_name"), F.lit(False).alias("prefixed"))
    stripped = F.struct(F.substring(key, len(prefix) + 1, 1 << 30).alias("_name"), F.lit(True).alias("prefixed"))
    options = F.when(key.startswith(prefix), F.array(bare, stripped)).otherwise(F.array(bare))
    return tables.withColumn("_c", F.explode(options)).select("*", "_c._name", "_c.prefixed").drop("_c")


def import_name_matches(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (required name, non-empty table) pair where the table satisfies the name."""
    names = required_names(reports)
    tables = name_candidates(user_table_sizes(catalog))
    return names.join(tables, "_name").select(
        "refquery", *TABLE_KEYS, "prefixed", "row_counts"
    )


def _by_database(names: DataFrame, databases: Sequence[str]) -> DataFrame:
    return names.withColumn("database_name", F.explode(F.array(*[F.lit(d) for d in databases])))


def report_import_coverage(
    reports: DataFrame,
    catalog: DataFrame,
    companies: DataFrame,
    databases: Sequence[str] = FISCAL_DATABASES,
) -> DataFrame:
    """Per fiscal database, each required name with the tables that satisfy it.

    A name with no table there gets one row with only ``refquery`` and
    ``database_name`` set. Ordered by database, schema (NULLs first), name
    and table.
    """
    names = _by_database(required_names(reports), databases)
    sizes = user_table_sizes(catalog).where(F.col("database_name").isin(list(databases)))
    tables = name_candidates(
        sizes.select(*TABLE_KEYS, "row_counts", (F.col("total_pages") * PAGE_KB).alias("total_space_kb"))
    ).drop("prefixed")
    matched = names.join(tables, ["database_name", "_name"], "left")
    labelled = join_company_label(matched, companies, "schema_name")
    return labelled.select(
        "refquery", "company", "database_name", "schema_name", "table_name", "row_counts", "total_space_kb"
    ).orderBy(
        F.col("database_name").asc_nulls_first(),
        F.col("schema_name").asc_nulls_first(),
        F.col("refquery").asc_nulls_first(),
        F.col("table_name").asc_nulls_first(),
    )


def missing_imports_by_year(
    reports: DataFrame, catalog: DataFrame, databases: Sequence[str] = FISCAL_DATABASES
) -> DataFrame:
    """Per fiscal database, the required names that no table there satisfies."""
    names = _by_database(required_names(reports), databases)
    present = name_candidates(
        user_table_sizes(catalog).where(F.col("database_name").isin(list(databases)))
    ).select("database_name", "_name")
    return names.join(present, ["database_name", "_name"], "left_anti").select("database_name", "refquery")


def config_token_anomalies(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suspicious tokens of every import map, selected or not.

    Problems, in this order: ``empty`` (''), ``blank`` (differs from its
    trimmed form), ``case`` (differs from its upper-cased form), ``unknown``
    (no catalog table in any database satisfies it). Only tokens with at
    least one problem are listed.
    """
    tokens = map_tokens(reports, selected_only=False).withColumn("_name", norm("token"))
    known = name_candidates(catalog.select("table_name")).select("_name").distinct()
    checked = tokens.join(known.withColumn("_known", F.lit(True)), "_name", "left")
    problems = F.concat_ws(
        ",",
        F.when(F.col("token") == F.lit(""), F.lit("empty")),
        F.when(F.col("token") != F.trim(F.col("token")), F.lit("blank")),
        F.when(F.col("token") != F.upper(F.col("token")), F.lit("case")),
        F.when(F.col("_known").isNull(), F.lit("unknown")),
    )
    return (
        checked.select("rpt_code", "position", "token", problems.alias("problems"))
        .where(F.col("problems") != F.lit(""))
    )
