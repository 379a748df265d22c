"""The yearly batch: stage every fiscal database once, then report per year.

1. Stage all source tables of all fiscal databases in one plan and write the
   staged history as Parquet partitioned by ``database_name``. Reading it
   back cuts the lineage, so both action reports reuse the written rows
   instead of re-running staging, and a lost executor recomputes from the
   written table rather than from the raw sources.
2. Write the all-actions, last-status and import-coverage reports as CSV
   partitioned by fiscal database, and the rejected source tables.

Every output overwrites only the fiscal databases selected for the run; one
without rows gets an empty output. With ``archive`` the previous outputs are
first kept as dated snapshots. The function returns the staging audit: rows
found and staged per source table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA, Staging, stage_actions
from auditspark.plans import action_reports, imports
from auditspark.sinks.csv import write_csv
from auditspark.sinks.versioned import CURRENT, write_versioned
from auditspark.sources.catalog import FISCAL_DATABASES

BY_YEAR = ("database_name",)


def _by_year(df: DataFrame, path: str) -> int:
    return write_csv(df, path, partition_by=BY_YEAR)


def _databases(df: DataFrame) -> set[str]:
    return {row[0] for row in df.select(*BY_YEAR).distinct().collect()}


def _empty_years(df: DataFrame, path: str, databases: Iterable[str]) -> None:
    """Replace the outputs of years without rows by a header."""
    for database in databases:
        write_csv(df.limit(0).drop(*BY_YEAR), f"{path}/{BY_YEAR[0]}={database}", single_file=True)


def _checked_by_year(staging: Staging) -> dict[str, DataFrame]:
    """The rejection report and the staging audit, with their fiscal database."""
    return {"rejections": staging.checks.where(~F.col("accepted")).select(*staging.rejections.columns, *BY_YEAR), "audit": staging.audit}


def write_staging(spark: SparkSession, staging: Staging, root: str, databases: Sequence[str] = FISCAL_DATABASES) -> DataFrame:
    """Write one staging run below ``root``; return the staged history read back.

    ``staged/``: the accepted rows as Parquet; ``rejections/``: one CSV row per
    rejected source table with its violation counts; ``audit/``: rows found
    against rows staged per source table. All are partitioned by fiscal
    database, and a rerun replaces only the years in ``databases``.
    """
    staged_path = f"{root}/staged"
    (
        staging.staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*BY_YEAR)
        .parquet(staged_path)
    )
    accepted = _databases(staging.audit.where("rows_staged > 0"))
    for database in set(databases) - accepted:
        nothing = spark.createDataFrame([], STAGED_SCHEMA)
        nothing.write.mode("overwrite").parquet(f"{staged_path}/{BY_YEAR[0]}={database}")
    for name, df in _checked_by_year(staging).items():
        _by_year(df, f"{root}/{name}")
        _empty_years(df, f"{root}/{name}", set(databases) - _databases(df))
    history = spark.read.schema(f"{STAGED_SCHEMA}, {BY_YEAR[0]} string").parquet(staged_path)
    return history.where(F.col(BY_YEAR[0]).isin([*databases, *accepted])).select(*STAGED_COLUMNS, *BY_YEAR)


def fiscal_year_reports(
    spark: SparkSession,
    actions: DataFrame,
    companies: DataFrame,
    rules: DataFrame,
    statuses: DataFrame,
    reports: DataFrame,
    catalog: DataFrame,
    output_root: str,
    archive: bool = False,
    databases: Sequence[str] = FISCAL_DATABASES,
) -> DataFrame:
    """Run the yearly batch for ``databases`` into ``output_root``; return the staging audit."""
    staging = stage_actions(actions.where(F.col(BY_YEAR[0]).isin(list(databases))), companies)
    staged = write_staging(spark, staging, f"{output_root}/staging", databases)

    outputs = {
        "all_actions": action_reports.report_all_actions(staged, rules, statuses, extra=BY_YEAR),
        "last_status": action_reports.report_last_status(staged, rules, statuses, extra=BY_YEAR),
        "import_coverage": imports.report_import_coverage(reports, catalog, companies, databases),
    }
    years = {name: _databases(staged if name != "import_coverage" else df) for name, df in outputs.items()}
    outputs["rejections"] = _checked_by_year(staging)["rejections"]
    years["rejections"] = _databases(outputs["rejections"])
    for name, df in outputs.items():
        write_versioned(df, f"{output_root}/{name}", archive, writer=_by_year)
        _empty_years(df, f"{output_root}/{name}/{CURRENT}", set(databases) - years[name])
    return staging.audit
