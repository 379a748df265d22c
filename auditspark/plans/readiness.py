"""Whether each company has imported what the selected reports need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import norm
from auditspark.operators.broadcast import bounded_broadcast
from auditspark.plans.imports import map_tokens, name_candidates
from auditspark.sources.catalog import FISCAL_DATABASES, user_table_sizes

SHARED_SCHEMA = "dbo"


def report_readiness(reports: DataFrame, catalog: DataFrame, companies: DataFrame, rules: DataFrame, databases: Sequence[str] = FISCAL_DATABASES) -> DataFrame:
    """One row per fiscal database, company and selected report: what is missing there.

    A required table counts as present if it isn't empty and lies in the
    company's schema or in the shared one. Each required name carries the
    schemas that have it, so the names are matched once and not again for
    every company. ``active_rules`` counts the company's rules that feed the
    report.
    """
    years = F.explode(F.array(*(F.lit(d) for d in databases))).alias("database_name")
    tables = name_candidates(user_table_sizes(catalog).where(F.col("database_name").isin(list(databases))))
    holders = tables.groupBy("database_name", "_name").agg(F.collect_set(norm("schema_name")).alias("schemas"))
    names = map_tokens(reports).select("rpt_code", norm("token").alias("_name")).where("_name <> ''").distinct()
    needs = (
        names.select("*", years).join(holders, ["database_name", "_name"], "left")
        .groupBy("database_name", "rpt_code")
        .agg(F.collect_list(F.struct(F.col("_name").alias("name"), F.coalesce("schemas", F.array().cast("array<string>")).alias("schemas"))).alias("needs"))
    )
    nothing = F.array().cast("array<struct<name:string,schemas:array<string>>>")
    selected = reports.where("rpt_selected = 1").select("rpt_code", years).join(needs, ["database_name", "rpt_code"], "left").withColumn("needs", F.coalesce("needs", nothing))
    active = rules.where("ccm_active").groupBy(norm("ccm_xcpy").alias("_company"), norm("ccm_xrpt").alias("_report")).agg(F.count(F.lit(1)).alias("active_rules"))

    # The result has a row for every company and report, hence the product.
    company = bounded_broadcast(companies.select(F.col("cpy_code").alias("company_code"), norm("cpy_code").alias("_company")))
    everywhere = selected.withColumn("_report", norm("rpt_code")).crossJoin(company).join(active, ["_company", "_report"], "left")
    absent = F.filter("needs", lambda need: ~F.arrays_overlap(need["schemas"], F.array("_company", F.lit(SHARED_SCHEMA))))
    missing = F.array_sort(F.transform(absent, lambda need: need["name"]))
    counted = everywhere.withColumn("missing_list", missing)
    return counted.select(
        "database_name",
        "company_code",
        "rpt_code",
        F.size("needs").cast("long").alias("required"),
        F.size("missing_list").cast("long").alias("missing"),
        F.when(F.size("missing_list") > 0, F.array_join("missing_list", "|")).alias("missing_names"),
        F.coalesce("active_rules", F.lit(0)).cast("long").alias("active_rules"),
    )
