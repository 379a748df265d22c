"""Data-quality checks over the raw and staged control data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import norm
from auditspark.operators.broadcast import bounded_broadcast, persisted
from auditspark.operators.staging import (
    SOURCE_KEYS,
    drop_placeholders,
    length_violation,
    null_violation,
    source_rows,
    with_provenance,
)

ORPHAN_KINDS = ("company", "status", "login")


def orphan_references(actions: DataFrame, companies: DataFrame, statuses: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose company, status or reviewer login refers to nothing.

    ``company``: the schema name is no company code (exact text).
    ``status``: a non-NULL status that is no status id. ``login``: a login
    with a non-blank character that matches no user login on
    ``lower(rtrim(x))``. Each row emits one ``(kind, value)`` per problem;
    these are counted per value first (partial aggregation), then per kind.
    Rows are counted per combination before any join, so a busy login is one
    row there.
    """
    cpy = bounded_broadcast(companies.select(F.col("cpy_code").alias("schema_name")).distinct()
                            .withColumn("_cpy_ok", F.lit(True)))
    sts = bounded_broadcast(statuses.select(F.col("csa_id").cast("int").alias("ccs_status")).distinct()
                            .withColumn("_sts_ok", F.lit(True)))
    usr = bounded_broadcast(users.select(norm("usr_login").alias("_login")).distinct()
                            .withColumn("_usr_ok", F.lit(True)))
    checked = (
        actions.groupBy("schema_name", "ccs_status", norm("ccs_usr_login").alias("_login")).agg(F.count(F.lit(1)).alias("_n"))
        .join(cpy, "schema_name", "left")
        .join(sts, "ccs_status", "left")
        .join(usr, "_login", "left")
    )
    problems = F.filter(
        F.array(
            F.when(F.col("_cpy_ok").isNull(), F.struct(F.lit("company").alias("kind"), F.col("schema_name").alias("value"))),
            F.when(F.col("ccs_status").isNotNull() & F.col("_sts_ok").isNull(),
                   F.struct(F.lit("status").alias("kind"), F.col("ccs_status").cast("string").alias("value"))),
            F.when((F.col("_login") != F.lit("")) & F.col("_usr_ok").isNull(),
                   F.struct(F.lit("login").alias("kind"), F.col("_login").alias("value"))),
        ),
        lambda p: p.isNotNull(),
    )
    per_value = (
        checked.select("_n", F.explode(problems).alias("p"))
        .groupBy(F.col("p.kind").alias("kind"), F.col("p.value").alias("value"))
        .agg(F.sum("_n").alias("rows"))
    )
    kinds = per_value.sparkSession.createDataFrame([(k,) for k in ORPHAN_KINDS], "kind string")
    totals = per_value.groupBy("kind").agg(
        F.sum("rows").alias("rows"), F.count("value").alias("distinct_values")
    )
    return kinds.join(totals, "kind", "left").select(
        "kind",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


SOURCE_ROW_KEYS = ["database_name", "schema_name", "table_name", "ccs_id"]


def duplicate_source_rows(actions: DataFrame) -> DataFrame:
    """Ids occurring more than once in a source table, with their distinct full rows.

    Repeated ids are found on the key columns alone; only the rows of those
    ids are then compared in full, so wide text columns are shuffled only
    for the few rows that need them.
    """
    keyed = actions.where(F.col("ccs_id").isNotNull())
    repeated = persisted(
        keyed.groupBy(*SOURCE_ROW_KEYS).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > F.lit(1))
    )
    rows = keyed.join(bounded_broadcast(repeated.select(*SOURCE_ROW_KEYS)), SOURCE_ROW_KEYS, "left_semi")
    variants = rows.groupBy(*SOURCE_ROW_KEYS).agg(
        F.count_distinct(F.struct(*actions.columns)).alias("variants")
    )
    return repeated.join(variants, SOURCE_ROW_KEYS).select(*SOURCE_ROW_KEYS, "occurrences", "variants")


RULE_KEYS = ["company_code", "rule_code", "rule_name"]


def rule_coverage(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per normalised (company, code, name): rules defining it and actions carrying it."""
    acts = (
        staged.select(norm("schema").alias("company_code"), norm("ccs_ccm_code").alias("rule_code"),
                      norm("ccs_ccm_name").alias("rule_name"))
        .dropna()
        .groupBy(*RULE_KEYS)
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    defs = (
        rules.select(norm("ccm_xcpy").alias("company_code"), norm("ccm_code").alias("rule_code"),
                     norm("ccm_name").alias("rule_name"))
        .dropna()
        .groupBy(*RULE_KEYS)
        .agg(F.count(F.lit(1)).alias("rule_count"))
    )
    both = defs.join(acts, RULE_KEYS, "full").select(
        *RULE_KEYS,
        F.coalesce("rule_count", F.lit(0)).alias("rule_count"),
        F.coalesce("actions", F.lit(0)).alias("actions"),
    )
    status = (
        F.when(F.col("actions") == 0, F.lit("no_actions"))
        .when(F.col("rule_count") == 0, F.lit("no_rule"))
        .when(F.col("rule_count") > 1, F.lit("duplicate_rule"))
        .otherwise(F.lit("ok"))
    )
    return both.withColumn("status", status)


def rule_report_links(rules: DataFrame, reports: DataFrame) -> DataFrame:
    """Per report code cited by a rule or configured: rule counts and link status."""
    cited = rules.where(F.col("ccm_xrpt").isNotNull()).groupBy(F.col("ccm_xrpt").alias("report_code")).agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("ccm_active")).alias("active_rules")
    )
    configured = reports.select(
        F.col("rpt_code").alias("report_code"), F.lit(True).alias("in_config"), F.col("rpt_selected").alias("selected")
    )
    both = cited.join(configured, "report_code", "full").select(
        "report_code",
        F.coalesce("rules", F.lit(0)).alias("rules"),
        F.coalesce("active_rules", F.lit(0)).alias("active_rules"),
        F.coalesce("in_config", F.lit(False)).alias("in_config"),
        "selected",
    )
    status = (
        F.when(~F.col("in_config"), F.lit("unknown_report"))
        .when(F.col("rules") == 0, F.lit("unused_report"))
        .otherwise(F.lit("ok"))
    )
    return both.withColumn("status", status)


def rejected_rows_detail(actions: DataFrame, companies: DataFrame) -> DataFrame:
    """Every violating row of each rejected source table, with the rules it breaks.

    Placeholders never count. ``rules`` lists ``null``, ``duplicate_id`` and
    ``too_long`` in that order. Duplicate ids are found per (table, id)
    with a partial aggregate and joined back on that key, which is unique
    enough that no key gathers many rows.
    """
    rows = drop_placeholders(with_provenance(source_rows(actions), companies))
    dup_ids = (
        rows.where(F.col("ccs_id").isNotNull()).groupBy(*SOURCE_KEYS, "ccs_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(*SOURCE_KEYS, "ccs_id", F.lit(True).alias("_dup"))
    )
    flagged = rows.join(dup_ids, [*SOURCE_KEYS, "ccs_id"], "left").withColumn(
        "rules",
        F.concat_ws(
            ",",
            F.when(null_violation(), F.lit("null")),
            F.when(F.col("_dup").isNotNull(), F.lit("duplicate_id")),
            F.when(length_violation(), F.lit("too_long")),
        ),
    )
    return flagged.where(F.col("rules") != F.lit("")).select(
        "tablename", "ccs_id", "ccs_key", "ccs_ccm_code", "ccs_usr_login", "ccs_date", "ccs_status", "rules"
    )
