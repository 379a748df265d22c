"""Dimension lookups for staged actions: rule definitions and status labels.

Both dimensions are small, fixed-size tables; they are broadcast behind a
row-count check, so the action rows are never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import norm
from auditspark.operators.broadcast import bounded_broadcast


def join_rules(actions: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ("ccm_monitoring_name",)) -> DataFrame:
    """Left-join each action to the rules it matches.

    A rule matches on company (``schema`` = ``ccm_xcpy``), code and name,
    compared on ``lower(rtrim(x))``; NULL never matches. A rule defined
    twice gives the action twice, as a SQL left join does.
    """
    r = rules.select(
        norm("ccm_xcpy").alias("_r_cpy"),
        norm("ccm_code").alias("_r_code"),
        norm("ccm_name").alias("_r_name"),
        *keep,
    )
    a = actions.withColumns(
        {"_r_cpy": norm("schema"), "_r_code": norm("ccs_ccm_code"), "_r_name": norm("ccs_ccm_name")}
    )
    return a.join(bounded_broadcast(r), ["_r_cpy", "_r_code", "_r_name"], "left").drop(
        "_r_cpy", "_r_code", "_r_name"
    )


def join_statuses(actions: DataFrame, statuses: DataFrame, status: str = "ccs_status") -> DataFrame:
    """Left-join the status label ``csa_status`` on ``status = csa_id``."""
    s = statuses.select(F.col("csa_id").alias("_csa_id"), "csa_status")
    return actions.join(
        bounded_broadcast(s), actions[status] == F.col("_csa_id"), "left"
    ).drop("_csa_id")


def join_company_label(df: DataFrame, companies: DataFrame, code: str, alias: str = "company") -> DataFrame:
    """Left-join the label of the company whose code equals ``code`` (exact)."""
    c = companies.select(F.col("cpy_code").alias("_cpy_code"), F.col("cpy_label").alias(alias))
    return df.join(bounded_broadcast(c), df[code] == F.col("_cpy_code"), "left").drop("_cpy_code")
