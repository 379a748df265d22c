"""User-access audit: profiles, profile companies and rule assignments.

Role 1 is supervisor and role 2 controller. A user's assignments point to
rules, and each rule belongs to a company and feeds a report. The access
report lists, per ``(user, role)``, the companies and the reports reached.

The classic form of that list joins the distinct companies of a
``(user, role)`` to its distinct reports, so with ``c`` companies and ``r``
reports every company shows ``r`` times and every report ``c`` times. Here
the two distinct sets are aggregated separately (each bounded by the size
of the company and report dimensions) and the repeated list is built from
them with array functions, so no pair rows are ever materialised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.functions.text import GROUP_NAME_PAIRS, norm, replace_all_ci
from auditspark.functions.timefmt import DEFAULT_AS_OF, months_before, ts_literal
from auditspark.operators.broadcast import bounded_broadcast

SUPERVISOR = 1
CONTROLLER = 2
LIST_SEPARATOR = ", "
MASK = "***"

USER_COLUMNS = [
    "usr_id", "usr_xpfl", "usr_login", "usr_sname", "usr_fname", "usr_pwd", "usr_pwdinit",
    "usr_pwddate", "usr_active", "usr_langage", "usr_virtualpath", "usr_physicalpath",
    "usr_isuser", "usr_isadmin", "usr_email", "usr_isfunctional",
]


def masked_users(users: DataFrame) -> DataFrame:
    """All user columns with ``usr_pwd`` replaced by a constant.

    The password column is never selected, so column pruning keeps it out
    of the scan.
    """
    return users.select(*[F.lit(MASK).alias(c) if c == "usr_pwd" else F.col(c) for c in USER_COLUMNS])


def normalize_company_labels(
    companies: DataFrame, pairs: Sequence[tuple[str, str]] = GROUP_NAME_PAIRS
) -> DataFrame:
    """Each company with its label rewritten so every group spelling becomes one abbreviation."""
    return companies.select("cpy_code", "cpy_label", replace_all_ci("cpy_label", pairs).alias("normalized_label"))


def _joined(items: Column) -> Column:
    """``', '``-joined array, NULL when the array is empty."""
    return F.when(F.size(items) > 0, F.array_join(items, LIST_SEPARATOR))


def profile_company_lists(
    profile_companies: DataFrame, companies: DataFrame, pairs: Sequence[tuple[str, str]] = GROUP_NAME_PAIRS
) -> DataFrame:
    """Per profile: company codes and rewritten labels, both in code order.

    Codes without a company drop out; NULL labels are skipped in the names.
    A profile's list is bounded by the number of companies.
    """
    c = bounded_broadcast(companies.select(F.col("cpy_code").alias("pcp_xcpy"), "cpy_label"))
    pc = profile_companies.join(c, "pcp_xcpy")
    items = F.array_sort(
        F.collect_list(F.struct("pcp_xcpy", replace_all_ci("cpy_label", pairs).alias("label")))
    )
    lists = pc.groupBy("pcp_xpfl").agg(items.alias("_items"))
    return lists.select(
        "pcp_xpfl",
        F.array_join(F.transform("_items", lambda x: x["pcp_xcpy"]), LIST_SEPARATOR).alias("cpy_codes"),
        _joined(F.filter(F.transform("_items", lambda x: x["label"]), lambda v: v.isNotNull())).alias("cpy_names"),
    )


def assignment_reach(assignments: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``(user, role)``: sorted distinct companies and reports, and their row counts.

    ``_cpy`` / ``_rpt`` hold the distinct non-NULL values; ``_n_cpy`` /
    ``_n_rpt`` count the distinct values including NULL, which is how often
    each value of the other list repeats.
    """
    r = bounded_broadcast(rules.select(F.col("ccm_id").alias("cus_xccm"), "ccm_xcpy", "ccm_xrpt"))
    joined = assignments.join(r, "cus_xccm")
    keys = ["cus_xusr", "cus_xpfc"]
    cpy = joined.select(*keys, "ccm_xcpy").distinct().groupBy(*keys).agg(
        F.array_sort(F.collect_list("ccm_xcpy")).alias("_cpy"), F.count(F.lit(1)).alias("_n_cpy")
    )
    rpt = joined.select(*keys, "ccm_xrpt").distinct().groupBy(*keys).agg(
        F.array_sort(F.collect_list("ccm_xrpt")).alias("_rpt"), F.count(F.lit(1)).alias("_n_rpt")
    )
    return cpy.join(rpt, keys)


def _repeated(values: str, times: str) -> Column:
    return F.flatten(F.transform(values, lambda v: F.array_repeat(v, F.col(times).cast("int"))))


def role_lists(reach: DataFrame, dedupe: bool = False) -> DataFrame:
    """``companies`` and ``reports`` per ``(user, role)``, ascending.

    Without ``dedupe`` each company repeats once per report and each report
    once per company, as a join of the two distinct sets would list them.
    """
    if dedupe:
        companies, reports = F.col("_cpy"), F.col("_rpt")
    else:
        companies, reports = _repeated("_cpy", "_n_rpt"), _repeated("_rpt", "_n_cpy")
    return reach.select(
        "cus_xusr", "cus_xpfc", _joined(companies).alias("companies"), _joined(reports).alias("reports")
    )


def user_role_lists(assignments: DataFrame, rules: DataFrame) -> DataFrame:
    return role_lists(assignment_reach(assignments, rules))


def _access(
    users: DataFrame,
    profiles: DataFrame,
    profile_companies: DataFrame,
    companies: DataFrame,
    assignments: DataFrame,
    rules: DataFrame,
    dedupe: bool,
    pairs: Sequence[tuple[str, str]] = GROUP_NAME_PAIRS,
) -> DataFrame:
    lists = role_lists(assignment_reach(assignments, rules), dedupe)
    role = F.col("cus_xpfc")

    def for_role(column: str, k: int) -> Column:
        return F.when(role == F.lit(k), F.col(column))

    per_role = lists.select(
        F.col("cus_xusr").alias("usr_id"),
        for_role("companies", CONTROLLER).alias("controler_on_cpy"),
        for_role("reports", CONTROLLER).alias("controler_on_rpt"),
        for_role("companies", SUPERVISOR).alias("supervisor_on_cpy"),
        for_role("reports", SUPERVISOR).alias("supervisor_on_rpt"),
    )
    p = bounded_broadcast(profiles.select(F.col("pfl_id").alias("usr_xpfl"),
                                          F.col("pfl_code").alias("profil_code"),
                                          F.col("pfl_label").alias("profil_name")))
    pl = profile_company_lists(profile_companies, companies, pairs).select(
        F.col("pcp_xpfl").alias("usr_xpfl"),
        F.col("cpy_codes").alias("profil_subsidiaries_code"),
        F.col("cpy_names").alias("profil_subsidiaries_name"),
    )
    return masked_users(users).join(p, "usr_xpfl").join(pl, "usr_xpfl").join(per_role, "usr_id")


REPORT_COLUMNS = USER_COLUMNS + [
    "profil_code", "profil_name", "profil_subsidiaries_code", "profil_subsidiaries_name",
    "controler_on_cpy", "controler_on_rpt", "supervisor_on_cpy", "supervisor_on_rpt",
]

DEDUP_COLUMNS = [
    "usr_id", "usr_login", "usr_pwd", "profil_code", "profil_name", "profil_subsidiaries_code",
    "profil_subsidiaries_name", "controler_on_cpy", "controler_on_rpt", "supervisor_on_cpy",
    "supervisor_on_rpt",
]


def report_user_access(
    users, profiles, profile_companies, companies, assignments, rules, pairs=GROUP_NAME_PAIRS
) -> DataFrame:
    """One row per ``(user, role)`` of users with a profile, profile companies and assignments."""
    return _access(users, profiles, profile_companies, companies, assignments, rules, False, pairs).select(
        *REPORT_COLUMNS
    )


def user_access_dedup(
    users, profiles, profile_companies, companies, assignments, rules, pairs=GROUP_NAME_PAIRS
) -> DataFrame:
    """The access report with each company and report listed once per list."""
    return _access(users, profiles, profile_companies, companies, assignments, rules, True, pairs).select(
        *DEDUP_COLUMNS
    )


def users_missing_from_access(users, profiles, profile_companies, companies, assignments, rules) -> DataFrame:
    """Users the access report leaves out, with the first reason that applies."""
    known_profiles = profiles.select(F.col("pfl_id").alias("usr_xpfl")).distinct().withColumn("_p", F.lit(True))
    with_companies = (
        profile_companies.join(companies.select(F.col("cpy_code").alias("pcp_xcpy")), "pcp_xcpy", "left_semi")
        .select(F.col("pcp_xpfl").alias("usr_xpfl")).distinct().withColumn("_pc", F.lit(True))
    )
    assigned = (
        assignments.join(rules.select(F.col("ccm_id").alias("cus_xccm")), "cus_xccm", "left_semi")
        .select(F.col("cus_xusr").alias("usr_id")).distinct().withColumn("_a", F.lit(True))
    )
    u = (
        users.select("usr_id", "usr_login", "usr_active", "usr_xpfl")
        .join(known_profiles, "usr_xpfl", "left")
        .join(with_companies, "usr_xpfl", "left")
        .join(assigned, "usr_id", "left")
    )
    reason = (
        F.when(F.col("_p").isNull(), F.lit("no_profile"))
        .when(F.col("_pc").isNull(), F.lit("no_profile_company"))
        .when(F.col("_a").isNull(), F.lit("no_assignment"))
    )
    return u.select("usr_id", "usr_login", "usr_active", reason.alias("reason")).where(F.col("reason").isNotNull())


def _assigned_rules(assignments: DataFrame, rules: DataFrame) -> DataFrame:
    r = bounded_broadcast(rules.select(F.col("ccm_id").alias("cus_xccm"), "ccm_xcpy"))
    return assignments.join(r, "cus_xccm").select("cus_xusr", "cus_xpfc", "cus_xccm", "ccm_xcpy").distinct()


def dual_role_users(assignments: DataFrame, rules: DataFrame, users: DataFrame) -> DataFrame:
    """Users who both supervise and control rules of one company."""
    a = _assigned_rules(assignments, rules)
    per = a.groupBy("cus_xusr", F.col("ccm_xcpy").alias("company_code")).agg(
        F.count_distinct(F.when(F.col("cus_xpfc") == F.lit(SUPERVISOR), F.col("cus_xccm"))).alias("supervised_rules"),
        F.count_distinct(F.when(F.col("cus_xpfc") == F.lit(CONTROLLER), F.col("cus_xccm"))).alias("controlled_rules"),
    ).where((F.col("supervised_rules") > 0) & (F.col("controlled_rules") > 0))
    u = users.select(F.col("usr_id").alias("cus_xusr"), "usr_login", "usr_active")
    return per.join(u, "cus_xusr", "left").select(
        "cus_xusr", "company_code", "usr_login", "usr_active", "supervised_rules", "controlled_rules"
    )


def inactive_users_with_access(users: DataFrame, assignments: DataFrame, rules: DataFrame) -> DataFrame:
    """Inactive users (``usr_active`` false) who still hold assignments to existing rules."""
    inactive = users.where(F.col("usr_active") == F.lit(False)).select(
        F.col("usr_id").alias("cus_xusr"), "usr_login"
    )
    a = _assigned_rules(assignments, rules).join(inactive, "cus_xusr")
    return a.groupBy(F.col("cus_xusr").alias("usr_id"), "usr_login").agg(
        F.count_distinct("cus_xpfc").alias("roles"),
        F.count_distinct("ccm_xcpy").alias("companies"),
        F.count_distinct("cus_xccm").alias("rules"),
    )


def reviewers_without_assignment(
    staged: DataFrame, users: DataFrame, assignments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Actions by known users in companies where they hold no assignment.

    Actions are first aggregated per ``(login key, schema)``, so a reviewer
    with a large share of all actions adds one row per company to the joins
    that follow, not one row per action.
    """
    per_login = staged.groupBy(norm("ccs_usr_login").alias("_login"), "schema").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("ccs_date").alias("first_date"),
        F.max("ccs_date").alias("last_date"),
    )
    u = users.select("usr_id", "usr_login", norm("usr_login").alias("_login"))
    assigned = _assigned_rules(assignments, rules).select(
        F.col("cus_xusr").alias("usr_id"), F.col("ccm_xcpy").alias("schema")
    ).distinct()
    return (
        per_login.join(u, "_login")
        .join(assigned, ["usr_id", "schema"], "left_anti")
        .select("usr_id", "usr_login", "schema", "actions", "first_date", "last_date")
    )


def unused_rule_assignments(
    staged: DataFrame, assignments: DataFrame, users: DataFrame, rules: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Assignments whose holder made no review action on the rule in the last ``months``.

    An action counts for every role its reviewer holds on the rule of that
    company, code and name. ``last_used`` is NULL if there never was one.
    Assignments of unknown users or rules are left out.
    """
    keys = {"_login": ("usr_login", "ccs_usr_login"), "_company": ("ccm_xcpy", "schema"), "_code": ("ccm_code", "ccs_ccm_code"), "_name": ("ccm_name", "ccs_ccm_name")}
    used = staged.where(F.col("ccs_date") <= ts_literal(as_of)).groupBy(*(norm(c).alias(k) for k, (_, c) in keys.items())).agg(F.max("ccs_date").alias("last_used"))
    held = (
        assignments.select(F.col("cus_xusr").alias("usr_id"), F.col("cus_xpfc").alias("role"), F.col("cus_xccm").alias("ccm_id")).distinct()
        .join(users.select("usr_id", "usr_login"), "usr_id")
        .join(bounded_broadcast(rules.select("ccm_id", "ccm_xcpy", "ccm_code", "ccm_name")), "ccm_id")
        .withColumns({k: norm(c) for k, (c, _) in keys.items()})
    )
    unused = F.col("last_used").isNull() | (F.col("last_used") < ts_literal(months_before(as_of, months)))
    return held.join(used, [*keys], "left").where(unused).select("usr_id", "role", "ccm_id", "usr_login", "ccm_xcpy", "last_used")
