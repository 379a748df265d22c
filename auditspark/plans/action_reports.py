"""The two action reports: every real action, and each case's latest actions.

Both read the staged history (placeholders already removed, so a newer
placeholder never hides a real action) and look up the rule's monitoring
name and the status label. Dates print with a 12-hour clock and the key
gains a ``' :'`` suffix; ranking and hashing use the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.functions.hashing import case_fingerprint
from auditspark.functions.timefmt import REPORT_DATE_PATTERN, report_date
from auditspark.operators.cases import latest_per_case, with_case
from auditspark.operators.lookups import join_rules, join_statuses

ALL_ACTIONS_COLUMNS = [
    "schema", "tablename", "company", "ccs_id", "ccs_key", "ccs_ccm_code", "ccs_ccm_name",
    "ccm_monitoring_name", "ccs_usr_login", "ccs_usr_name", "ccs_date", "ccs_status",
    "csa_status", "ccs_comment", "ccs_file",
]

LAST_STATUS_COLUMNS = ALL_ACTIONS_COLUMNS[:-1] + ["current_rank", "myhash"]


def _labelled(actions: DataFrame, rules: DataFrame, statuses: DataFrame, pattern: str) -> DataFrame:
    return (
        join_statuses(join_rules(actions, rules), statuses)
        .withColumn("ccs_key", F.concat(F.col("ccs_key"), F.lit(" :")))
        .withColumn("ccs_date", report_date("ccs_date", pattern))
    )


def report_all_actions(
    staged: DataFrame,
    rules: DataFrame,
    statuses: DataFrame,
    date_pattern: str = REPORT_DATE_PATTERN,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Every staged action with its rule monitoring name and status label.

    ``extra`` staged columns (such as ``database_name``) are appended.
    """
    return _labelled(staged, rules, statuses, date_pattern).select(*ALL_ACTIONS_COLUMNS, *extra)


def report_last_status(
    staged: DataFrame,
    rules: DataFrame,
    statuses: DataFrame,
    date_pattern: str = REPORT_DATE_PATTERN,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Each case's latest actions (all ties) with labels and the case fingerprint.

    The fingerprint hashes the raw table name, key and rule name; it omits
    the rule code, so different cases may share one.
    """
    latest = latest_per_case(with_case(staged)).withColumns(
        {
            "current_rank": F.lit(1),
            "myhash": case_fingerprint("tablename", "ccs_key", "ccs_ccm_name"),
        }
    )
    return _labelled(latest, rules, statuses, date_pattern).select(*LAST_STATUS_COLUMNS, *extra)
