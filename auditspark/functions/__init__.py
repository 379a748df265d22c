"""Column expressions shared by the reports."""

from auditspark.functions.hashing import case_fingerprint
from auditspark.functions.text import (
    GROUP_NAME_PAIRS,
    dashed_name,
    is_blank,
    norm,
    qualified_name,
    replace_all_ci,
    upper_key,
)
from auditspark.functions.timefmt import (
    DEFAULT_AS_OF,
    REPORT_DATE_PATTERN,
    days_before,
    hours_between,
    micros_between,
    months_before,
    report_date,
    ts_literal,
)

__all__ = [
    "DEFAULT_AS_OF",
    "GROUP_NAME_PAIRS",
    "REPORT_DATE_PATTERN",
    "case_fingerprint",
    "dashed_name",
    "days_before",
    "hours_between",
    "is_blank",
    "micros_between",
    "months_before",
    "norm",
    "qualified_name",
    "replace_all_ci",
    "report_date",
    "ts_literal",
    "upper_key",
]
