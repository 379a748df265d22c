import pytest

from auditspark.jobs import access
from tests.duckdb_check import assert_same

CASES = [
    ("user_directory_masked", access.USER_DIRECTORY_MASKED_SQL),
    ("normalize_company_labels", access.NORMALIZE_COMPANY_LABELS_SQL),
    ("profile_company_lists", access.PROFILE_COMPANY_LISTS_SQL),
    ("user_role_lists", access.USER_ROLE_LISTS_SQL),
    ("report_user_access", access.REPORT_USER_ACCESS_SQL),
    ("user_access_dedup", access.USER_ACCESS_DEDUP_SQL),
    ("users_missing_from_access", access.USERS_MISSING_FROM_ACCESS_SQL),
    ("dual_role_users", access.DUAL_ROLE_USERS_SQL),
    ("inactive_users_with_access", access.INACTIVE_USERS_WITH_ACCESS_SQL),
    ("reviewers_without_assignment", access.REVIEWERS_WITHOUT_ASSIGNMENT_SQL),
    ("unused_rule_assignments", access.UNUSED_RULE_ASSIGNMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(access, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(access, name)(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("name", ["masked_users", "report_user_access", "user_access_dedup"])
def test_password_column_is_never_read(spark, sf001, name):
    from auditspark.plans import access as plans
    from auditspark.sources.tables import Tables

    t = Tables(spark, sf001)
    if name == "masked_users":
        df = plans.masked_users(t.app_users)
    else:
        df = getattr(plans, name)(t.app_users, t.profiles, t.profile_companies, t.companies,
                                  t.user_assignments, t.ccm_rules)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "usr_login" in line]
    assert schemas and all("usr_pwd:" not in line for line in schemas)
    assert {r["usr_pwd"] for r in df.select("usr_pwd").distinct().collect()} == {"***"}


def test_label_rewrite_examples(spark):
    from auditspark.plans.access import normalize_company_labels

    # Made-up labels covering each spelling of the group name.
    rows = [("1", "KESTRELIA Corp France"), ("2", "Kestrélia España"), ("3", "kSt Belgique"), ("4", None),
            ("5", "Zelkel AB  ")]
    df = spark.createDataFrame(rows, "cpy_code string, cpy_label string")
    got = {r[0]: r[2] for r in normalize_company_labels(df).collect()}
    assert got == {"1": "KST Corp France", "2": "KST España", "3": "KST Belgique", "4": None,
                   "5": "Zelkel AB  "}
