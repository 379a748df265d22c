import math

import pytest

from auditspark.jobs import cases
from tests.duckdb_check import assert_same

EXACT = [
    ("case_rank", cases.CASE_RANK_SQL),
    ("latest_per_key", cases.LATEST_PER_KEY_SQL),
    ("case_lifecycle", cases.CASE_LIFECYCLE_SQL),
    ("status_transitions", cases.STATUS_TRANSITIONS_SQL),
    ("reviewer_monthly_workload", cases.REVIEWER_MONTHLY_WORKLOAD_SQL),
    ("latest_status_distribution", cases.LATEST_STATUS_DISTRIBUTION_SQL),
    ("review_turnaround_stats", cases.REVIEW_TURNAROUND_STATS_SQL),
    ("late_actions", cases.LATE_ACTIONS_SQL),
    ("yearly_case_counts", cases.YEARLY_CASE_COUNTS_SQL),
    ("case_key_collisions", cases.CASE_KEY_COLLISIONS_SQL),
    ("case_fingerprints", cases.CASE_FINGERPRINTS_SQL),
    ("fingerprint_collisions", cases.FINGERPRINT_COLLISIONS_SQL),
    ("approx_top_reviewers", cases.APPROX_TOP_REVIEWERS_SQL),
    ("open_case_aging", cases.OPEN_CASE_AGING_SQL),
    ("reviewer_concentration", cases.REVIEWER_CONCENTRATION_SQL),
    ("overdue_open_cases", cases.OVERDUE_OPEN_CASES_SQL),
    ("overdue_by_rule_sla", cases.OVERDUE_BY_RULE_SLA_SQL),
    ("last_status_changes", cases.LAST_STATUS_CHANGES_SQL),
    ("monthly_case_backlog", cases.MONTHLY_CASE_BACKLOG_SQL),
    ("audit_sample", cases.AUDIT_SAMPLE_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
def test_matches_duckdb(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(cases, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(cases, name)(spark, odd_dir), duck_odd, sql)


def test_distinct_case_estimates_within_bounds(spark, sf001, duck_sf001):
    exact = {(d, s): n for d, s, n in duck_sf001.execute(cases.DISTINCT_CASES_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in cases.approx_distinct_cases(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= allowed, (k, got[k], n)


def test_lag_quantiles_are_actual_durations_near_exact_rank(spark, sf001, duck_sf001):
    durations: dict = {}
    for code, hours in duck_sf001.execute(cases.CASE_DURATIONS_SQL).fetchall():
        durations.setdefault(code, []).append(hours)
    rows = cases.approx_review_lag_quantiles(spark, sf001).collect()
    assert {r["case_code"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["case_code"]])
        n = len(values)
        assert r["cases"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks, (r["case_code"], q, got)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= slack


def test_lower_quantile_equals_brute_force(spark):
    import random

    from auditspark.operators.quantiles import lower_quantile

    # Made-up values: a wide group, a group clustered inside one tiny range,
    # a group of one repeated value, a single-value group and NULLs.
    rnd = random.Random(7)
    rows = [("wide", rnd.uniform(0, 5000)) for _ in range(3000)]
    rows += [("tight", 100.0 + rnd.randrange(0, 50) * 1e-9) for _ in range(2000)]
    rows += [("same", 3.5)] * 500 + [("one", 42.0), ("wide", None), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = {r["g"]: r["quantile"] for r in lower_quantile(df, ["g"], "v", q, fanout=16, levels=2).collect()}
        want = {}
        for key in {k for k, _ in rows}:
            values = sorted(v for k, v in rows if k == key and v is not None)
            n = len(values)
            want[key] = next(v for i, v in enumerate(values) if i + 1 >= q * n)
        assert got == want, q
