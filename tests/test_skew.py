"""Results stay exact when one case holds a third of all actions.

The rows are made up for the test: a hot case whose actions spread over
hundreds of hour buckets with many equal timestamps, next to many small
cases, so that bucket stitching, ties at bucket edges and the semi-join on
(case, date) are all exercised. Expected values come from plain Python.
"""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from auditspark.operators.staging import STAGED_COLUMNS
from auditspark.plans import case_analytics as ca

TABLE = "[fy2022].[0042].[T_FI01_CCS]"


@pytest.fixture(scope="module")
def hot(spark):
    rnd = random.Random(11)
    start = dt.datetime(2022, 1, 1)
    rows = []
    next_id = 1
    # One hot case (key spelled two ways) with 3,000 actions over ~600 hours.
    for _ in range(3000):
        when = start + dt.timedelta(minutes=rnd.randrange(0, 600 * 60, 7))
        key = rnd.choice(["HOT", "hot  "])
        rows.append((next_id, key, when, rnd.randrange(1, 6)))
        next_id += 1
    # 2,000 small cases with 3 actions each.
    for c in range(2000):
        for _ in range(3):
            when = start + dt.timedelta(minutes=rnd.randrange(0, 2000, 30))
            rows.append((next_id, f"K{c}", when, rnd.randrange(1, 6)))
            next_id += 1
    data = [("0042", TABLE, "Acme", i, key, "D1", "Dup", "u1", "User", when, status, None, None)
            for i, key, when, status in rows]
    schema = ("schema string, tablename string, company string, ccs_id int, ccs_key string, ccs_ccm_code string, "
              "ccs_ccm_name string, ccs_usr_login string, ccs_usr_name string, ccs_date timestamp_ntz, "
              "ccs_status int, ccs_comment string, ccs_file string")
    df = spark.createDataFrame(data, schema).withColumn("database_name", F.lit("fy2022"))
    by_case = collections.defaultdict(list)
    for i, key, when, status in rows:
        by_case[key.lower().rstrip()].append((when, i, status))
    return df.select(*STAGED_COLUMNS, "database_name"), by_case


def test_rank_matches_python(hot):
    df, by_case = hot
    want = {}
    for actions in by_case.values():
        for when, i, _ in actions:
            want[i] = 1 + sum(1 for other, _, _ in actions if other > when)
    got = {r["ccs_id"]: r["rank"] for r in ca.case_rank(df).collect()}
    assert got == want


def test_transitions_match_python(hot):
    df, by_case = hot
    want = collections.Counter()
    for actions in by_case.values():
        ordered = sorted(actions)
        for (_, _, a), (_, _, b) in zip(ordered, ordered[1:]):
            want[(a, b)] += 1
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in ca.status_transitions(df).collect()}
    assert got == dict(want)


def test_latest_and_lifecycle_match_python(hot):
    df, by_case = hot
    latest = {r["ccs_id"] for r in ca.latest_per_key(df).collect()}
    want_latest = set()
    for actions in by_case.values():
        last = max(w for w, _, _ in actions)
        want_latest |= {i for w, i, _ in actions if w == last}
    assert latest == want_latest
    life = {r["case_key"]: r for r in ca.case_lifecycle(df).collect()}
    hot_case = by_case["hot"]
    last = max(w for w, _, _ in hot_case)
    assert life["hot"]["actions"] == 3000
    assert life["hot"]["latest_status"] == max(s for w, _, s in hot_case if w == last)
