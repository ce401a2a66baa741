"""Published results while exports land: corrections, moves, withdrawals, replays and past days, on made-up interviews."""

import datetime as dt

import pytest
from interviews import best_row, frame, submissions_schema

from fieldscore.operators.benchmarks import attach
from fieldscore.operators.labels import normalise_codebook
from fieldscore.plans.profiles import FARMER

DAY = dt.date(2024, 1, 1)
TABLES = [f"validate/farmer_{t}" for t in ("open_notes", "duration", "consent", "respondent_review")]
TABLES += ["raw/farmer_submissions", "processed/farmer_final_scores", "processed/farmer_report"]


@pytest.fixture(scope="module")
def schema(spark):
    return submissions_schema(spark, "farmer")


@pytest.fixture(scope="module")
def batches(spark, schema):
    """k1 moves from A to C, then A changes without it; k3 is all of D and withdraws consent; k5 is all of E and moves;
    in the end an old version of k1 arrives late, and a repeated row."""

    def interview(key, project, day, **changes):
        return best_row(schema, submission_key=key, project=project, exported_at=dt.datetime(2024, 1, day), **changes)

    rows = [
        [interview("k1", "A", 2), interview("k2", "A", 1, pp_goals=0.0), interview("k3", "D", 1), interview("k5", "E", 1)],
        [interview("k1", "C", 3), interview("k3", "D", 2, consent=0.0), interview("k5", "A", 2, pts_bk=0.0)],
        [interview("k4", "A", 3), interview("k1", "A", 1), interview("k5", "A", 2, pts_bk=0.0)],
    ]
    return [frame(spark, schema, r) for r in rows]


def content(table):
    return sorted(map(str, table.select(sorted(table.columns)).collect()))


def test_attach_joins_a_cohort_that_holds_most_rows(spark):
    rows = spark.range(5000).selectExpr("id", "case when id % 10 < 8 then 'hot' when id % 10 = 8 then 'b' end as project")
    found = attach(rows, rows.groupBy("project").count(), ["project"])
    assert {(r["project"], r["count"]) for r in found.collect()} == {("hot", 4000), ("b", 500), (None, 500)}
    assert found.count() == 5000
    # Dealt by cohort, four in five rows would meet in one task.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
