"""Corrections over time, practice gaps, report columns and interviewer checks, on rows made up for the tests."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from fieldscore.operators import fieldwork as FW
from fieldscore.plans import queries as Q
from fieldscore.plans.profiles import FARMER
from interviews import best_row, frame, submissions_schema

ZONE = "Asia/Ho_Chi_Minh"


def exported(spark):
    """Made-up exports: copies, a better score, a move to another cohort, a withdrawn consent, two on one day."""
    schema = submissions_schema(spark, "farmer")
    day = [dt.datetime(2023, 5, d, 3) for d in (1, 2, 3, 4)]
    rows = [
        best_row(schema, submission_key="a", exported_at=day[0], pp_goals=0.0),
        best_row(schema, submission_key="a", exported_at=day[0], pp_goals=0.0),
        best_row(schema, submission_key="a", exported_at=day[1]),
        best_row(schema, submission_key="b", exported_at=day[0]),
        best_row(schema, submission_key="b", exported_at=day[2], project="Other"),
        best_row(schema, submission_key="c", exported_at=day[1], pp_ap=0.0),
        best_row(schema, submission_key="c", exported_at=day[3], consent=0.0, pp_ap=None),
        best_row(schema, submission_key="d", exported_at=day[1], pts_bk=0.0),
        # Still the same date in the survey team's zone, and a date later in it.
        best_row(schema, submission_key="d", exported_at=day[1] + dt.timedelta(hours=1), pts_bk=None),
        best_row(schema, submission_key="d", exported_at=day[1] + dt.timedelta(hours=15), pts_bk=1.0),
    ]
    return frame(spark, schema, rows)


def test_practice_gaps_add_up_to_what_the_total_misses(spark, sf0001):
    lost = Q.practice_gaps(spark, sf0001).where("form = 'farmer'").groupBy("project", "phase_pl").agg(
        F.sum("points_lost").alias("lost"), F.count("*").alias("n"))
    exact = " + ".join(f"coalesce({x.scw}, 0) * {c.weight}D" for c in FARMER.card.categories for x in c.questions)
    totals = Q._scored(spark, sf0001, FARMER).groupBy("project", "phase_pl").agg(
        F.avg(F.expr(exact)).alias("total"))
    rows = lost.join(totals, ["project", "phase_pl"], "full").collect()
    assert rows and all(abs(r.lost + r.total - 100) < 1e-6 and r.n == len(FARMER.card.questions) for r in rows)


def test_report_columns_count_every_null(spark, sf0001):
    got = {r.column_name: r for r in Q.report_columns(spark, sf0001).where("form = 'retailer'").collect()}
    report = Q._report(spark, sf0001, Q.RETAILER)
    assert set(got) == set(report.columns)
    assert not {"exported_at", "n_respondents"} & set(got)
    rows = report.select("submission_key", "ofp_cash_amnt", "startdate").toPandas()
    assert {r.n_rows for r in got.values()} == {len(rows)}
    for c in rows.columns:
        assert got[c].n_null == int(pd.isna(rows[c]).sum())


def test_touching_interviews_do_not_overlap(spark):
    at = "May 1, 2023 {}:00:00 {}".format
    rows = [
        ("1", "x", at(9, "AM"), at(10, "AM")), ("2", "x", at(10, "AM"), at(11, "AM")),
        ("3", "x", at(10, "AM"), at(11, "AM")), ("4", "y", at(10, "AM"), at(11, "AM")),
        ("5", "z", "Apr 28, 2023 1:00:00 PM", "May 3, 2023 1:00:00 PM"), ("6", "z", at(1, "PM"), at(2, "PM")),
        ("7", "z", at(1, "PM"), at(1, "PM")), ("8", "z", "bad", at(2, "PM")), ("9", None, at(1, "PM"), at(2, "PM")),
        ("10", "z", "May 2, 2023 1:00:00 AM", "May 2, 2023 2:00:00 AM"),
    ]
    df = spark.createDataFrame(rows, "id string, who string, starttime string, endtime string")
    got = {r.id: r.n_overlaps for r in FW.overlapping_interviews(df, "id", ["who"]).collect()}
    assert got == {"2": 1, "3": 1, "5": 2, "6": 1, "10": 1}


def test_spellings_are_matched_across_white_space_and_case(spark):
    rows = [("Lúa  Vàng", "Baseline", 2, 0), ("lúa vàng ", "baseline", 1, 1), ("Lua Vang", "Baseline", 9, 9)]
    df = spark.createDataFrame(rows, "project string, phase_pl string, n_farmer long, n_retailer long")
    got = FW.cohort_spellings(df, ["project", "phase_pl"], ["n_farmer", "n_retailer"]).collect()
    assert len(got) == 2
    assert {(r.main_project, r.main_phase_pl) for r in got} == {("Lúa  Vàng", "Baseline")}
