import pytest

from interviews import best_row, frame, submissions_schema
from fieldscore.operators.scoring import score_bands
from fieldscore.plans import pipeline as P
from fieldscore.plans.profiles import FARMER, RETAILER

# Worked cases: (form, changes, categories, total, final, colour).
CASES = [
    ("farmer", {}, (20, 20, 20, 20, 20), 100, 100, "Green"),
    ("retailer", {}, (20, 20, 20, 20, 20), 100, 100, "Green"),
    ("farmer", {"pts_bk": 0.0}, (20, 16, 20, 20, 20), 96, 66, "Yellow"),
    ("farmer", {"pts_bk": None}, (20, 16, 20, 20, 20), 96, 96, "Green"),
    ("farmer", {"ee_reg": 0.0}, (20, 20, 20, 17, 20), 97, 66, "Yellow"),
    ("farmer", {"rm_none": None}, (20, 20, 20, 14, 20), 94, 94, "Green"),
    ("farmer", {"ofp_current_fin": None}, (20, 20, 20, 20, 20), 100, 100, "Green"),
    ("farmer", {"cms_network": 0.0}, (5, 20, 20, 20, 20), 85, 85, "Green"),
    ("farmer", {"pp_goals": 0.0}, (20, 20, 15, 20, 20), 95, 95, "Green"),
    ("retailer", {"pp_goals": 0.0}, (20, 20, 5, 20, 20), 85, 85, "Green"),
    ("retailer", {"ofp_current_fin": "3 5"}, (20, 20, 20, 20, 19.7), 99.7, 99.7, "Green"),
]


@pytest.mark.parametrize("form,changes,cats,total,final,colour", CASES)
def test_worked_scorecards(spark, form, changes, cats, total, final, colour):
    profile = FARMER if form == "farmer" else RETAILER
    schema = submissions_schema(spark, form)
    df = score_bands(P.scored(frame(spark, schema, [best_row(schema, **changes)]), profile))
    r = df.collect()[0]
    assert tuple(r[c] for c in profile.card.category_cols) == tuple(float(c) for c in cats)
    assert (r["total_sc"], r["total_sc_final"], r["total_sc_categ"]) == (total, final, colour)


def test_every_scored_answer_null(spark):
    schema = submissions_schema(spark, "farmer")
    answers = {q.rule.source for q in FARMER.card.questions if hasattr(q.rule, "source")}
    boxes = {c for q in FARMER.card.questions if hasattr(q.rule, "boxes") for c, _ in q.rule.boxes}
    extra = {"cms_marketprod", "cms_sellinput", "cms_loyals", "cms_loyalp", "cms_network"}
    row = best_row(schema, **{c: None for c in answers | boxes | extra})
    r = score_bands(P.scored(frame(spark, schema, [row]), FARMER)).collect()[0]
    assert [r[c] for c in FARMER.card.category_cols] == [0.0, 0.0, 0.0, 0.0, 4.0]
    assert (r["total_sc"], r["total_sc_final"], r["total_sc_categ"]) == (4.0, 4.0, "Red")


def test_weights_sum_to_one():
    for profile in (FARMER, RETAILER):
        for cat in profile.card.categories:
            assert abs(sum(q.weight for q in cat.questions) - 1.0) < 1e-12, cat.name


def test_bands_on_the_edges(spark):
    df = spark.createDataFrame([(s, s) for s in (33.0, 33.2, 66.0, 66.5, 66.7)], "total_sc double, total_sc_final double")
    got = [(r["total_sc_categ"], r["total_sc_grouping"]) for r in score_bands(df).collect()]
    assert got == [
        ("Red", "Basic Performance"),
        ("Yellow", "Basic Performance"),
        ("Yellow", "Moderate Performance"),
        ("Green", "Moderate Performance"),
        ("Green", "Top Performance"),
    ]


def test_failed_gate_never_scores_above_66(spark, sf001):
    from fieldscore.plans import queries as Q

    df = Q.farmer_conditionality(spark, sf001)
    bad = df.filter((df.cc_bk.startswith("FAILS") | df.cc_reg.startswith("FAILS")) & (df.total_sc_final > 66))
    assert bad.count() == 0
    unanswered = df.filter((df.cc_bk == "0") & ~df.cc_reg.startswith("FAILS") & (df.total_sc_final != df.total_sc))
    assert unanswered.count() == 0
