"""Checks of amounts, copies, answers and practices against plain computations over the landed tables."""

import numpy as np
import pandas as pd
import pytest

from fieldscore.plans import queries as Q
from fieldscore.plans.profiles import FARMER, RETAILER
from fieldscore.sources import io
from fieldscore.sources.tables import drop_non_consent, load_submissions

COHORT = ["project", "phase_pl"]


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def consenting(spark, folder, form):
    return drop_non_consent(load_submissions(spark, folder, form)).toPandas()


def test_suspect_amounts(spark, folder):
    expected = []
    for p in (FARMER, RETAILER):
        df = consenting(spark, folder, p.form)
        for c in (y for m in p.measures for y in m.years):
            known = df[df[c].notna() & (df[c] != 0)]
            for cohort, group in known.groupby(COHORT, dropna=False):
                median = group[c].abs().median()
                wrong = group[c].abs() >= 100 * median
                for _, r in group[wrong].iterrows():
                    expected.append((p.form, r.submission_key, c, *cohort, r[c], median, group[c].mean(), group[c][~wrong].mean()))
    got = sorted(map(tuple, Q.suspect_amounts(spark, folder).collect()))
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_copied_interviews(spark, folder, monkeypatch):
    monkeypatch.setattr("fieldscore.operators.fieldwork.COMPARED_TOGETHER", 3)  # interviewers are split into blocks
    expected = []
    for form in ("farmer", "retailer"):
        df = consenting(spark, folder, form)
        about_the_visit = r"^(duration.*|location_(latitude|longitude|altitude|accuracy))$"
        answers = [c for c in df.columns if df[c].dtype == float and not pd.Series([c]).str.match(about_the_visit)[0]]
        for who, group in df.groupby([*COHORT, "enumerator"]):
            keys, values = group.submission_key.to_numpy(), group[answers].to_numpy(float)
            for k, v in zip(keys, values):
                same = ((values == v) | (np.isnan(values) & np.isnan(v))).sum(1)
                best = min(((-n, other) for n, other in zip(same, keys) if other != k), default=None)
                if best:
                    expected.append((form, k, *who, best[1], -best[0]))
    got = Q.copied_interviews(spark, folder).drop("share").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected


def test_answer_frequencies_add_up(spark, folder):
    got = Q.answer_frequencies(spark, folder).toPandas()
    labels = pd.concat([Q.yes_no_labels(spark, folder).toPandas(), Q.decode_labels(spark, folder).toPandas()])
    rows = pd.concat([consenting(spark, folder, f)[["submission_key", *COHORT, "ofp_current_fin"]].assign(form=f) for f in ("farmer", "retailer")])
    key = ["form", *COHORT, "variable", "code"]
    long = labels.merge(rows, on=["form", "submission_key"])
    counted = long.groupby([*key, "label"], dropna=False).size().rename("n").reset_index()
    plain = got[got.variable != "ofp_current_fin"]

    def shown(df):
        return sorted(map(str, df[[*key, "label", "n"]].astype(object).where(lambda x: x.notna(), None).itertuples(index=False, name=None)))

    assert shown(plain) == shown(counted)
    chosen = [(f, p, h, float(c)) for f, p, h, t in rows[["form", *COHORT, "ofp_current_fin"]].itertuples(index=False) for c in sorted(set((t or "").split()))]
    several = got[(got.variable == "ofp_current_fin") & got.code.notna()]
    assert several.n.sum() == len(set(enumerate(chosen)))
    assert ((got.share > 0) & (got.share <= 1) | got.code.isna()).all()


def test_practice_points_add_up_to_the_change_in_score(spark, folder):
    got = Q.practice_adoption(spark, folder).toPandas()
    for p in (FARMER, RETAILER):
        scores = getattr(Q, f"{p.form}_answer_scores")(spark, folder).toPandas().fillna(0.0).set_index("submission_key")
        points = sum(scores[x.sc] * c.weight * x.weight for c in p.card.categories for x in c.questions)
        rows = consenting(spark, folder, p.form).set_index("submission_key")[["project", "phase_pl", p.id_col]].assign(total=points)
        means = rows.dropna(subset=[p.id_col]).groupby(["project", p.id_col, "phase_pl"]).total.mean().unstack()
        means = means.reindex(columns=["Baseline", "Midline"]).dropna()
        change = (means.Midline - means.Baseline).groupby("project")
        own = got[got.form == p.form].groupby("project")
        assert own.points_change.sum().to_dict() == pytest.approx(change.mean().to_dict())
        assert own.n_respondents.max().to_dict() == change.size().to_dict()


def test_export_audit_names_what_is_wrong(spark, sf0001):
    schema = spark.read.parquet(f"{sf0001}/farmer_submissions.parquet").drop("exported_at").select("submission_key", "consent", "duration").schema
    files = [  # made-up export files
        ("good.csv", 'KEY,duration,consent\n"a",1.5,NA\n'),
        ("wrong.csv", 'duration,extra,KEY\r\n"two\nlines",1,a\r\n7,,b\r\n1e3,,c\r\nx,,d\r\n'),
        ("nameless.csv", "consent,duration\n1,\n"),
        ("empty.csv", ""),
    ]
    got = io.audit_exports(spark.createDataFrame(files, "file_name string, content string"), schema).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("wrong.csv", "consent", "absent", 4), ("wrong.csv", "extra", "new", 4), ("wrong.csv", "duration", "unreadable", 2),
        ("nameless.csv", "KEY", "absent", 1), *[("empty.csv", c, "absent", 0) for c in ("KEY", "consent", "duration")],
    ])
