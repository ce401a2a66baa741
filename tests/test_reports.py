"""The wide reports: one row per consenting current submission, nothing multiplied or lost."""

import pytest
from pyspark.sql import functions as F

from fieldscore.plans import pipeline as P
from fieldscore.plans import queries as Q


@pytest.mark.parametrize("job,form", [("farmer_report", "farmer"), ("farmer_client_report", "farmer"),
                                      ("retailer_report", "retailer")])
def test_report_has_one_row_per_consenting_submission(spark, odd_dir, job, form):
    rep = getattr(Q, job)(spark, odd_dir)
    keys = Q._consenting(spark, odd_dir, Q.FARMER if form == "farmer" else Q.RETAILER).select("submission_key")
    assert rep.count() == keys.count() == rep.select("submission_key").distinct().count()
    assert rep.join(keys, "submission_key", "left_anti").count() == 0


def test_report_labels_and_placeholders(spark, odd_dir):
    rep = Q.farmer_report(spark, odd_dir)
    cols = set(rep.columns)
    for c in ("pts_inventory_label", "pts_ledger_update_label", "pts_bk_how_label", "pp_goals_label",
              "total_sc_categ", "total_sc_final_topq", "sales_avg", "total_sales_trend_avg", "trucksize_s_label"):
        assert c in cols, c
    # Codes without a label are 10000 after decoding; exempt land units keep their code.
    assert rep.filter(F.col("pts_inventory").isNull()).count() == 0
    assert rep.filter(F.col("sales_per_nfarmer").isNull()).count() == 0
    assert rep.filter(F.col("monthscashreserve").isNull()).count() == 0


def test_client_report_has_cohort_truck_label(spark, odd_dir):
    rep = Q.farmer_client_report(spark, odd_dir)
    assert set(r[0] for r in rep.select("total_truck_label").distinct().collect()) <= {"Yes", "No"}
    assert set(r[0] for r in rep.select("trucksize_s_label").distinct().collect() if r[0] != "N/A") <= {
        str(n) for n in range(0, 1000)}


def test_report_refuses_an_export_without_metadata(spark, odd_dir):
    raw = Q._rows(spark, odd_dir, Q.FARMER).drop("deviceid", "assessor_pl")
    book = Q._codebook(spark, odd_dir, "farmer")
    with pytest.raises(ValueError, match="deviceid"):
        P.report(raw, book, Q.FARMER, 2024)


def test_columns_that_steps_leave_alone_travel_in_one_struct(spark, capsys):
    def steps(df):
        df = df.withColumns({"b": F.col("b") * 2, "twice": F.expr("regexp_replace(a, 'x', 'y')")}).drop("e")
        return df.where("c > 0").withColumn("end", F.concat("twice", "twice", F.col("b").cast("string")))

    df = spark.createDataFrame([("x", 1, 1, None, 5), ("z", 2, 0, "d", 5), (None, 3, 2, "d", 5)], "a string, b int, c int, d string, e int")
    got, expected = P.carried(df, steps), steps(df)
    assert got.schema == expected.schema and sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    got.explain()
    assert "struct(a, a#" in capsys.readouterr().out
