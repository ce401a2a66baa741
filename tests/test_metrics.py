from pyspark.sql import functions as F

from fieldscore.operators import benchmarks as B
from fieldscore.operators import metrics as M
from fieldscore.plans.profiles import FARMER, RETAILER


def years_frame(spark, rows):
    cols = [c for m in FARMER.measures for c in m.years] + [m.refused for m in FARMER.measures] + ["cms_network"]
    data = []
    for near, mid, far in rows:
        r = {c: None for c in cols}
        r.update(ofp_valuenearestyear=near, ofp_valuemiddleyear=mid, ofp_valuefurthestyear=far, cms_network=10.0)
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, ", ".join(f"{c} double" for c in cols))


def test_trends_three_years(spark):
    r = M.financial_trends(years_frame(spark, [(150.0, 100.0, 80.0)]), FARMER).collect()[0]
    assert r["sales_data_years"] == 3
    assert (r["sales_trend_mid_near"], r["sales_trend_far_mid"], r["sales_trend_far_near"]) == (0.5, 0.25, 0.875)
    assert r["sales_trend_avg"] == 0.542 and r["sales_trend_desc"] == "Increase"
    assert r["sales_per_nfarmer"] == 15.0


def test_trends_zero_is_no_data(spark):
    r = M.financial_trends(years_frame(spark, [(90.0, 0.0, 100.0)]), FARMER).collect()[0]
    assert r["sales_data_years"] == 2 and r["ofp_valuemiddleyear"] is None
    assert r["sales_trend_far_near"] == -0.1 and r["sales_trend_avg"] == -0.1
    assert r["sales_trend_desc"] == "Decrease"


def test_trend_fallback_texts(spark):
    f = M.financial_trends(years_frame(spark, [(None, None, None)]), FARMER).collect()[0]
    assert f["sales_trend_desc"] == "Insufficient sales financial data"
    df = years_frame(spark, [(None, None, None)]).withColumn("cs_customer", F.lit(1.0))
    r = M.financial_trends(df, RETAILER).collect()[0]
    assert r["loss_trend_desc"] == "Insufficient financial data"


def test_area_conversion(spark):
    df = spark.createDataFrame([(2.0, 4.0)], "s double, u double")
    farmer = df.select(M.convert_area("s", "u", FARMER.area_factors)).collect()[0][0]
    retailer = df.select(M.convert_area("s", "u", RETAILER.area_factors)).collect()[0][0]
    assert farmer == 8094.0 and abs(retailer - 8093.72) < 1e-9
    other = spark.createDataFrame([(2.0, 97.0), (2.0, 9.0), (2.0, None)], "s double, u double")
    got = [r[0] for r in other.select(M.convert_area("s", "u", RETAILER.area_factors)).collect()]
    assert got == [None, 2.0, 2.0]


def test_repeat_group_sum(spark):
    df = spark.createDataFrame(
        [(2.0, 10.0, 20.0, None), (3.0, 10.0, 20.0, None), (None, 10.0, 20.0, None), (0.0, None, None, None),
         (9.0, 1.0, 1.0, 1.0)],
        "n double, shed_size_1 double, shed_size_2 double, shed_size_3 double",
    )
    got = [r[0] for r in df.select(M.sum_repeat_group("n", ["shed_size_1", "shed_size_2", "shed_size_3"])).collect()]
    assert got == [30.0, None, 0.0, 0.0, None]


def test_cohort_statistics_worked_case(spark):
    df = spark.createDataFrame([("a", v, v) for v in (1.0, 2.0, 3.0, 10.0)], "k string, s double, total_sc_final double")
    r = B.score_stats(df.withColumn("total_sc", F.col("s")), ["k"], [("s", "s")]).collect()[0]
    assert (r["s_avg"], r["s_min"], r["s_max"], r["s_median"], r["s_variance"], r["s_topq"]) == (
        4.0, 1.0, 10.0, 2.0, 17.0, 4.8)
    one = B.score_stats(df.limit(1).withColumn("total_sc", F.col("s")), ["k"], [("s", "s")]).collect()[0]
    assert one["s_variance"] == 0.0
    summary = B.score_summary(df, ["k"], ["s"]).collect()[0]
    assert summary["p75"] == 4.75 and summary["n"] == 4 and summary["mean"] == 4.0


def test_headcount_flags(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, None, None, None, None, None), (3.0, 1.0, 1.0, None, 0.0, 0.0, None)],
        "cms_empl_men double, cms_empl_women double, cms_empl_unpaid_men double, cms_empl_unpaid_women double, "
        "cms_manager_men double, cms_manager_women double, cms_manager double",
    )
    rows = M.headcount_flags(df, "cms").collect()
    assert rows[0]["cms_empl_condition"] == 1 and rows[0]["cms_empl_unpaid_condition"] == 1
    assert rows[0]["cms_manager_condition_label"] == "Not available"
    assert rows[1]["cms_empl_paid_men"] == 2.0 and rows[1]["cms_empl_paid_women"] == 1.0
    assert rows[1]["cms_empl_condition_label"] == ""


def test_exact_quantiles_match_spark_percentile_with_skew(spark):
    # A hot group holding most rows, a value repeated many times, and few bins.
    rows = [("hot", float(i % 37) / 10) for i in range(3000)] + [("hot", 5.5)] * 2000
    rows += [("cold", 1.0), ("cold", 2.0), ("cold", 3.0), ("cold", 10.0), ("one", 7.7), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.25, 0.5, 0.75]
    got = {r["k"]: (r["q0"], r["q1"], r["q2"]) for r in B.exact_quantiles(df, ["k"], "v", qs).collect()}
    want = df.groupBy("k").agg(*[F.percentile(F.rint(F.col("v") * 10), F.lit(q)).alias(f"q{i}")
                                 for i, q in enumerate(qs)])
    for r in want.collect():
        if r["q0"] is None:
            assert r["k"] not in got
            continue
        assert got[r["k"]] == (r["q0"], r["q1"], r["q2"]), r["k"]


def test_exact_quantiles_with_negative_and_large_values(spark):
    rows = [("g", float(v)) for v in (-250000.5, -3.2, -3.1, -0.1, 0.0, 0.0, 0.1, 7.5, 1e12, 2.5e13)]
    rows += [("h", -1.0)] * 5 + [("h", -102.4), ("h", -102.3)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.1, 0.5, 0.75, 0.9]
    got = {r["k"]: tuple(r[f"q{i}"] for i in range(4)) for r in B.exact_quantiles(df, ["k"], "v", qs).collect()}
    want = df.groupBy("k").agg(*[F.percentile(F.rint(F.col("v") * 10), F.lit(q)).alias(f"q{i}")
                                 for i, q in enumerate(qs)])
    for r in want.collect():
        assert got[r["k"]] == tuple(r[f"q{i}"] for i in range(4)), r["k"]
