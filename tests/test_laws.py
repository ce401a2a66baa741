"""Properties that hold whatever the data: cohorts are independent, partitioning is invisible."""

from pyspark.sql import functions as F

from fieldscore.operators import benchmarks as B
from fieldscore.plans import pipeline as P
from fieldscore.plans import queries as Q
from fieldscore.plans.profiles import FARMER
from fieldscore.sources.tables import load_submissions


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_cohorts_in_one_run_equal_each_cohort_alone(spark, sf001):
    rows = load_submissions(spark, sf001, "farmer")
    stats = P.category_stats(FARMER)
    together = B.score_stats(P.scored(rows, FARMER), FARMER.cohort, stats)
    cohorts = [tuple(r) for r in together.select(*FARMER.cohort).limit(4).collect()]
    for project, phase in cohorts:
        alone_rows = rows.filter((F.col("project") == project) & (F.col("phase_pl") == phase))
        alone = B.score_stats(P.scored(alone_rows, FARMER), FARMER.cohort, stats)
        one = together.filter((F.col("project") == project) & (F.col("phase_pl") == phase))
        assert _sorted(alone) == _sorted(one)


def test_partitioning_does_not_change_results(spark, sf001):
    rows = load_submissions(spark, sf001, "farmer")
    stats = P.category_stats(FARMER)
    a = B.score_stats(P.scored(rows.repartition(1), FARMER), FARMER.cohort, stats)
    b = B.score_stats(P.scored(rows.repartition(23, "submission_key"), FARMER), FARMER.cohort, stats)
    assert _sorted(a) == _sorted(b)


def test_one_current_row_per_submission(spark, odd_dir):
    df = load_submissions(spark, odd_dir, "farmer")
    assert df.count() == df.select("submission_key").distinct().count()
    raw = spark.read.parquet(f"{odd_dir}/farmer_submissions.parquet")
    assert df.count() == raw.select("submission_key").distinct().count()


def test_latest_version_wins(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/farmer_submissions.parquet")
    latest = raw.groupBy("submission_key").agg(F.max("exported_at").alias("exported_at"))
    cur = load_submissions(spark, odd_dir, "farmer").select("submission_key", "exported_at")
    assert _sorted(cur) == _sorted(latest)


def test_decoding_keeps_row_count(spark, sf001):
    df = Q.decode_labels(spark, sf001)
    per_key = df.groupBy("form", "submission_key", "variable").count().filter("count > 1")
    assert per_key.count() == 0


def test_traffic_light_shares_sum_to_one(spark, sf001):
    df = Q.cohort_traffic_light_counts(spark, sf001)
    sums = df.groupBy("project", "phase_pl").agg(F.sum("share").alias("s")).filter(F.abs(F.col("s") - 1) > 1e-9)
    assert sums.count() == 0


def test_approx_top_quartile_rank_bound(spark, sf001):
    approx = Q.approx_score_top_quartile(spark, sf001)
    scores = Q.farmer_conditionality(spark, sf001).join(
        Q.consenting_submissions(spark, sf001).select("submission_key", "project", "phase_pl"), "submission_key"
    )
    joined = scores.join(approx, ["project", "phase_pl"])
    ranks = joined.groupBy("project", "phase_pl", "n", "total_sc_final_topq_approx").agg(
        F.sum(F.when(F.col("total_sc_final") < F.col("total_sc_final_topq_approx"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("total_sc_final") <= F.col("total_sc_final_topq_approx"), 1).otherwise(0)).alias("upto"),
    )
    # Some rank r in (below, upto] must satisfy |r - 0.75 n| <= 0.01 n + 1.
    bad = ranks.filter(
        (F.col("below") + 1 > 0.75 * F.col("n") + 0.01 * F.col("n") + 1)
        | (F.col("upto") < 0.75 * F.col("n") - 0.01 * F.col("n") - 1)
    )
    assert bad.count() == 0
