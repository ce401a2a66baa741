"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``farmer_submissions``, ``retailer_submissions``, ``farmer_codebook``,
``retailer_codebook``) and returns a DataFrame. Jobs that publish results
write them under the session's output root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.functions.expr import hms, rnd
from fieldscore.operators import benchmarks as B
from fieldscore.operators import fieldwork as FW
from fieldscore.operators import labels as L
from fieldscore.operators import metrics as M
from fieldscore.operators.scoring import apply_skip_logic, score_bands
from fieldscore.plans import pipeline as P
from fieldscore.plans.backfill import backfill
from fieldscore.plans.profiles import FARMER, FARMER_BY_CLIENT, RETAILER, TRUCK_SIZES, Profile
from fieldscore.sources import io
from fieldscore.sources.tables import current_rows, drop_non_consent, load_submissions, nan_as_null, read_table, table_path
from fieldscore.streaming.benchmarks import BENCHMARKS, take_in_measures

AS_OF_YEAR = 2024
KEYS = ["submission_key", "project", "phase_pl"]
FORMS = (FARMER, RETAILER)


def _rows(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    return load_submissions(spark, root, profile.form)


def _consenting(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    return drop_non_consent(_rows(spark, root, profile))


def _scored(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    return P.scored(_rows(spark, root, profile), profile)


def _metrics(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    return P.with_metrics(_rows(spark, root, profile), profile, AS_OF_YEAR)


def _versions(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    """Every exported version of every interview, repeated rows included."""
    return nan_as_null(read_table(spark, root, f"{profile.form}_submissions"))


def _codebook(spark: SparkSession, root: str, form: str) -> DataFrame:
    return L.normalise_codebook(read_table(spark, root, f"{form}_codebook"), form)


def _both(per_form) -> DataFrame:
    """Union of a per-form result over both forms, tagged with ``form``."""
    out = None
    for p in FORMS:
        part = per_form(p).select(F.lit(p.form).alias("form"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- raw exports
def read_farmer_exports(spark: SparkSession, root: str) -> DataFrame:
    """Farmer interviews from the raw export files, the latest exported version of each."""
    schema = read_table(spark, root, "farmer_submissions").schema
    files = read_table(spark, root, "farmer_exports").select("exported_at", "content")
    return current_rows(nan_as_null(io.parse_exports(files, schema)))


def export_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Columns that raw export files lack or have besides, and number columns with text that is no number."""
    schema = read_table(spark, root, "farmer_submissions").drop("exported_at").schema
    return io.audit_exports(read_table(spark, root, "farmer_exports"), schema)


# ---------------------------------------------------------------- filters and cleaning
def consenting_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Current interviews that did not refuse consent (missing consent kept)."""
    return _consenting(spark, root, FARMER).select("submission_key", "project", "phase_pl", "mfid_key", "consent")


def retailer_skip_logic(spark: SparkSession, root: str) -> DataFrame:
    df = apply_skip_logic(_consenting(spark, root, RETAILER), RETAILER.card.skip_rules)
    return df.select("submission_key", "pp_goals", "pp_ap", "pp_written", "pp_ap_budget")


# ---------------------------------------------------------------- scores
def _answer_scores(spark, root, profile):
    return _scored(spark, root, profile).select("submission_key", *[q.sc for q in profile.card.questions])


def _weighted_scores(spark, root, profile):
    return _scored(spark, root, profile).select("submission_key", *[q.scw for q in profile.card.questions])


def _category_scores(spark, root, profile):
    return _scored(spark, root, profile).select("submission_key", *profile.card.category_cols, "total_sc")


def _conditionality(spark, root, profile):
    return _scored(spark, root, profile).select(
        "submission_key", "total_sc", *[g.name for g in profile.card.gates], "total_sc_final"
    )


def _final_scores(spark, root, profile):
    return P.final_scores(_scored(spark, root, profile), profile).select(
        "submission_key", "project", "phase_pl", *profile.card.category_cols, "total_sc_final",
        "primary_resp_name_final", profile.id_col,
    )


def farmer_answer_scores(spark: SparkSession, root: str) -> DataFrame:
    return _answer_scores(spark, root, FARMER)


def retailer_answer_scores(spark: SparkSession, root: str) -> DataFrame:
    return _answer_scores(spark, root, RETAILER)


def farmer_weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    return _weighted_scores(spark, root, FARMER)


def farmer_category_scores(spark: SparkSession, root: str) -> DataFrame:
    return _category_scores(spark, root, FARMER)


def retailer_category_scores(spark: SparkSession, root: str) -> DataFrame:
    return _category_scores(spark, root, RETAILER)


def farmer_conditionality(spark: SparkSession, root: str) -> DataFrame:
    return _conditionality(spark, root, FARMER)


def retailer_conditionality(spark: SparkSession, root: str) -> DataFrame:
    return _conditionality(spark, root, RETAILER)


def _published_final_scores(spark, root, profile):
    """Publish the score export as latest and dated snapshots, return what was written."""
    df = _final_scores(spark, root, profile)
    out = io.new_run_dir(spark, f"{profile.form}_final_scores")
    latest, _ = io.publish_snapshot(df, out, "final_scores", ["project", "phase_pl"], io.run_date_today())
    io.announce(df, f"{profile.form}_final_scores", latest)
    return io.read_partitioned(spark, latest, df)


def farmer_final_scores(spark: SparkSession, root: str) -> DataFrame:
    return _published_final_scores(spark, root, FARMER)


def retailer_final_scores(spark: SparkSession, root: str) -> DataFrame:
    return _published_final_scores(spark, root, RETAILER)


def score_bands_both(spark: SparkSession, root: str) -> DataFrame:
    """All banding schemes for both forms."""
    cols = ["submission_key", "total_sc", "total_sc_final", "bd_ALP_scorce", "bd_project_top_scorce",
            "total_sc_categ", "total_sc_desc", "total_sc_grouping"]
    return _both(lambda p: score_bands(_scored(spark, root, p)).select(*cols))


# ---------------------------------------------------------------- cohort statistics
def _score_stats(spark, root, profile):
    return B.score_stats(_scored(spark, root, profile), profile.cohort, P.category_stats(profile))


def farmer_cohort_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return _score_stats(spark, root, FARMER)


def retailer_cohort_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return _score_stats(spark, root, RETAILER)


def farmer_client_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return _score_stats(spark, root, FARMER_BY_CLIENT)


def _metric_benchmarks(spark, root, profile):
    return B.metric_benchmarks(_metrics(spark, root, profile), profile.cohort, P.metric_specs(profile))


def farmer_metric_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return _metric_benchmarks(spark, root, FARMER)


def retailer_metric_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return _metric_benchmarks(spark, root, RETAILER)


def sales_over_cohort_heads(spark: SparkSession, root: str) -> DataFrame:
    return _both(
        lambda p: B.sales_over_cohort_heads(_consenting(spark, root, p), p.cohort, p.heads).select(
            "submission_key", "sales_avg"
        )
    )


def cohort_trend_totals(spark: SparkSession, root: str) -> DataFrame:
    def per_form(p: Profile) -> DataFrame:
        m = p.cohort_trend_measure
        df = M.financial_trends(_consenting(spark, root, p), p)
        df = B.cohort_trend(df, p.cohort, m, "Insufficient sales financial data")
        return df.select(
            "submission_key",
            F.lit(m).alias("measure"),
            F.col(f"total_{m}_trend_avg").alias("total_trend_avg"),
            F.col(f"total_{m}_trend_desc").alias("total_trend_desc"),
        )

    return _both(per_form)


def cohort_truck_presence(spark: SparkSession, root: str) -> DataFrame:
    def per_form(p: Profile) -> DataFrame:
        key = "client_pl" if p.form == "farmer" else "project"
        df = B.cohort_any(_consenting(spark, root, p), [key, "phase_pl"], F.col("ofp_asset_truck") == 1,
                          "truck_label")
        return df.select(F.col(key).alias("cohort"), "phase_pl", "truck_label")

    return _both(per_form)


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    scores = list(FARMER.card.category_cols) + ["total_sc_final"]
    return B.score_summary(_scored(spark, root, FARMER), FARMER.cohort, scores)


def retailer_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Describe the published retailer scores per cohort, as ``score_summary`` does for farmers."""
    scores = list(RETAILER.card.category_cols) + ["total_sc_final"]
    return B.score_summary(_scored(spark, root, RETAILER), RETAILER.cohort, scores)


def approx_score_top_quartile(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_top_quartile(_scored(spark, root, FARMER), FARMER.cohort)


def _traffic_light_counts(spark, root, profile):
    df = score_bands(_scored(spark, root, profile))
    return B.colour_counts(df, profile.cohort).select("project", "phase_pl", "total_sc_categ", "n", "share")


def cohort_traffic_light_counts(spark: SparkSession, root: str) -> DataFrame:
    return _traffic_light_counts(spark, root, FARMER)


def retailer_traffic_light_counts(spark: SparkSession, root: str) -> DataFrame:
    return _traffic_light_counts(spark, root, RETAILER)


def _score_vs_cohort(spark, root, profile):
    df = score_bands(_scored(spark, root, profile))
    stats = df.groupBy(*profile.cohort).agg(
        rnd(B.exact_mean("total_sc", 1), 0).alias("total_sc_avg"),
        B.rounded_percentile("total_sc_final", 0.75, 1).alias("total_sc_final_topq"),
    )
    return B.attach(df, stats, profile.cohort).select(
        "submission_key", "project", "phase_pl", "total_sc_final", "total_sc_categ", "total_sc_avg",
        "total_sc_final_topq",
    )


def farmer_score_vs_cohort(spark: SparkSession, root: str) -> DataFrame:
    return _score_vs_cohort(spark, root, FARMER)


def retailer_score_vs_cohort(spark: SparkSession, root: str) -> DataFrame:
    return _score_vs_cohort(spark, root, RETAILER)


def _phase_progress(spark, root, profile):
    return B.phase_progress(_final_scores(spark, root, profile), profile.id_col)


def respondent_phase_progress(spark: SparkSession, root: str) -> DataFrame:
    return _phase_progress(spark, root, FARMER)


def retailer_phase_progress(spark: SparkSession, root: str) -> DataFrame:
    return _phase_progress(spark, root, RETAILER)


def project_form_score_overview(spark: SparkSession, root: str) -> DataFrame:
    """Farmer and retailer counts and mean capped scores per cohort, side by side."""
    parts = []
    for p in FORMS:
        parts.append(
            _final_scores(spark, root, p)
            .groupBy("project", "phase_pl")
            .agg(
                F.count(F.lit(1)).alias(f"n_{p.form}"),
                B.exact_mean("total_sc_final", 1).alias(f"{p.form}_score_avg"),
            )
        )
    joined = parts[0].join(parts[1], ["project", "phase_pl"], "full_outer")
    return joined.select(
        "project",
        "phase_pl",
        F.coalesce("n_farmer", F.lit(0)).alias("n_farmer"),
        F.coalesce("n_retailer", F.lit(0)).alias("n_retailer"),
        "farmer_score_avg",
        "retailer_score_avg",
        (F.col("farmer_score_avg") - F.col("retailer_score_avg")).alias("gap"),
    )


def practice_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Points each cohort loses per question, so that advisers know which practices to train."""
    return _both(lambda p: B.practice_gaps(_scored(spark, root, p), p.cohort, p.card))


def practice_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Practices that respondents took up or gave up between Baseline and Midline, and what that did to the score."""
    return _both(lambda p: B.practice_adoption(_scored(spark, root, p), p.id_col, p.card))


# ---------------------------------------------------------------- metrics
def farmer_loyalty_ratios(spark: SparkSession, root: str) -> DataFrame:
    df = M.network_loyalty_ratios(_consenting(spark, root, FARMER))
    return df.select(
        "submission_key", *[f"{w}_rtloyal_network_{k}" for k in ("inputs", "product") for w in ("total", "female", "male")]
    )


def retailer_loyalty_ratios(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_loyalty_ratios(_consenting(spark, root, RETAILER)).select(
        "submission_key", "loyal_customer_ratio", "loyal_female_customer_ratio", "loyal_male_customer_ratio"
    )


def _financial_trends(spark, root, profile):
    df = M.financial_trends(_consenting(spark, root, profile), profile)
    ms = profile.measures
    cols = [m.per_head for m in ms] + [f"{m.name}_data_years" for m in ms] + ["profit_avg", "loss_avg"]
    for m in ms:
        cols += [f"{m.name}_trend_{k}" for k in ("mid_near", "far_mid", "far_near", "avg", "desc")]
    return df.select("submission_key", *cols)


def farmer_financial_trends(spark: SparkSession, root: str) -> DataFrame:
    return _financial_trends(spark, root, FARMER)


def retailer_financial_trends(spark: SparkSession, root: str) -> DataFrame:
    return _financial_trends(spark, root, RETAILER)


def cash_reserve_and_bank_years(spark: SparkSession, root: str) -> DataFrame:
    return _both(
        lambda p: _consenting(spark, root, p).select(
            "submission_key",
            M.cash_reserve_months().alias("monthscashreserve"),
            M.years_since("ofp_bankacct_years", AS_OF_YEAR).alias("bankyear"),
        )
    )


def land_and_shed_areas(spark: SparkSession, root: str) -> DataFrame:
    cols = ["submission_key", "land_comm_size_converted", "land_ag_size_converted", "shed_size_total",
            "ofp_asset_shed_size_converted", "total_land_comm", "total_land_ag", "total_warehouses"]
    return _both(lambda p: M.land_and_shed_areas(_consenting(spark, root, p), p).select(*cols))


def _headcount_flags(spark, root, profile):
    x = profile.staff_prefix
    df = M.headcount_flags(_consenting(spark, root, profile), x)
    cols = [f"{x}_empl_paid_men", f"{x}_empl_paid_women"]
    cols += [f"{x}_{g}_condition" for g in M.STAFF_GROUPS] + [f"{x}_{g}_condition_label" for g in M.STAFF_GROUPS]
    return df.select("submission_key", *cols)


def farmer_headcount_flags(spark: SparkSession, root: str) -> DataFrame:
    return _headcount_flags(spark, root, FARMER)


def retailer_headcount_flags(spark: SparkSession, root: str) -> DataFrame:
    return _headcount_flags(spark, root, RETAILER)


def truck_labels(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"trucksize_{s}_label" for s in TRUCK_SIZES]
    return _both(
        lambda p: M.truck_labels(_consenting(spark, root, p), TRUCK_SIZES, p.integer_truck_labels).select(
            "submission_key", *cols
        )
    )


def farmer_client_truck_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per consenting farmer: whole-number truck counts by size as text, beside whether anyone in
    the farmer's client cohort (client and phase) owns a truck."""
    p = FARMER_BY_CLIENT
    df = M.truck_labels(_consenting(spark, root, p), TRUCK_SIZES, True)
    trucks = B.cohort_any(df, list(p.cohort), F.col("ofp_asset_truck") == 1, "total_truck_label")
    out = B.attach(df, trucks, list(p.cohort))
    return out.select("submission_key", *p.cohort, *[f"trucksize_{s}_label" for s in TRUCK_SIZES],
                      "total_truck_label")


# ---------------------------------------------------------------- codebooks and labels
def read_codebook(spark: SparkSession, root: str) -> DataFrame:
    return _both(lambda p: _codebook(spark, root, p.form))


def classify_codebook(spark: SparkSession, root: str) -> DataFrame:
    return _both(lambda p: L.classify_codebook(_codebook(spark, root, p.form), p.yes_lists))


def codebook_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return _both(lambda p: L.codebook_conflicts(_codebook(spark, root, p.form)))


def yes_no_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the answers after the form's skip rule."""
    def per_form(p: Profile) -> DataFrame:
        df = apply_skip_logic(_consenting(spark, root, p), p.card.skip_rules)
        classes = L.variable_classes(L.codebook_for(_codebook(spark, root, p.form), df), p.yes_lists)
        return L.yes_no_labels_long(df, "submission_key", classes, p.dont_know_text)

    return _both(per_form)


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    def per_form(p: Profile) -> DataFrame:
        df = _consenting(spark, root, p)
        book = L.codebook_for(_codebook(spark, root, p.form), df)
        variables = L.decoded_variables(df, L.variable_classes(book, p.yes_lists))
        return L.decode_long(df, "submission_key", variables, book)

    return _both(per_form)


def answer_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How many respondents of each cohort gave each answer to each coded question."""
    def per_form(p: Profile) -> DataFrame:
        df = apply_skip_logic(_consenting(spark, root, p), p.card.skip_rules)
        book = L.codebook_for(_codebook(spark, root, p.form), df)
        return L.answer_frequencies(df, p.cohort, L.variable_classes(book, p.yes_lists), p.dont_know_text, book, "ofp_current_fin")

    return _both(per_form)


def overlapping_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Interviews one enumerator held at the same time as others, a sign of invented or wrongly timed ones."""
    by = ["project", "phase_pl", "enumerator"]
    return _both(lambda p: FW.overlapping_interviews(_rows(spark, root, p), "submission_key", by))


def suspect_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly amounts that look typed with too many zeros, and how far they pull the cohort's average."""
    def per_form(p: Profile) -> DataFrame:
        amounts = [year for m in p.measures for year in m.years]
        return FW.suspect_amounts(_consenting(spark, root, p), "submission_key", p.cohort, amounts)

    return _both(per_form)


def copied_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Each interview's most similar one by the same enumerator; near-identical answers are a sign of copying."""
    about_the_visit = ("duration", "duration_min", "location_latitude", "location_longitude", "location_altitude", "location_accuracy")

    def per_form(p: Profile) -> DataFrame:
        df = _consenting(spark, root, p)
        answers = sorted(L.double_columns(df) - set(about_the_visit))
        return FW.copied_interviews(df, "submission_key", ["project", "phase_pl", "enumerator"], answers)

    return _both(per_form)


def cohort_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Cohort names that differ only in case or white space, beside the spelling they were probably meant to have."""
    cohort = ["project", "phase_pl"]
    sizes = [f"n_{p.form}" for p in FORMS]
    both = _both(lambda p: _rows(spark, root, p).select(*cohort))
    counts = both.groupBy(*cohort).agg(*[F.count_if(F.col("form") == p.form).alias(f"n_{p.form}") for p in FORMS])
    return FW.cohort_spellings(counts, cohort, sizes)


def cohort_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    df = B.mean_duration(_rows(spark, root, FARMER), FARMER.cohort)
    return df.select(*FARMER.cohort, "duration_seconds_avg", hms("duration_seconds_avg").alias("duration_survey_avg"))


def enumerator_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    df = B.enumerator_duration(_rows(spark, root, FARMER), FARMER.cohort)
    return df.select(*FARMER.cohort, "enumerator", "n_interviews", "duration_seconds_avg",
                     hms("duration_seconds_avg").alias("duration_enum_avg"))


def retailer_cohort_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    df = B.mean_duration(_rows(spark, root, RETAILER), RETAILER.cohort)
    return df.select(*RETAILER.cohort, "duration_seconds_avg",
                     hms("duration_seconds_avg").alias("duration_survey_avg"))


def retailer_enumerator_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    df = B.enumerator_duration(_rows(spark, root, RETAILER), RETAILER.cohort)
    return df.select(*RETAILER.cohort, "enumerator", "n_interviews", "duration_seconds_avg",
                     hms("duration_seconds_avg").alias("duration_enum_avg"))


def write_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the farmer score export as CSV and read it back."""
    df = _final_scores(spark, root, FARMER)
    path = io.new_run_dir(spark, "farmer_final_scores_csv")
    io.write_csv(df, path)
    return io.read_back_csv(spark, path, df.schema)


# ---------------------------------------------------------------- whole jobs
def _report(spark, root, profile):
    book = _codebook(spark, root, profile.form)
    return P.report(_rows(spark, root, profile), book, profile, AS_OF_YEAR)


def _published_report(spark, root, profile, name):
    """Publish the report as latest and dated snapshots, return what was written."""
    df = _report(spark, root, profile)
    out = io.new_run_dir(spark, name)
    latest, _ = io.publish_snapshot(df, out, "report", profile.cohort, io.run_date_today(), together=True)
    io.announce(df, name, latest)
    return io.read_partitioned(spark, latest, df)


def farmer_report(spark: SparkSession, root: str) -> DataFrame:
    return _published_report(spark, root, FARMER, "farmer_report")


def farmer_client_report(spark: SparkSession, root: str) -> DataFrame:
    return _published_report(spark, root, FARMER_BY_CLIENT, "farmer_client_report")


def retailer_report(spark: SparkSession, root: str) -> DataFrame:
    return _published_report(spark, root, RETAILER, "retailer_report")


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the farmer and retailer reports with its number of nulls."""
    return _both(lambda p: B.column_gaps(_report(spark, root, p)))


def report_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """The farmer report's placeholder-filled columns: 'N/A' texts, 10000 codes,
    'Not available' names and zero reserves."""
    rep = _report(spark, root, FARMER)
    cols = ["submission_key", "sales_per_nfarmer", "businessname_final", "monthscashreserve",
            *FARMER.not_applicable_fill, "pts_ledger_update", "pts_inventory", "pts_bk_how",
            "pts_inventory_label", "pts_ledger_update_label", "enumerator", "open_notes"]
    return rep.select(*[c for c in cols if c in rep.columns])
