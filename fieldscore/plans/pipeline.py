"""The survey jobs as chains of DataFrame transformations.

``scored`` and ``with_metrics`` are the shared per-respondent stages;
``report`` assembles the wide labelled report of a profile. Every cohort of
the input is processed in the same job: per-cohort statistics come from one
grouped aggregate that is broadcast back to the respondents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.functions.expr import decimal_text, rnd, title_case
from fieldscore.operators import benchmarks as B
from fieldscore.operators import clean as C
from fieldscore.operators import labels as L
from fieldscore.operators import metrics as M
from fieldscore.operators.scoring import score, score_bands
from fieldscore.plans.profiles import APP_NAMES, TRUCK_SIZES, Profile
from fieldscore.sources.io import stored
from fieldscore.sources.tables import drop_non_consent

LEDGER_FLAG_BOXES = {
    "farmer": ("pts_ledger_cash", "pts_ledger_sales", "pts_ledger_expense", "pts_ledger_asset", "pts_ledger_inv",
               "pts_ledger_bus_ledger", "pts_ledger_credit_ledger"),
    "retailer": ("pts_ledger_cash", "pts_ledger_sales", "pts_ledger_expense", "pts_ledger_asset", "pts_ledger_inv",
                 "pts_ledger_credit", "pts_ledger_payable"),
}
# Apps that count as digital tools in the report flag ('other' excluded).
FLAG_APPS = tuple(a for a in APP_NAMES if a != "app97")


def carried(df: DataFrame, steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``steps`` applied to ``df``, while the columns that they leave as they are travel in one struct.

    Spark copies a wide row column by column at each of many steps, but a struct in one piece.
    """
    def unchanged(out: DataFrame, source: DataFrame) -> list[str]:
        own = set(out.drop(*[source[c] for c in df.columns]).columns)
        return [c for c in df.columns if c in out.columns and c not in own]

    # Only what is unpacked again may be in the struct: of one used in part, Spark carries each column by itself.
    kept = unchanged(steps(df), df)
    out = steps(df.withColumn("_kept", F.struct(*kept)))
    return out.select(*[F.col("_kept")[c].alias(c) if c in kept else c for c in out.columns if c != "_kept"])


def scored(df: DataFrame, profile: Profile) -> DataFrame:
    """Consenting interviews with answer, weighted, category, total and capped scores."""
    return score(drop_non_consent(df), profile.card)


def loyalty_ratios(df: DataFrame, profile: Profile) -> DataFrame:
    if profile.form == "farmer":
        return M.network_loyalty_ratios(df, profile.heads)
    return M.customer_loyalty_ratios(df)


def with_metrics(df: DataFrame, profile: Profile, as_of_year: int) -> DataFrame:
    """Scores plus loyalty ratios, money trends, cash reserve and bank years.

    Scores come first: profit presence counts a zero figure, which the trend
    step then turns into 'no data'.
    """
    out = loyalty_ratios(scored(df, profile), profile)
    out = M.financial_trends(out, profile)
    return out.withColumns(
        {
            "monthscashreserve": M.cash_reserve_months(),
            "bankyear": M.years_since("ofp_bankacct_years", as_of_year),
        }
    )


def metric_specs(profile: Profile) -> list[tuple]:
    """(source, stem, mean digits, percentile digits, empty value) per benchmarked metric."""
    sales = profile.measures[0].per_head
    specs = [
        (sales, sales, profile.sales_per_head_avg_digits, profile.sales_per_head_topq_digits, 0.0),
        ("monthscashreserve", "monthscashreserve", 1, 0, 0.0 if profile.reserve_zero_when_empty else None),
    ]
    specs += [(src, stem, None, 1, None) for src, stem in profile.loyalty_benchmarks]
    return specs


def category_stats(profile: Profile) -> list[tuple[str, str]]:
    return [(c.name, c.stat) for c in profile.card.categories]


def cohort_benchmarks(df: DataFrame, profile: Profile) -> DataFrame:
    """Every per-cohort figure of the report: one grouped aggregate plus the exact
    metric percentiles. Both read ``df``, which should be stored."""
    aggs = [F.count(F.lit(1)).alias("n_respondents")]
    aggs += B.score_stat_aggs(category_stats(profile))
    aggs += B.metric_mean_aggs(metric_specs(profile))
    aggs.append(F.sum(profile.heads).alias("_cohort_heads"))
    aggs += B.trend_sum_aggs(profile.cohort_trend_measure)
    if profile.cohort_truck_label:
        aggs.append(B.any_agg(F.col("ofp_asset_truck") == 1, profile.cohort_truck_label))
    stats = df.groupBy(*profile.cohort).agg(*aggs)
    return B.attach(stats, B.metric_quantiles(df, profile.cohort, metric_specs(profile)), profile.cohort)


def report(raw: DataFrame, codebook: DataFrame, profile: Profile, as_of_year: int) -> DataFrame:
    """The wide labelled report: one row per consenting respondent of every cohort.

    ``raw`` holds the current version of each interview; ``codebook`` is the
    form's codebook in common column names. The report's rows lie together by cohort, ready to be published.
    """
    card = profile.card
    codebook = L.codebook_for(codebook, raw)
    C.select_metadata(raw, profile.metadata)
    # Cohort keys keep their exported spelling: they name the published partitions.
    display = [c for c in profile.title_case_cols if c not in profile.cohort]

    def derived(df: DataFrame) -> DataFrame:
        df = C.survey_dates(C.title_case_fields(df, display))
        df = C.answer_flags(with_metrics(df, profile, as_of_year), FLAG_APPS, LEDGER_FLAG_BOXES[profile.form])
        return M.land_and_shed_areas(df, profile)

    # Statistics, quantiles and the report itself read these rows, which are computed once.
    df = stored(carried(raw, derived), f"{profile.form}-report", profile.cohort)

    df = B.attach(df, cohort_benchmarks(df, profile), profile.cohort)
    sales = F.nullif(F.col("ofp_valuenearestyear"), F.lit(0.0))
    df = df.withColumn(
        "sales_avg", rnd(F.try_divide(sales, F.nullif(F.col("_cohort_heads"), F.lit(0.0))), 1)
    )
    df = df.withColumns(
        B.cohort_trend_columns(profile.cohort_trend_measure, "Insufficient sales financial data")
    ).drop("_sum_far_near", "_sum_far_mid", "_cohort_heads")
    df = score_bands(df, card.total, card.final)

    # Labels and display placeholders.
    df = M.headcount_flags(df, profile.staff_prefix)
    df = C.widen_integers(df)
    classes = L.variable_classes(codebook, profile.yes_lists)
    df = df.withColumns(L.yes_no_label_columns(df, classes, profile.dont_know_text))
    df = df.withColumn("pp_goal_label", L.yes_no_label(F.col("pp_goals")))
    decoded = L.decoded_variables(df, classes, profile.decode_skip)
    df = df.withColumns(L.decode_columns(df, decoded, L.collect_codebook(codebook)))
    df = C.fill_not_applicable(
        df, [v for v in decoded if v not in profile.decode_exempt_fill] + list(profile.not_applicable_fill)
    )
    df = C.fill_text(df, profile.text_fill_exempt)
    sales_head = profile.measures[0].per_head
    df = df.withColumns(
        {
            sales_head: F.coalesce(decimal_text(sales_head), F.lit("N/A")),
            "businessname_final": F.coalesce(F.col("businessname_final"), F.lit("Not available")),
            "monthscashreserve": F.coalesce(F.col("monthscashreserve"), F.lit(0.0)),
        }
    )
    # The export time and the cohort's size belong to the run, not to the respondent.
    return M.truck_labels(df, TRUCK_SIZES, profile.integer_truck_labels).drop("exported_at", "n_respondents")


def final_scores(df: DataFrame, profile: Profile) -> DataFrame:
    """The score export from scored rows: keys, five categories, capped total, name, id."""
    card = profile.card
    return df.select(
        "submission_key",
        *profile.cohort,
        *card.category_cols,
        card.final,
        title_case(F.col("primary_resp_name_final")).alias("primary_resp_name_final"),
        profile.id_col,
    )
