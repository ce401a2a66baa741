"""Cohort benchmarks: one grouped aggregate per cohort, attached back to respondents.

Every statistic of a cohort is computed in a single ``groupBy(cohort).agg``,
so Spark runs one partial (map-side) aggregation and one small shuffle; a
cohort holding a third of all rows is pre-aggregated in every task before any
row moves. Exact percentiles use Spark's ``percentile`` aggregate, whose
buffer holds one count per distinct value: scores are rounded to 0.1 on a
0-100 scale, about a thousand entries per cohort however large it grows. Only
loyalty can exceed 100, where loyal counts exceed the network, and adds one
entry per distinct score above it.

Means of values rounded to a fixed number of decimals are summed as exact
integers (tenths, thousandths), so the result, and any half-way rounding of
it, cannot depend on how rows are split across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscore.functions.expr import null_double, rnd
from fieldscore.operators.scoring import Scorecard


def exact_mean(c: str | Column, digits: int = 1) -> Column:
    """Mean of values already rounded to ``digits`` decimals, summed as exact integers.

    The integer sum is a DECIMAL(38, 0), so it cannot overflow; null when no value.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    units = F.rint(c * F.lit(scale)).cast("decimal(38,0)")
    return F.try_divide(F.sum(units).cast("double"), F.count(c).cast("double") * F.lit(scale))


def exact_sum(c: str | Column, digits: int) -> Column:
    """Sum of values rounded to ``digits`` decimals, exact and order independent; null when none."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.sum(F.rint(c * F.lit(scale)).cast("decimal(38,0)")).cast("double") / F.lit(scale)


def scaled_percentile(c: str | Column, q: float, digits: int = 1) -> Column:
    """Exact percentile of values rounded to ``digits`` decimals, in units of 10^-digits.

    Over integer units the interpolation weights are multiples of 1/4 (for the
    quartiles), so the result is an exact binary fraction and a later
    half-to-even rounding cannot be moved by floating point error.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(F.rint(c * F.lit(float(10 ** digits))), F.lit(q))


def rounded_percentile(c: str | Column, q: float, out_digits: int, digits: int = 1) -> Column:
    """rnd(percentile, out_digits) of values rounded to ``digits`` decimals, rounded exactly."""
    p = scaled_percentile(c, q, digits)
    shift = digits - out_digits
    if shift == 0:
        return F.rint(p) / F.lit(float(10 ** out_digits)) + F.lit(0.0)
    return F.rint(p / F.lit(float(10 ** shift))) / F.lit(float(10 ** out_digits)) + F.lit(0.0)


def percentile_1dp(c: str | Column, q: float) -> Column:
    """Unrounded percentile of 1-dp values, computed over exact tenths."""
    return scaled_percentile(c, q, 1) / F.lit(10.0)


def attach(rows: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left", few: bool = True) -> DataFrame:
    """Put per-cohort results on every row of the cohort (null-safe keys).

    ``small`` is sent to every task, so that no row moves: dealt by cohort, all rows of a large one would meet in one task.
    With ``few`` False, for groups that multiply as rows do, Spark picks the kind of join.
    """
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(F.broadcast(renamed) if few else renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def score_stat_aggs(stats: Sequence[tuple[str, str]], total: str = "total_sc",
                    final: str = "total_sc_final") -> list[Column]:
    """Aggregates of ``score_stats``, to combine with others in one grouped pass.

    Written as SQL text (one call per aggregate). Scores are 1-dp values, so
    they are handled as exact integer tenths ``t``: means from exact sums,
    sample variance as (n sum(t^2) - sum(t)^2) / (n (n - 1)), percentiles over
    tenths, each then rounded half to even.
    """
    from fieldscore.operators.scoring import q, rnd_sql

    def tenths(c: str) -> str:
        return f"CAST(rint({q(c)} * 10.0D) AS DECIMAL(20, 0))"

    named = list(stats) + [(total, total)]
    aggs: list[Column] = []
    for src, name in named:
        t = tenths(src)
        n = f"count({q(src)})"
        mean = f"try_divide(CAST(sum({t}) AS DOUBLE), CAST({n} AS DOUBLE) * 10.0D)"
        var = (f"CASE WHEN {n} >= 2 THEN CAST(CAST({n} AS DECIMAL(20, 0)) * CAST(sum({t} * {t}) AS DECIMAL(20, 0))"
               f" - sum({t}) * sum({t}) AS DOUBLE) / (CAST({n} * ({n} - 1) AS DOUBLE) * 100.0D)"
               f" WHEN {n} = 1 THEN 0.0D END")
        median = f"percentile(rint({q(src)} * 10.0D), 0.5D)"
        aggs += [
            F.expr(rnd_sql(mean, 0)).alias(f"{name}_avg"),
            F.expr(rnd_sql(f"min({q(src)})", 0)).alias(f"{name}_min"),
            F.expr(rnd_sql(f"max({q(src)})", 0)).alias(f"{name}_max"),
            F.expr(f"(rint({median} / 10.0D) + 0.0D)").alias(f"{name}_median"),
            F.expr(rnd_sql(var, 0)).alias(f"{name}_variance"),
        ]
    for src, name in list(stats) + [(final, final)]:
        topq = f"percentile(rint({q(src)} * 10.0D), 0.75D)"
        aggs.append(F.expr(f"(rint({topq}) / 10.0D + 0.0D)").alias(f"{name}_topq"))
    return aggs


def score_stats(df: DataFrame, cohort: Sequence[str], stats: Sequence[tuple[str, str]],
                total: str = "total_sc", final: str = "total_sc_final",
                count_col: str = "n_respondents") -> DataFrame:
    """Cohort mean, min, max, median and sample variance (0 dp) of each score and the
    uncapped total; 75th percentile (1 dp) of each category and of the capped total.

    ``stats`` pairs a score column with its statistic prefix, e.g.
    ('rmee_categ_scw', 'rm_categ').
    """
    return df.groupBy(*cohort).agg(F.count(F.lit(1)).alias(count_col), *score_stat_aggs(stats, total, final))


def metric_mean_aggs(specs: Sequence[tuple]) -> list[Column]:
    """Cohort means of per-respondent metrics rounded to 1 dp (see ``metric_benchmarks``)."""
    aggs = []
    for src, stem, mean_digits, _q_digits, empty in specs:
        mean = exact_mean(src, 1)
        mean = rnd(mean, mean_digits) if mean_digits is not None else mean
        if empty is not None:
            mean = F.coalesce(mean, F.lit(float(empty)))
        aggs.append(mean.alias(f"{stem}_avg"))
    return aggs


def value_bin(units: Column, exact_below: int = 1024, per_doubling: int = 64) -> Column:
    """A bin number that never decreases as ``units`` (an integer-valued double) grows.

    Magnitudes below ``exact_below`` get a bin each; above, ``per_doubling``
    bins per doubling, so one bin spans at most about 1.1% of its values.
    Negative values mirror below zero.
    """
    m = F.abs(units)
    exact = F.lit(float(exact_below))
    b = F.when(m < exact, m).otherwise(
        exact + F.floor((F.log2(m) - F.lit(float(exact_below.bit_length() - 1))) * F.lit(float(per_doubling)))
    )
    return F.when(units < 0, -b - F.lit(1.0)).otherwise(b).cast("long")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], digits: int | None = 1) -> DataFrame:
    """Exact interpolated percentiles per group with memory bounded per task.

    Spark's ``percentile`` keeps one count per distinct value of a group in one
    buffer, which a group of billions of distinct money values cannot afford.
    Here values, in integer units of 10^-digits, fall into value-range bins
    (``value_bin``). Counting rows per (group, bin), with map-side combining,
    locates the bin and the rank within it of each needed order statistic;
    only the rows of those bins are then counted per distinct value (again
    combined map-side, so a value repeated a billion times is one row) to read
    the exact value. Interpolation follows Spark's ``percentile``: at position
    q (n - 1), between the values at its floor and ceiling ranks.

    Returns keys and ``q<i>`` columns in units; with ``digits`` None, values are taken as they are.
    """
    keys = list(keys)
    u = F.col(value) if digits is None else F.rint(F.col(value) * F.lit(float(10 ** digits)))
    base = df.select(*keys, u.alias("_u")).filter(F.col("_u").isNotNull()).withColumn("_bin", value_bin(F.col("_u")))
    per_bin = base.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bin = per_bin.withColumns(
        {"_before": F.sum("_c").over(w) - F.col("_c"), "_n": F.sum("_c").over(Window.partitionBy(*keys))}
    )
    wanted = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(
                per_bin.filter((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_c"))).select(
                    *keys, F.lit(i).alias("_q"), F.lit(side).alias("_side"), "_bin",
                    (rank - F.col("_before")).alias("_r"), pos.alias("_pos"),
                )
            )
    targets = wanted[0]
    for t in wanted[1:]:
        targets = targets.unionByName(t)
    hits = attach(base, targets, keys + ["_bin"], how="inner")
    counts = hits.groupBy(*keys, "_q", "_side", "_r", "_pos", "_u").agg(F.count(F.lit(1)).alias("_c"))
    w2 = Window.partitionBy(*keys, "_q", "_side").orderBy("_u").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    counts = counts.withColumn("_before", F.sum("_c").over(w2) - F.col("_c"))
    picked = counts.filter((F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("_c")))
    per_q = picked.groupBy(*keys, "_q").agg(
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_side") == "lo", F.col("_u"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_u"))).alias("_hi"),
    )
    lo_rank, hi_rank = F.floor("_pos"), F.ceil("_pos")
    value_at = F.when(hi_rank == lo_rank, F.col("_lo")).otherwise(
        (hi_rank - F.col("_pos")) * F.col("_lo") + (F.col("_pos") - lo_rank) * F.col("_hi")
    )
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, value_at)).alias(f"q{i}") for i in range(len(qs))]
    )


def round_units(units: Column, digits: int, out_digits: int) -> Column:
    """rnd of a value given in integer units of 10^-digits, rounded half to even exactly."""
    shift = digits - out_digits
    if shift == 0:
        return F.rint(units) / F.lit(float(10 ** out_digits)) + F.lit(0.0)
    return F.rint(units / F.lit(float(10 ** shift))) / F.lit(float(10 ** out_digits)) + F.lit(0.0)


def metric_inputs(df: DataFrame, cohort: Sequence[str], specs: Sequence[tuple]) -> DataFrame:
    """The cohort keys and metrics of every respondent, computed once.

    Cohort statistics read them several times; a reliable checkpoint of this
    narrow projection cuts the lineage and survives the loss of an executor.
    """
    from fieldscore.sources.io import shared_dir

    shared_dir(df.sparkSession)
    return df.select(*cohort, *[F.col(spec[0]).cast("double") for spec in specs]).checkpoint(eager=True)


def metric_quantiles(narrow: DataFrame, cohort: Sequence[str], specs: Sequence[tuple]) -> DataFrame:
    """Exact cohort 75th percentiles of every metric, one row per cohort.

    All metrics go through one ``exact_quantiles`` pass, keyed by (cohort,
    metric) over the metrics turned long.
    """
    cohort = list(cohort)
    srcs = [spec[0] for spec in specs]
    narrow = narrow.select(*cohort, *[F.col(s).cast("double").alias(s) for s in srcs])
    cohorts = narrow.select(*cohort).distinct()
    long = narrow.unpivot(cohort, srcs, "_metric", "_v")
    q = exact_quantiles(long, cohort + ["_metric"], "_v", [0.75])
    wide = q.groupBy(*cohort).agg(
        *[
            round_units(F.max(F.when(F.col("_metric") == src, F.col("q0"))), 1, q_digits).alias(f"{stem}_topq")
            for src, stem, _mean_digits, q_digits, _empty in specs
        ]
    )
    out = attach(cohorts, wide, cohort)
    return out.withColumns(
        {
            f"{stem}_topq": F.coalesce(F.col(f"{stem}_topq"), F.lit(float(empty)))
            for _src, stem, _mean_digits, _q, empty in specs
            if empty is not None
        }
    )


def metric_benchmarks(df: DataFrame, cohort: Sequence[str], specs: Sequence[tuple]) -> DataFrame:
    """Cohort mean and exact 75th percentile of per-respondent metrics rounded to 1 dp.

    Each spec is (source column, output stem, mean digits or None, percentile
    digits, empty value or None): with an empty value, a statistic that is
    null (every input null) takes it. Metric values are unbounded, so the
    percentile uses ``exact_quantiles`` rather than one per-cohort buffer.
    """
    narrow = metric_inputs(df, cohort, specs)
    quantiles = metric_quantiles(narrow, cohort, specs)
    means = narrow.groupBy(*cohort).agg(*metric_mean_aggs(specs))
    out = attach(means, quantiles, cohort)
    cols = [c for src, stem, *_ in specs for c in (f"{stem}_avg", f"{stem}_topq")]
    return out.select(*cohort, *cols)


def trend_sum_aggs(measure: str) -> list[Column]:
    """Cohort sums of the far_near and far_mid trends (0 when all null), exact at 3 dp."""
    return [
        F.coalesce(exact_sum(f"{measure}_trend_far_near", 3), F.lit(0.0)).alias("_sum_far_near"),
        F.coalesce(exact_sum(f"{measure}_trend_far_mid", 3), F.lit(0.0)).alias("_sum_far_mid"),
    ]


def cohort_trend_columns(measure: str, fallback: str) -> dict[str, Column]:
    """Per-row cohort trend from the attached sums and the row's own mid_near trend."""
    avg = rnd((F.col("_sum_far_near") + F.col("_sum_far_mid") + F.col(f"{measure}_trend_mid_near")) / F.lit(3.0), 3)
    desc = F.when(avg > 0, "Increase").when(avg == 0, "No Change").when(avg < 0, "Decrease").otherwise(F.lit(fallback))
    return {f"total_{measure}_trend_avg": avg, f"total_{measure}_trend_desc": desc}


def any_agg(predicate: Column, name: str) -> Column:
    """'Yes' if any row of the group satisfies ``predicate``, else 'No'."""
    return (
        F.when(F.coalesce(F.bool_or(F.coalesce(predicate, F.lit(False))), F.lit(False)), "Yes")
        .otherwise("No")
        .alias(name)
    )


def cohort_head_sums(df: DataFrame, cohort: Sequence[str], heads: str) -> DataFrame:
    return df.groupBy(*cohort).agg(F.sum(heads).alias("_cohort_heads"))


def sales_over_cohort_heads(df: DataFrame, cohort: Sequence[str], heads: str,
                            sales: str = "ofp_valuenearestyear") -> DataFrame:
    """Each row's nearest-year sales (0 as missing) over its cohort's summed head count, 1 dp."""
    sums = cohort_head_sums(df, cohort, heads)
    out = attach(df, sums, cohort)
    s = F.nullif(F.col(sales), F.lit(0.0))
    return out.withColumn(
        "sales_avg", rnd(F.try_divide(s, F.nullif(F.col("_cohort_heads"), F.lit(0.0))), 1)
    ).drop("_cohort_heads")


def cohort_trend(df: DataFrame, cohort: Sequence[str], measure: str, fallback: str) -> DataFrame:
    """(cohort sum of far_near + cohort sum of far_mid + the row's own mid_near) / 3, 3 dp.

    A cohort sum over nulls only is 0; a null own mid_near gives null, labelled
    with ``fallback``.
    """
    sums = df.groupBy(*cohort).agg(*trend_sum_aggs(measure))
    out = attach(df, sums, cohort)
    return out.withColumns(cohort_trend_columns(measure, fallback)).drop("_sum_far_near", "_sum_far_mid")


def cohort_any(df: DataFrame, cohort: Sequence[str], predicate: Column, name: str) -> DataFrame:
    """'Yes' if any row of the cohort satisfies ``predicate``, else 'No'."""
    return df.groupBy(*cohort).agg(any_agg(predicate, name))


DURATION_DIGITS = 6  # durations are summed as exact microseconds


def mean_duration(df: DataFrame, cohort: Sequence[str], duration: str = "duration") -> DataFrame:
    return df.groupBy(*cohort).agg(exact_mean(duration, DURATION_DIGITS).alias("duration_seconds_avg"))


def enumerator_duration(df: DataFrame, cohort: Sequence[str], enumerator: str = "enumerator",
                        duration: str = "duration") -> DataFrame:
    """Mean interview length per raw enumerator spelling; a missing enumerator forms no group."""
    return (
        df.filter(F.col(enumerator).isNotNull())
        .groupBy(*cohort, enumerator)
        .agg(
            F.count(F.lit(1)).alias("n_interviews"),
            exact_mean(duration, DURATION_DIGITS).alias("duration_seconds_avg"),
        )
    )


def score_summary(df: DataFrame, cohort: Sequence[str], scores: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per (cohort, score).

    One wide aggregate per cohort; only its small result is turned long.
    """
    aggs = []
    for i, s in enumerate(scores):
        aggs += [
            F.count(s).alias(f"_{i}_n"),
            exact_mean(s, 1).alias(f"_{i}_mean"),
            F.stddev_samp(s).alias(f"_{i}_std"),
            F.min(s).alias(f"_{i}_min"),
            percentile_1dp(s, 0.25).alias(f"_{i}_p25"),
            percentile_1dp(s, 0.5).alias(f"_{i}_p50"),
            percentile_1dp(s, 0.75).alias(f"_{i}_p75"),
            F.max(s).alias(f"_{i}_max"),
        ]
    wide = df.groupBy(*cohort).agg(*aggs)
    fields = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("score"), *[F.col(f"_{i}_{f}").alias(f) for f in fields])
            for i, s in enumerate(scores)
        ]
    )
    return wide.select(*cohort, F.inline(rows)).withColumn(
        "std", F.when(F.col("n") >= 2, F.col("std")).otherwise(null_double())
    )


def colour_counts(df: DataFrame, cohort: Sequence[str], colour: str = "total_sc_categ") -> DataFrame:
    """Respondents per (cohort, colour) and their share of the cohort.

    The per-colour counts are tiny (three rows per cohort), so the cohort total
    is a window over the aggregated table, not over respondents.
    """
    counts = df.groupBy(*cohort, colour).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*cohort)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def approx_top_quartile(df: DataFrame, cohort: Sequence[str], score: str = "total_sc_final",
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate 75th percentile per cohort, an observed value within about n / accuracy
    ranks of the exact one; memory per cohort is bounded by ``accuracy``, not by rows."""
    return df.groupBy(*cohort).agg(
        F.count(score).alias("n"),
        F.percentile_approx(score, 0.75, accuracy).alias(f"{score}_topq_approx"),
    )


def phase_progress(df: DataFrame, id_col: str, score: str = "total_sc_final", project: str = "project",
                   phase: str = "phase_pl", first: str = "Baseline", second: str = "Midline") -> DataFrame:
    """Change in a respondent's score from the first phase to the second, within a project."""
    is1, is2 = F.col(phase) == first, F.col(phase) == second
    return (
        df.filter(F.col(id_col).isNotNull() & (is1 | is2))
        .groupBy(project, id_col)
        .agg(
            F.count_if(is1).alias("n_baseline"),
            F.count_if(is2).alias("n_midline"),
            F.avg(F.when(is1, F.col(score))).alias("baseline_score"),
            F.avg(F.when(is2, F.col(score))).alias("midline_score"),
        )
        .filter((F.col("n_baseline") > 0) & (F.col("n_midline") > 0))
        .withColumn("change", F.col("midline_score") - F.col("baseline_score"))
    )


def practice_gaps(df: DataFrame, cohort: Sequence[str], card: Scorecard) -> DataFrame:
    """Points of the 100-point total that each cohort misses on average, per question.

    Needs the answer scores; a missing one counts as 0. Nothing is rounded, so a cohort's figures add up to
    100 minus its mean unrounded total.
    """
    aggs = [F.count(F.lit(1)).alias("n_respondents")]
    rows = []
    for c in card.categories:
        for x in c.questions:
            got = F.coalesce(F.col(x.sc), F.lit(0.0))
            aggs += [F.count_if(got == 0).alias(f"{x.stem}_zero"), F.avg(got).alias(f"{x.stem}_avg")]
            rows.append(F.struct(
                F.lit(x.stem).alias("question"),
                F.col(f"{x.stem}_zero").alias("n_zero"),
                F.col(f"{x.stem}_avg").alias("score_avg"),
                (F.lit(c.weight * x.weight) * (100.0 - F.col(f"{x.stem}_avg"))).alias("points_lost"),
            ))
    sums = df.groupBy(*cohort).agg(*aggs)
    return sums.select(*cohort, "n_respondents", F.explode(F.array(*rows)).alias("_q")).select(
        *cohort, "_q.question", "n_respondents", "_q.n_zero", "_q.score_avg", "_q.points_lost")


def practice_adoption(df: DataFrame, id_col: str, card: Scorecard, first: str = "Baseline", second: str = "Midline") -> DataFrame:
    """What became of each practice between two phases, per project and question.

    Needs the answer scores; a missing one counts as 0. Respondents count once, with the mean of several interviews of
    one phase, and only if both phases have one. Nothing is rounded, so the points add up to the change in total score.
    """
    questions = [(x, c.weight * x.weight) for c in card.categories for x in c.questions]
    phase, means = F.col("phase_pl"), []
    for x, _ in questions:
        got = F.coalesce(F.col(x.sc), F.lit(0.0))
        means += [F.avg(F.when(phase == p, got)).alias(f"{x.stem}_{k}") for k, p in enumerate((first, second))]
    both = (
        df.where(F.col(id_col).isNotNull() & phase.isin(first, second))
        .groupBy("project", id_col)
        .agg(F.count_distinct("phase_pl").alias("phases"), *means)
        .where("phases = 2")
    )
    aggs, rows = [F.count("*").alias("n_respondents")], []
    for x, points in questions:
        before, after = f"{x.stem}_0", f"{x.stem}_1"
        rise = F.col(after) - F.col(before)
        aggs += [F.count_if(rise > 1e-9).alias(f"{x.stem}_up"), F.count_if(rise < -1e-9).alias(f"{x.stem}_down")]
        aggs += [F.avg(before).alias(before), F.avg(after).alias(after)]
        rows.append(F.struct(
            F.lit(x.stem).alias("question"), "n_respondents", F.col(f"{x.stem}_up").alias("n_improved"),
            F.col(f"{x.stem}_down").alias("n_worsened"), F.col(before).alias("baseline_avg"), F.col(after).alias("midline_avg"),
            (F.lit(points) * (F.col(after) - F.col(before))).alias("points_change"),
        ))
    return both.groupBy("project").agg(*aggs).select("project", F.inline(F.array(*rows)))


def column_gaps(df: DataFrame) -> DataFrame:
    """Each column of a table with the table's row count and the column's number of nulls."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("filled")) for c in df.columns])
    return counts.select("_rows", F.explode(cells).alias("_c")).select(
        F.col("_c.name").alias("column_name"),
        F.col("_rows").alias("n_rows"),
        (F.col("_rows") - F.col("_c.filled")).alias("n_null"),
    )
