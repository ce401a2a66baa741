"""Cohort benchmarks that are kept up to date, not recomputed, while exports land.

For each cohort and measure the number of interviews per value is held. A new interview adds one to the counts of its
values; a corrected, moved or withdrawn one first takes back what its last version had added. Counts and sums are whole
numbers, so means and percentiles equal those of a computation over all interviews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscore.plans import pipeline as P
from fieldscore.plans.profiles import Profile
from fieldscore.sources.releases import Releases
from fieldscore.sources.tables import SUBMISSION_KEY, VERSION_COL, current_rows, nan_as_null, not_refused
from fieldscore.streaming.refresh import distinct_keys

VALUES, COUNTS, BENCHMARKS = "processed/measures", "processed/measure_counts", "processed/cohort_benchmarks"


def measures(profile: Profile) -> list[str]:
    """Scores and business figures that are compared within a cohort; all have one decimal."""
    figures = [profile.measures[0].per_head, "monthscashreserve", *dict.fromkeys(src for src, _ in profile.loyalty_benchmarks)]
    return [*profile.card.category_cols, profile.card.final, *figures]


def measured(rows: DataFrame, profile: Profile, as_of_year: int) -> DataFrame:
    """The measures of each version; ``counts`` tells whether it consents, for one that doesn't still replaces others."""
    asked = nan_as_null(rows).withColumns({"counts": not_refused(), "consent": F.lit(1.0)})
    found = P.with_metrics(asked, profile, as_of_year)
    return found.select(SUBMISSION_KEY, VERSION_COL, *profile.cohort, "counts", *(F.col(m).cast("double") for m in measures(profile)))


def per_value(rows: DataFrame, cohort: list[str], names: list[str], sign: int) -> DataFrame:
    """``sign`` for each value of each consenting interview, summed; missing values are counted as null."""
    long = rows.where("counts").unpivot(cohort, names, "measure", "value")
    return long.groupBy(*cohort, "measure", "value").agg((F.count("*") * sign).alias("n"))


def benchmarks(counts: DataFrame, cohort: list[str]) -> DataFrame:
    """Number, mean, median and 75th percentile of each measure from its counts per value.

    A percentile lies at position q (n - 1) of the sorted values, interpolated linearly.
    """
    group = [*cohort, "measure"]
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.withColumns({
        "total": F.sum(known).over(Window.partitionBy(*group)),
        "upto": F.sum(known).over(Window.partitionBy(*group).orderBy("value")),
    })

    def percentile(q: float):
        place = (F.first("total") - 1) * q
        at = [F.min(F.when(F.col("upto") > side((F.col("total") - 1) * q), F.col("value"))) for side in (F.floor, F.ceil)]
        return at[0] + (at[1] - at[0]) * (place - F.floor(place))

    tenths = F.rint(F.col("value") * 10).cast("decimal(20,0)") * F.col("n").cast("decimal(17,0)")
    return ranked.groupBy(*group).agg(
        F.first("total").alias("n"),
        F.try_divide(F.sum(tenths).cast("double"), F.first("total") * 10.0).alias("mean"),
        percentile(0.5).alias("median"),
        percentile(0.75).alias("topq"),
    )


def take_in_measures(releases: Releases, batch: DataFrame, profile: Profile, run_date: dt.date, as_of_year: int) -> None:
    """Bring the benchmarks of the cohorts that a batch touches up to date. A replayed batch changes nothing."""
    cohort, names = releases.cohort, measures(profile)
    new, held = measured(current_rows(batch), profile, as_of_year).persist(), releases.read(VALUES)
    try:
        old = new.limit(0) if held is None else held.join(new.select(SUBMISSION_KEY), SUBMISSION_KEY, "left_semi")
        known = old.select(SUBMISSION_KEY, F.col(VERSION_COL).alias("known"))
        newer = new.join(known, SUBMISSION_KEY, "left").where(f"known is null or {VERSION_COL} > known").drop("known")
        replaced = old.join(newer.select(SUBMISSION_KEY), SUBMISSION_KEY, "left_semi")
        touched = distinct_keys(newer.select(*cohort).union(replaced.select(*cohort)), cohort)
        if not touched:
            return
        values, changes = newer, per_value(newer, cohort, names, 1)
        if held is not None:
            others = releases.read(VALUES, cohorts=touched).join(newer.select(SUBMISSION_KEY), SUBMISSION_KEY, "left_anti")
            values = others.unionByName(newer)
            changes = changes.union(per_value(replaced, cohort, names, -1)).union(releases.read(COUNTS, cohorts=touched))
        counts = changes.groupBy(*cohort, "measure", "value").agg(F.sum("n").alias("n")).where("n > 0")
        releases.publish(
            (COUNTS, counts), lambda kept: {VALUES: values, BENCHMARKS: benchmarks(kept, cohort)}, touched, run_date
        )
    finally:
        new.unpersist()
