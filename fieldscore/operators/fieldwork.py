"""Checks on how interviews were held and typed: overlaps, copies, wrong amounts, and cohort names in several spellings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscore.functions.expr import EXPORT_TIME_FORMAT
from fieldscore.operators.benchmarks import attach, exact_quantiles
from fieldscore.sources.io import stored


def export_time(c: str) -> Column:
    """Export time text as a point in time, read as UTC whatever the session's time zone; null if unreadable."""
    return F.try_to_timestamp(F.concat(F.col(c), F.lit(" +0000")), F.lit(f"{EXPORT_TIME_FORMAT} Z"))


def overlapping_interviews(df: DataFrame, key: str, interviewer: list[str]) -> DataFrame:
    """Interviews that overlap others of the same interviewer, with the number of those others.

    An interview overlaps all that start before it ends, except those that ended by its start. Both counts
    are running counts over the interviewer's starts and ends in time order, so no pairs are formed.
    Days are counted first and only the moments of one day are sorted together, which keeps an
    interviewer name with very many interviews from filling one task.
    """
    timed = df.select(key, *interviewer, export_time("starttime").alias("start_at"),
                      export_time("endtime").alias("end_at"))
    timed = timed.where("end_at > start_at").dropna(subset=interviewer)
    moments = timed.select("*", F.explode(F.array(
        F.struct(F.col("start_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("m")).select(key, *interviewer, "start_at", "end_at", "m.*")
    moments = moments.withColumn("_day", F.floor(F.unix_seconds("at") / 86400))

    days = Window.partitionBy(*interviewer).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        moments.groupBy(*interviewer, "_day").agg(F.sum("starts").alias("_s"), F.sum("ends").alias("_e"))
        .select(*interviewer, "_day", F.coalesce(F.sum("_s").over(days), F.lit(0)).alias("_starts_before"),
                F.coalesce(F.sum("_e").over(days), F.lit(0)).alias("_ends_before"))
    )
    # Of equal times, ends come first: an interview that starts as another ends does not overlap it.
    within = (Window.partitionBy(*interviewer, "_day").orderBy("at", "starts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (
        moments.withColumns({"_s": F.sum("starts").over(within), "_e": F.sum("ends").over(within)})
        .join(earlier, [*interviewer, "_day"])
        .withColumn("_part", F.when(F.col("ends") == 1, F.col("_starts_before") + F.col("_s"))
                    .otherwise(-F.col("_ends_before") - F.col("_e")))
    )
    return (
        counted.groupBy(key, *interviewer, "start_at", "end_at")
        .agg((F.sum("_part") - 1).alias("n_overlaps"))
        .where("n_overlaps > 0")
    )


def plain_spelling(c: str) -> Column:
    """A name with case ignored, runs of white space as one space and the ends trimmed."""
    return F.lower(F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " "))))


def cohort_spellings(counts: DataFrame, cohort: list[str], sizes: list[str]) -> DataFrame:
    """Cohorts whose names differ only in case or white space, each with the main spelling.

    ``counts`` has one row per exact cohort and its row counts in ``sizes``. The spelling with the most
    rows is the main one; ties go to the first in code point order.
    """
    alike = [f"_plain_{c}" for c in cohort]
    total = sum((F.col(s) for s in sizes[1:]), F.col(sizes[0]))
    df = counts.withColumns({p: plain_spelling(c) for p, c in zip(alike, cohort)})
    group = Window.partitionBy(*alike)
    df = df.withColumns({
        "_main": F.min(F.struct((-total).alias("_size"), *cohort)).over(group),
        "_spellings": F.count(F.lit(1)).over(group),
    })
    return df.where("_spellings > 1").select(
        *cohort, *sizes, *[F.col(f"_main.{c}").alias(f"main_{c}") for c in cohort])


def suspect_amounts(df: DataFrame, key: str, cohort: Sequence[str], amounts: Sequence[str], times: float = 100.0) -> DataFrame:
    """Amounts of at least ``times`` their cohort's median, which look typed with too many zeros.

    0 and null mean no data. Each comes with the cohort's mean of signed amounts, with and without the suspect ones.
    """
    group = [*cohort, "amount_column"]
    long = df.select(key, *cohort, *amounts).unpivot([key, *cohort], list(amounts), "amount_column", "amount")
    long = stored(long.where("amount != 0").withColumn("size", F.abs("amount")), "amounts")
    medians = exact_quantiles(long, group, "size", [0.5], digits=None).withColumnRenamed("q0", "cohort_median")
    marked = attach(long, medians, group).withColumn("suspect", F.col("size") >= F.col("cohort_median") * times)
    means = marked.groupBy(*group).agg(
        F.avg("amount").alias("cohort_avg"), F.avg(F.when(~F.col("suspect"), F.col("amount"))).alias("cohort_avg_without")
    )
    return attach(marked.where("suspect"), means, group).select(
        key, "amount_column", *cohort, "amount", "cohort_median", "cohort_avg", "cohort_avg_without"
    )


MISSING = -1e308  # stands for a missing answer, so that two of them agree
COMPARED_TOGETHER = 2000  # interviews on each side of one comparison


def copied_interviews(df: DataFrame, key: str, interviewer: Sequence[str], answers: Sequence[str]) -> DataFrame:
    """For each interview the one by the same interviewer that agrees with it on most of ``answers``.

    Two missing answers agree; of equally similar interviews the one with the smallest key counts. Interviewers with very
    many interviews are split into blocks, and each pair of blocks is compared in a task of its own.
    """
    interviewer, size = list(interviewer), len(answers)
    answer = F.array(*[F.coalesce(F.col(c), F.lit(MISSING)) for c in answers])
    rows = df.dropna(subset=interviewer).select(key, *interviewer, answer.alias("answers"))
    blocks = rows.groupBy(*interviewer).agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("blocks"), F.count("*").alias("n"))
    rows = rows.join(blocks.where("n > 1").drop("n"), interviewer).withColumn("own", F.pmod(F.hash(key), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = [key, *interviewer, "answers", "mine", "block", "other"]
    ours = rows.withColumn("mine", F.lit(True)).withColumn("block", F.col("own")).withColumn("other", every)
    theirs = rows.withColumn("mine", F.lit(False)).withColumn("other", F.col("own")).withColumn("block", every)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        values = table.column("answers").combine_chunks().flatten().to_numpy().reshape(-1, size)
        keys, mine = np.array(table.column(key).to_pylist(), object), table.column("mine").to_numpy()
        order = np.argsort(keys[~mine], kind="stable")  # by code point, so that the first best is the smallest
        other_keys, other_values = keys[~mine][order], values[~mine][order]
        found = []
        for own, answers_given in zip(keys[mine], values[mine]):
            same = np.where(other_keys == own, -1, (other_values == answers_given).sum(1))
            if len(same) and same.max() >= 0:
                found.append((own, other_keys[same.argmax()], int(same.max())))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), TYPES)], [key, "closest_key", "n_same"])

    pairs = ours.select(columns).unionByName(theirs.select(columns)).groupBy(*interviewer, "block", "other")
    found = pairs.applyInArrow(compare, f"{key} string, closest_key string, n_same long")
    most = found.groupBy(key).agg(F.max("n_same").alias("n_same"))
    closest = found.join(most, [key, "n_same"]).groupBy(key, "n_same").agg(F.min("closest_key").alias("closest_key"))
    return df.select(key, *interviewer).join(closest, key).select(
        key, *interviewer, "closest_key", "n_same", (F.col("n_same") / size).alias("share")
    )


TYPES = (pa.string(), pa.string(), pa.int64())
