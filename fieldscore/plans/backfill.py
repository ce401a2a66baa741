"""One cohort's outputs as a past day's run should have left them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.operators.versions import run_date
from fieldscore.plans.profiles import Profile
from fieldscore.sources.io import RUN_DATE_ZONE
from fieldscore.sources.releases import Releases
from fieldscore.sources.tables import SUBMISSION_KEY, VERSION_COL, current_rows, select_cohort
from fieldscore.streaming.refresh import by_row, outputs, raw_table


def rows_on(versions: DataFrame, day: dt.date, cohort: dict[str, str]) -> DataFrame:
    """The cohort's interviews as they stood at the end of ``day``, refusals included.

    Which version of an interview was current, and whether it belonged to the cohort, is settled on four columns; the
    wide rows are only read for the cohort.
    """
    known = versions.where(run_date(RUN_DATE_ZONE) <= F.lit(day))
    current = select_cohort(current_rows(known.select(SUBMISSION_KEY, VERSION_COL, *cohort)), **cohort)
    place = [SUBMISSION_KEY, VERSION_COL]
    return current_rows(select_cohort(known, **cohort).join(current.select(*place), place, "left_semi"))


def backfill(
    releases: Releases, versions: DataFrame, codebook: DataFrame, profile: Profile, cohort: dict[str, str], day: dt.date, as_of_year: int
) -> None:
    """Archive the cohort's rows of ``day``, and publish from the archive all that a run on that day publishes.

    Other cohorts and other days keep their outputs.
    """
    keys = [tuple(cohort[c] for c in releases.cohort)]
    source = (raw_table(profile), rows_on(versions, day, cohort))
    releases.publish(
        source, lambda rows: outputs(select_cohort(rows, **cohort), codebook, profile, as_of_year), keys, day, by_row(profile)
    )
