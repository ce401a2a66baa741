"""Loading the landed survey exports and codebooks.

Exports arrive as wide Parquet tables, one row per interview *version*: a
submission corrected on the survey server reappears in a later export, and an
export can carry exact copies. Every job starts from the current version of
each submission.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


SUBMISSION_KEY = "submission_key"
INSTANCE_ID = "instance_id"
VERSION_COL = "exported_at"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in any double column becomes null (a skipped question).

    Built as SQL text in one call: two hundred Column objects would each cost
    a round trip to the JVM while the plan is built.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    if not doubles:
        return df
    exprs = [
        f"nanvl({_quoted(c)}, CAST(NULL AS DOUBLE)) AS {_quoted(c)}" if c in doubles else _quoted(c)
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def current_rows(df: DataFrame, key: str = SUBMISSION_KEY, version: str = VERSION_COL) -> DataFrame:
    """Keep one row per ``key``: the one with the latest ``version``.

    Rows equal in (key, version) are exact copies, so which copy survives does
    not matter. A window keeps Catalyst's column pruning intact: a job that
    needs ten of the two hundred columns reads only those ten (plus key and
    version) from the scan. The window shuffles on the submission key, which
    is spread evenly; cohort skew never reaches this stage.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def not_refused(consent: Column | str = "consent") -> Column:
    """Consent is not 0; a missing consent answer is kept."""
    c = F.col(consent) if isinstance(consent, str) else consent
    return ~c.eqNullSafe(F.lit(0.0))


def drop_non_consent(df: DataFrame, consent: str = "consent", require_explicit: bool = False) -> DataFrame:
    """Remove interviews whose consent answer is 0.

    With ``require_explicit`` only consent = 1 is kept.
    """
    if require_explicit:
        return df.filter(F.col(consent) == 1)
    return df.filter(not_refused(consent))


def load_submissions(spark: SparkSession, root: str, form: str) -> DataFrame:
    """Current version of every submission of ``form`` ('farmer' or 'retailer'), NaN as null."""
    return current_rows(nan_as_null(read_table(spark, root, f"{form}_submissions")))


def select_cohort(df: DataFrame, **keys: str) -> DataFrame:
    """Exact, case-sensitive match on cohort key columns, e.g. project=..., phase_pl=..."""
    cond = F.lit(True)
    for c, v in keys.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.filter(cond)
