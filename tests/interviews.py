"""Made-up interviews for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import DoubleType, StringType, TimestampType

DATA_DIR = os.environ["TEST_DATA_DIR"]


def submissions_schema(spark, form: str):
    return spark.read.parquet(os.path.join(DATA_DIR, "sf0.001", f"{form}_submissions.parquet")).schema


def best_row(schema, **changes):
    """A made-up interview that answers every question in the best way, then ``changes``."""
    row = {}
    for f in schema.fields:
        if isinstance(f.dataType, DoubleType):
            row[f.name] = 1.0
        elif isinstance(f.dataType, StringType):
            row[f.name] = None
        elif isinstance(f.dataType, TimestampType):
            row[f.name] = dt.datetime(2023, 1, 1)
    row.update(
        submission_key="uuid:test",
        project="Test Project",
        phase_pl="Baseline",
        pts_bk_how=2.0,
        pts_ledger_update=1.0,
        pts_inventory=2.0,
        ofp_current_fin="2",
        ofp_profit_nearestyear=500.0,
    )
    for c in ("cms_network", "cms_loyals", "cms_loyalp", "cs_customer", "cs_loyal"):
        if c in row:
            row[c] = 10.0
    row.update(changes)
    return row


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
