"""Every job that has reference SQL returns the same rows as it, at sf0.01 and on the odd tables."""

import pytest

from compare import diff, duckdb_result
from fieldscore.plans import queries as Q
from fieldscore.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "score_bands": "score_bands_both",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(Q, JOBS.get(name, name))
    got = job(spark, sf001).toPandas()
    want = duckdb_result(sf001, REFERENCE_SQL[name])
    assert diff(got, want) == []


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(Q, JOBS.get(name, name))(spark, odd_dir).toPandas()
    want = duckdb_result(odd_dir, REFERENCE_SQL[name])
    assert diff(got, want) == []
