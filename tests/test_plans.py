"""Plan shape: native expressions only, pruned scans, one aggregate for all benchmarks."""

from fieldscore.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_report(spark, sf0001):
    text = plan(Q._report(spark, sf0001, Q.FARMER))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = Q.farmer_loyalty_ratios(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "open_notes" not in scan and "cms_loyals" in scan


def test_one_grouped_aggregate_for_all_cohort_statistics(spark, sf0001):
    text = plan(Q.farmer_cohort_score_stats(spark, sf0001))
    finals = [line for line in text.splitlines() if "Aggregate" in line and "partial_" not in line]
    assert len(finals) == 1


def test_consent_filter_reaches_the_scan_side(spark, sf0001):
    text = plan(Q.consenting_submissions(spark, sf0001))
    assert "consent" in "".join(line for line in text.splitlines() if "Filter" in line)
