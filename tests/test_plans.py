import os
from pathlib import Path

from franchise.plans import jobs

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_reads_the_log_once_without_python(spark):
    df = jobs.eligible_accounts(spark, SMALL)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [rev_id") == 1
    text = plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text


def test_counter_threshold_reaches_the_account_scan(spark):
    df = jobs.eligible_accounts(spark, SMALL)
    df.collect()
    assert "GreaterThanOrEqual(user_editcount,200)" in plan_text(df)


def test_validation_reads_the_log_twice_after_its_block_maxima(spark):
    plan = jobs.edit_log_validation(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [rev_id") == 2


def test_tenure_reads_no_pages(spark):
    assert "page_id" not in jobs.tenured_accounts(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()


def test_series_reads_the_log_once(spark):
    df = jobs.cohort_size_series(spark, SMALL)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [rev_id") == 1
