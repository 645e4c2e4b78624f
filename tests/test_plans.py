"""Physical-plan checks: pruning, pushdown, reuse and no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from lakeward.operators import marts
from lakeward.plans import cleaning, curation
from lakeward.sources import readers

from .conftest import TEST_SALT


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def zone(spark, sf01):
    import tempfile

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cleaning.run_cleaning(spark.read.parquet(f"{sf01}/reviews.parquet"), f"{d}/p", f"{d}/q", TEST_SALT)
    return f"{d}/p"


def test_marts_never_read_text_columns(spark, zone):
    p = cleaning.read_processed(spark, zone)
    for mart in curation.build_marts(p).values():
        plan = _executed(mart)
        scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
        assert scans and all("Text" not in l and "Summary" not in l for l in scans)


def test_year_slice_prunes_partitions(spark, zone):
    df = readers.read_processed_zone(spark, zone).filter(F.col("ReviewYear") == 2011)
    plan = _executed(df)
    assert "PartitionFilters: [isnotnull(ReviewYear" in plan and "(ReviewYear" in plan and "= 2011)" in plan
    files = [r[0] for r in df.select("_metadata.file_path").distinct().collect()]
    assert files and all("ReviewYear=2011" in f for f in files)


def test_validation_filter_is_pushed_to_the_scan(spark, sf01):
    p = cleaning.processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    plan = _executed(marts.yearly_review_trends(p))
    assert "PushedFilters: [IsNotNull(Id), IsNotNull(Score)]" in plan


def test_dedup_limits_copies_before_the_shuffle(spark, sf01):
    p = cleaning.processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    plan = _executed(p)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cohort_reads_the_cleaned_rows_once(spark, sf01):
    p = cleaning.processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    plan = _executed(marts.top_reviewer_cohort(p))
    assert "ReusedExchange" in plan and "Subquery" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_evaluation_in_jobs(spark, sf01, zone):
    p = cleaning.processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    for df in [p, marts.top_reviewer_cohort(p), *curation.build_marts(cleaning.read_processed(spark, zone)).values()]:
        plan = _executed(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
