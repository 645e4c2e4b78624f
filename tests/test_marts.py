import pytest

from lakeward.operators import marts
from lakeward.plans.cleaning import processed_reviews

from .conftest import TEST_SALT, multiset, reference

P_SCHEMA = "Id bigint, UserId string, ProductId string, Score int, ReviewYear int, ReviewMonth int, HelpfulnessRatio double, SentimentBand string"


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize(
    "op,sql",
    [
        ("yearly_review_trends", marts.YEARLY_REVIEW_TRENDS_SQL),
        ("yearly_distinct_reviewers", marts.YEARLY_DISTINCT_REVIEWERS_SQL),
        ("monthly_review_trends", marts.MONTHLY_REVIEW_TRENDS_SQL),
        ("helpfulness_by_score_band", marts.HELPFULNESS_BY_SCORE_BAND_SQL),
        ("sentiment_band_by_year", marts.SENTIMENT_BAND_BY_YEAR_SQL),
        ("overall_average", marts.OVERALL_AVERAGE_SQL),
        ("top_reviewer_cohort", marts.TOP_REVIEWER_COHORT_SQL),
        ("top_product_cohort", marts.TOP_PRODUCT_COHORT_SQL),
        ("heavy_vs_casual_reviewers", marts.HEAVY_VS_CASUAL_REVIEWERS_SQL),
        ("score_mix_by_year", marts.SCORE_MIX_BY_YEAR_SQL),
        ("product_review_span", marts.PRODUCT_REVIEW_SPAN_SQL),
        ("review_length_by_score", marts.REVIEW_LENGTH_BY_SCORE_SQL),
    ],
)
def test_marts_match_reference_sql(spark, request, folder, op, sql):
    path = request.getfixturevalue(folder)
    p = processed_reviews(spark.read.parquet(f"{path}/reviews.parquet"), TEST_SALT)
    out = getattr(marts, op)(p).collect()
    assert multiset(out) == multiset(reference(path, sql))


def test_sorted_outputs(spark, sf01):
    p = processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    years = [r.ReviewYear for r in marts.yearly_review_trends(p).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    counts = [r.ReviewCount for r in marts.top_reviewer_cohort(p).collect()]
    assert counts == sorted(counts, reverse=True) and min(counts) >= 10
    scores = [r.Score for r in marts.helpfulness_by_score_band(p).collect()]
    assert scores == sorted(scores)


def test_top_k_is_the_head_of_the_cohort(spark, sf01):
    p = processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    cohort = marts.top_reviewer_cohort(p).collect()
    top = marts.top_k(marts.top_reviewer_cohort(p), 10).collect()
    assert len(top) == min(10, len(cohort))
    assert sorted(r.ReviewCount for r in top) == sorted(r.ReviewCount for r in cohort)[-len(top):]
    by_user = {r.UserId: r for r in cohort}
    assert all(by_user[r.UserId] == r for r in top)


def test_half_up_rounding_and_threshold(spark):
    # Made-up processed rows: user a has 40 reviews summing to 41, b has 10, c has 9.
    rows = [(i, "a", "P1", 2 if i == 0 else 1, 2012, 1, None, "Negative") for i in range(40)]
    rows[1] = (1, "a", "P1", 0, 2012, 1, None, "Negative")
    rows[2] = (2, "a", "P1", 2, 2012, 1, None, "Negative")
    rows += [(100 + i, "b", "P2", 5, 2012, 1, 1.0, "Positive") for i in range(10)]
    rows += [(200 + i, "c", "P3", 5, 2011, 2, 0.5, "Positive") for i in range(9)]
    p = spark.createDataFrame(rows, P_SCHEMA)
    assert sum(r[3] for r in rows[:40]) == 41
    cohort = {r.UserId: r for r in marts.top_reviewer_cohort(p).collect()}
    assert set(cohort) == {"a", "b"}
    assert cohort["a"].AvgScore == 1.03
    assert cohort["b"].ReviewCount == 10


def test_vs_overall_never_negative_zero(spark):
    rows = [(i, "u", "P", 4, 2012, 1, None, "Positive") for i in range(12)]
    out = marts.top_reviewer_cohort(spark.createDataFrame(rows, P_SCHEMA)).first()
    assert out.VsOverallAvg == 0.0 and str(out.VsOverallAvg) == "0.0"


def test_null_users_form_one_group(spark):
    rows = [(i, None, "P", 3, None, None, None, "Neutral") for i in range(11)]
    out = marts.top_reviewer_cohort(spark.createDataFrame(rows, P_SCHEMA)).collect()
    assert len(out) == 1 and out[0].UserId is None and out[0].ReviewCount == 11
    yearly = marts.yearly_review_trends(spark.createDataFrame(rows, P_SCHEMA)).collect()
    assert [(r.ReviewYear, r.TotalReviews, r.UniqueReviewers) for r in yearly] == [(None, 11, 0)]


def test_empty_input_gives_empty_marts(spark):
    p = spark.createDataFrame([], P_SCHEMA)
    assert marts.yearly_review_trends(p).count() == 0
    assert marts.top_reviewer_cohort(p).count() == 0
    assert marts.overall_average(p).first().OverallAvgScore is None


def test_approx_distinct_within_tolerance(spark, sf01):
    p = processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    exact = {r.ReviewYear: r.DistinctReviewers for r in marts.yearly_distinct_reviewers(p).collect()}
    for r in marts.approx_distinct_reviewers_by_year(p).collect():
        e = exact[r.ReviewYear]
        assert abs(r.ApproxDistinctReviewers - e) <= (2 if e < 40 else 0.05 * e)


def test_marts_do_not_read_texts(spark, sf001):
    from lakeward.plans import table_jobs

    plan = table_jobs.yearly_review_trends(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("Text:" in line or "Summary:" in line for line in schemas)
