"""Curated marts over the processed reviews.

All measures are exact unless the name says otherwise. Means are rounded half
away from zero (Spark's ``round``). Grouped measures are computed in two
levels where a group can be hot: the per-key partial aggregate runs map-side,
so one product or reviewer holding a tenth of all rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.schema import COHORT_MIN_REVIEWS


def _mean(total: Column | str, n: Column | str) -> Column:
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(n) if isinstance(n, str) else n
    return F.try_divide(t.cast("double"), c.cast("double"))


def _vs(avg_rounded: str, overall: str) -> Column:
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return F.round(F.col(avg_rounded) - F.col(overall), 2) + F.lit(0.0)


def yearly_review_trends(processed: DataFrame) -> DataFrame:
    """Per ReviewYear: reviews, mean score (2 places) and reviews with a reviewer id.

    UniqueReviewers counts rows with a non-NULL UserId; it is not a distinct
    count. NULL years form one group. Sorted by year.
    """
    return (
        processed.groupBy("ReviewYear")
        .agg(
            F.count("Id").alias("TotalReviews"),
            F.round(F.avg("Score"), 2).alias("AvgScore"),
            F.count("UserId").alias("UniqueReviewers"),
        )
        .orderBy("ReviewYear")
    )


def _per_year_user(processed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return processed.groupBy("ReviewYear", *extra_keys, "UserId").agg(
        F.count("Id").alias("n"),
        F.sum("Score").alias("s"),
        F.count("Score").alias("c"),
    )


def yearly_distinct_reviewers(processed: DataFrame) -> DataFrame:
    """The yearly mart plus DistinctReviewers, the distinct non-NULL UserIds.

    Grouping by (year, user) first folds a heavy reviewer's rows map-side, so
    the distinct count needs no second distinct pass.
    """
    per = _per_year_user(processed)
    return (
        per.groupBy("ReviewYear")
        .agg(
            F.sum("n").cast("bigint").alias("TotalReviews"),
            F.round(_mean(F.sum("s"), F.sum("c")), 2).alias("AvgScore"),
            F.sum(F.when(F.col("UserId").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("UniqueReviewers"),
            F.count("UserId").cast("bigint").alias("DistinctReviewers"),
        )
        .orderBy("ReviewYear")
    )


def approx_distinct_reviewers_by_year(processed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per year: exact TotalReviews and a HyperLogLog++ estimate of distinct reviewers.

    The sketch is mergeable, so memory per year is fixed however many
    reviewers there are; ``relative_sd`` trades sketch size for accuracy.
    """
    return (
        processed.groupBy("ReviewYear")
        .agg(
            F.count("Id").alias("TotalReviews"),
            F.approx_count_distinct("UserId", rsd=relative_sd).cast("bigint").alias("ApproxDistinctReviewers"),
        )
        .orderBy("ReviewYear")
    )


def monthly_review_trends(processed: DataFrame) -> DataFrame:
    """Per (ReviewYear, ReviewMonth): the yearly measures at month grain."""
    return (
        processed.groupBy("ReviewYear", "ReviewMonth")
        .agg(
            F.count("Id").alias("TotalReviews"),
            F.round(F.avg("Score"), 2).alias("AvgScore"),
            F.count("UserId").alias("UniqueReviewers"),
        )
        .orderBy("ReviewYear", "ReviewMonth")
    )


def helpfulness_by_score_band(processed: DataFrame) -> DataFrame:
    """Per (SentimentBand, Score) over rows with a ratio: count and mean ratio (4 places).

    The mean is of per-review ratios, not total helpful votes over total votes.
    """
    return (
        processed.filter(F.col("HelpfulnessRatio").isNotNull())
        .groupBy("SentimentBand", "Score")
        .agg(
            F.count("Id").alias("TotalReviews"),
            F.round(F.avg("HelpfulnessRatio"), 4).alias("AvgHelpfulnessRatio"),
        )
        .orderBy("Score")
    )


def helpfulness_weights(processed: DataFrame) -> DataFrame:
    """A weight for each review with a HelpfulnessRatio: the ratio over the mean of its SentimentBand and Score.

    Critical reviews get fewer helpful votes; weighted like this, every group
    weighs as much as it has reviews. The weight is NULL where the mean is 0.
    """
    voted = processed.filter(F.col("HelpfulnessRatio").isNotNull())
    group = ["SentimentBand", "Score"]
    # One row per group, so the join never shuffles the reviews.
    means = voted.groupBy(*group).agg(F.avg("HelpfulnessRatio").alias("mean"))
    return voted.join(means, group).select(
        "Id", *group, "HelpfulnessRatio", F.try_divide("HelpfulnessRatio", "mean").alias("HelpfulnessWeight")
    )


def sentiment_band_by_year(processed: DataFrame) -> DataFrame:
    """Per (ReviewYear, SentimentBand): rows and mean non-NULL ratio (4 places)."""
    return (
        processed.groupBy("ReviewYear", "SentimentBand")
        .agg(
            F.count(F.lit(1)).alias("TotalReviews"),
            F.round(F.avg("HelpfulnessRatio"), 4).alias("AvgHelpfulnessRatio"),
        )
        .orderBy("ReviewYear", "SentimentBand")
    )


def overall_average(processed: DataFrame) -> DataFrame:
    """One row: the unrounded mean score over all processed reviews."""
    return processed.agg(F.avg("Score").alias("OverallAvgScore"))


def _per_key(processed: DataFrame, key: str, count_col: str) -> DataFrame:
    return processed.groupBy(key).agg(
        F.count(count_col).alias("n"),
        F.sum("Score").alias("s"),
        F.count("Score").alias("c"),
    )


def _with_overall(per_key: DataFrame, processed: DataFrame) -> DataFrame:
    """Attach the overall mean score of ``processed`` to every per-key row.

    The overall mean is a scalar subquery: a global aggregate whose tasks each
    fold their rows into one partial, so it costs a scan of the Score column
    and no shuffle, and its single value is inlined into the outer plan.
    """
    overall = processed.agg(F.avg("Score"))
    return per_key.withColumn("_overall", overall.scalar())


def _cohort(processed: DataFrame, key: str, count_col: str, min_reviews: int) -> DataFrame:
    per = _with_overall(_per_key(processed, key, count_col), processed)
    return (
        per.filter(F.col("n") >= min_reviews)
        .select(
            F.col(key),
            F.col("n").alias("ReviewCount"),
            F.round(_mean("s", "c"), 2).alias("AvgScore"),
            "_overall",
        )
        .withColumn("VsOverallAvg", _vs("AvgScore", "_overall"))
        .drop("_overall")
        .orderBy(F.desc("ReviewCount"), F.asc_nulls_first(key))
    )


def top_reviewer_cohort(processed: DataFrame, min_reviews: int = COHORT_MIN_REVIEWS) -> DataFrame:
    """Reviewers (hashed UserId, NULLs as one group) with at least ``min_reviews``.

    ReviewCount, AvgScore (2 places) and VsOverallAvg = round(AvgScore - overall
    mean, 2), by descending count. No limit.
    """
    return _cohort(processed, "UserId", "Id", min_reviews)


def top_product_cohort(processed: DataFrame, min_reviews: int = COHORT_MIN_REVIEWS) -> DataFrame:
    """Products with at least ``min_reviews`` reviews, measured like the reviewer cohort."""
    return _cohort(processed, "ProductId", "*", min_reviews)


def score_mix_by_year(processed: DataFrame) -> DataFrame:
    """Per (ReviewYear, Score): reviews and their share of the year's reviews.

    The share divides by a per-year total taken with a window over the
    already aggregated (year, score) rows, a few per year.
    """
    per = processed.groupBy("ReviewYear", "Score").agg(F.count(F.lit(1)).alias("Reviews"))
    year_total = F.sum("Reviews").over(Window.partitionBy("ReviewYear"))
    return per.withColumn(
        "YearShare", F.round(F.try_divide(F.col("Reviews").cast("double"), year_total.cast("double")), 4)
    ).orderBy("ReviewYear", "Score")


def product_review_span(processed: DataFrame) -> DataFrame:
    """Per product: reviews, first and last review date, and the days between.

    Products without any dated review keep NULL dates. Partial aggregation
    runs map-side, so a product holding a tenth of all rows is not a hot task.
    """
    return (
        processed.groupBy("ProductId")
        .agg(
            F.count(F.lit(1)).alias("Reviews"),
            F.min("ReviewDate").alias("FirstReview"),
            F.max("ReviewDate").alias("LastReview"),
        )
        .withColumn("SpanDays", F.datediff("LastReview", "FirstReview"))
        .orderBy(F.desc("Reviews"), F.asc_nulls_first("ProductId"))
    )


def review_length_by_score(processed: DataFrame) -> DataFrame:
    """Per Score: reviews, mean and longest text length in characters, and empty texts.

    Lengths count characters of the whole text. NULL texts count as reviews
    but not in the length measures.
    """
    n = F.length("Text")
    return (
        processed.groupBy("Score")
        .agg(
            F.count(F.lit(1)).alias("Reviews"),
            F.round(F.avg(n), 2).alias("AvgTextLength"),
            F.max(n).alias("MaxTextLength"),
            F.count_if(F.col("Text") == "").alias("EmptyTexts"),
        )
        .orderBy("Score")
    )


def top_k(cohort: DataFrame, k: int = 10, by: str = "ReviewCount", tie_break: str = "UserId") -> DataFrame:
    """The first ``k`` rows by descending ``by``; ties broken by ``tie_break``."""
    return cohort.orderBy(F.desc(by), F.asc_nulls_first(tie_break)).limit(k)


def heavy_vs_casual_reviewers(processed: DataFrame, min_reviews: int = COHORT_MIN_REVIEWS) -> DataFrame:
    """Heavy (at least ``min_reviews`` reviews) against casual reviewers.

    Per segment: reviewer groups, reviews, mean score over the reviews (2
    places) and its difference from the overall mean (2 places).
    """
    per = _with_overall(
        processed.groupBy("UserId").agg(
            F.count(F.lit(1)).alias("n"), F.sum("Score").alias("s"), F.count("Score").alias("c")
        ),
        processed,
    )
    seg = F.when(F.col("n") >= min_reviews, "heavy").otherwise("casual")
    return (
        per.groupBy(seg.alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("Reviewers"),
            F.sum("n").cast("bigint").alias("Reviews"),
            F.round(_mean(F.sum("s"), F.sum("c")), 2).alias("AvgScore"),
            F.first("_overall").alias("_overall"),
        )
        .withColumn("VsOverallAvg", _vs("AvgScore", "_overall"))
        .drop("_overall")
        .orderBy("segment")
    )


# DuckDB SQL stating what each mart computes, over ``P`` (the processed rows,
# supplied as ``{processed}``). Means of integer scores are rounded half away
# from zero with exact integer arithmetic; ratio means use round().
_ROUND_MEAN_2 = "CAST(sign({s}) * ((200 * abs({s}) + {c}) // (2 * {c})) AS DOUBLE) / 100.0"


def _round_mean_2(s: str, c: str) -> str:
    return _ROUND_MEAN_2.format(s=s, c=c)


YEARLY_REVIEW_TRENDS_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, CAST(count(Id) AS BIGINT) AS TotalReviews, "
    + _round_mean_2("sum(Score)", "count(Score)")
    + " AS AvgScore, CAST(count(UserId) AS BIGINT) AS UniqueReviewers "
    "FROM P GROUP BY ReviewYear ORDER BY ReviewYear NULLS FIRST"
)

YEARLY_DISTINCT_REVIEWERS_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, CAST(count(Id) AS BIGINT) AS TotalReviews, "
    + _round_mean_2("sum(Score)", "count(Score)")
    + " AS AvgScore, CAST(count(UserId) AS BIGINT) AS UniqueReviewers, "
    "CAST(count(DISTINCT UserId) AS BIGINT) AS DistinctReviewers "
    "FROM P GROUP BY ReviewYear ORDER BY ReviewYear NULLS FIRST"
)

MONTHLY_REVIEW_TRENDS_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, ReviewMonth, CAST(count(Id) AS BIGINT) AS TotalReviews, "
    + _round_mean_2("sum(Score)", "count(Score)")
    + " AS AvgScore, CAST(count(UserId) AS BIGINT) AS UniqueReviewers "
    "FROM P GROUP BY ReviewYear, ReviewMonth ORDER BY ReviewYear NULLS FIRST, ReviewMonth NULLS FIRST"
)

HELPFULNESS_BY_SCORE_BAND_SQL = (
    "WITH P AS ({processed}) "
    "SELECT SentimentBand, Score, CAST(count(Id) AS BIGINT) AS TotalReviews, "
    "round(avg(HelpfulnessRatio), 4) AS AvgHelpfulnessRatio "
    "FROM P WHERE HelpfulnessRatio IS NOT NULL GROUP BY SentimentBand, Score ORDER BY Score"
)

SENTIMENT_BAND_BY_YEAR_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, SentimentBand, CAST(count(*) AS BIGINT) AS TotalReviews, "
    "round(avg(HelpfulnessRatio), 4) AS AvgHelpfulnessRatio "
    "FROM P GROUP BY ReviewYear, SentimentBand ORDER BY ReviewYear NULLS FIRST, SentimentBand"
)

OVERALL_AVERAGE_SQL = "WITH P AS ({processed}) SELECT avg(Score) AS OverallAvgScore FROM P"


def _cohort_sql(key: str, counted: str, limit: str = "") -> str:
    return (
        "WITH P AS ({processed}), "
        f"per AS (SELECT {key}, count({counted}) AS n, sum(Score) AS s, count(Score) AS c FROM P GROUP BY {key}), "
        "o AS (SELECT CAST(sum(s) AS DOUBLE) / sum(c) AS overall FROM per), "
        f"q AS (SELECT {key}, n, " + _round_mean_2("s", "c") + " AS r FROM per WHERE n >= 10) "
        f"SELECT {key}, CAST(n AS BIGINT) AS ReviewCount, r AS AvgScore, "
        "round(r - overall, 2) + 0.0 AS VsOverallAvg "
        f"FROM q CROSS JOIN o ORDER BY ReviewCount DESC, {key} NULLS FIRST{limit}"
    )


TOP_REVIEWER_COHORT_SQL = _cohort_sql("UserId", "Id")
TOP_K_REVIEWERS_SQL = _cohort_sql("UserId", "Id", " LIMIT 10")
TOP_PRODUCT_COHORT_SQL = _cohort_sql("ProductId", "*")

HEAVY_VS_CASUAL_REVIEWERS_SQL = (
    "WITH P AS ({processed}), "
    "per AS (SELECT UserId, count(*) AS n, sum(Score) AS s, count(Score) AS c FROM P GROUP BY UserId), "
    "o AS (SELECT CAST(sum(s) AS DOUBLE) / sum(c) AS overall FROM per), "
    "seg AS (SELECT CASE WHEN n >= 10 THEN 'heavy' ELSE 'casual' END AS segment, "
    "count(*) AS reviewers, sum(n) AS reviews, " + _round_mean_2("sum(s)", "sum(c)") + " AS r "
    "FROM per GROUP BY 1) "
    "SELECT segment, CAST(reviewers AS BIGINT) AS Reviewers, CAST(reviews AS BIGINT) AS Reviews, "
    "r AS AvgScore, round(r - overall, 2) + 0.0 AS VsOverallAvg FROM seg CROSS JOIN o ORDER BY segment"
)

SCORE_MIX_BY_YEAR_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, Score, CAST(n AS BIGINT) AS Reviews, "
    "round(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ReviewYear), 4) AS YearShare "
    "FROM (SELECT ReviewYear, Score, count(*) AS n FROM P GROUP BY ReviewYear, Score) AS g "
    "ORDER BY ReviewYear NULLS FIRST, Score"
)

PRODUCT_REVIEW_SPAN_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ProductId, CAST(count(*) AS BIGINT) AS Reviews, min(ReviewDate) AS FirstReview, "
    "max(ReviewDate) AS LastReview, CAST(max(ReviewDate) - min(ReviewDate) AS INTEGER) AS SpanDays "
    "FROM P GROUP BY ProductId"
)

REVIEW_LENGTH_BY_SCORE_SQL = (
    "WITH P AS ({processed}) "
    "SELECT Score, CAST(count(*) AS BIGINT) AS Reviews, "
    + _round_mean_2("sum(length(Text))", "count(Text)")
    + " AS AvgTextLength, CAST(max(length(Text)) AS INTEGER) AS MaxTextLength, "
    "CAST(count(*) FILTER (WHERE Text = '') AS BIGINT) AS EmptyTexts FROM P GROUP BY Score ORDER BY Score"
)
HELPFULNESS_WEIGHTS_SQL = """
SELECT Id, SentimentBand, Score, HelpfulnessRatio,
       HelpfulnessRatio / nullif(avg(HelpfulnessRatio) OVER (PARTITION BY SentimentBand, Score), 0) AS HelpfulnessWeight
FROM ({processed}) WHERE HelpfulnessRatio IS NOT NULL
"""
