-- Curated marts as typed tables that read their Parquet folders in place.
-- Averages are 64-bit doubles.
CREATE TABLE {database}.yearly_review_trends (
    ReviewYear INT,
    TotalReviews BIGINT,
    AvgScore DOUBLE,
    UniqueReviewers BIGINT
) USING parquet LOCATION '{root}/yearly_review_trends';
CREATE TABLE {database}.helpfulness_by_score_band (
    SentimentBand STRING,
    Score INT,
    TotalReviews BIGINT,
    AvgHelpfulnessRatio DOUBLE
) USING parquet LOCATION '{root}/helpfulness_by_score_band';
CREATE TABLE {database}.top_reviewer_cohort (
    UserId STRING,
    ReviewCount BIGINT,
    AvgScore DOUBLE,
    VsOverallAvg DOUBLE
) USING parquet LOCATION '{root}/top_reviewer_cohort';
