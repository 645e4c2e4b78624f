-- Review volume and mean score by year, oldest first (the NULL year leads).
SELECT ReviewYear, TotalReviews, AvgScore, UniqueReviewers
FROM {database}.yearly_review_trends
ORDER BY ReviewYear ASC NULLS FIRST
