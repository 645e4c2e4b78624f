-- Mean helpfulness ratio per sentiment band and score, by ascending score.
SELECT SentimentBand, Score, TotalReviews, AvgHelpfulnessRatio
FROM {database}.helpfulness_by_score_band
ORDER BY Score
