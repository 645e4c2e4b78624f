-- Reviewers with ten or more reviews against the overall mean, most prolific first.
SELECT UserId, ReviewCount, AvgScore, VsOverallAvg
FROM {database}.top_reviewer_cohort
ORDER BY ReviewCount DESC
