"""Column names, schemas and fixed values of the review data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten review columns, in the order every landed file and table carries them.
REVIEW_COLUMNS = (
    "Id",
    "ProductId",
    "UserId",
    "ProfileName",
    "HelpfulnessNumerator",
    "HelpfulnessDenominator",
    "Score",
    "Time",
    "Summary",
    "Text",
)

# Review columns that hold numbers in the landed text.
NUMERIC_REVIEW_COLUMNS = ("Id", "HelpfulnessNumerator", "HelpfulnessDenominator", "Score", "Time")

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("UserId", T.StringType()),
        T.StructField("ProfileName", T.StringType()),
        T.StructField("HelpfulnessNumerator", T.IntegerType()),
        T.StructField("HelpfulnessDenominator", T.IntegerType()),
        T.StructField("Score", T.IntegerType()),
        T.StructField("Time", T.LongType()),
        T.StructField("Summary", T.StringType()),
        T.StructField("Text", T.StringType()),
    ]
)

# The same ten columns as text, as the landing copy sees them.
REVIEW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

# Columns of the processed zone, in the order jobs return them.
PROCESSED_COLUMNS = (
    "Id",
    "ProductId",
    "UserId",
    "ProfileName",
    "HelpfulnessNumerator",
    "HelpfulnessDenominator",
    "Score",
    "Summary",
    "Text",
    "ReviewDate",
    "ReviewYear",
    "ReviewMonth",
    "HelpfulnessRatio",
    "SentimentBand",
)

PROCESSED_SCHEMA = T.StructType(
    [f for f in REVIEW_SCHEMA.fields if f.name != "Time"]
    + [
        T.StructField("ReviewDate", T.DateType()),
        T.StructField("ReviewYear", T.IntegerType()),
        T.StructField("ReviewMonth", T.IntegerType()),
        T.StructField("HelpfulnessRatio", T.DoubleType()),
        T.StructField("SentimentBand", T.StringType()),
    ]
)

# The processed zone is partitioned by this column.
PARTITION_COLUMN = "ReviewYear"

# Columns a review needs to be valid; a NULL in any of them sends it to quarantine.
REQUIRED_COLUMNS = ("Id", "Score")

# Name of the quarantine rule folder for rows that fail the required-column check.
SCHEMA_VIOLATION_RULE = "schema_violation"

# Token written over the reviewer's display name.
REDACTION_TOKEN = "REDACTED"

# Default minimum fraction of raw rows that must survive validation.
DEFAULT_MIN_RETAINED = 0.5

# Reviewers and products with at least this many reviews form a cohort.
COHORT_MIN_REVIEWS = 10

# Names of the curated marts, which are also their folder and table names.
YEARLY_MART = "yearly_review_trends"
HELPFULNESS_MART = "helpfulness_by_score_band"
COHORT_MART = "top_reviewer_cohort"
MART_NAMES = (YEARLY_MART, HELPFULNESS_MART, COHORT_MART)

# Arrival time of the file that a processed row came from; kept in the zone for merges.
SOURCE_LANDED_AT = "SourceLandedAt"

# Rejects keep the landed file they came from, where it is known.
QUARANTINE_SCHEMA = T.StructType(
    list(REVIEW_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)
