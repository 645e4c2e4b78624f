"""Derived review columns: calendar fields, helpfulness ratio, sentiment band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date_of_epoch(col: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, by exact day arithmetic.

    The session time zone plays no part, and values past the 32-bit range
    convert like any other.
    """
    t = F.col(col) if isinstance(col, str) else col
    t = t.cast("bigint")
    # The quotient is a double, which cannot overflow and is exact enough to
    # round to the right day for every date there is.
    day = F.floor(t / F.lit(_SECONDS_PER_DAY))
    return F.date_from_unix_date(day.try_cast("int"))


def local_date_of_epoch(col: Column | str, zone: str) -> Column:
    """The calendar date of epoch seconds in the named time zone."""
    t = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(t.cast("bigint")), zone))


def epoch_to_calendar(
    df: DataFrame, time_column: str = "Time", drop: bool = True, zone: str | None = None
) -> DataFrame:
    """Add ReviewDate, ReviewYear and ReviewMonth from epoch seconds.

    Dates are UTC unless ``zone`` names another time zone.
    """
    date = utc_date_of_epoch(time_column) if zone is None else local_date_of_epoch(time_column, zone)
    out = df.withColumn("ReviewDate", date)
    out = out.withColumns(
        {"ReviewYear": F.year("ReviewDate"), "ReviewMonth": F.month("ReviewDate")}
    )
    return out.drop(time_column) if drop else out


def helpfulness_ratio(numerator: str = "HelpfulnessNumerator", denominator: str = "HelpfulnessDenominator") -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL operand."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def safe_ratio(df: DataFrame) -> DataFrame:
    """Add HelpfulnessRatio, not capped at 1."""
    return df.withColumn("HelpfulnessRatio", helpfulness_ratio())


def sentiment_band(score: str = "Score") -> Column:
    """Positive for score >= 4, Neutral for 3, Negative otherwise (NULL included)."""
    s = F.col(score)
    return F.when(s >= 4, "Positive").when(s == 3, "Neutral").otherwise("Negative")


def score_band(df: DataFrame) -> DataFrame:
    """Add SentimentBand."""
    return df.withColumn("SentimentBand", sentiment_band())


def derive_review_features(df: DataFrame, time_column: str = "Time") -> DataFrame:
    """All derived features in one projection; the raw time is dropped."""
    return score_band(safe_ratio(epoch_to_calendar(df, time_column)))


# DuckDB SQL stating what the feature columns compute over a ``reviews`` table.
_TEN = "Id, ProductId, UserId, ProfileName, HelpfulnessNumerator, HelpfulnessDenominator, Score, Time, Summary, Text"
_NINE = "Id, ProductId, UserId, ProfileName, HelpfulnessNumerator, HelpfulnessDenominator, Score, Summary, Text"
_DATE_SQL = "DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER)"
_RATIO_SQL = (
    "CASE WHEN HelpfulnessDenominator <> 0 "
    "THEN CAST(HelpfulnessNumerator AS DOUBLE) / HelpfulnessDenominator END"
)
_BAND_SQL = "CASE WHEN Score >= 4 THEN 'Positive' WHEN Score = 3 THEN 'Neutral' ELSE 'Negative' END"

EPOCH_TO_CALENDAR_SQL = (
    f"SELECT {_NINE}, ReviewDate, CAST(year(ReviewDate) AS INTEGER) AS ReviewYear, "
    f"CAST(month(ReviewDate) AS INTEGER) AS ReviewMonth FROM (SELECT *, {_DATE_SQL} AS ReviewDate FROM reviews) AS r"
)
SAFE_RATIO_SQL = f"SELECT {_TEN}, {_RATIO_SQL} AS HelpfulnessRatio FROM reviews"
SCORE_BAND_SQL = f"SELECT {_TEN}, {_BAND_SQL} AS SentimentBand FROM reviews"
DERIVE_REVIEW_FEATURES_SQL = (
    f"SELECT {_NINE}, ReviewDate, CAST(year(ReviewDate) AS INTEGER) AS ReviewYear, "
    f"CAST(month(ReviewDate) AS INTEGER) AS ReviewMonth, {_RATIO_SQL} AS HelpfulnessRatio, "
    f"{_BAND_SQL} AS SentimentBand FROM (SELECT *, {_DATE_SQL} AS ReviewDate FROM reviews) AS r"
)
