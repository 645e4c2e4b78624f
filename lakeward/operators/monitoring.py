"""Operational reports over the lake: partition skew, vote anomalies, late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.quality import rejection


def zone_partition_report(zone: DataFrame, column: str = "ReviewYear") -> DataFrame:
    """Per partition value of a zone: rows, data files, and share of all rows.

    ``zone`` is a file-based read of the zone. Rows and files are counted in
    one grouped aggregate (files by distinct path per partition value, a small
    set); the total is a scalar subquery over that result.
    """
    per = zone.groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )
    total = per.agg(F.sum("rows")).scalar()
    return (
        per.withColumn("_total", total)
        .select(
            column,
            F.col("rows").cast("bigint").alias("rows"),
            F.col("files").cast("bigint").alias("files"),
            F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("row_share"),
        )
        .orderBy(column)
    )


def vote_anomalies_by_year(processed: DataFrame) -> DataFrame:
    """Per review year: reviews, reviews whose helpful votes exceed all votes, and their share."""
    odd = F.col("HelpfulnessNumerator") > F.col("HelpfulnessDenominator")
    return (
        processed.groupBy("ReviewYear")
        .agg(F.count(F.lit(1)).alias("Reviews"), F.count_if(odd).alias("VoteAnomalies"))
        .withColumn("AnomalyShare", F.try_divide(F.col("VoteAnomalies").cast("double"), F.col("Reviews").cast("double")))
        .orderBy("ReviewYear")
    )


def late_reviews_by_file(typed: DataFrame) -> DataFrame:
    """Per landed file: valid reviews older than the newest review time of earlier files.

    ``typed`` is a typed read with file_name and landed_at. A file's bar is
    the largest plausible review time (no later than its own file's landing
    time) among valid rows of files landed strictly before it. The running maximum is built in two bounded levels: over the distinct
    arrival instants of each landing day, and over landing days (one row per
    calendar day). Reviews then meet their file's bar through a join on
    file_name whose small side has one row per file.
    """
    valid = typed.filter(~rejection())
    plausible = ~rejection() & (F.col("Time") <= F.unix_timestamp("landed_at"))
    per_file = typed.groupBy("file_name", "landed_at").agg(
        F.max(F.when(plausible, F.col("Time"))).alias("_fmax")
    ).withColumn("_day", F.to_date("landed_at"))

    instants = per_file.groupBy("_day", "landed_at").agg(F.max("_fmax").alias("_imax"))
    earlier_today = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.withColumn("_before_today", F.max("_imax").over(earlier_today))

    days = per_file.groupBy("_day").agg(F.max("_fmax").alias("_dmax"))
    # One row per calendar day, so this single ordered window stays small.
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_days_before", F.max("_dmax").over(earlier_days))

    bars = (
        per_file.join(instants.select("_day", "landed_at", "_before_today"), ["_day", "landed_at"])
        .join(days.select("_day", "_days_before"), "_day")
        .select("file_name", "landed_at", F.greatest("_before_today", "_days_before").alias("bar"))
    )
    late = (
        valid.select("file_name", "Time")
        .join(bars.select("file_name", "bar"), "file_name")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_if(F.col("Time") < F.col("bar")).alias("late_rows"),
        )
    )
    return (
        bars.join(late, "file_name", "left")
        .select(
            "file_name",
            "landed_at",
            F.col("bar").alias("newest_earlier_time"),
            F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        )
        .orderBy("landed_at", "file_name")
    )


# DuckDB SQL stating what vote_anomalies_by_year computes over ``P`` (the
# processed rows, supplied as ``{processed}``).
VOTE_ANOMALIES_BY_YEAR_SQL = (
    "WITH P AS ({processed}) "
    "SELECT ReviewYear, CAST(count(*) AS BIGINT) AS Reviews, "
    "CAST(count(*) FILTER (WHERE HelpfulnessNumerator > HelpfulnessDenominator) AS BIGINT) AS VoteAnomalies, "
    "CAST(count(*) FILTER (WHERE HelpfulnessNumerator > HelpfulnessDenominator) AS DOUBLE) / count(*) AS AnomalyShare "
    "FROM P GROUP BY ReviewYear ORDER BY ReviewYear NULLS FIRST"
)


def resent_files(records: DataFrame) -> DataFrame:
    """Per landed file: whether it repeats the content of a file landed earlier.

    ``records`` is the landed-record table (file_name, landed_at, record_no,
    record). A file's fingerprint is its record count plus two sums of
    independent 64-bit hashes of (record_no, record), so equal files always
    agree and different files agree only by a vanishing chance. Files are
    grouped by fingerprint with a grouped aggregate (no pairs); the original
    is the earliest landed file of its group (ties by name). One row per
    file: file_name, landed_at, records, original_file, is_resend.
    """
    per_file = records.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.xxhash64("record_no", "record").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("record_no", "record").cast("decimal(38,0)")).alias("_h2"),
    )
    originals = per_file.groupBy("records", "_h1", "_h2").agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original_file")
    )
    return (
        per_file.join(originals, ["records", "_h1", "_h2"])
        .select(
            "file_name",
            "landed_at",
            F.col("records").cast("bigint").alias("records"),
            "original_file",
            (F.col("file_name") != F.col("original_file")).alias("is_resend"),
        )
        .orderBy("landed_at", "file_name")
    )
