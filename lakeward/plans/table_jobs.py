"""Ready-made jobs over a folder of review tables.

Each function takes a session and the folder holding ``reviews.parquet`` and
``review_files.parquet`` and returns a DataFrame. Jobs that write zones put
them in a fresh run folder under the session's shared checkpoint folder. The
masking salt comes from configuration (lakeward.secrets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import features, masking
from lakeward.operators import behaviour, marts, privacy, profiling, quality, rings, sampling
from lakeward.plans import cleaning, curation, json_feed, serving
from lakeward.plans.audit import audit_frame
from lakeward.schema import PARTITION_COLUMN, REVIEW_COLUMNS, YEARLY_MART
from lakeward.secrets import masking_salt
from lakeward.sources import landing, readers, sinks
from lakeward.workspace import new_run_dir


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw reviews table of the folder."""
    return spark.read.parquet(f"{tables_dir}/reviews.parquet")


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-record table of the folder: one row per CSV record."""
    return spark.read.parquet(f"{tables_dir}/review_files.parquet")


def processed(spark: SparkSession, tables_dir: str, texts: bool = False) -> DataFrame:
    """The cleaned reviews, computed without writing a zone (gate enforced); Summary and Text only on request."""
    return cleaning.processed_reviews(reviews(spark, tables_dir), masking_salt(spark), texts=texts)


def _cleaned_zone(spark: SparkSession, tables_dir: str, run: str) -> cleaning.CleaningCounts:
    """Run the cleaning job on the reviews table into ``run``/processed and ``run``/quarantine."""
    return cleaning.run_cleaning(
        reviews(spark, tables_dir),
        f"{run}/processed",
        f"{run}/quarantine",
        masking_salt(spark),
        input_paths=(tables_dir,),
        persist_input=False,
    )


# Cleaning and curation jobs


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the typed reviews into a processed zone and return its rows."""
    run = new_run_dir(spark, "clean")
    _cleaned_zone(spark, tables_dir, run)
    return cleaning.read_processed(spark, f"{run}/processed")


def processed_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, then build the three curated marts; rows written per mart."""
    run = new_run_dir(spark, "curate")
    _cleaned_zone(spark, tables_dir, run)
    rows = curation.run_curation(spark, f"{run}/processed", f"{run}/curated")
    return curation.mart_counts_frame(spark, rows)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at every stage of cleaning and curation, with the share lost."""
    run = new_run_dir(spark, "audit")
    c = _cleaned_zone(spark, tables_dir, run)
    rows = curation.run_curation(spark, f"{run}/processed", f"{run}/curated")
    stages = [
        ("raw", c.raw),
        ("quarantined", c.quarantined),
        ("valid", c.valid),
        ("deduplicated", c.processed),
        ("duplicates_removed", c.duplicates_removed),
        ("written", c.processed),
    ] + list(rows.items())
    return audit_frame(spark, stages, c.raw, c.processed)


def _curated_and_registered(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Clean, curate and register the marts in a database of this run's own."""
    run = new_run_dir(spark, "serve")
    database = "lakeward_" + run.rsplit("-", 1)[-1]
    _cleaned_zone(spark, tables_dir, run)
    curation.run_curation(spark, f"{run}/processed", f"{run}/curated")
    return database, serving.register_external_tables(spark, f"{run}/curated", database)


def external_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the curated marts as SQL tables; one row per table column."""
    return _curated_and_registered(spark, tables_dir)[1]


def sql_yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving SQL over freshly registered marts: yearly trends by ascending year."""
    return serving.sql_yearly_trends(spark, _curated_and_registered(spark, tables_dir)[0])


def sql_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving SQL over freshly registered marts: helpfulness by ascending score."""
    return serving.sql_helpfulness(spark, _curated_and_registered(spark, tables_dir)[0])


def sql_top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving SQL over freshly registered marts: the cohort by descending count."""
    return serving.sql_top_reviewers(spark, _curated_and_registered(spark, tables_dir)[0])


# Marts over the cleaned reviews


def yearly_review_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review year: reviews, mean score and reviews with a reviewer id."""
    return marts.yearly_review_trends(processed(spark, tables_dir))


def helpfulness_by_score_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpfulness ratio per sentiment band and score, over reviews with votes."""
    return marts.helpfulness_by_score_band(processed(spark, tables_dir))


def overall_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unrounded mean score over all cleaned reviews."""
    return marts.overall_average(processed(spark, tables_dir))


def top_reviewer_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with at least ten reviews against the overall mean."""
    return marts.top_reviewer_cohort(processed(spark, tables_dir))


def top_k_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most prolific reviewers of the cohort."""
    return marts.top_k(marts.top_reviewer_cohort(processed(spark, tables_dir)), 10)


def yearly_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly mart plus the true distinct count of reviewers."""
    return marts.yearly_distinct_reviewers(processed(spark, tables_dir))


def monthly_review_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly measures at month grain."""
    return marts.monthly_review_trends(processed(spark, tables_dir))


def sentiment_band_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and band: reviews and mean helpfulness ratio."""
    return marts.sentiment_band_by_year(processed(spark, tables_dir))


def heavy_vs_casual_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with ten or more reviews against the rest."""
    return marts.heavy_vs_casual_reviewers(processed(spark, tables_dir))


def top_product_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least ten reviews against the overall mean."""
    return marts.top_product_cohort(processed(spark, tables_dir))


def approx_distinct_reviewers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: exact reviews and an HLL++ estimate of distinct reviewers."""
    return marts.approx_distinct_reviewers_by_year(processed(spark, tables_dir))


def score_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and score: reviews and their share of the year."""
    return marts.score_mix_by_year(processed(spark, tables_dir))


def review_length_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score: reviews and text-length measures."""
    return marts.review_length_by_score(processed(spark, tables_dir, texts=True))


def product_review_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, first and last review date and the days between."""
    return marts.product_review_span(processed(spark, tables_dir))


def vote_anomalies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: reviews whose helpful votes exceed all votes."""
    from lakeward.operators.monitoring import vote_anomalies_by_year as anomalies

    return anomalies(processed(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: whether it repeats an earlier landed file, and which one."""
    from lakeward.operators.monitoring import resent_files as resent

    return resent(review_records(spark, tables_dir))


def zone_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and row share per ReviewYear folder of a freshly written processed zone."""
    from lakeward.operators.monitoring import zone_partition_report as report

    run = new_run_dir(spark, "zone-report")
    _cleaned_zone(spark, tables_dir, run)
    return report(readers.read_processed_zone(spark, f"{run}/processed"))


# Row-level transforms


def epoch_to_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its UTC date, year and month instead of the raw time."""
    return features.epoch_to_calendar(reviews(spark, tables_dir))


def safe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its helpfulness ratio."""
    return features.safe_ratio(reviews(spark, tables_dir))


def score_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its sentiment band."""
    return features.score_band(reviews(spark, tables_dir))


def derive_review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with all derived columns, without the raw time."""
    return features.derive_review_features(reviews(spark, tables_dir))


def salted_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its reviewer id replaced by the salted SHA-256 hash."""
    df = reviews(spark, tables_dir)
    salt = masking_salt(spark)
    masking.hide_in_plans(df)
    return df.withColumn("UserId", masking.salted_hash("UserId", salt))


def redact_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with the display name redacted."""
    return masking.redact_column(reviews(spark, tables_dir), "ProfileName")


def mask_personal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with the reviewer id hashed and the display name redacted."""
    return masking.mask_personal_fields(reviews(spark, tables_dir), masking_salt(spark))


# Validation and quality


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review flagged quarantined when Id or Score is NULL."""
    return quality.quarantine_split(reviews(spark, tables_dir))


def row_loss_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row-loss verdict: raw and valid counts and whether the gate passes."""
    return quality.row_loss_verdict(reviews(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole valid row per review Id."""
    valid, _ = quality.split_valid_rejected(reviews(spark, tables_dir))
    return quality.dedup_by_key(valid, ("Id",))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found more than once: copies, valid copies and distinct versions."""
    return quality.duplicate_id_report(reviews(spark, tables_dir))


def reviewer_behaviour_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signs of unusual behaviour for every reviewer of the cohort."""
    return behaviour.reviewer_behaviour_audit(processed(spark, tables_dir, texts=True))


def cross_posted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews posted several times under different Ids."""
    return behaviour.cross_posted_reviews(reviews(spark, tables_dir), masking_salt(spark))


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer accounts connected by posting the same texts."""
    return rings.reviewer_rings(reviews(spark, tables_dir), masking_salt(spark))


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers whom a few facts about one review would single out."""
    return privacy.reidentification_risk(reviews(spark, tables_dir))


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected rows to quarantine and read them back; without rejects nothing is written."""
    run = new_run_dir(spark, "quarantine")
    _, rejected = quality.split_valid_rejected(reviews(spark, tables_dir))
    if rejected.isEmpty():
        return rejected.select(*REVIEW_COLUMNS)
    sinks.write_quarantine(rejected, f"{run}/quarantine")
    return spark.read.parquet(sinks.quarantine_folder(f"{run}/quarantine")).select(*REVIEW_COLUMNS)


def json_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the lines of the JSON feed into a processed zone and read it back."""
    run = new_run_dir(spark, "json-feed")
    lines = spark.read.parquet(f"{tables_dir}/review_json.parquet")
    json_feed.ingest_feed(lines, f"{run}/processed", f"{run}/quarantine", masking_salt(spark))
    return cleaning.read_processed(spark, f"{run}/processed")


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the raw reviews with a fixed seed."""
    return sampling.sample_rows(reviews(spark, tables_dir), 0.01, seed=17)


# Zones: write and read back


def parquet_sink_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned reviews partitioned by year twice (the second replaces
    the first) and read the root back."""
    run = new_run_dir(spark, "zone")
    p = processed(spark, tables_dir, texts=True)
    sinks.write_parquet_partitioned(p, f"{run}/processed")
    sinks.write_parquet_partitioned(p, f"{run}/processed")
    return cleaning.read_processed(spark, f"{run}/processed")


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the yearly mart over an older copy of its folder and read it back."""
    run = new_run_dir(spark, "mart")
    mart = marts.yearly_review_trends(processed(spark, tables_dir))
    sinks.write_parquet(mart.limit(1), f"{run}/{YEARLY_MART}")
    sinks.write_parquet(mart, f"{run}/{YEARLY_MART}")
    return spark.read.parquet(f"{run}/{YEARLY_MART}")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed zone read whole; ReviewYear comes from folder names, last."""
    run = new_run_dir(spark, "scan")
    _cleaned_zone(spark, tables_dir, run)
    return readers.read_processed_zone(spark, f"{run}/processed")


def processed_year_slice(spark: SparkSession, tables_dir: str, year: int = 2011) -> DataFrame:
    """One review year of the processed zone; only that year's folder is read."""
    run = new_run_dir(spark, "slice")
    _cleaned_zone(spark, tables_dir, run)
    zone = readers.read_processed_zone(spark, f"{run}/processed")
    return zone.filter(F.col(PARTITION_COLUMN) == F.lit(year))


def scan_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews table opened through the format allow-list as parquet."""
    return readers.scan_by_format(spark, f"{tables_dir}/reviews.parquet", "parquet")


# Profiling


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and column names and types of the reviews table."""
    return profiling.profile_shape(reviews(spark, tables_dir))


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the reviews table."""
    return quality.null_counts(reviews(spark, tables_dir))


def profile_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows minus distinct Ids, NULL Ids counting as one value."""
    return profiling.profile_duplicate_keys(reviews(spark, tables_dir))


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per score value after the lenient cast."""
    return profiling.profile_histogram(reviews(spark, tables_dir))


def profile_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest review time as epochs and UTC text."""
    return profiling.profile_time_range(reviews(spark, tables_dir))


def profile_pii_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose names suggest personal data, with positions."""
    return profiling.profile_pii_columns(reviews(spark, tables_dir))


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row profile of the reviews table, also written as one JSON document."""
    path = f"{tables_dir}/reviews.parquet"
    report = profiling.profile_dataset(readers.scan_by_format(spark, path, "parquet"), path, "parquet")
    return profiling.write_profile(report, f"{new_run_dir(spark, 'profile')}/profile")


# Landing records


def landing_skip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped landing records, written under the quarantine folder and read back."""
    run = new_run_dir(spark, "skip-log")
    path = f"{run}/quarantine/landing_skipped"
    landing.skip_log(review_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its header and whether it names the review columns."""
    return landing.header_check(review_records(spark, tables_dir))


def landing_column_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept landing records mapped to the review columns by header name."""
    return landing.column_map(review_records(spark, tables_dir))


def landing_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy landed records to a raw zone of quoted .txt files; the kept rows read back."""
    run = new_run_dir(spark, "landing")
    kept, _ = landing.landing_copy(review_records(spark, tables_dir), f"{run}/raw", f"{run}/quarantine/skipped")
    return kept


def landing_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the kept landing rows as quoted .txt and read them back."""
    run = new_run_dir(spark, "text")
    sinks.write_landing_text(landing.column_map(review_records(spark, tables_dir)), f"{run}/raw")
    return sinks.read_landing_text(spark, f"{run}/raw")


# DuckDB SQL stating what the zone and audit jobs return, over ``P`` (the
# processed rows, supplied as ``{processed}``) and the ``reviews`` table.
_ZONE_COLUMNS_YEAR_LAST = (
    "Id, ProductId, UserId, ProfileName, HelpfulnessNumerator, HelpfulnessDenominator, Score, "
    "Summary, Text, ReviewDate, ReviewMonth, HelpfulnessRatio, SentimentBand, ReviewYear"
)
PARQUET_SCAN_SQL = "WITH P AS ({processed}) SELECT " + _ZONE_COLUMNS_YEAR_LAST + " FROM P"
PROCESSED_YEAR_SLICE_SQL = (
    "WITH P AS ({processed}) SELECT " + _ZONE_COLUMNS_YEAR_LAST + " FROM P WHERE ReviewYear = 2011"
)
SCAN_BY_FORMAT_SQL = "SELECT * FROM reviews"

_MART_COUNTS_SQL = (
    "SELECT 'yearly_review_trends' AS mart, CAST(count(DISTINCT ReviewYear) + max(CASE WHEN ReviewYear IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows FROM P "
    "UNION ALL SELECT 'helpfulness_by_score_band', CAST(count(*) AS BIGINT) FROM "
    "(SELECT DISTINCT SentimentBand, Score FROM P WHERE HelpfulnessRatio IS NOT NULL) AS h "
    "UNION ALL SELECT 'top_reviewer_cohort', CAST(count(*) AS BIGINT) FROM "
    "(SELECT UserId FROM P GROUP BY UserId HAVING count(Id) >= 10) AS c"
)
PROCESSED_TO_CURATED_SQL = "WITH P AS ({processed}) " + _MART_COUNTS_SQL

ROW_COUNT_AUDIT_SQL = (
    "WITH P AS ({processed}), m AS (" + _MART_COUNTS_SQL + "), "
    "c AS (SELECT count(*) AS raw, count(*) FILTER (WHERE Id IS NULL OR Score IS NULL) AS quarantined FROM reviews), "
    "w AS (SELECT count(*) AS written FROM P), "
    "s AS (SELECT 'raw' AS stage, raw AS rows FROM c "
    "UNION ALL SELECT 'quarantined', quarantined FROM c "
    "UNION ALL SELECT 'valid', raw - quarantined FROM c "
    "UNION ALL SELECT 'deduplicated', written FROM w "
    "UNION ALL SELECT 'duplicates_removed', raw - quarantined - written FROM c CROSS JOIN w "
    "UNION ALL SELECT 'written', written FROM w "
    "UNION ALL SELECT mart, rows FROM m) "
    "SELECT stage, CAST(rows AS BIGINT) AS rows, "
    "CASE WHEN raw > 0 THEN 100.0 * (raw - written) / raw END AS pct_lost FROM s CROSS JOIN c CROSS JOIN w"
)
