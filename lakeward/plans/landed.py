"""Jobs over landed review files: cleaning, the full refresh and quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.casts import lenient_bigint, lenient_int
from lakeward.operators import quality
from lakeward.plans import cleaning, curation, serving
from lakeward.plans.audit import audit_frame
from lakeward.schema import DEFAULT_MIN_RETAINED, NUMERIC_REVIEW_COLUMNS
from lakeward.sources import readers

log = logging.getLogger("lakeward.landed")


def raw_to_processed(
    spark: SparkSession,
    landing_root: str,
    processed_path: str,
    quarantine_root: str,
    salt: str,
    min_retained: float = DEFAULT_MIN_RETAINED,
) -> cleaning.CleaningCounts:
    """Typed read of every landed file, then the cleaning job."""
    raw = readers.read_landed_csv(spark, landing_root, file_info=True)
    return cleaning.run_cleaning(
        raw, processed_path, quarantine_root, salt, min_retained, input_paths=(landing_root,)
    )


def lake_refresh(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    salt: str,
    database: str = serving.DEFAULT_DATABASE,
    min_retained: float = DEFAULT_MIN_RETAINED,
) -> DataFrame:
    """Landed files to processed zone to curated marts to SQL tables.

    Stages run in order and a failed gate raises before the processed zone,
    the marts or the catalog change. Every stage overwrites, so a rerun after a
    stop starts again from the landed files with the same result. Returns one
    row per stage: (stage, rows, pct_lost).
    """
    lake = lake_root.rstrip("/")
    counts = raw_to_processed(
        spark, landing_root, f"{lake}/processed", f"{lake}/quarantine", salt, min_retained
    )
    marts = curation.run_curation(spark, f"{lake}/processed", f"{lake}/curated")
    serving.register_external_tables(spark, f"{lake}/curated", database)
    stages = [
        ("raw", counts.raw),
        ("quarantined", counts.quarantined),
        ("valid", counts.valid),
        ("duplicates_removed", counts.duplicates_removed),
        ("processed", counts.processed),
    ] + list(marts.items())
    return audit_frame(spark, stages, counts.raw, counts.processed)


def raw_null_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """NULLs per review column after the typed read, in schema order."""
    return quality.null_counts(readers.csv_scan_typed(spark, landing_root))


def quarantine_reasons(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rejected rows of the typed read, by reason."""
    return quality.quarantine_reasons(readers.csv_scan_typed(spark, landing_root))


def quarantine_rate_by_file(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landed file: rows, quarantined rows, wrong field counts and the rate."""
    typed = readers.read_landed_csv(spark, landing_root, file_info=True, keep_corrupt=True)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_root)
    listed = readers.with_file_info(files, landing_root).select("file_name", "landed_at")
    return quality.quarantine_rate_by_file(typed, listed)


def lenient_casts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each distinct numeric text of the landed files with its lenient casts.

    One row per distinct non-NULL text of the numeric review fields: raw,
    as_int and as_bigint.
    """
    texts = readers.landing_scan(spark, landing_root).select(
        F.explode(F.array(*[F.col(c) for c in NUMERIC_REVIEW_COLUMNS])).alias("raw")
    )
    return (
        texts.filter(F.col("raw").isNotNull())
        .distinct()
        .select("raw", lenient_int("raw").alias("as_int"), lenient_bigint("raw").alias("as_bigint"))
    )


def late_reviews_by_file(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landed file: valid reviews older than anything already landed before it."""
    from lakeward.operators.monitoring import late_reviews_by_file as late

    return late(readers.read_landed_csv(spark, landing_root, file_info=True))
