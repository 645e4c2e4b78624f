"""Carry out erasure requests: remove reviewers from the processed zone, quarantine and marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.masking import hide_in_plans, salted_hash
from lakeward.plans.curation import run_curation
from lakeward.plans.upsert import STORED_SCHEMA
from lakeward.schema import MART_NAMES, PARTITION_COLUMN, QUARANTINE_SCHEMA
from lakeward.sources.erasures import remember_erased
from lakeward.sources.sinks import previous_version, quarantine_folder, read_if_present, replace_years, write_parquet
from lakeward.workspace import staged

log = logging.getLogger("lakeward.erasure")


def _empty_previous_version(spark: SparkSession, path: str) -> None:
    """The version that the last write replaced holds erased reviewers too."""
    spark.createDataFrame([], "erased string").write.mode("overwrite").parquet(previous_version(path))


def erase_reviewers(
    requests: DataFrame, processed_path: str, quarantine_root: str, curated_root: str, salt: str
) -> DataFrame:
    """Remove all data of the reviewers in ``requests`` (UserId, not hashed); return a receipt for each.

    A receipt has the hashed UserId, processed_removed and quarantine_removed, the
    rows removed from each place. The reviewers go on the zone's erasure list
    first, so no later run brings them back, and a request that
    failed half way can be repeated. Only the review years that hold their rows are
    written anew; the marts are rebuilt. Landed files stay as they are.
    """
    spark = requests.sparkSession
    hide_in_plans(requests)
    named = requests.filter(F.col("UserId").isNotNull()).select(salted_hash("UserId", salt).alias("UserId"))
    users = staged(named.distinct(), "erasure-users")
    remember_erased(users, processed_path)

    zone = read_if_present(spark, processed_path, STORED_SCHEMA)
    quarantine = quarantine_folder(quarantine_root)
    rejected = read_if_present(spark, quarantine, QUARANTINE_SCHEMA)
    hashed = rejected.withColumn("hashed", salted_hash("UserId", salt))
    # One row for each user and year.
    found = staged(zone.join(users, "UserId", "left_semi").groupBy("UserId", PARTITION_COLUMN).count(), "erasure-counts")
    in_zone = found.groupBy("UserId").agg(F.sum("count").alias("processed_removed"))
    in_quarantine = hashed.groupBy(F.col("hashed").alias("UserId")).agg(F.count("*").alias("quarantine_removed"))
    receipts = users.join(in_zone, "UserId", "left").join(in_quarantine, "UserId", "left")
    receipts = staged(receipts.na.fill(0), "erasure-receipts")

    years = [r[0] for r in found.select(PARTITION_COLUMN).distinct().collect()]
    if years:
        in_years = F.coalesce(F.col(PARTITION_COLUMN).isin([y for y in years if y is not None]), F.lit(None in years))
        remaining = zone.filter(in_years).join(users, "UserId", "left_anti").select(*STORED_SCHEMA.names)
        replace_years(staged(remaining, "erasure-remaining"), processed_path, years)
    others = hashed.join(users.withColumnRenamed("UserId", "hashed"), "hashed", "left_anti")
    write_parquet(others.select(*QUARANTINE_SCHEMA.names), quarantine)
    run_curation(spark, processed_path, curated_root)
    for path in (processed_path, quarantine, *(f"{curated_root.rstrip('/')}/{mart}" for mart in MART_NAMES)):
        _empty_previous_version(spark, path)
    log.info("erased reviewers from %d review years", len(years))
    return receipts
