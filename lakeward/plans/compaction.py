"""Merge the small files of a processed zone into larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.plans.upsert import STORED_SCHEMA
from lakeward.schema import PARTITION_COLUMN
from lakeward.sources.sinks import write_parquet_partitioned

TARGET_BYTES = 128 * 1024 * 1024


def _files_by_year(spark: SparkSession, zone_path: str) -> DataFrame:
    zone = spark.read.schema(STORED_SCHEMA).parquet(zone_path)
    per_file = zone.groupBy(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows"))
    return per_file.groupBy(PARTITION_COLUMN).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_zone(spark: SparkSession, zone_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the zone with files of about ``target_bytes``; no row changes.

    Returns ReviewYear, rows, files_before and files_after for each year.
    """
    # One row for each year.
    before = _files_by_year(spark, zone_path).collect()
    year, part, parts = F.col(PARTITION_COLUMN), F.lit(0).cast("bigint"), 0
    for r in before:
        n = -(-r["bytes"] // target_bytes)
        parts += n
        if n > 1:
            part = F.when(year.eqNullSafe(F.lit(r[PARTITION_COLUMN])), F.pmod(F.xxhash64("Id"), F.lit(n))).otherwise(part)
    zone = spark.read.schema(STORED_SCHEMA).parquet(zone_path)
    write_parquet_partitioned(zone.repartition(max(1, parts), year, part), zone_path)
    old = spark.createDataFrame(
        [(r[PARTITION_COLUMN], r["files"]) for r in before], "year int, files_before bigint"
    )
    new = _files_by_year(spark, zone_path)
    return new.join(old, new[PARTITION_COLUMN].eqNullSafe(old["year"])).select(
        PARTITION_COLUMN, "rows", "files_before", F.col("files").alias("files_after")
    )
