"""The landing copy as a job that can run again and again over a growing landing folder.

Each run copies only the files that no earlier run copied. It adds one batch
folder to the raw zone, with the copied rows as quoted text and a list of the
files that they came from. The folder appears by one rename, when everything
else is written: after a failure the same files are simply copied by the next
run, and readers never see half a batch. Runs must not overlap in time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.schema import REVIEW_COLUMNS
from lakeward.sources.landing import fields_by_header
from lakeward.sources.readers import CORRUPT_COLUMN, read_landed_text, with_file_info
from lakeward.sources.sinks import folder_exists, publish_folder, write_landing_text
from lakeward.workspace import staged

_FILE_COUNTS = "file_name string, rows_read bigint, rows_copied bigint, rows_skipped bigint"


def landed_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every file in the raw zone with its numbers of records: rows_read, rows_copied and rows_skipped."""
    if not folder_exists(spark, raw_path):
        return spark.createDataFrame([], _FILE_COUNTS)
    found = spark.read.schema(_FILE_COUNTS).option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return found.parquet(raw_path)


def skipped_records(spark: SparkSession, raw_path: str, log_path: str) -> DataFrame:
    """file_name and record of everything skipped; what a failed run logged does not count."""
    log = spark.read.schema("file_name string, record string, batch string").parquet(log_path)
    batches = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(raw_path)
    published = batches.select(F.regexp_extract("path", "/batch-([0-9a-f]+)/files/[^/]*$", 1).alias("batch")).distinct()
    return log.join(published, "batch", "left_semi").select("file_name", "record")


def _records_per_file(parsed: DataFrame) -> DataFrame:
    """Counts for each file without its header, which is its first row."""
    is_wrong = F.col(CORRUPT_COLUMN).isNotNull()
    counted = parsed.groupBy("file_name").agg(
        (F.count(F.lit(1)) - 1).alias("rows_read"),
        (F.count_if(is_wrong) - F.min_by(is_wrong.cast("int"), "_row")).alias("rows_skipped"),
    )
    return counted.withColumn("rows_copied", F.col("rows_read") - F.col("rows_skipped"))


def land_raw_zone(
    spark: SparkSession, landing_root: str, raw_path: str, log_path: str, columns: tuple[str, ...] = REVIEW_COLUMNS
) -> DataFrame:
    """Copy the files under ``landing_root`` that the raw zone lacks; return all its files with their counts.

    Columns follow each file's header. Records with another number of fields are
    skipped, and logged as Parquet under ``log_path``. A file is known by its name
    below the landing folder, so a resend under a new name is copied again. Files
    with nothing but a header are reported with zeros; Spark passes over files of no bytes.
    """
    raw_path, n = raw_path.rstrip("/"), len(columns)
    files = with_file_info(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_root), landing_root
    ).select("path", "file_name")
    new = staged(files.join(landed_files(spark, raw_path), "file_name", "left_anti"), "new-files")
    # Spark's readers take the paths as a list, which is no longer than their own listing of the folder.
    paths = [r.path for r in new.select("path").collect()]
    if paths:
        batch = uuid.uuid4().hex
        parsed = staged(read_landed_text(spark, landing_root, n, files=paths), "landed-text")
        kept, skipped = fields_by_header(parsed, columns)
        spare = f"{raw_path}/.batch-{batch}"
        skipped.write.parquet(f"{log_path.rstrip('/')}/batch={batch}")
        write_landing_text(kept, f"{spare}/text", columns)
        counts = new.select("file_name").join(_records_per_file(parsed), "file_name", "left").na.fill(0)
        counts.select("file_name", "rows_read", "rows_copied", "rows_skipped").coalesce(1).write.parquet(f"{spare}/files")
        publish_folder(spark, spare, f"{raw_path}/batch-{batch}")
    return landed_files(spark, raw_path)
