"""The list of erased reviewers that stands beside a processed zone.

It holds hashed reviewer ids only. Every job that writes reviews to the zone or
to quarantine leaves out the reviewers on it, so that files that land again, or
are cleaned again, bring nobody back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.masking import salted_hash
from lakeward.sources.sinks import folder_exists, read_if_present

_SCHEMA_TEXT = "ErasedUserId string"


def erasure_list(processed_path: str) -> str:
    """The folder of the list that belongs to a processed zone."""
    return f"{processed_path.rstrip('/')}_erased_reviewers"


def _erased(rows: DataFrame, processed_path: str) -> DataFrame:
    spark = rows.sparkSession
    schema = spark.createDataFrame([], _SCHEMA_TEXT).schema
    return read_if_present(spark, erasure_list(processed_path), schema)


def remember_erased(hashed_ids: DataFrame, processed_path: str) -> None:
    """Add hashed reviewer ids (UserId) to the list; ids already there are not repeated."""
    new = hashed_ids.select(F.col("UserId").alias("ErasedUserId")).distinct()
    known = _erased(hashed_ids, processed_path)
    new.join(known, "ErasedUserId", "left_anti").write.mode("append").parquet(erasure_list(processed_path))


def without_erased(rows: DataFrame, processed_path: str, salt: str | None = None) -> DataFrame:
    """``rows`` without those of erased reviewers. With a ``salt``, UserId is not hashed yet. A NULL UserId stays."""
    if not folder_exists(rows.sparkSession, erasure_list(processed_path)):
        return rows
    erased = _erased(rows, processed_path)
    user = F.col("UserId") if salt is None else salted_hash("UserId", salt)
    hashed = rows.withColumn("_hashed_user", user)
    return hashed.join(erased, F.col("_hashed_user") == F.col("ErasedUserId"), "left_anti").drop("_hashed_user")
