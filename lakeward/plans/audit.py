"""Stage row counts as a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def audit_frame(spark: SparkSession, stages: list[tuple[str, int]], raw: int, kept: int) -> DataFrame:
    """(stage, rows, pct_lost); pct_lost = 100 * (raw - kept) / raw on every row, NULL for no raw rows."""
    df = spark.createDataFrame(stages, "stage string, rows bigint")
    lost = F.lit(100.0) * (F.lit(raw) - F.lit(kept)).cast("double") / F.lit(float(raw) if raw else 1.0)
    return df.withColumn("pct_lost", F.when(F.lit(raw) > 0, lost).cast("double"))
