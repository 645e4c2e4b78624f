"""Processed zone to the three curated marts."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.marts import (
    helpfulness_by_score_band,
    top_reviewer_cohort,
    yearly_review_trends,
)
from lakeward.plans.cleaning import read_processed
from lakeward.schema import COHORT_MART, HELPFULNESS_MART, YEARLY_MART
from lakeward.sources.sinks import write_parquet

log = logging.getLogger("lakeward.curation")


def build_marts(processed: DataFrame) -> dict[str, DataFrame]:
    """The three curated marts of a processed frame, by folder name."""
    return {
        YEARLY_MART: yearly_review_trends(processed),
        HELPFULNESS_MART: helpfulness_by_score_band(processed),
        COHORT_MART: top_reviewer_cohort(processed),
    }


def run_curation(
    spark: SparkSession, processed_path: str, curated_root: str, concurrent: bool = True
) -> dict[str, int]:
    """Write each mart to ``curated_root/<mart>``, replacing it; return rows per mart.

    Each mart reads only the processed columns it needs. The three writes are
    independent, so by default they are submitted together and share the
    cluster rather than queueing behind each other.
    """
    processed = read_processed(spark, processed_path)
    marts = build_marts(processed)
    root = curated_root.rstrip("/")

    def write(name: str) -> int:
        return write_parquet(marts[name], f"{root}/{name}")

    if concurrent:
        with ThreadPoolExecutor(max_workers=len(marts)) as pool:
            rows = dict(zip(marts, pool.map(write, marts)))
    else:
        rows = {name: write(name) for name in marts}
    for name, n in rows.items():
        log.info("mart %s: %d rows", name, n)
    return rows


def mart_counts_frame(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    """Rows written per mart as a DataFrame (mart, rows)."""
    return spark.createDataFrame(list(rows.items()), "mart string, rows bigint")
