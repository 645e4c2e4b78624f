"""Raw reviews to the processed zone.

Order of work: typed rows are flagged once and kept (memory and disk);
rejected rows are written to quarantine unmasked, and the same pass observes
the raw, valid and per-column NULL counts; the row-loss gate runs; only then are
valid rows deduplicated by Id, masked, given derived columns and written to
the processed zone, partitioned by ReviewYear. A failed gate leaves the
processed zone untouched. The input is parsed once.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeward.functions.features import derive_review_features
from lakeward.functions.masking import mask_personal_fields
from lakeward.operators.quality import dedup_by_key, default_survivor_order, enforce_gate, rejection
from lakeward.schema import (
    DEFAULT_MIN_RETAINED,
    PARTITION_COLUMN,
    PROCESSED_COLUMNS,
    REVIEW_COLUMNS,
    SOURCE_LANDED_AT,
)
from lakeward.sources.erasures import without_erased
from lakeward.sources.readers import read_processed_zone
from lakeward.sources.sinks import write_parquet_partitioned, write_quarantine
from lakeward.workspace import paths_overlap

log = logging.getLogger("lakeward.cleaning")


@dataclass
class CleaningCounts:
    raw: int = 0
    quarantined: int = 0
    valid: int = 0
    processed: int = 0
    null_counts: dict[str, int] = field(default_factory=dict)

    @property
    def duplicates_removed(self) -> int:
        return self.valid - self.processed


# The last columns by which copies of an Id are ordered, and the widest.
TEXT_COLUMNS = ("Summary", "Text")


def process_valid(valid: DataFrame, salt: str) -> DataFrame:
    """Valid review rows to processed rows: dedup by Id, mask, derive, in zone order.

    Rows may come without the text columns. Copies are ordered by those last, so
    the other columns of the result stay the same. Rows with landed_at keep it as
    SourceLandedAt, of equal copies the latest.
    """
    columns = [c for c in REVIEW_COLUMNS if c in valid.columns]
    landed = [c for c in ("landed_at",) if c in valid.columns]
    order = default_survivor_order(valid.select(*columns), ("Id",)) + [F.col(c).desc() for c in landed]
    deduped = dedup_by_key(valid.select(*columns, *landed), ("Id",), order)
    processed = derive_review_features(mask_personal_fields(deduped, salt))
    return processed.select(
        *(c for c in PROCESSED_COLUMNS if c in processed.columns), *(F.col(c).alias(SOURCE_LANDED_AT) for c in landed)
    )


def _stage_metrics() -> list:
    return [
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~F.col("_rejected")).alias("valid"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REVIEW_COLUMNS],
    ]


def _counts_from(row) -> CleaningCounts:
    counts = CleaningCounts(
        raw=int(row["raw"]),
        valid=int(row["valid"]),
        quarantined=int(row["raw"]) - int(row["valid"]),
        null_counts={c: int(row[f"null_{c}"]) for c in REVIEW_COLUMNS},
    )
    log.info("null counts per column: %s", counts.null_counts)
    return counts


def count_stages(flagged: DataFrame) -> CleaningCounts:
    """Raw, valid and per-column NULL counts in one global aggregate."""
    return _counts_from(flagged.agg(*_stage_metrics()).first())


def processed_reviews(
    raw: DataFrame, salt: str, min_retained: float = DEFAULT_MIN_RETAINED, texts: bool = True
) -> DataFrame:
    """The processed rows of ``raw`` without writing any zone.

    Without ``texts``, Summary and Text are neither read nor shuffled nor returned.

    Runs the row-loss gate (one global aggregate) and returns the lazy
    processed frame, for marts computed straight from raw rows.
    """
    columns = [c for c in REVIEW_COLUMNS if texts or c not in TEXT_COLUMNS]
    flagged = raw.select(*columns).withColumn("_rejected", rejection())
    agg = flagged.agg(F.count(F.lit(1)).alias("raw"), F.count_if(~F.col("_rejected")).alias("valid")).first()
    enforce_gate(agg["raw"], agg["valid"], min_retained)
    return process_valid(flagged.filter(~F.col("_rejected")).drop("_rejected"), salt)


def run_cleaning(
    raw: DataFrame,
    processed_path: str,
    quarantine_root: str,
    salt: str,
    min_retained: float = DEFAULT_MIN_RETAINED,
    input_paths: tuple[str, ...] = (),
    persist_input: bool = True,
    balance_files: bool = True,
    mask_quarantine: bool = False,
) -> CleaningCounts:
    """Clean ``raw`` into the processed zone; return the stage counts.

    Raises RowLossGateError, before the processed zone is touched, when fewer
    than ``min_retained`` of the raw rows are valid.

    ``persist_input`` keeps the parsed input (memory and disk) so text files
    are parsed once; turn it off for columnar input, which is cheaper to
    scan again with pruning. ``balance_files`` (on by default) adds a
    rebalance by year before the write: adaptive execution splits a large
    year into advisory-sized partitions and packs small ones, so each output
    file holds one year and file counts follow the data rather than tasks
    times years. It costs one extra shuffle and saves every later read from
    millions of small files. Rejected rows are kept unmasked so they can be
    replayed; ``mask_quarantine`` hashes and redacts them like processed rows.
    If ``raw`` has file_name and landed_at, both zones keep where their rows came
    from, which later merges need. Rows of erased reviewers go to neither zone.
    """
    for p in input_paths:
        for out in (processed_path, quarantine_root):
            if paths_overlap(p, out):
                raise ValueError(f"output {out} overlaps input {p}")
    origin = [c for c in ("file_name", "landed_at") if c in raw.columns]
    flagged = raw.select(*REVIEW_COLUMNS, *origin).withColumn("_rejected", rejection())
    if persist_input:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The quarantine write reads every row, so the stage counts ride on it.
        stages = Observation(f"stages-{uuid.uuid4().hex}")
        observed = flagged.observe(stages, *_stage_metrics())
        rejects = observed.filter(F.col("_rejected")).drop("_rejected").withColumnRenamed("file_name", "source_file")
        rejects = without_erased(rejects, processed_path, salt)
        if mask_quarantine:
            rejects = mask_personal_fields(rejects, salt)
        written_rejects = write_quarantine(rejects, quarantine_root)
        counts = _counts_from(stages.get)
        log.info("quarantined %d rows to %s", written_rejects, quarantine_root)
        enforce_gate(counts.raw, counts.valid, min_retained)
        log.info("row-loss gate passed: %d valid of %d raw", counts.valid, counts.raw)
        processed = process_valid(flagged.filter(~F.col("_rejected")).drop("_rejected"), salt)
        processed = without_erased(processed, processed_path)
        if balance_files:
            processed = processed.hint("rebalance", PARTITION_COLUMN)
        counts.processed = write_parquet_partitioned(processed, processed_path)
    finally:
        if persist_input:
            flagged.unpersist()
    log.info(
        "raw=%d quarantined=%d valid=%d duplicates_removed=%d written=%d",
        counts.raw,
        counts.quarantined,
        counts.valid,
        counts.duplicates_removed,
        counts.processed,
    )
    return counts


def read_processed(spark, processed_path: str) -> DataFrame:
    """The processed zone in job column order."""
    return read_processed_zone(spark, processed_path).select(*PROCESSED_COLUMNS)


# DuckDB SQL stating what the cleaning computes, over a ``reviews`` table:
# valid rows, one per Id (the first copy in column order, NULLs last), masked
# with the salt and given the derived columns. Used by tests as a reference.
PROCESSED_REVIEWS_SQL = """
SELECT Id, ProductId, sha256(UserId || '{salt}') AS UserId, 'REDACTED' AS ProfileName,
       HelpfulnessNumerator, HelpfulnessDenominator, Score, Summary, Text,
       ReviewDate,
       CAST(year(ReviewDate) AS INTEGER) AS ReviewYear,
       CAST(month(ReviewDate) AS INTEGER) AS ReviewMonth,
       CASE WHEN HelpfulnessDenominator <> 0
            THEN CAST(HelpfulnessNumerator AS DOUBLE) / HelpfulnessDenominator END AS HelpfulnessRatio,
       CASE WHEN Score >= 4 THEN 'Positive' WHEN Score = 3 THEN 'Neutral' ELSE 'Negative' END AS SentimentBand
FROM (
    SELECT *,
           DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS ReviewDate,
           row_number() OVER (
               PARTITION BY Id
               ORDER BY ProductId ASC NULLS LAST, UserId ASC NULLS LAST, ProfileName ASC NULLS LAST,
                        HelpfulnessNumerator ASC NULLS LAST, HelpfulnessDenominator ASC NULLS LAST,
                        Score ASC NULLS LAST, Time ASC NULLS LAST, Summary ASC NULLS LAST, Text ASC NULLS LAST
           ) AS copy_rank
    FROM reviews
    WHERE Id IS NOT NULL AND Score IS NOT NULL
) AS ranked
WHERE copy_rank = 1
"""
