"""Merge newly landed review files into the processed zone by Id.

Plain Parquet has no row-level updates, so a merge rewrites only the year
partitions it touches, with dynamic partition overwrite. Each stored row keeps
the arrival time of the file it came from (SourceLandedAt, an extra column
that zone readers with the declared schema never see), so a copy replaces a
stored row only when its file landed no earlier. Applying the same files again
therefore changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.features import derive_review_features
from lakeward.functions.masking import mask_personal_fields
from lakeward.operators.quality import dedup_by_key, default_survivor_order, rejection
from lakeward.schema import (
    PARTITION_COLUMN,
    PROCESSED_COLUMNS,
    PROCESSED_SCHEMA,
    QUARANTINE_SCHEMA,
    REVIEW_COLUMNS,
    SOURCE_LANDED_AT,
)
from lakeward.sources.erasures import without_erased
from lakeward.sources.sinks import quarantine_files, read_if_present, replace_years
from lakeward.workspace import staged

log = logging.getLogger("lakeward.upsert")

STORED_SCHEMA = T.StructType(
    list(PROCESSED_SCHEMA.fields) + [T.StructField(SOURCE_LANDED_AT, T.TimestampType())]
)
_STORED_COLUMNS = list(PROCESSED_COLUMNS) + [SOURCE_LANDED_AT]


def _stored(spark: SparkSession, zone_path: str) -> DataFrame:
    return read_if_present(spark, zone_path, STORED_SCHEMA).select(*_STORED_COLUMNS)


def latest_copies(incoming: DataFrame, salt: str) -> DataFrame:
    """One processed row per Id from typed rows with landed_at: the latest file wins.

    Copies from the same file (or files landed at the same time) are ordered by
    their values, so the pick is deterministic.
    """
    rows = incoming.select(*REVIEW_COLUMNS, "landed_at")
    order = [F.col("landed_at").desc()] + default_survivor_order(rows.drop("landed_at"), ("Id",))
    latest = dedup_by_key(rows, ("Id",), order)
    processed = derive_review_features(mask_personal_fields(latest, salt))
    return processed.select(*PROCESSED_COLUMNS, F.col("landed_at").alias(SOURCE_LANDED_AT))


def merge_by_id(
    spark: SparkSession, incoming: DataFrame, zone_path: str, quarantine_root: str, salt: str
) -> dict[str, int]:
    """Apply typed rows (with file_name and landed_at) to the processed zone.

    The incoming rows are parsed once and staged. Rejected rows go to quarantine,
    where those of a file applied before are replaced. Valid rows insert new Ids and replace stored rows whose
    file landed no later. Nothing of erased reviewers comes back. Returns counts of rejected, winning and touched-year rows.
    """
    flagged = staged(
        incoming.select(*REVIEW_COLUMNS, F.col("file_name").alias("source_file"), "landed_at").withColumn(
            "_rejected", rejection()
        ),
        "merge-input",
    )
    quarantine_files(
        without_erased(flagged.filter("_rejected"), zone_path, salt).select(*QUARANTINE_SCHEMA.names),
        flagged.select("source_file").distinct(),
        quarantine_root,
    )
    updates = without_erased(latest_copies(flagged.filter(~F.col("_rejected")), salt), zone_path)
    stored = _stored(spark, zone_path)

    keys_u = updates.select("Id", F.col(SOURCE_LANDED_AT).alias("u_at"), F.col(PARTITION_COLUMN).alias("u_year"))
    keys_s = stored.select("Id", F.col(SOURCE_LANDED_AT).alias("s_at"), F.col(PARTITION_COLUMN).alias("s_year"))
    # Every join below has a side no larger than the incoming batch, so the
    # stored zone's keys are scanned and probed but never shuffled when that
    # side is small enough for adaptive execution to broadcast.
    matched = keys_s.join(keys_u, "Id")
    replacing = matched.filter(F.col("s_at").isNull() | (F.col("u_at") >= F.col("s_at"))).select(
        "Id", "u_year", "s_year", F.lit(True).alias("s_present")
    )
    inserting = keys_u.join(matched.select("Id"), "Id", "left_anti").select(
        "Id", "u_year", F.lit(None).cast("int").alias("s_year"), F.lit(None).cast("boolean").alias("s_present")
    )
    winners = staged(replacing.unionByName(inserting), "merge-winners")
    # Years are calendar values, a small bounded set.
    years = winners.select(F.col("u_year").alias("y")).unionByName(
        winners.filter(F.col("s_present")).select(F.col("s_year").alias("y"))
    )
    touched = [r["y"] for r in years.distinct().collect()]
    touched_years = sorted(y for y in touched if y is not None)
    null_year = any(y is None for y in touched)
    in_touched = F.col(PARTITION_COLUMN).isin(touched_years) if touched_years else F.lit(False)
    if null_year:
        in_touched = in_touched | F.col(PARTITION_COLUMN).isNull()

    ids = winners.select("Id")
    kept = stored.filter(in_touched).join(ids, "Id", "left_anti").withColumn("_won", F.lit(False))
    new = updates.join(ids, "Id", "left_semi").withColumn("_won", F.lit(True))
    content = staged(kept.unionByName(new), "merge-content")
    replace_years(content.drop("_won"), zone_path, touched)
    counts = content.agg(F.count("*").alias("rows"), F.count_if("_won").alias("won")).first()
    n, won = counts["rows"], counts["won"]
    log.info("merged %d winning rows; rewrote %d rows in %d year partitions", won, n, len(touched))
    return {"winners": won, "rewritten": n, "years": len(touched)}
