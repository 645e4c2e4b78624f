"""Every version of each review, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.features import derive_review_features, utc_date_of_epoch
from lakeward.functions.masking import mask_personal_fields
from lakeward.operators.quality import dedup_by_key, rejection
from lakeward.schema import PARTITION_COLUMN, PROCESSED_COLUMNS


def review_versions(typed: DataFrame, salt: str) -> DataFrame:
    """Processed columns with version (from 1), valid_from and valid_to (NULL: current).

    ``typed`` is a typed read of landed files with file_name and landed_at. Of
    copies that landed at the same time, the last record of the last file
    counts. A copy that repeats the one before it starts no version.
    """
    # A landed file is read by one task, so this number follows the order of its records.
    placed = typed.withColumn("_place", F.monotonically_increasing_id()).filter(~rejection())
    copies = dedup_by_key(placed, ("Id", "landed_at"), [F.col("file_name").desc(), F.col("_place").desc()])
    rows = derive_review_features(mask_personal_fields(copies, salt)).select(*PROCESSED_COLUMNS, "landed_at")
    by_time = Window.partitionBy("Id").orderBy("landed_at")
    values = F.struct(*PROCESSED_COLUMNS)
    changed = rows.withColumn("_same", F.lag(values).over(by_time).eqNullSafe(values)).filter(~F.col("_same"))
    return changed.select(
        *PROCESSED_COLUMNS,
        F.row_number().over(by_time).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
    )


def _utc_day(moment: str) -> Column:
    return utc_date_of_epoch(F.unix_timestamp(moment))


def trend_restatements(versions: DataFrame) -> DataFrame:
    """Every change that a day's landed files made to a year's figures, with the figures before and after.

    ``versions`` is the result of review_versions. A year's figures on a day are
    its reviews and mean score (2 places) over the versions current at the end
    of that UTC day. Only days that changed them give a row; a year that lost all
    its reviews has 0 and NULL.

    Each version adds itself on the day it came and takes itself away on the day
    it was replaced. Summed by year and day, that leaves one row per year and day
    with changes, however many reviews there are, and running totals do the rest.
    """
    dated = versions.select(
        PARTITION_COLUMN, "Score", _utc_day("valid_from").alias("came"), _utc_day("valid_to").alias("went")
    ).filter(~F.col("came").eqNullSafe(F.col("went")))
    steps = F.inline(
        F.array(
            F.struct(F.col("came").alias("LandedOn"), F.lit(1).alias("sign")),
            F.struct(F.col("went").alias("LandedOn"), F.lit(-1).alias("sign")),
        )
    )
    changes = (
        dated.select(PARTITION_COLUMN, "Score", steps)
        .filter(F.col("LandedOn").isNotNull())
        .groupBy(PARTITION_COLUMN, "LandedOn")
        .agg(F.sum("sign").alias("reviews"), F.sum(F.col("sign") * F.col("Score")).alias("scores"))
    )
    by_day = Window.partitionBy(PARTITION_COLUMN).orderBy("LandedOn")
    total = F.sum("reviews").over(by_day)
    figures = changes.select(
        "LandedOn", PARTITION_COLUMN, total.alias("TotalReviews"),
        F.round(F.try_divide(F.sum("scores").over(by_day).cast("double"), total.cast("double")), 2).alias("AvgScore"),
    )
    before = figures.withColumns(
        {"PreviousTotal": F.lag("TotalReviews", 1, 0).over(by_day), "PreviousAvg": F.lag("AvgScore").over(by_day)}
    )
    same = (F.col("TotalReviews") == F.col("PreviousTotal")) & F.col("AvgScore").eqNullSafe(F.col("PreviousAvg"))
    return before.filter(~same)
