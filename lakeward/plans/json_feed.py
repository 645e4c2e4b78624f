"""The JSON Lines review feed to the processed zone.

The feed's producers do not agree on types: a score may be a number or text, a
review time epoch seconds or a UTC timestamp. Every value is read as text first
and given its type by one rule, so no line is lost to schema inference.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.quality import enforce_gate, rejection
from lakeward.plans.cleaning import process_valid
from lakeward.schema import DEFAULT_MIN_RETAINED, REVIEW_COLUMNS, REVIEW_SCHEMA, REVIEW_TEXT_SCHEMA
from lakeward.sources.erasures import without_erased
from lakeward.sources.sinks import quarantine_folder, write_parquet, write_parquet_partitioned
from lakeward.workspace import staged

log = logging.getLogger("lakeward.json_feed")

# Quarantine folder of the lines that gave no valid review.
FEED_RULE = "json_feed"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _typed(field: T.StructField) -> Column:
    text = F.col(f"review.{field.name}")
    if isinstance(field.dataType, T.StringType):
        return text
    whole = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(field.dataType))
    if field.name != "Time":
        return whole
    instant = F.try_to_timestamp(F.when(text.rlike(_UTC_TIME), text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.coalesce(whole, F.unix_seconds(instant))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Typed review columns of every line that is not blank, beside the columns of ``lines``.

    All review columns are NULL for a line that is not one complete JSON object.
    Numbers may be integers or text that reads as one; Time may also be a
    UTC timestamp ending in Z. Any other value there is NULL, and so are
    missing keys. Other keys are ignored.
    """
    # As the only item of a list, a line has to be complete, with nothing before or after it.
    items = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(REVIEW_TEXT_SCHEMA), _STRICT_JSON)
    parsed = lines.filter(F.col("line").rlike(r"\S")).withColumn("_items", items)
    review = F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))
    return parsed.withColumn("review", review).select(*lines.columns, *[_typed(f).alias(f.name) for f in REVIEW_SCHEMA.fields])


def ingest_feed(
    lines: DataFrame, processed_path: str, quarantine_root: str, salt: str, min_retained: float = DEFAULT_MIN_RETAINED
) -> int:
    """Clean feed lines (column ``line``) into the processed zone; return the rows written.

    Lines without a valid review are kept in quarantine as they arrived, with all columns
    of ``lines``. RowLossGateError is raised, before the zone is touched, if fewer than
    ``min_retained`` of the lines are valid.
    """
    parsed = staged(parse_feed(lines).withColumn("_rejected", rejection()), "feed")
    # The lines of erased reviewers do not come back, even if they are rejected.
    rejected = without_erased(parsed.filter("_rejected"), processed_path, salt)
    write_parquet(rejected.select(*lines.columns), quarantine_folder(quarantine_root, FEED_RULE))
    counts = parsed.agg(F.count("*").alias("lines"), F.count_if(~F.col("_rejected")).alias("valid")).first()
    enforce_gate(counts["lines"], counts["valid"], min_retained)
    valid = parsed.filter(~F.col("_rejected")).select(*REVIEW_COLUMNS)
    written = write_parquet_partitioned(without_erased(process_valid(valid, salt), processed_path), processed_path)
    log.info("%d feed lines, %d valid, %d reviews written", counts["lines"], counts["valid"], written)
    return written
