"""Validation, the row-loss gate, deduplication and quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.schema import DEFAULT_MIN_RETAINED, REQUIRED_COLUMNS

QUARANTINED = "quarantined"


def rejection(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True for a row missing any required column."""
    cond = None
    for c in required:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def quarantine_split(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every row, plus ``quarantined``: true when a required column is NULL."""
    return df.withColumn(QUARANTINED, rejection(required))


def split_valid_rejected(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint frames that together are the input: valid and rejected rows."""
    bad = rejection(required)
    return df.filter(~bad), df.filter(bad)


class RowLossGateError(RuntimeError):
    """Raised when validation keeps less than the minimum fraction of raw rows."""

    def __init__(self, raw_count: int, valid_count: int, min_retained: float):
        self.raw_count = raw_count
        self.valid_count = valid_count
        self.min_retained = min_retained
        super().__init__(
            f"row-loss gate failed: {valid_count} valid of {raw_count} raw rows, "
            f"below the minimum share {min_retained}; nothing was published"
        )


def gate_passes(raw_count: int, valid_count: int, min_retained: float = DEFAULT_MIN_RETAINED) -> bool:
    """False exactly when valid_count < raw_count * min_retained."""
    return not valid_count < raw_count * min_retained


def enforce_gate(raw_count: int, valid_count: int, min_retained: float = DEFAULT_MIN_RETAINED) -> None:
    """Raise RowLossGateError, carrying both counts, when the gate fails."""
    if not gate_passes(raw_count, valid_count, min_retained):
        raise RowLossGateError(raw_count, valid_count, min_retained)


def row_loss_verdict(
    df: DataFrame,
    min_retained: float = DEFAULT_MIN_RETAINED,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row: raw_count, valid_count, min_retained and passed, from one pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(~rejection(required)).alias("valid_count"),
    )
    return counts.select(
        "raw_count",
        "valid_count",
        F.lit(float(min_retained)).alias("min_retained"),
        (~(F.col("valid_count") < F.col("raw_count") * F.lit(float(min_retained)))).alias("passed"),
    )


def default_survivor_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """All non-key columns ascending, NULLs last: a total order on distinct copies."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]


def dedup_by_key(
    df: DataFrame, keys: Sequence[str] = ("Id",), order: Sequence[Column] | None = None
) -> DataFrame:
    """One whole row per key.

    The survivor is the first copy in ``order`` (by default every other column
    ascending), so the result does not depend on partitioning. Spark plans the
    row_number filter with a partial group limit before the shuffle, so exact
    copies inside a partition are dropped map-side.
    """
    order = list(order) if order is not None else default_survivor_order(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_copy_rank", F.row_number().over(w)).filter("_copy_rank = 1").drop("_copy_rank")


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column in one pass: one row per column, in table order.

    Empty strings, blank strings and NaN are values, not NULL; empty input gives 0.
    """
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("e")
    )
    return stacked.select("e.*").orderBy("position").drop("position")


def duplicate_id_report(df: DataFrame, key: str = "Id", score: str = "Score") -> DataFrame:
    """Keys found on more than one row: copies, valid copies and distinct versions.

    Versions are told apart by a hash of all columns, so no text is shuffled.
    Exact copies are folded first (map-side): a hot key costs one row per
    distinct version in the second shuffle.
    """
    # The hash skips NULLs, so which columns are NULL is a part of the version.
    nulls = F.concat(*(F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns))
    versions = (
        df.filter(F.col(key).isNotNull())
        .select(key, F.col(score).isNotNull().alias("_scored"), F.xxhash64(*df.columns).alias("_hash"), nulls.alias("_nulls"))
        .groupBy(key, "_scored", "_hash", "_nulls")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    report = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.sum(F.when(F.col("_scored"), F.col("_n")).otherwise(0)).cast("bigint").alias("valid_copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
    )
    return report.filter(F.col("copies") > 1)


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Rejected rows by reason: null_id, null_score or null_id_and_score."""
    reason = (
        F.when(F.col("Id").isNull() & F.col("Score").isNull(), "null_id_and_score")
        .when(F.col("Id").isNull(), "null_id")
        .when(F.col("Score").isNull(), "null_score")
    )
    return (
        df.select(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def csv_field_count(record: Column | str) -> Column:
    """Fields in one CSV record: commas outside double quotes, plus one.

    Quoted runs (with doubled quotes inside) are removed first; a record-ending
    carriage return is ignored. The patterns use possessive loops, so long
    fields cost no backtracking.
    """
    r = F.col(record) if isinstance(record, str) else record
    r = F.regexp_replace(r, r"\r$", "")
    unquoted = F.regexp_replace(r, r'"[^"]*+(?:""[^"]*+)*+"', "")
    return F.size(F.split(unquoted, ",", -1))


def quarantine_rate_by_file(
    typed: DataFrame, files: DataFrame, expected_fields: int = 10, corrupt_column: str = "_corrupt_record"
) -> DataFrame:
    """Per landed file: rows read, rows quarantined, records with a wrong field count.

    ``typed`` is a typed read with file_name, landed_at and the corrupt-record
    column, and ``files`` lists file_name and landed_at of every file. Files without
    any record, such as a header alone, count 0 rows and have no rate. A wrong
    field count always marks a record corrupt, so only corrupt records are re-split.
    """
    wrong_count = F.col(corrupt_column).isNotNull() & (
        csv_field_count(corrupt_column) != expected_fields
    )
    counts = typed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rejection()).alias("quarantined"),
        F.count_if(wrong_count).alias("bad_field_count"),
    )
    return (
        files.join(counts, ["file_name", "landed_at"], "left")
        .na.fill(0, ["rows", "quarantined", "bad_field_count"])
        .withColumn("quarantine_rate", F.try_divide(F.col("quarantined").cast("double"), F.col("rows").cast("double")))
    )


# DuckDB SQL stating what the quality operators compute over a ``reviews`` table.
_TEN = "Id, ProductId, UserId, ProfileName, HelpfulnessNumerator, HelpfulnessDenominator, Score, Time, Summary, Text"

QUARANTINE_SPLIT_SQL = f"SELECT {_TEN}, (Id IS NULL OR Score IS NULL) AS quarantined FROM reviews"

REJECTED_ROWS_SQL = f"SELECT {_TEN} FROM reviews WHERE Id IS NULL OR Score IS NULL"

ROW_LOSS_GATE_SQL = (
    "SELECT raw_count, valid_count, CAST(0.5 AS DOUBLE) AS min_retained, NOT (valid_count < raw_count * 0.5) AS passed "
    "FROM (SELECT CAST(count(*) AS BIGINT) AS raw_count, "
    "CAST(count(*) FILTER (WHERE Id IS NOT NULL AND Score IS NOT NULL) AS BIGINT) AS valid_count FROM reviews) AS c"
)

DEDUP_BY_KEY_SQL = (
    f"SELECT {_TEN} FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY "
    "ProductId ASC NULLS LAST, UserId ASC NULLS LAST, ProfileName ASC NULLS LAST, "
    "HelpfulnessNumerator ASC NULLS LAST, HelpfulnessDenominator ASC NULLS LAST, Score ASC NULLS LAST, "
    "Time ASC NULLS LAST, Summary ASC NULLS LAST, Text ASC NULLS LAST) AS copy_rank "
    "FROM reviews WHERE Id IS NOT NULL AND Score IS NOT NULL) AS r WHERE copy_rank = 1"
)

DUPLICATE_ID_REPORT_SQL = (
    "SELECT Id, CAST(sum(n) AS BIGINT) AS copies, "
    "CAST(sum(CASE WHEN Score IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS valid_copies, "
    "CAST(count(*) AS BIGINT) AS distinct_versions "
    f"FROM (SELECT {_TEN}, count(*) AS n FROM reviews WHERE Id IS NOT NULL GROUP BY ALL) AS v "
    "GROUP BY Id HAVING sum(n) > 1"
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM reviews"
    for c in _TEN.split(", ")
)
