"""Data-quality profile of a review data set.

The profile is one row with nested columns, built from two aggregations: one
wide global aggregate (row count, NULL counts, distinct ids, time bounds) and
one grouped aggregate for the score histogram. Nothing is collected to the
driver except schema metadata.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.casts import lenient_bigint, lenient_int

# Lower-case fragments of column names that suggest personal data.
PII_NAME_FRAGMENTS = ("user", "name", "email", "address", "phone")

_ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count, column_names and column_types."""
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).alias("column_count"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("column_types"),
    )


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: rows and distinct key values, all NULL keys counting as one value.

    Grouping by the key makes NULL one group, and the per-key partial counts
    run map-side, so only distinct keys are shuffled, never whole rows.
    """
    return (
        df.groupBy(_q(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("_rows"),
            F.count(F.lit(1)).cast("bigint").alias("_distinct_keys"),
        )
    )


def profile_duplicate_keys(df: DataFrame, key: str = "Id") -> DataFrame:
    """One row: rows minus distinct keys, all NULL keys counting as one value.

    NULL when the data set has no such column.
    """
    if key not in df.columns:
        return df.agg(F.lit(None).cast("bigint").alias("duplicate_id_count"))
    return _key_counts(df, key).select(
        (F.col("_rows") - F.col("_distinct_keys")).alias("duplicate_id_count")
    )


def profile_histogram(df: DataFrame, column: str = "Score") -> DataFrame:
    """Rows per value after a lenient integer cast; values that do not cast are left out."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([], "Score int, count bigint")
    v = lenient_int(_q(column))
    return (
        df.select(v.alias("Score"))
        .filter(F.col("Score").isNotNull())
        .groupBy("Score")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("Score")
    )


# 0001-01-01T00:00:00 and 9999-12-31T23:59:59, in seconds from 1970.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def epoch_to_utc_text(col: Column) -> Column:
    """Epoch seconds as UTC 'YYYY-MM-DDTHH:MM:SS', whatever the session time zone.

    NULL outside the years 1 to 9999, which is where dirty values end up.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    in_range = F.when(col.between(_FIRST_SECOND, _LAST_SECOND), col)
    return F.date_format(F.timestamp_add("SECOND", in_range, epoch), _ISO_SECONDS)


def profile_time_range(df: DataFrame, column: str = "Time") -> DataFrame:
    """One row with the earliest and latest time, as epochs and UTC text.

    No row when nothing casts or the column is absent.
    """
    if column not in df.columns:
        return df.sparkSession.createDataFrame(
            [], "min_epoch bigint, max_epoch bigint, min_date string, max_date string"
        )
    t = lenient_bigint(_q(column))
    bounds = df.agg(F.min(t).alias("min_epoch"), F.max(t).alias("max_epoch"))
    return bounds.filter(F.col("min_epoch").isNotNull()).select(
        "min_epoch",
        "max_epoch",
        epoch_to_utc_text(F.col("min_epoch")).alias("min_date"),
        epoch_to_utc_text(F.col("max_epoch")).alias("max_date"),
    )


def pii_column_names(df: DataFrame) -> list[str]:
    """Column names whose lower-cased form holds a personal-data fragment, in table order."""
    pattern = re.compile("|".join(PII_NAME_FRAGMENTS))
    return [c for c in df.columns if pattern.search(c.lower())]


def profile_pii_columns(df: DataFrame) -> DataFrame:
    """One row per flagged column: column_name and its 1-based position."""
    flagged = set(pii_column_names(df))
    rows = [(c, i + 1) for i, c in enumerate(df.columns) if c in flagged]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int")


def profile_dataset(
    df: DataFrame,
    input_path: str,
    file_format: str,
    key: str = "Id",
    score: str = "Score",
    time: str = "Time",
) -> DataFrame:
    """The whole profile as one row.

    Three aggregations, each over only the columns it needs: a wide global
    aggregate (rows, NULLs per column, time bounds), and as scalar subqueries
    the distinct keys and the score histogram. The histogram holds one entry
    per distinct score value, a small set for a rating column.

    input_path, format, profiled_at_utc, row_count, column_count, schema,
    null_counts, duplicate_id_count, score_distribution, time_range and
    candidate_pii_columns.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"_null{i}") for i, c in enumerate(cols)]
    if time in cols:
        t = lenient_bigint(_q(time))
        aggs += [F.min(t).alias("_tmin"), F.max(t).alias("_tmax")]
    wide = df.agg(*aggs)
    if key in cols:
        wide = wide.withColumn("_distinct_keys", _key_counts(df, key).select("_distinct_keys").scalar())

    if score in cols:
        hist = (
            df.select(lenient_int(_q(score)).alias("k"))
            .filter(F.col("k").isNotNull())
            .groupBy("k")
            .agg(F.count(F.lit(1)).alias("v"))
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("k", "v")))))
        )
        histogram = hist.scalar()
    else:
        histogram = F.create_map()

    schema_col = F.array(
        *[
            F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
            for f in df.schema.fields
        ]
    )
    null_map = F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]).cast("array<string>"),
        F.array(*[F.col(f"_null{i}").cast("bigint") for i in range(len(cols))]),
    )
    dup = (
        (F.col("row_count") - F.coalesce(F.col("_distinct_keys"), F.lit(0))).cast("bigint")
        if key in cols
        else F.lit(None).cast("bigint")
    )
    if time in cols:
        time_range = F.when(
            F.col("_tmin").isNotNull(),
            F.struct(
                F.col("_tmin").alias("min_epoch"),
                F.col("_tmax").alias("max_epoch"),
                epoch_to_utc_text(F.col("_tmin")).alias("min_date"),
                epoch_to_utc_text(F.col("_tmax")).alias("max_date"),
            ),
        )
    else:
        time_range = F.lit(None).cast(
            "struct<min_epoch:bigint,max_epoch:bigint,min_date:string,max_date:string>"
        )
    pii = pii_column_names(df)
    return wide.select(
        F.lit(input_path).alias("input_path"),
        F.lit(file_format).alias("format"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("profiled_at_utc"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(cols)).alias("column_count"),
        schema_col.alias("schema"),
        null_map.alias("null_counts"),
        dup.alias("duplicate_id_count"),
        histogram.cast("map<int,bigint>").alias("score_distribution"),
        time_range.alias("time_range"),
        F.array(*[F.lit(c) for c in pii]).cast("array<string>").alias("candidate_pii_columns"),
    )


def profile_json(report: DataFrame) -> DataFrame:
    """The profile serialised as one JSON document per row; NULL fields stay as null."""
    return report.select(
        F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("profile_json")
    )


def write_profile(report: DataFrame, path: str) -> DataFrame:
    """Write the one-row profile as a single JSON document; return the written row.

    The profile is computed once, so document and row agree in every field.
    """
    profile_json(report).coalesce(1).write.mode("overwrite").text(path)
    # JSON has only text as map keys.
    scores = F.transform_keys("score_distribution", lambda score, _: score.cast("int"))
    written = T.StructType(
        [
            T.StructField(f.name, T.MapType(T.StringType(), T.LongType()) if f.name == "score_distribution" else f.dataType)
            for f in report.schema.fields
        ]
    )
    return report.sparkSession.read.schema(written).json(path).withColumn("score_distribution", scores)


# DuckDB SQL stating what the profile parts compute over a ``reviews`` table
# whose Score and Time are already integers.
DUPLICATE_KEYS_SQL = (
    "SELECT CAST(count(*) - (count(DISTINCT Id) + coalesce(max(CASE WHEN Id IS NULL THEN 1 ELSE 0 END), 0)) "
    "AS BIGINT) AS duplicate_id_count FROM reviews"
)
HISTOGRAM_SQL = (
    "SELECT CAST(Score AS INTEGER) AS Score, CAST(count(*) AS BIGINT) AS count "
    "FROM reviews WHERE Score IS NOT NULL GROUP BY Score ORDER BY Score"
)
TIME_RANGE_SQL = (
    "SELECT min_epoch, max_epoch, "
    "strftime(make_timestamp(min_epoch * 1000000), '%Y-%m-%dT%H:%M:%S') AS min_date, "
    "strftime(make_timestamp(max_epoch * 1000000), '%Y-%m-%dT%H:%M:%S') AS max_date "
    "FROM (SELECT CAST(min(Time) AS BIGINT) AS min_epoch, CAST(max(Time) AS BIGINT) AS max_epoch FROM reviews) AS b "
    "WHERE min_epoch IS NOT NULL"
)
