"""Readers for landed review files and lake zones.

Landed CSV files may hold quoted fields that span lines, so they are read in
multi-line mode: each file is one task, and parallelism comes from the number
of files. Folder names never add columns (recursive lookup, no partition
discovery). A field that does not parse becomes NULL and its row survives.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.schema import PROCESSED_SCHEMA, REVIEW_SCHEMA, REVIEW_TEXT_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"

# Format names accepted by scan_by_format.
SUPPORTED_FORMATS = ("csv", "json", "parquet")


class UnsupportedFormatError(ValueError):
    """Raised for a format name outside SUPPORTED_FORMATS."""


def _landed_csv_reader(
    spark: SparkSession, schema: T.StructType, header: bool = True, check_header: bool = False
):
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", not check_header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("recursiveFileLookup", True)
    )


def relative_file_name(root: str) -> Column:
    """The path of the current row's file below ``root``.

    The file path Spark reports is a percent-encoded URI; it is decoded
    (keeping a literal '+') before the root is cut off.
    """
    marker = root.rstrip("/")
    if marker.startswith("file:"):
        marker = "/" + marker[len("file:"):].lstrip("/")
    elif ":" not in marker.split("/", 1)[0] and not marker.startswith("/"):
        marker = os.path.abspath(marker)
    decoded = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return F.regexp_extract(decoded, r"\Q" + marker + r"/\E(.*)$", 1)


def with_file_info(df: DataFrame, root: str) -> DataFrame:
    """Add file_name (relative to ``root``) and landed_at (file arrival time)."""
    return df.withColumns(
        {
            "file_name": relative_file_name(root),
            "landed_at": F.col("_metadata.file_modification_time"),
        }
    )


def _exact_paths(files: list[str]) -> list[str]:
    """Paths for Spark's readers, which would take some characters for patterns."""
    return [re.sub(r"([{}\[\]*?\\])", r"\\\1", f) for f in files]


def read_landed_csv(
    spark: SparkSession,
    root: str,
    schema: T.StructType = REVIEW_SCHEMA,
    *,
    files: list[str] | None = None,
    file_info: bool = False,
    keep_corrupt: bool = False,
    check_header: bool = False,
) -> DataFrame:
    """Every CSV file under ``root``, header skipped, columns bound by position.

    With ``files``, full paths below ``root``, only those are read.
    ``keep_corrupt`` adds ``_corrupt_record``: the record text of rows with a
    wrong field count or an unparseable field. ``check_header`` makes Spark
    compare each file's header names with the schema and fail on a mismatch,
    instead of ignoring header text.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    if check_header:
        full = schema
    df = _landed_csv_reader(spark, full, check_header=check_header).csv(root if files is None else _exact_paths(files))
    if file_info:
        df = with_file_info(df, root)
    cols = [f.name for f in schema.fields]
    if keep_corrupt and not check_header:
        cols.append(CORRUPT_COLUMN)
    if file_info:
        cols = ["file_name", "landed_at"] + cols
    return df.select(*cols)


def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Landed review files with the fixed ten-column typed schema."""
    return read_landed_csv(spark, root, REVIEW_SCHEMA)


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed review files as text fields, with the file each record came from."""
    return read_landed_csv(spark, root, REVIEW_TEXT_SCHEMA, file_info=True).drop("landed_at")


def csv_scan_inferred(
    spark: SparkSession, path: str, *, recursive: bool = True, options: dict | None = None
) -> DataFrame:
    """CSV with a header and inferred types, in Spark's default dialect.

    The default dialect has no doubled-quote escape and no multi-line fields,
    so records holding them split into shifted columns; profiling a file this
    way shows that damage rather than hiding it. ``options`` adds reader
    options, e.g. the cleaning dialect (multiLine, escape).
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("recursiveFileLookup", recursive)
    )
    return reader.options(**(options or {})).csv(path)


def json_scan(spark: SparkSession, path: str, *, recursive: bool = True) -> DataFrame:
    """JSON Lines with one schema inferred from all lines.

    A line that is not one complete JSON object becomes a row whose only
    non-NULL column is ``_corrupt_record``; that column is always present.
    """
    df = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("recursiveFileLookup", recursive)
        .json(path)
    )
    if CORRUPT_COLUMN not in df.columns:
        df = df.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    return df


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet, with partition columns recovered from folder names."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_processed_zone(spark: SparkSession, path: str) -> DataFrame:
    """The processed zone with its declared schema; ReviewYear comes from folders.

    An explicit schema makes an empty zone readable and keeps types stable.
    """
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path)


def scan_by_format(
    spark: SparkSession, path: str, file_format: str = "csv", options: dict | None = None
) -> DataFrame:
    """Open ``path`` as csv (inferred types), json or parquet.

    The name must match exactly; anything else fails before any file is read.
    ``options`` are passed to the csv reader, so the default dialect stays the
    default and the cleaning dialect is one argument away.
    """
    if file_format not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(
            f"unsupported format {file_format!r}; expected one of {', '.join(SUPPORTED_FORMATS)}"
        )
    if file_format == "csv":
        return csv_scan_inferred(spark, path, options=options)
    if file_format == "json":
        return json_scan(spark, path)
    return parquet_scan(spark, path)


def read_landed_text(spark: SparkSession, root: str, n_fields: int = 10, files: list[str] | None = None) -> DataFrame:
    """Landed CSV files as text rows, headers included, in file order.

    With ``files``, full paths below ``root``, only those are read.

    Returns file_name, _row (increasing in file order within a file),
    f0..f{n-1} (fields as text) and _corrupt_record (the raw text of a record
    whose field count is wrong). A multi-line file is never split, so its rows
    stay in one scan partition in file order, and its header is the row with
    the smallest _row.
    """
    fields = [T.StructField(f"f{i}", T.StringType()) for i in range(n_fields)]
    schema = T.StructType(fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        _landed_csv_reader(spark, schema, header=False)
        .csv(root if files is None else _exact_paths(files))
        .select(
            relative_file_name(root).alias("file_name"),
            F.monotonically_increasing_id().alias("_row"),
            *[f.name for f in schema.fields],
        )
    )


def attach_headers(rows: DataFrame, n_fields: int = 10) -> DataFrame:
    """Data rows of read_landed_text, each with its file's header names.

    header holds the names lower-cased, without a byte-order mark. The
    per-file header table has one row per file; adaptive execution broadcasts
    it when its measured size is small and shuffles otherwise.
    """
    first = rows.groupBy("file_name").agg(F.min("_row").alias("_header_row"))
    names = F.array(*[F.lower(F.regexp_replace(F.col(f"f{i}"), "^\ufeff", "")) for i in range(n_fields)])
    headers = rows.join(first.withColumnRenamed("_header_row", "_row"), ["file_name", "_row"]).select(
        "file_name", F.col("_row").alias("_header_row"), names.alias("header")
    )
    return (
        rows.join(headers, "file_name")
        .filter(F.col("_row") != F.col("_header_row"))
        .drop("_row", "_header_row")
    )
