"""The landing copy: landed delimited files to the raw zone.

A landed file is a header record followed by data records. ``landing_copy_files``
reads the files themselves (any depth, no partition columns), mapping each
file's columns by its own header. When the landing capture also keeps one row
per record (file_name, landed_at, record_no, record), the record-level
operators parse each record on its own with Spark's CSV parser, so the work
spreads over all records rather than one task per file, and record numbers
and exact record text stay available for logs.

Fields split on commas outside double quotes; ``""`` inside quotes is a quote;
a record-ending carriage return and a leading byte-order mark are dropped; an
empty field, quoted or not, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.quality import csv_field_count
from lakeward.schema import REVIEW_COLUMNS
from lakeward.sources.readers import CORRUPT_COLUMN, attach_headers, read_landed_text
from lakeward.sources.sinks import read_landing_text, write_landing_text
from lakeward.workspace import staged

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _record_text(record: str = "record") -> Column:
    """The record without a leading byte-order mark or a record-ending CR."""
    return F.regexp_replace(F.regexp_replace(F.col(record), "^\ufeff", ""), "\r$", "")


def is_blank(record: str = "record") -> Column:
    return _record_text(record) == ""


def data_records(records: DataFrame) -> DataFrame:
    """Non-blank records after each file's header."""
    return records.filter((F.col("record_no") > 0) & ~is_blank())


def parse_fields(record: Column, n: int) -> Column:
    """The first ``n`` fields of a record as an array of strings (NULL-padded)."""
    ddl = ", ".join(f"f{i} string" for i in range(n))
    parsed = F.from_csv(record, ddl, _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(n)])


def header_names(record: str = "record") -> Column:
    """Header names, lower-cased, without quotes or a byte-order mark."""
    return F.transform(
        F.split(F.regexp_replace(_record_text(record), '"', ""), ",", -1), lambda x: F.lower(x)
    )


def header_check(records: DataFrame, expected: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """One row per file: file_name, header (as landed) and whether it names
    exactly the expected columns in order, ignoring case."""
    want = F.array(*[F.lit(c.lower()) for c in expected])
    return records.filter(F.col("record_no") == 0).select(
        "file_name",
        F.col("record").alias("header"),
        (header_names() == want).alias("matches"),
    )


def skip_log(records: DataFrame, expected_fields: int = len(REVIEW_COLUMNS)) -> DataFrame:
    """Data records whose field count is not ``expected_fields``, as landed."""
    return data_records(records).filter(csv_field_count("record") != expected_fields).select(
        "file_name", "record_no", "record"
    )


def column_map(records: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """Kept records mapped to sink columns by each file's header names.

    Only records with exactly ``len(columns)`` fields are kept. A sink column
    takes the field under the header name that matches it (case, quotes and a
    byte-order mark aside), wherever that stands; a name the header lacks
    gives NULL. The per-file header table has one row per file; the join lets
    adaptive execution broadcast it when its measured size is small and
    shuffle otherwise.
    """
    n = len(columns)
    headers = records.filter(F.col("record_no") == 0).select(
        "file_name",
        *[F.array_position(header_names(), c.lower()).cast("int").alias(f"_pos{i}") for i, c in enumerate(columns)],
    )
    data = data_records(records).filter(csv_field_count("record") == n)
    data = data.select("file_name", "record_no", parse_fields(_record_text(), n).alias("_f"))
    joined = data.join(headers, "file_name", "left")
    return joined.select(
        *[
            F.when(F.col(f"_pos{i}") > 0, F.element_at("_f", F.col(f"_pos{i}"))).alias(c)
            for i, c in enumerate(columns)
        ]
    )


def fields_by_header(parsed: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split the rows of read_landed_text into kept ones, by their file's header names, and skipped ones.

    Skipped records have another number of fields; they keep file_name and their text as ``record``.
    """
    n = len(columns)
    rows = attach_headers(parsed, n)
    fields = F.array(*[F.col(f"f{i}") for i in range(n)])

    def by_name(c: str) -> Column:
        pos = F.array_position("header", c.lower()).cast("int")
        return F.when(pos > 0, F.element_at(fields, pos)).alias(c)

    kept = rows.filter(F.col(CORRUPT_COLUMN).isNull()).select(*[by_name(c) for c in columns])
    skipped = rows.filter(F.col(CORRUPT_COLUMN).isNotNull()).select("file_name", F.col(CORRUPT_COLUMN).alias("record"))
    return kept, skipped


def landing_copy_files(
    spark: SparkSession, landing_root: str, raw_path: str, log_path: str, columns: tuple[str, ...] = REVIEW_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Copy every landed file under ``landing_root`` (any depth, folder names
    add no columns) to the raw zone, mapping columns by each file's header.

    Records whose field count is not ``len(columns)`` are skipped and logged
    with their file name as Parquet under ``log_path``; the kept rows are
    written with write_landing_text under ``raw_path``. Returns (kept rows
    read back from the raw zone, skip log read back).
    """
    # Staged in the shared folder: a lost executor costs a re-read, not another parse.
    parsed = staged(read_landed_text(spark, landing_root, len(columns)), "landed-text")
    kept, skipped = fields_by_header(parsed, columns)
    write_landing_text(kept, raw_path, columns)
    skipped.write.mode("overwrite").parquet(log_path)
    return read_landing_text(spark, raw_path, columns), spark.read.parquet(log_path)


def landing_copy(records: DataFrame, raw_path: str, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Copy landed records to the raw zone as quoted text; log skipped records.

    Writes the kept rows with write_landing_text under ``raw_path`` and the
    skip log as Parquet under ``log_path``. Returns (kept rows read back from
    the raw zone, skip log read back).
    """
    spark = records.sparkSession
    write_landing_text(column_map(records), raw_path)
    skip_log(records).write.mode("overwrite").parquet(log_path)
    return read_landing_text(spark, raw_path), spark.read.parquet(log_path)


# DuckDB SQL stating what the record-level landing checks compute over a
# ``review_files`` table.
_CLEAN_RECORD_SQL = "regexp_replace(regexp_replace(record, '^' || chr(65279), ''), chr(13) || '$', '')"
_UNQUOTED_SQL = f"regexp_replace({_CLEAN_RECORD_SQL}, '\"([^\"]|\"\")*\"', '', 'g')"
_FIELD_COUNT_SQL = f"(length({_UNQUOTED_SQL}) - length(replace({_UNQUOTED_SQL}, ',', '')) + 1)"

HEADER_CHECK_SQL = (
    "SELECT file_name, record AS header, "
    f"lower(replace({_CLEAN_RECORD_SQL}, '\"', '')) = "
    "'id,productid,userid,profilename,helpfulnessnumerator,helpfulnessdenominator,score,time,summary,text' "
    "AS matches FROM review_files WHERE record_no = 0"
)
SKIP_LOG_SQL = (
    "SELECT file_name, record_no, record FROM review_files "
    f"WHERE record_no > 0 AND {_CLEAN_RECORD_SQL} <> '' AND {_FIELD_COUNT_SQL} <> 10"
)
