"""Writers for the raw, quarantine, processed and curated zones.

Writes that replace a folder write all rows into a spare folder beside it, and
then exchange the two by renaming them. A job that fails at any step leaves the
old rows where they were. The spare folder then keeps the replaced version,
until the next write uses it again. On file systems that rename by copying, as
most object stores do, the exchange is not instant.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.schema import PARTITION_COLUMN, QUARANTINE_SCHEMA, REVIEW_COLUMNS, SCHEMA_VIOLATION_RULE


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows under ``path``; none if the folder does not exist yet."""
    settle_exchange(spark, path)
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def _beside(path: str, purpose: str) -> str:
    """A folder next to ``path`` that Spark's readers ignore."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}.{purpose}"


def previous_version(path: str) -> str:
    """Where the version that a write replaced is kept until the next one."""
    return _beside(path, "previous")


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (old, new))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {old} to {new}")


def publish_folder(spark: SparkSession, finished: str, path: str) -> None:
    """Make a finished folder visible under a new name."""
    _rename(spark, finished, path)
    spark.catalog.refreshByPath(path)


def settle_exchange(spark: SparkSession, path: str) -> None:
    """Finish or undo an exchange that a killed job left half done."""
    leaving = _beside(path, "leaving")
    if folder_exists(spark, leaving):
        _rename(spark, leaving, previous_version(path) if folder_exists(spark, path) else path)


def _exchange(spark: SparkSession, path: str) -> None:
    """Put the finished spare folder in the place of ``path``, which becomes the spare one."""
    spare, leaving = previous_version(path), _beside(path, "leaving")
    replaces = folder_exists(spark, path)
    if replaces:
        _rename(spark, path, leaving)
    try:
        _rename(spark, spare, path)
    except Exception:
        if replaces:
            _rename(spark, leaving, path)
        raise
    if replaces:
        _rename(spark, leaving, spare)
    spark.catalog.refreshByPath(path)


def _replace(df: DataFrame, path: str, *partition_columns: str) -> int:
    """Replace ``path`` with ``df``; return rows written. Every row is written once."""
    spark, path = df.sparkSession, path.rstrip("/")
    settle_exchange(spark, path)
    obs = Observation(f"written-{uuid.uuid4().hex}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_columns)
        .parquet(previous_version(path))
    )
    _exchange(spark, path)
    return int(obs.get["rows"])


def replace_years(rows: DataFrame, zone_path: str, years: Iterable[int | None]) -> None:
    """Replace the zone's rows of some years with ``rows``, which must not read the zone itself."""
    writer = rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(zone_path)
    # Dynamic overwrite leaves a year alone that has no rows any more, so such years are overwritten by name.
    for year in set(years) - {r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()}:
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        rows.drop(PARTITION_COLUMN).limit(0).write.mode("overwrite").parquet(
            f"{zone_path.rstrip('/')}/{PARTITION_COLUMN}={folder}"
        )


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace ``path`` with ``df`` as unpartitioned Parquet; return rows written."""
    return _replace(df, path)


def write_parquet_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> int:
    """Replace everything under ``path`` with ``df``, one folder per ``column`` value.

    NULL values go to the default partition folder. Returns rows written.
    """
    return _replace(df, path, column)


def quarantine_folder(quarantine_root: str, rule: str = SCHEMA_VIOLATION_RULE) -> str:
    return f"{quarantine_root.rstrip('/')}/rule={rule}"


def write_quarantine(rejected: DataFrame, quarantine_root: str, rule: str = SCHEMA_VIOLATION_RULE) -> int:
    """Replace the rule's quarantine folder with the rejected rows; return their count.

    The folder is replaced even when there are no rejects, so a clean run never
    leaves an earlier run's rejects behind.
    """
    return write_parquet(rejected, quarantine_folder(quarantine_root, rule))


def quarantine_files(
    rejected: DataFrame, files: DataFrame, quarantine_root: str, rule: str = SCHEMA_VIOLATION_RULE
) -> None:
    """Add the rejects of some landed files to quarantine; each file's are there once.

    ``rejected`` has the columns of QUARANTINE_SCHEMA, and ``files`` the
    source_file of every file applied, also of those without rejects. What
    quarantine held of these files is replaced, so a file may be applied again,
    or land again with its errors mended. Other rejects stay.
    """
    spark = rejected.sparkSession
    folder = quarantine_folder(quarantine_root, rule)
    stored = read_if_present(spark, folder, QUARANTINE_SCHEMA)
    if stored.join(files, "source_file", "left_semi").isEmpty():
        rejected.write.mode("append").parquet(folder)
        return
    others = stored.join(files, "source_file", "left_anti").select(*rejected.columns)
    write_parquet(others.unionByName(rejected), folder)


def write_landing_text(df: DataFrame, path: str, columns: tuple[str, ...] = REVIEW_COLUMNS) -> None:
    """Write rows as delimited text the way the landing copy does.

    A header, commas between fields, every field in double quotes with inner
    quotes doubled, white space and line breaks kept, and ``.txt`` files.
    """
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("extension", "txt")
        .csv(path)
    )


def read_landing_text(spark: SparkSession, path: str, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """Read back text written by write_landing_text, at any depth below ``path`` (quoted fields may span lines)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("pathGlobFilter", "*.txt")
        .option("recursiveFileLookup", True)
        .csv(path)
    )
