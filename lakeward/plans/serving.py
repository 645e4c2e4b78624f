"""Register the curated marts as SQL tables and answer the serving queries."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from lakeward.schema import MART_NAMES

DEFAULT_DATABASE = "lakeward_curated"


def _sql(name: str) -> str:
    return resources.files("lakeward.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _statements(text: str) -> list[str]:
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return [s.strip() for s in body.split(";") if s.strip()]


def register_external_tables(
    spark: SparkSession, curated_root: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Create the database if absent and point one table per mart at its folder.

    Tables read their folders in place; re-registering replaces the definition
    (dropping an external table leaves its files). Returns one row per table
    column: table_name, column_name, position, data_type.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in MART_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    root = curated_root.rstrip("/").replace("\\", "\\\\").replace("'", "\\'")
    for stmt in _statements(_sql("create_tables.sql")):
        spark.sql(stmt.format(database=database, root=root))
    rows = []
    for name in MART_NAMES:
        for pos, f in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def serving_query(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run one serving query: 'yearly_trends', 'helpfulness' or 'top_reviewers'."""
    return spark.sql(_statements(_sql(f"{name}.sql"))[0].format(database=database))


def sql_yearly_trends(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    return serving_query(spark, "yearly_trends", database)


def sql_helpfulness(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    return serving_query(spark, "helpfulness", database)


def sql_top_reviewers(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    return serving_query(spark, "top_reviewers", database)
