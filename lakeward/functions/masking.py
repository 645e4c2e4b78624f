"""Pseudonymisation of personal review fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.schema import REDACTION_TOKEN

_REDACTION_CONF = "spark.sql.redaction.string.regex"
# The shape of a hashing expression in a plan; its arguments include the salt.
_HASHING = r"sha2\(.*?, 256\)"


def salted_hash(col: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 bytes followed by the salt.

    A NULL value stays NULL; an empty one hashes the salt alone. The salt is a
    one-row table's value: a literal would show in plans and event logs.
    """
    c = F.col(col) if isinstance(col, str) else col
    hidden = SparkSession.active().createDataFrame([(salt,)], "salt string").scalar()
    return F.sha2(F.concat(c, hidden), 256)


def hide_in_plans(df: DataFrame) -> None:
    """Keep what is hashed, and so the salt, out of ``explain()`` text for this session."""
    spark = df.sparkSession
    current = spark.conf.get(_REDACTION_CONF, None)
    if current is None or _HASHING not in current:
        spark.conf.set(_REDACTION_CONF, _HASHING if not current else f"{current}|{_HASHING}")


def redact_column(df: DataFrame, column: str = "ProfileName", token: str = REDACTION_TOKEN) -> DataFrame:
    """Replace a column with a fixed token on every row, NULLs included."""
    return df.withColumn(column, F.lit(token))


def mask_personal_fields(
    df: DataFrame,
    salt: str,
    user_column: str = "UserId",
    name_column: str = "ProfileName",
    token: str = REDACTION_TOKEN,
) -> DataFrame:
    """Hash the reviewer id with the salt and redact the display name."""
    hide_in_plans(df)
    return df.withColumns(
        {user_column: salted_hash(user_column, salt), name_column: F.lit(token)}
    )


# DuckDB SQL stating what masking computes over a ``reviews`` table; the salt
# is supplied as ``{salt}``.
SALTED_HASH_SQL = (
    "SELECT Id, ProductId, sha256(UserId || '{salt}') AS UserId, ProfileName, HelpfulnessNumerator, "
    "HelpfulnessDenominator, Score, Time, Summary, Text FROM reviews"
)
REDACT_COLUMN_SQL = (
    "SELECT Id, ProductId, UserId, 'REDACTED' AS ProfileName, HelpfulnessNumerator, "
    "HelpfulnessDenominator, Score, Time, Summary, Text FROM reviews"
)
MASK_PERSONAL_FIELDS_SQL = (
    "SELECT Id, ProductId, sha256(UserId || '{salt}') AS UserId, 'REDACTED' AS ProfileName, "
    "HelpfulnessNumerator, HelpfulnessDenominator, Score, Time, Summary, Text FROM reviews"
)
