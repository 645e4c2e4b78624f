"""How far hashed reviewer ids protect the people behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.features import epoch_to_calendar
from lakeward.operators.quality import rejection

# What an outsider may know of one review, each set with one more fact than the one before.
KNOWN_FACTS = {
    "product": "ProductId",
    "product_year": "ReviewYear",
    "product_month": "ReviewMonth",
    "product_date": "ReviewDate",
    "product_date_score": "Score",
}


def reidentification_risk(raw: DataFrame) -> DataFrame:
    """For each set of known facts: all reviewers, how many it singles out, and their share.

    A reviewer is singled out if one of their reviews has values that no other
    reviewer's review has. NULL is a value like any other. Reviews without Id,
    Score or UserId take no part; hashed ids give the same result.

    Reviews with equal facts shrink to their smallest and largest UserId, which
    are equal for one reviewer only. Shorter sets of facts are rolled up from
    there. Whom a set singles out, longer sets do as well, so each reviewer's
    shortest set is enough to count them all.
    """
    valid = epoch_to_calendar(raw.filter(~rejection() & F.col("UserId").isNotNull()))
    columns = list(KNOWN_FACTS.values())
    alike = valid.groupBy(*columns).agg(F.min("UserId").alias("first"), F.max("UserId").alias("last"))
    # grouping_id has a bit for each fact left out; the last fact is the lowest bit.
    found = (
        alike.rollup(*columns)
        .agg(F.min("first").alias("UserId"), F.max("last").alias("last"), F.grouping_id().alias("without"))
        .filter((F.col("UserId") == F.col("last")) & (F.col("without") < (1 << len(columns)) - 1))
        .select("UserId", "without")
    )
    everyone = valid.select("UserId", F.lit(-1).cast("bigint").alias("without"))
    shortest = everyone.unionByName(found).groupBy("UserId").agg(F.max("without").alias("without"))
    left_out = {facts: (1 << len(columns) - k) - 1 for k, facts in enumerate(KNOWN_FACTS, 1)}
    counts = shortest.agg(
        F.count(F.lit(1)).alias("reviewers"), *(F.count_if(F.col("without") >= n).alias(facts) for facts, n in left_out.items())
    )
    rows = F.inline(F.array(*(F.struct(F.lit(facts).alias("facts"), F.col(facts).alias("singled_out")) for facts in KNOWN_FACTS)))
    return counts.select("reviewers", rows).select(
        "facts", "reviewers", "singled_out", F.try_divide("singled_out", "reviewers").alias("singled_out_share")
    )


# DuckDB SQL over a ``reviews`` table: one distinct count for each set of facts.
_SINGLED_OUT_SQL = """
SELECT '{facts}' AS facts, (SELECT count(DISTINCT UserId) FROM R) AS reviewers, count(DISTINCT u) AS singled_out,
       count(DISTINCT u) / nullif((SELECT count(DISTINCT UserId) FROM R), 0) AS singled_out_share
FROM (SELECT min(UserId) AS u FROM R GROUP BY {columns} HAVING count(DISTINCT UserId) = 1)
"""
REIDENTIFICATION_RISK_SQL = (
    "WITH D AS (SELECT *, DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS ReviewDate FROM reviews "
    "WHERE Id IS NOT NULL AND Score IS NOT NULL AND UserId IS NOT NULL), "
    "R AS (SELECT *, year(ReviewDate) AS ReviewYear, month(ReviewDate) AS ReviewMonth FROM D) "
) + " UNION ALL ".join(
    _SINGLED_OUT_SQL.format(facts=facts, columns=", ".join(list(KNOWN_FACTS.values())[:k]))
    for k, facts in enumerate(KNOWN_FACTS, 1)
)
