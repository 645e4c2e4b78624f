"""Evidence about how reviewers behave: repeated posts and one-sided or hurried reviewing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.features import utc_date_of_epoch
from lakeward.functions.masking import hide_in_plans, salted_hash
from lakeward.operators.marts import TOP_REVIEWER_COHORT_SQL, top_reviewer_cohort
from lakeward.operators.quality import rejection
from lakeward.schema import COHORT_MIN_REVIEWS
from lakeward.workspace import staged


def trimmed(text: str = "Text") -> Column:
    """The text without spaces, tabs and line breaks around it; NULL if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def reviewer_behaviour_audit(processed: DataFrame, min_reviews: int = COHORT_MIN_REVIEWS) -> DataFrame:
    """One row per reviewer with at least ``min_reviews``: the cohort's figures and four signs of unusual behaviour.

    TopScoreShare is the share of their most frequent score, BusiestDayReviews the
    most reviews on one day, DistinctProducts the products reviewed, and
    RepeatedTexts the texts beyond the first of each kind.

    Each review becomes one row per sign, counted by reviewer, sign and value. So all
    distinct counts share one shuffle, and a reviewer with very many reviews is
    spread over many tasks.
    """
    kept = processed.select("Id", "UserId", "Score", "ReviewDate", "ProductId", F.sha2(trimmed(), 256).alias("text"))
    reviews = staged(kept, "reviewer-behaviour")
    signs = {"score": "Score", "day": "ReviewDate", "product": "ProductId", "text": "text"}
    facts = F.inline(F.array(*[F.struct(F.lit(k).alias("sign"), F.col(c).cast("string").alias("value")) for k, c in signs.items()]))
    per_value = reviews.filter("UserId IS NOT NULL").select("UserId", facts).filter("value IS NOT NULL").groupBy("UserId", "sign", "value").count()

    def most(sign: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("sign") == sign, F.col("count"))), F.lit(0))

    per_reviewer = per_value.groupBy("UserId").agg(
        most("score").alias("top"),
        most("day").alias("BusiestDayReviews"),
        F.count_if(F.col("sign") == "product").alias("DistinctProducts"),
        F.coalesce(F.sum(F.when(F.col("sign") == "text", F.col("count") - 1)), F.lit(0)).alias("RepeatedTexts"),
    )
    return top_reviewer_cohort(reviews, min_reviews).join(per_reviewer, "UserId").select(
        "UserId", "ReviewCount", "AvgScore", "VsOverallAvg", (F.col("top") / F.col("ReviewCount")).alias("TopScoreShare"),
        "BusiestDayReviews", "DistinctProducts", "RepeatedTexts",
    )


def cross_posted_reviews(raw: DataFrame, salt: str) -> DataFrame:
    """Reviews that one reviewer posted on one day, with one score and text, under several Ids.

    Returns the hashed UserId, ReviewDate, Score, the trimmed Text, first_id, and the
    numbers of distinct Ids (reviews) and products. Reviews are grouped by a digest of
    the text; only the texts of the groups found are read again.
    """
    hide_in_plans(raw)
    valid = raw.filter(~rejection())
    key = ["UserId", "ReviewDate", "Score", "digest"]
    dated = valid.select("Id", "UserId", utc_date_of_epoch("Time").alias("ReviewDate"), "Score", F.sha2(trimmed(), 256).alias("digest"), "ProductId")
    groups = (
        dated.dropna(subset=key)
        .groupBy(*key)
        .agg(F.min("Id").alias("first_id"), F.countDistinct("Id").alias("reviews"), F.countDistinct("ProductId").alias("products"))
        .filter("reviews > 1")
    )
    texts = valid.select(F.col("Id").alias("first_id"), F.sha2(trimmed(), 256).alias("digest"), trimmed().alias("Text"))
    # Copies of the first review, and other groups with the same first Id and text, repeat a row.
    found = groups.join(texts, ["first_id", "digest"]).dropDuplicates([*key, "first_id"])
    return found.select(salted_hash("UserId", salt).alias("UserId"), "ReviewDate", "Score", "Text", "first_id", "reviews", "products")


# DuckDB SQL stating both results; {processed} is the cleaned reviews, {salt} the masking salt.
_TRIM_SQL = "nullif(trim(Text, ' ' || chr(9) || chr(10) || chr(13)), '')"
BEHAVIOUR_AUDIT_SQL = f"""
WITH P AS (SELECT *, {_TRIM_SQL} AS body FROM ({{processed}})),
per AS (
    SELECT UserId, count(DISTINCT ProductId) AS products, count(body) - count(DISTINCT body) AS repeated
    FROM P WHERE UserId IS NOT NULL GROUP BY UserId
),
scores AS (SELECT UserId, max(n) AS top FROM (SELECT UserId, Score, count(*) AS n FROM P GROUP BY ALL) GROUP BY UserId),
days AS (
    SELECT UserId, max(n) AS busiest
    FROM (SELECT UserId, ReviewDate, count(*) AS n FROM P WHERE ReviewDate IS NOT NULL GROUP BY ALL) GROUP BY UserId
)
SELECT UserId, ReviewCount, AvgScore, VsOverallAvg, top / ReviewCount AS TopScoreShare, coalesce(busiest, 0) AS BusiestDayReviews, products AS DistinctProducts, repeated AS RepeatedTexts
FROM ({TOP_REVIEWER_COHORT_SQL}) JOIN per USING (UserId) JOIN scores USING (UserId) LEFT JOIN days USING (UserId)
"""
CROSS_POSTED_SQL = f"""
SELECT sha256(UserId || '{{salt}}') AS UserId, ReviewDate, Score, body AS Text, min(Id) AS first_id,
       count(DISTINCT Id) AS reviews, count(DISTINCT ProductId) AS products
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS ReviewDate, {_TRIM_SQL} AS body FROM reviews)
WHERE Id IS NOT NULL AND Score IS NOT NULL AND UserId IS NOT NULL AND Time IS NOT NULL AND body IS NOT NULL
GROUP BY UserId, ReviewDate, Score, body HAVING count(DISTINCT Id) > 1
"""
