"""Rings of reviewer accounts that post the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.masking import hide_in_plans, salted_hash
from lakeward.operators.behaviour import trimmed
from lakeward.operators.quality import rejection
from lakeward.workspace import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them all."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionByName(least.select("node", F.col("least").alias("near"))).filter("node > near").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and ``root``, the smallest node that it is connected with, for every node of ``links`` (node, near).

    Every pass turns neighbourhoods into stars around their smallest node: first
    the larger neighbours of each node move to its smallest one, then the smaller
    ones do. Long chains shrink by a factor each time, the links never become more
    than there were nodes and links at first, and no neighbourhood is gathered in
    one place. It ends when a pass changes nothing. Only two numbers a pass reach
    the driver.
    """
    down = F.struct(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    links = staged(links.filter("node != near").select(down.alias("l")).select("l.*").distinct(), "links")
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        larger = links.select(F.col("near").alias("node"), F.col("node").alias("far")).join(least, "node")
        stars = larger.select(F.col("far").alias("node"), F.col("least").alias("near")).distinct()
        links = staged(_towards_least(stars), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("near").alias("node")).distinct()
    return links.select("node", F.col("near").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def reviewer_rings(raw: DataFrame, salt: str) -> DataFrame:
    """Reviewers who posted a text that another one also posted, and the ring that such texts connect them in.

    Returns the hashed UserId, ring_id (the smallest hashed id of the ring),
    ring_size and shared_texts, the reviewer's texts that others posted too.
    Texts are compared without white space around them. Reviewers without a
    shared text are absent, and reviews without Id, Score, UserId or text say nothing.

    Each text links its reviewers to the smallest of them, so a text that very
    many posted gives as many links, not all pairs.
    """
    hide_in_plans(raw)
    posts = staged(
        raw.filter(~rejection()).select("UserId", F.sha2(trimmed(), 256).alias("text")).dropna().distinct()
        .select(salted_hash("UserId", salt).alias("UserId"), "text"),
        "posted-texts",
    )
    shared = posts.groupBy("text").agg(F.min("UserId").alias("first"), F.max("UserId").alias("last")).filter("first != last")
    links = staged(posts.join(shared.select("text", "first"), "text").select("UserId", "first"), "shared-texts")
    rings = connected(links.select(F.col("UserId").alias("node"), F.col("first").alias("near")))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("ring_size"))
    texts = links.groupBy("UserId").agg(F.count(F.lit(1)).alias("shared_texts"))
    return (
        texts.join(rings.withColumnRenamed("node", "UserId"), "UserId").join(sizes, "root")
        .select("UserId", F.col("root").alias("ring_id"), "ring_size", "shared_texts")
    )
