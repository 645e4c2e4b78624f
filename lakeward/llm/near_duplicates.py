"""Group documents whose five-word shingles overlap by 80 percent or more (Jaccard).

Shingles are put into one global order, rare ones first. If two sets overlap
enough, their first shingles (a prefix of a fifth of the set and some more)
must meet. A document whose prefix holds frequent shingles would meet very many
others; it gets a longer prefix, and in return has to share that many more
prefix shingles before a pair is verified on the full sets.

Large groups of near copies never become pairs. Everyone who shares a shingle
is first compared with one member, the pivot. Afterwards only documents of
different groups are still compared, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeward.llm import textscan
from lakeward.llm.components import connected_components
from lakeward.llm.tables import membership_filter, passes, staged
from lakeward.llm.textscan import TextBlock, text_blocks, to_signed

SHINGLE_WORDS = 5
PERCENT = 80  # of the union
MAX_SHARED = 4  # the most prefix shingles that a pair may be asked to share
# A shingle is frequent if it makes up this share of all: there can be no more than 2**18 such.
FREQUENT_SHARE = 1 / (1 << 18)
_CHUNK = 1 << 22
# With so many holders in one block of texts, a shingle's rows are spread over tasks.
_MANY = 8

_ArrowMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ShingleSets:
    """The distinct shingles of each row of a block, by row and then by hash."""

    def __init__(self, block: TextBlock) -> None:
        words = block.words(textscan.NOT_SPACE, textscan.FOLDED_VALUES)
        hashes, at = words.shingles(SHINGLE_WORDS)
        found, rows = [hashes], [words.rows[at]]
        # A text of fewer words is one shingle.
        for size in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(words.counts == size)
            total = np.full(len(short), size, dtype=np.uint64)
            for k in range(size):
                total = textscan.mix(total * np.uint64(31) + words.hashes[words.first[short] + k])
            found.append(total)
            rows.append(short)
        hashes, rows = np.concatenate(found), np.concatenate(rows)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.hashes, self.rows = hashes[new], rows[new]
        self.sizes = np.bincount(self.rows, minlength=len(block))
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(textscan.mix(self.hashes), out=sums[1:])
        # Equal sets have equal ids.
        self.ids = textscan.mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64))


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document (its set's id and size), and counts of shingles that several documents have."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        often = counts > 1
        n = int(often.sum())
        return pa.RecordBatch.from_arrays(
            [id_nulls(n), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(to_signed(shingles[often])), pa.array(counts[often])],
            names=["doc_id", "n_shingles", "set_id", "shingle", "n"],
        )

    id_nulls = pa.nulls
    for block in text_blocks(batches):
        ids = block.rows.column("doc_id")
        id_nulls = lambda n, kind=ids.type: pa.nulls(n, kind)
        sets = ShingleSets(block)
        n = len(block)
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(sets.sizes.astype(np.int64)),
                pa.array(to_signed(sets.ids), mask=sets.sizes == 0),
                pa.nulls(n, pa.int64()),
                pa.nulls(n, pa.int64()),
            ],
            names=["doc_id", "n_shingles", "set_id", "shingle", "n"],
        )
        waiting.append(sets.hashes)
        if sum(map(len, waiting)) > _CHUNK:
            yield counted()
    if waiting:
        yield counted()


def _least_overlap(sizes: np.ndarray) -> np.ndarray:
    """How many shingles a set has to share with any similar one."""
    return -(-PERCENT * sizes // 100)


def _prefixes(frequent: np.ndarray, counts: np.ndarray) -> _ArrowMap:
    """A row for each prefix shingle of each distinct set."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in text_blocks(batches):
            sets = ShingleSets(block)
            weights = np.ones(len(sets.hashes), dtype=np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, sets.hashes), len(frequent) - 1)
                weights = np.where(frequent[at] == sets.hashes, np.minimum(counts[at], (1 << 31) - 1), 1)
            order = np.argsort(sets.rows << 32 | weights, kind="stable")
            hashes, weights = sets.hashes[order], weights[order]
            ranks = np.arange(len(hashes)) - sets.first[sets.rows]

            base = sets.sizes - _least_overlap(sets.sizes)
            costs = np.concatenate([[0], np.cumsum(weights)])
            shared = np.ones(len(block), dtype=np.int64)
            best = np.full(len(block), np.inf)
            for more in range(1, MAX_SHARED + 1):
                # Documents met by the prefix, of which a pair has to meet ``more`` times; and the longer prefix itself.
                ends = np.minimum(sets.first[:-1] + base + more, sets.first[1:])
                cost = (costs[ends] - costs[sets.first[:-1]]) / more + 2 * more
                better = (cost < best) & (more <= np.maximum(_least_overlap(sets.sizes), 1))
                shared[better], best[better] = more, cost[better]

            # Copies of a set give the same rows; each task sends them once.
            fresh = np.zeros(len(block), dtype=bool)
            for row in np.unique(sets.ids, return_index=True)[1]:
                if sets.sizes[row] and int(sets.ids[row]) not in seen:
                    seen.add(int(sets.ids[row]))
                    fresh[row] = True
            chosen = fresh[sets.rows] & (ranks < (base + shared)[sets.rows])
            hashes, rows, ranks = hashes[chosen], sets.rows[chosen], ranks[chosen]
            ids, sizes = sets.ids[rows], sets.sizes[rows]

            # The block's own pivot stands for the other holders of a frequent shingle. It names itself as
            # pivot, so that its row stays even if no other block has the shingle.
            by_shingle = np.lexsort((ids, ranks, hashes))
            _, where, n_holders = np.unique(hashes[by_shingle], return_index=True, return_counts=True)
            leaders = np.repeat(by_shingle[where], n_holders)
            pivots, many = np.empty(len(hashes), dtype=np.uint64), np.empty(len(hashes), dtype=bool)
            pivots[by_shingle] = ids[leaders]
            many[by_shingle] = np.repeat(n_holders, n_holders) >= _MANY
            follows = many & (pivots != ids)
            keys = np.where(follows, textscan.mix(hashes + textscan.mix(ids)), hashes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(to_signed(keys)),
                    pa.array(to_signed(hashes), mask=~many),
                    pa.array(to_signed(ids)),
                    pa.array(sizes.astype(np.int64) << 32 | ranks << 4 | shared[rows]),
                    pa.array(to_signed(pivots), mask=~many),
                ],
                names=["key", "shingle", "set_id", "place", "pivot"],
            )

    return scan


def _full_sets(needed: np.ndarray) -> _ArrowMap:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = ShingleSets(block)
            rows = np.flatnonzero(passes(needed, sets.ids) & (sets.sizes > 0))
            rows = rows[np.unique(sets.ids[rows], return_index=True)[1]]
            contents = [sets.hashes[sets.first[r] : sets.first[r + 1]].tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(to_signed(sets.ids[rows])), pa.array(contents, pa.binary())], names=["set_id", "shingles"]
            )

    return scan


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            a, b = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar."""
    pairs = staged(pairs.select("a", "b"), "candidate-pairs")
    needed = membership_filter(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id")
    sets = docs.select("text").mapInArrow(_full_sets(needed), "set_id bigint, shingles binary")
    sets = sets.repartition("set_id").dropDuplicates(["set_id"])
    with_left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    with_both = with_left.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return staged(with_both.select("a", "b", "left", "right").mapInArrow(_similar, "a bigint, b bigint"), "links")


def _fits(size: Column, rank: Column, other_size: Column, other_rank: Column) -> Column:
    """Can sets with a common shingle at these ranks still be similar? By size, and by what lies on either side."""
    most = F.least(size - rank, other_size - other_rank) + F.least(rank, other_rank)
    return (
        (100 * F.least(size, other_size) >= PERCENT * F.greatest(size, other_size))
        & ((100 + PERCENT) * most >= PERCENT * (size + other_size))
    )


def _enough(n: Column, size: Column, asked: Column, other_size: Column, other_asked: Column) -> Column:
    """Can sets with n common prefix shingles still be similar?

    The set whose prefix ends first has all its other common shingles behind that prefix.
    """
    behind = F.greatest(
        F.ceil(PERCENT * size / 100) - asked, F.ceil(PERCENT * other_size / 100) - other_asked
    )
    return (n >= F.least(asked, other_asked)) & ((100 + PERCENT) * (n + behind) >= PERCENT * (size + other_size))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and ``component_id``, the smallest id that a document is linked with, over any number of links.

    Words are runs without white space, with A-Z in lower case. A text of fewer
    than five words is one shingle. NULL and empty texts have none and stay
    alone. One row per input row; rows with a NULL id join groups but never name them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    surveyed = staged(
        docs.select("doc_id", "text").mapInArrow(
            _survey, f"doc_id {id_type}, n_shingles bigint, set_id bigint, shingle bigint, n bigint"
        ),
        "shingle-survey",
    )
    documents = surveyed.filter("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "set_id")
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = (
        surveyed.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= max(3.0, total * FREQUENT_SHARE))  # at most 1 / FREQUENT_SHARE rows
        .toPandas()
    )
    hashes = frequent["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    prefixes = docs.select("text").mapInArrow(
        _prefixes(hashes[order], frequent["n"].to_numpy(dtype=np.int64)[order]),
        "key bigint, shingle bigint, set_id bigint, place bigint, pivot bigint",
    )
    holders = Window.partitionBy("key")
    rank = F.expr("shiftright(place, 4) & 268435455")
    met = staged(
        prefixes.withColumn("leader", F.min(F.struct(rank.alias("rank"), "set_id")).over(holders))
        .withColumn("met", F.min("set_id").over(holders) != F.max("set_id").over(holders))
        .filter(F.col("met") | F.col("pivot").isNotNull())
        .select(
            F.coalesce("shingle", "key").alias("shingle"), "set_id", F.expr("shiftright(place, 32)").alias("size"),
            rank.alias("rank"), F.expr("place & 15").alias("asked"),
            F.when(F.col("pivot") != F.col("set_id"), F.col("pivot")).otherwise(F.col("leader.set_id")).alias("pivot"),
        ),
        "shared-prefixes",
    )
    # First everyone against the pivot that they share most with.
    to_pivots = (
        met.filter("set_id != pivot").groupBy("set_id", "pivot").count()
        .groupBy(F.col("set_id").alias("a")).agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    )
    links = _verified(to_pivots, docs)
    groups = connected_components(links)

    # Then those of different groups. A shingle's largest group need not be compared with itself.
    placed = staged(
        met.drop("pivot").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")),
        "grouped-prefixes",
    )
    largest = (
        placed.groupBy("shingle", "component").count()
        .groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n_groups"))
        .filter("n_groups > 1").select("shingle", "largest")
    )
    mixed = placed.join(largest, "shingle").distinct()
    x, y = mixed.filter("component != largest").alias("x"), mixed.alias("y")
    across = (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.set_id") < F.col("y.set_id")))
            & _fits(F.col("x.size"), F.col("x.rank"), F.col("y.size"), F.col("y.rank")),
        )
        # Either side may be in a shingle's largest group, so a pair is counted by its smaller id first.
        .select(F.array_sort(F.array(*(F.struct(*(f"{side}.{c}" for c in ("set_id", "size", "asked"))) for side in "xy"))).alias("pair"))
        .select(*(F.col("pair")[k][c].alias(f"{c}_{side}") for k, side in enumerate("ab") for c in ("set_id", "size", "asked")))
        .groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))
        .agg(F.count("*").alias("n"), *(F.first(f"{c}_{side}").alias(f"{c}_{side}") for side in "ab" for c in ("size", "asked")))
        .filter(_enough(F.col("n"), F.col("size_a"), F.col("asked_a"), F.col("size_b"), F.col("asked_b")))
    )
    groups = connected_components(links.unionByName(_verified(across, docs)))
    member = documents.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    names = member.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return member.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
