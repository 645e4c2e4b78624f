"""Mine hard negatives: for a vector and one of its own kind, the closest vectors of other kinds that are clearly less alike.

Scores are exact integer products of scaled vectors. Several candidates share one
number: their components are made non-negative and packed into separate
fields of a wide integer, so that one multiplication per component of the
anchor serves them all, and no field's sum reaches the next field. The wide
integers have up to 53 bits, which floating-point matrix products keep exact.

Anchors and candidates meet in blocks of bounded size. A task keeps only the
best matches of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.tables import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 2048
# Blocks of candidates that a task compares with one block of anchors after the other.
BLOCKS_A_TASK = 8
# Anchor blocks whose matches a task keeps at once.
_OPEN_BLOCKS = 64
_EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows, exactly."""
    width = anchors.shape[1]
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    largest = (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c) * max(width, 1)
    bits = max(largest.bit_length(), 1)
    if bits > _EXACT_BITS:  # Python's integers are as wide as needed.
        return (anchors.astype(object) @ candidates.astype(object).T).astype(np.int64)
    a, c = anchors - low_a, candidates - low_c
    fields = _EXACT_BITS // bits
    each = -(-len(c) // fields)
    padded = np.zeros((fields * each, width), dtype=np.int64)
    padded[: len(c)] = c
    shifts = np.arange(fields) * bits
    wide = (padded.reshape(fields, each, width) << shifts[:, None, None]).sum(axis=0)
    sums = (a.astype(np.float64) @ wide.astype(np.float64).T).astype(np.int64)
    fields_apart = (sums[:, None, :] >> shifts[None, :, None]) & ((1 << bits) - 1)
    biased = fields_apart.reshape(len(a), fields * each)[:, : len(c)]
    return biased + low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1)[None, :] + width * low_a * low_c


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), int(lengths.max(initial=0))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class _Best:
    """The best ``size`` candidates so far for each query of a block of anchors."""

    def __init__(self, queries: int, size: int) -> None:
        self.scores = np.full((queries, size), np.iinfo(np.int64).min)
        self.ids = np.full((queries, size), np.iinfo(np.int64).max)
        self.known = np.zeros((queries, size), dtype=bool)

    def add(self, wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates in, one row per query, each row from the best to the worst."""
        size = self.scores.shape[1]
        rank = np.cumsum(wanted, axis=1)
        row, at = np.nonzero(wanted & (rank <= size))
        new = _Best(len(wanted), size)
        place = rank[row, at] - 1
        new.scores[row, place], new.ids[row, place], new.known[row, place] = scores[row, at], ids[row, at], True
        both = [np.concatenate([getattr(self, k), getattr(new, k)], axis=1) for k in ("scores", "ids", "known")]
        # ~score falls as the score rises, and has no overflow.
        order = np.lexsort((both[1], ~both[0], ~both[2]), axis=1)[:, :size]
        self.scores, self.ids, self.known = (np.take_along_axis(b, order, axis=1) for b in both)


def _search(size: int, percents: tuple[int, int] | None) -> Callable:
    """Matches of anchors in blocks of candidates: of the same label or, with ``percents``, of others within the score range."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[pa.StructArray, list[_Best]]] = {}
        for batch in batches:
            for k in range(len(batch)):
                block = batch.column("block")[k].as_py()
                anchors, candidates = batch.column("anchors")[k].values, batch.column("candidates")[k].values
                a, c = _matrix(anchors.field("vector")), _matrix(candidates.field("vector"))
                shared = min(a.shape[1], c.shape[1])
                ids, labels = (candidates.field(f).to_numpy(zero_copy_only=False) for f in ("vec_id", "label"))
                by_id = np.argsort(ids, kind="stable")
                scores = packed_products(a[:, :shared], c[by_id, :shared])
                order = np.argsort(~scores, axis=1, kind="stable")
                scores, ids = np.take_along_axis(scores, order, axis=1), ids[by_id][order]
                same = labels[by_id][order] == anchors.field("label").to_numpy(zero_copy_only=False)[:, None]
                if block not in open_blocks:
                    if len(open_blocks) == _OPEN_BLOCKS:
                        yield from _found(*open_blocks.pop(next(iter(open_blocks))))
                    queries = 1 if percents is None else POSITIVES
                    open_blocks[block] = anchors, [_Best(len(anchors), size) for _ in range(queries)]
                best = open_blocks[block][1]
                if percents is None:
                    best[0].add(same & (ids != anchors.field("vec_id").to_numpy()[:, None]), scores, ids)
                    continue
                for q, kept in enumerate(best):
                    positive, known = _positive(anchors, q, "score")
                    inside = (100 * scores >= percents[0] * positive[:, None]) & (100 * scores <= percents[1] * positive[:, None])
                    kept.add(inside & ~same & known[:, None], scores, ids)
        for anchors, best in open_blocks.values():
            yield from _found(anchors, best)

    return search


def _positive(anchors: pa.StructArray, q: int, field: str) -> tuple[np.ndarray, np.ndarray]:
    """A field of each anchor's positive number q, and whether there is one."""
    lists = anchors.field("positives")
    starts, ends = lists.offsets.to_numpy()[:-1], lists.offsets.to_numpy()[1:]
    known = starts + q < ends
    values = np.zeros(len(anchors), dtype=np.int64)
    values[known] = lists.values.field(field).to_numpy()[starts[known] + q]
    return values, known


def _found(anchors: pa.StructArray, best: list[_Best]) -> Iterator[pa.RecordBatch]:
    anchor_ids = anchors.field("vec_id").to_numpy()
    for q, kept in enumerate(best):
        row, at = np.nonzero(kept.known)
        columns = {"anchor_id": anchor_ids[row], "found_id": kept.ids[row, at], "score": kept.scores[row, at]}
        if anchors.type.get_field_index("positives") >= 0:
            columns |= {f"positive_{f}": _positive(anchors, q, f)[0][row] for f in ("id", "score")}
        yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (whole numbers), for rows in which all of these are complete and finite."""
    values = F.col("embedding")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(values, lambda x: F.floor(x.cast("double") * scale))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull()
    return vectors.filter(complete).filter(~odd).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole.alias("vector")
    )


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Deal rows into blocks of about ``size``; returns the blocks and their number."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.select(F.struct(*rows.columns).alias("row"), F.pmod(F.monotonically_increasing_id(), F.lit(count)).alias("block"))
    return dealt.groupBy("block").agg(F.collect_list("row").alias(name)), count


def _matches(anchors: DataFrame, candidates: DataFrame, slots: int, size: int, percents: tuple[int, int] | None) -> DataFrame:
    """The best matches of each anchor (and positive) over all candidates, with their ranks."""
    blocks, _ = _blocks(anchors, ANCHOR_BLOCK, "anchors")
    everywhere = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    query = ["anchor_id"] if percents is None else ["anchor_id", "positive_id", "positive_score"]
    schema = "anchor_id bigint, found_id bigint, score bigint" + "".join(f", {c} bigint" for c in query[1:])
    found = everywhere.join(candidates, "slot").select("block", "anchors", "candidates").mapInArrow(_search(size, percents), schema)
    by_score = Window.partitionBy(*query).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds, searched among all rows.

    ``vectors`` has vec_id, label and embedding. An anchor's positives are the
    POSITIVES other rows of its label with the highest scores. For each of them the
    result has up to NEGATIVES rows of other labels whose scores lie
    within the given percentages of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Of equal scores the smaller vec_id comes first.

    Rows take no part if vec_id, label, the vector or a component is NULL, or a
    component is not finite. A shorter vector counts as filled up with zeros.
    Rows that repeat an id stay candidates, but none is matched with its own id;
    of repeated anchors the first in column order counts. Other columns are not read.
    """
    rows = staged(scaled_vectors(vectors), "vectors")
    blocks, count = _blocks(rows, CANDIDATE_BLOCK, "candidates")
    slots = min(count, max(BLOCKS_A_TASK, count // BLOCKS_A_TASK))
    candidates = staged(blocks.select(F.pmod("block", F.lit(slots)).cast("int").alias("slot"), "candidates"), "candidates")
    once = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors = staged(once.select("vec_id", "first.label", "first.vector"), "anchors")

    positives = _matches(anchors, candidates, slots, POSITIVES, None).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("found_id").alias("id"), "score"))).alias("positives")
    )
    paired = staged(anchors.join(positives, anchors["vec_id"] == positives["anchor_id"]).drop("anchor_id"), "positives")
    return _matches(paired, candidates, slots, NEGATIVES, (LEAST_PERCENT, MOST_PERCENT)).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
