"""Find benchmark passages inside training documents.

A benchmark item is cut into windows of ten words (a shorter item is one
window). A document is contaminated where it contains a whole window, which is
a set join with a containment of 1: the window's rarest shingle alone is a
sufficient prefix, because a document that lacks it cannot contain the window.
So documents and windows are joined on that one shingle, and the words around
each match are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import textscan
from lakeward.llm.tables import hex_digest, membership_filter, passes, staged
from lakeward.llm.textscan import text_blocks, to_signed

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

_ArrowMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item window: its words' hashes, and the hashes of its shingles in order."""
    for block in text_blocks(batches):
        words = block.words(textscan.ALPHANUMERIC, textscan.FOLDED_VALUES)
        ids, contents, shingles = [], [], []
        for row in range(len(block)):
            own = words.hashes[words.first[row] : words.first[row + 1]]
            size = min(WINDOW_WORDS, len(own))
            part = min(SHINGLE_WORDS, size)
            for at in range(len(own) - size + 1 if size else 0):
                window = own[at : at + size]
                ids.append(row)
                contents.append(to_signed(window))
                shingles.append(to_signed(textscan.Words(window, window, window, np.array([0, size])).shingles(part)[0]))
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("item_id").take(pa.array(ids, pa.int64())),
                pa.array(contents, pa.list_(pa.int64())),
                pa.array(shingles, pa.list_(pa.int64())),
            ],
            names=["item_id", "window_words", "shingles"],
        )


def _candidates(known: np.ndarray, sizes: list[int]) -> _ArrowMap:
    """Per document, the shingles that may be a benchmark's, each with the words around it."""
    before, after = WINDOW_WORDS - 1, WINDOW_WORDS

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = block.words(textscan.ALPHANUMERIC, textscan.FOLDED_VALUES)
            found = [words.shingles(size) for size in sizes]
            hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
            at = np.concatenate([a for _, a in found] or [np.zeros(0, np.int64)])
            hit = passes(known, hashes)
            hashes, at = hashes[hit], at[hit]
            order = np.argsort(at, kind="stable")
            hashes, at = hashes[order], at[order]
            rows = np.searchsorted(words.first, at, "right") - 1
            start, end = words.first[rows], words.first[rows + 1]
            low, high = np.maximum(start, at - before), np.minimum(end, at + after)
            lengths = high - low
            around = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum()) if len(at) else at
            matches = pa.StructArray.from_arrays(
                [
                    pa.array(to_signed(hashes)),
                    pa.array((at - start).astype(np.int64)),
                    pa.array((at - low).astype(np.int32)),
                    _lists(to_signed(words.hashes[around]), lengths),
                ],
                names=["shingle", "position", "context_before", "context"],
            )
            per_row = np.concatenate([[0], np.cumsum(textscan.count_by_row(rows, len(block)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(per_row, matches)],
                names=["doc_id", "n_words", "matches"],
            )

    return scan


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every place where a document contains a window of a benchmark item.

    Returns three tables: documents (row_id, doc_id, n_words), one row per input
    row; hits (row_id, window_id, start_word, end_word); and window items
    (window_id, item_id). Words are runs of letters and digits with A-Z in lower
    case. NULL or empty texts, on either side, have no words and match nothing.
    Repeated documents keep separate rows; repeated items give the same windows.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = staged(
        benchmark.select("item_id", "text")
        .mapInArrow(_windows, f"item_id {item_type}, window_words array<bigint>, shingles array<bigint>")
        .withColumn("window_id", F.xxhash64("window_words")),
        "benchmark-windows",
    )
    contents = windows.dropDuplicates(["window_id"]).select("window_id", "window_words", "shingles")
    in_windows = contents.select("window_id", F.posexplode("shingles").alias("shift", "shingle"))
    # At most SHINGLE_WORDS different sizes: short items have shingles of their own length.
    sizes = [
        r[0]
        for r in windows.select(F.least(F.size("window_words"), F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()
    ]
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = staged(
        docs.select("doc_id", "text")
        .mapInArrow(
            _candidates(membership_filter(in_windows, "shingle"), sizes),
            f"doc_id {doc_type}, n_words bigint, matches array<struct<shingle: bigint, position: bigint,"
            " context_before: int, context: array<bigint>>>",
        )
        .withColumn("row_id", F.monotonically_increasing_id()),
        "benchmark-candidates",
    )
    found = scanned.select("row_id", "n_words", F.inline("matches"))
    rarity = found.groupBy("shingle").agg(F.count("*").alias("occurrences"))
    # A shingle that no document has rules its window out, so the inner join may drop it.
    complete = in_windows.join(rarity, "shingle").groupBy("window_id").agg(
        F.count("*").alias("n_found"), F.min(F.struct("occurrences", "shift", "shingle")).alias("rarest")
    )
    prefixes = (
        complete.join(contents, "window_id")
        .filter(F.col("n_found") == F.size("shingles"))
        .select("window_id", "window_words", F.size("window_words").alias("size"), "rarest.shift", "rarest.shingle")
    )
    start = F.col("position") - F.col("shift")
    hits = (
        found.join(prefixes, "shingle")
        # The whole window has to fit before and after the matching shingle ...
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        # ... and be the same, word for word.
        .filter(F.slice("context", F.col("context_before") - F.col("shift") + 1, F.col("size")) == F.col("window_words"))
        .select("row_id", "window_id", start.alias("start_word"), (start + F.col("size")).alias("end_word"))
    )
    return scanned.select("row_id", "doc_id", "n_words"), hits, windows.select("window_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the sorted ids of the items found."""
    documents, hits, window_items = benchmark_matches(docs, benchmark)
    hits = staged(hits, "benchmark-hits")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start_word", "end_word"))),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end_word"]).alias("end"),
            (seen["total"] + F.greatest(F.lit(0), span["end_word"] - F.greatest(seen["end"], span["start_word"]))).alias("total"),
        ),
    )["total"]
    words_hit = hits.groupBy("row_id").agg(covered.alias("n_hit"))
    items = (
        hits.select("row_id", "window_id").distinct().join(window_items, "window_id")
        .groupBy("row_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return (
        documents.join(words_hit, "row_id", "left").join(items, "row_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain passages of which benchmark items, and how much of them."""
    found = contamination(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        hex_digest(F.concat_ws(",", "items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
