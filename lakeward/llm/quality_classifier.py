"""Text quality from labelled examples: a linear classifier on Naive Bayes features.

Texts become indicators of their byte trigrams. Each indicator is scaled by the
log ratio of its frequency in good and bad texts, and a linear hinge-loss model
is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import textscan
from lakeward.llm.holdout import held_out, may_teach
from lakeward.llm.textscan import TextBlock, text_blocks

# Trigrams are hashed to this many indicators. The last ones mark texts in which many words
# merely repeat the word before them: each stands for another twentieth of all words.
FEATURES = 1 << 15
ECHO_LEVELS = 10
ECHO = FEATURES - ECHO_LEVELS
# The model is fitted to at most this many labelled texts, so that fitting stays small at any scale.
MAX_EXAMPLES = 8000
_ROWS_AT_ONCE = 64


@dataclass
class QualityModel:
    weights: np.ndarray  # hinge-loss weight times log-count ratio
    ratios: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Signed distance from the border, for texts scaled to unit length."""
        sums = np.bincount(rows, self.weights[features], n)
        norms = np.sqrt(np.bincount(rows, self.ratios[features] ** 2, n))
        return sums / np.maximum(norms, 1e-9) + self.bias


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct indicators of each row: feature numbers and their rows, ascending."""
    data = block.data.astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else data[:0]
    codes = ((codes * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64) % ECHO
    words = block.words(textscan.NOT_SPACE)
    echoes = words.rows[1:][(words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])]
    levels = 20 * np.bincount(echoes, minlength=len(block)) // np.maximum(words.counts, 1)
    features, rows = [], []
    for low in range(0, len(block), _ROWS_AT_ONCE):
        high = min(low + _ROWS_AT_ONCE, len(block))
        present = np.zeros((high - low, FEATURES), dtype=bool)
        for row in range(low, high):
            present[row - low, codes[block.offsets[row] : max(block.offsets[row], block.offsets[row + 1] - 2)]] = True
        present[:, ECHO:] = levels[low:high, None] > np.arange(ECHO_LEVELS)
        found = np.flatnonzero(present)
        features.append(found % FEATURES)
        rows.append(found // FEATURES + low)
    return np.concatenate(features), np.concatenate(rows)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        features, rows = _features(block)
        parts = np.split(features.astype(np.uint16), np.cumsum(np.bincount(rows, minlength=len(block)))[:-1])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("quality"), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["quality", "features"],
        )


def fit(examples: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, epochs: int = 15) -> QualityModel:
    """Fit to indicator lists and their classes (true: good)."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(examples, good, strict=True):
        counts[int(label), features] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    norms = [max(1e-9, float(np.sqrt((ratios[f] ** 2).sum()))) for f in examples]
    signs = np.where(good, 1.0, -1.0)
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(examples))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            features = examples[i]
            scaled = ratios[features] / norms[i]
            slack = signs[i] * (weights[features] @ scaled + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), penalty)  # 2: a unit vector and the bias
            step = (new - dual[i]) * signs[i]
            if step:
                dual[i] = new
                weights[features] += step * scaled
                bias += step
    return QualityModel(weights * ratios, ratios, bias)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learn from labelled documents (labels: doc_id, quality 0 or 1), at most ``max_examples``.

    The examples are those with the smallest hashed ids, so the choice is even
    and repeatable. Of contradicting labels the lower one counts; NULL labels
    and ids are ignored. Without any label, every text scores 0.5.
    """
    chosen = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    found = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples rows
        .select("quality", "text").mapInArrow(_examples, "quality int, features binary")
        .toPandas()
    )
    return fit([np.frombuffer(f, dtype=np.uint16) for f in found["features"]], found["quality"].to_numpy() > 0)


def _scores(block: TextBlock, model: QualityModel) -> np.ndarray:
    margins = model.margins(*_features(block), len(block))
    return 1 / (1 + np.exp(-2 * np.clip(margins, -50, 50)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better text), one row per input row.

    NULL and empty texts have no indicators and get the model's bias.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = pa.array(_scores(block, model))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), scores], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, score double")


def good_documents(docs: DataFrame, model: QualityModel, at_least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores ``at_least`` that much."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.rows.filter(pa.array(_scores(block, model) >= at_least))

    return docs.mapInArrow(scan, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, from labels of documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.filter(may_teach(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
