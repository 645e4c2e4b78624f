"""From raw documents to token ids for training a language model.

Each stage takes the rows that the one before kept:

1. quality: drop texts that the quality classifier rejects;
2. near duplicates: keep one document of each group of near copies;
3. benchmarks: drop documents that contain benchmark passages;
4. secrets: replace credentials in texts by a mark;
5. tokens: encode the texts with a SentencePiece model.

Stages 1 to 4 return the columns of ``documents``. Rows with a NULL id pass
stages 2 and 3, which know documents by their id; rows that share an id are
kept or dropped together there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    secret_scan,
    sentencepiece_codec,
)
from lakeward.llm.holdout import may_teach
from lakeward.llm.tables import staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(may_teach(F.col("doc_id")))
    return quality_classifier.good_documents(docs, quality_classifier.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    groups = near_duplicates.similar_groups(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    found = decontamination.contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    masked = secret_scan.without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.default_model())
    return sentencepiece_codec.encode(docs, codec).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_copies),
    ("benchmarks", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"corpus-{name}")
    return docs
