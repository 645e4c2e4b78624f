"""The corpus pipeline over small tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeward.llm import near_duplicates

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def kept(spark, sf001, tmp_path_factory):
    """The rows after every stage, for documents with a further column and some odd rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in TABLES}
    docs = tables["documents"]
    # Made up for the test: rows without an id or a text.
    prose = docs.filter("length(text) > 3000 AND lang = 'en'").orderBy("doc_id").first()
    odd = spark.createDataFrame([(None, prose.text, "en", "web", 1), (900_001, None, None, None, None)], docs.schema)
    tables["documents"] = docs.unionByName(odd).withColumn("secret_spans", F.lit("x")).withColumn("spans", F.lit(1))
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.staged(stage(spark, rows, folder), f"test-{name}")
        found[name] = rows
    return {"documents": tables["documents"], **found}


def test_stages_narrow_the_documents(kept):
    names = list(kept)
    for before, after in zip(names[:-2], names[1:-1], strict=True):
        assert kept[after].columns == kept["documents"].columns
        ids = {r.doc_id for r in kept[after].select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in kept[before].select("doc_id").collect()}
    assert kept["quality"].count() < kept["documents"].count()
    assert kept["tokens"].count() == kept["secrets"].count()
    assert kept["tokens"].filter("n_tokens != size(ids)").isEmpty()


def test_no_near_copies_are_left(kept):
    groups = near_duplicates.similar_groups(kept["near_duplicates"].filter("doc_id IS NOT NULL"))
    assert groups.filter("doc_id != component_id").isEmpty()


def test_secrets_are_masked(spark):
    # A credential made up for the test.
    docs = spark.createDataFrame([(1, "use password = q7Rt9ZpLx2Vb now", 31, "x")], "doc_id int, text string, n_chars int, secret_spans string")
    (row,) = corpus_pipeline.mask_secrets(spark, docs, "").collect()
    assert "q7Rt9ZpLx2Vb" not in row.text and "[secret]" in row.text
    assert row.n_chars == len(row.text) and row.secret_spans == "x"


def test_empty_documents(spark, sf001, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.limit(0 if name == "documents" else 10**9).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
