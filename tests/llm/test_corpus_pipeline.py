"""The stages of the corpus pipeline on small made-up tables."""

import os

import pytest

import corpus_pipeline
from tests.llm.texts import made_up_documents

OWN_COLUMNS = "features string, kept int, _words string, _key string, left int, n_words string, `a.b` int, others int"


@pytest.fixture
def folder(spark, tmp_path, small_dir):
    """Made-up documents with columns named like those that the stages work with."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(r[0], r[1], r[2], r[3], r[4], "f", 2, "w", "k", 3, "n", 4, 5) for r in made_up_documents()]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {OWN_COLUMNS}") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_stages_keep_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, kept = docs.schema.simpleString(), docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == schema
        rows = docs.collect()
        assert 0 < len(rows) <= kept
        assert {(r["features"], r["kept"], r["_words"], r["_key"], r["left"], r["n_words"], r["a.b"], r["others"])
                for r in rows} == {("f", 2, "w", "k", 3, "n", 4, 5)}
        kept = len(rows)
    ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert len(ids) == len(set(ids))  # repeated rows and equal texts are there once


def test_run_packs_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    assert out and all(len(r["ids"]) == r["length"] for r in out)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in out)
    for (sequence, offset, length), (following, at, _) in zip(places, places[1:]):
        assert at == (offset + length if following == sequence else 0)


def test_empty_table_passes_through(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
