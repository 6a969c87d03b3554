"""From raw documents to packed training sequences.

Every stage takes the documents that the one before has kept.  All but the
last return the columns of ``documents``, whatever their names; the last returns
the token ids of each piece of each document and where it lies in the training
sequences.

An empty table passes through all stages.  Documents whose text is NULL or
has fewer than ten words go in the first stage.  Of repeated rows, and of equal
texts, one stays.  Very long texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from umzug.llm import decontamination, near_duplicates, packing, quality_rules, repeated_text
from umzug.llm.stored import bundled, stored, unbundled
from umzug.sources.tables import read_table


def reject_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from ``labels`` reject."""
    found = quality_rules.judged(bundled(docs), read_table(spark, sf_dir, "labels"))
    return unbundled(found.where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that other documents share; drop documents that consist of them.

    Every copy of such a passage is cut: after near-duplicates have gone, what
    still repeats is licence text, menus and the like, of which none should stay.
    """
    return repeated_text.without_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat items of ``benchmark`` to a large part."""
    found = decontamination.marked(bundled(docs), read_table(spark, sf_dir, "benchmark"))
    return unbundled(found.where(~decontamination.contaminated()), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens of the remaining documents in sequences of equal length."""
    return packing.pack_table(docs, with_ids=True)


STAGES = [
    ("quality rules", reject_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
