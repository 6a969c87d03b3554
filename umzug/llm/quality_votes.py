"""Text quality by the votes of similar labelled documents.

Documents become vectors in a latent space: hashed trigram and style counts
of a labelled sample are factorised, and the strongest factors kept.  The
sample's vectors go to every executor.  Each document is compared with all of
them, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.llm.bytewords import Texts, slices, words
from umzug.llm.samples import held_out, labelled_sample
from umzug.sources.tables import read_table

#: Buckets for trigrams, followed by the style terms.
BUCKETS = 1 << 11
STYLE_BINS, STYLES = 8, 6
FACTORS = 48
#: Labelled documents of each class to compare with, at most.
SAMPLE_PER_LABEL = 2000
NEIGHBOURS = 15
GOOD_FROM = 0.3
#: Documents whose similarities are computed together.
BLOCK = 512


def terms(texts: Texts) -> np.ndarray:
    """A row of term weights for each text.

    Trigrams count by the logarithm of their number, with letters reduced to
    their case so that signs, capitals and layout show but topics do not.
    Style terms say in which eighth a share lies: capitals, signs, repeated
    words, repeated neighbours, distinct trigrams, and length.
    """
    kind = np.zeros(256, np.uint32)
    kind[33:127] = np.arange(33, 127)
    kind[10], kind[48:58], kind[65:91], kind[97:123], kind[128:] = 10, 1, 2, 3, 3
    k = kind[np.concatenate([texts.data, np.full(2, 32, np.uint8)])]
    buckets = ((k[:-2] * np.uint32(0x9E3779B1) ^ k[1:-1] * np.uint32(0x85EBCA77) ^ k[2:] * np.uint32(0xC2B2AE3D)) >> 21) % BUCKETS
    _, _, hashes, first = words(texts, lower=True)
    capital, sign = k[:-2] == 2, (k[:-2] > 32)
    out = np.zeros((len(texts), BUCKETS + STYLES * STYLE_BINS), np.float32)
    for i, (lo, hi) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        own, size = hashes[first[i]:first[i + 1]], max(1, hi - lo)
        counts = np.bincount(buckets[lo:hi], minlength=BUCKETS)
        out[i, :BUCKETS] = np.log1p(counts * (1000 / size))
        n = max(1, len(own))
        shares = (capital[lo:hi].mean() if hi > lo else 0, min(1, 4 * sign[lo:hi].sum() / size),
                  1 - len(np.unique(own)) / n, (own[1:] == own[:-1]).sum() / n,
                  np.count_nonzero(counts) / min(size, 400), np.log10(size) / 6)
        for style, share in enumerate(shares):
            out[i, BUCKETS + style * STYLE_BINS + min(STYLE_BINS - 1, int(share * STYLE_BINS))] = 6
    return out


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Model:
    """Latent vectors and labels of the sample, and the way into the latent space."""

    weights: np.ndarray
    centre: np.ndarray
    factors: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    label_shares: tuple[float, float]

    def project(self, counted: np.ndarray) -> np.ndarray:
        return normalised((counted * self.weights - self.centre) @ self.factors)

    def scores(self, counted: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours' votes, 0 to 1."""
        vectors, out = self.project(counted), []
        nearest = min(NEIGHBOURS, len(self.votes))
        for lo in range(0, len(vectors), BLOCK):
            alike = vectors[lo:lo + BLOCK] @ self.vectors.T
            at = np.argpartition(-alike, nearest - 1, axis=1)[:, :nearest]
            power = np.maximum(np.take_along_axis(alike, at, 1), 1e-3) ** 4
            out.append((power * self.votes[at]).sum(1) / power.sum(1))
        return np.concatenate(out)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0)):
            rows = [row.tobytes() for row in terms(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(texts.first, len(texts))],
                                             names=["terms", "label"])


def fit(rows: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model | None:
    """Learn from rows with doc_id, text and ``label`` 0 or 1; None if there are none.

    At most about ``per_label`` documents of each label are used; their term
    counts, some 4 KB each, are all that comes to the driver.
    """
    sample = labelled_sample(rows, "label", per_label)
    found = sample.select("text", F.col("label").cast("int")).mapInArrow(_counted, "terms binary, label int").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["label"], bytes(r["terms"])))
    counted = np.stack([np.frombuffer(r["terms"], np.float16) for r in found]).astype(np.float32)
    labels = np.array([r["label"] for r in found], np.float32)
    rare = np.log((1 + len(counted)) / (1 + (counted > 0).sum(0))).astype(np.float32) + 0.2
    weighted = counted * rare
    centre = weighted.mean(0)
    weighted -= centre
    # Randomised factorisation: a few passes find the space of the strongest factors.
    draw = np.random.RandomState(3).standard_normal((weighted.shape[1], FACTORS + 10)).astype(np.float32)
    for _ in range(4):
        draw = np.linalg.qr(weighted.T @ (weighted @ draw))[0]
    _, _, right = np.linalg.svd(weighted @ draw, full_matrices=False)
    factors = (draw @ right.T)[:, :FACTORS]
    return Model(rare, centre, factors, normalised(weighted @ factors), labels, (1 - labels.mean(), labels.mean()))


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """Score ``text`` alone: doc_id, score.

    NULL and empty texts are compared like any other.  Without a model every
    score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.full(len(texts), 0.5) if model is None else model.scores(terms(texts))
                     for texts in slices(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(found).astype(np.float64).clip(0, 1))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` as ``labels.quality`` would mark them: doc_id, held_out, score, predicted.

    A fifth of the documents, marked ``held_out``, is never learned from.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    known = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(labels.where("label in (0, 1)"), "doc_id")
    found = scored(docs, fit(known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
