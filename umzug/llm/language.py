"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit one binary classifier
over byte trigrams tells the languages with a 1 from those with a 0.  A text
gets the language whose codeword loses least against the classifiers'
margins, reliable bits counting more; a wrong bit or two do no harm, because
codewords differ in several bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.llm.bytewords import Texts, slices
from umzug.llm.samples import held_out, labelled_sample
from umzug.sources.tables import read_table

#: Trigrams are counted in so many buckets.
BUCKETS = 1 << 13
#: Documents of each language to learn from, at most.
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"
#: A lead over the second language below this marks a prediction as ambiguous.
CLEAR_LEAD = 0.2


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 for each language; rows differ in as many places as possible.

    Up to six languages use every way to split them in two.  More use the
    best of many random codes.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, float).T
    draw, best, width = np.random.RandomState(7), None, 10 * int(np.ceil(np.log2(languages)))
    for _ in range(300):
        code = draw.choice([-1.0, 1.0], (languages, width))
        apart = width - (code @ code.T - 2 * width * np.eye(languages)).max()  # twice the least distance
        if (np.abs(code.sum(0)) < languages).all() and (best is None or apart > best[0]):
            best = apart, code
    return best[1]


def trigram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the trigram at every byte; ASCII capitals count as small letters, digits and signs as spaces."""
    fold = np.full(256, 32, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    b = fold[np.concatenate([texts.data, np.full(2, 32, np.uint8)])]
    return ((b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> 19) % BUCKETS


def profiles(texts: Texts) -> Iterator[np.ndarray]:
    """Share of every bucket in each text."""
    buckets = trigram_buckets(texts)
    for lo, hi in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        yield np.bincount(buckets[lo:hi], minlength=BUCKETS) / max(1, hi - lo)


@dataclass
class Model:
    """``weights`` has a column per bit; ``reliability`` weighs the bits in decoding."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    reliability: np.ndarray

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, probability-like score and lead over the runner-up for rows of bit scores."""
        margins = 4 * (scores - self.middle) / self.spread
        losses = np.stack([(self.reliability * np.logaddexp(0, -margins * word)).sum(1) for word in self.code], 1)
        chance = np.exp(losses.min(1, keepdims=True) - losses)
        chance /= chance.sum(1, keepdims=True)
        ranked = np.sort(chance, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
        return losses.argmin(1), ranked[:, -1], lead


def fit(rows: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Learn from rows with doc_id, text and a non-NULL lang; None if there are none.

    The bucket counts of each language are summed on the cluster; what comes
    to the driver has a fixed size per language.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for texts in slices(batch.column(0)):
                for lang, profile in zip(langs[texts.first:], profiles(texts)):
                    total[lang] = total.get(lang, 0) + profile
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)),
                                              pa.array(counts[used])], names=["lang", "bucket", "share"])

    sample = labelled_sample(rows, "lang", per_language).select("text", "lang").where("text is not null")
    shares = (sample.mapInArrow(sums, "lang string, bucket int, share double")
              .groupBy("lang", "bucket").agg(F.sum("share").alias("share")).toPandas())
    if shares.empty:
        return None
    languages = sorted(shares["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[shares["lang"].map(languages.index), shares["bucket"]] = shares["share"]
    table = table / table.sum(1, keepdims=True).clip(1e-9) + 0.1 / BUCKETS
    code = codewords(len(languages))
    sides = [np.stack([table[code[:, bit] == sign].mean(0) if (code[:, bit] == sign).any() else table.mean(0)
                       for bit in range(code.shape[1])], 1) for sign in (1, -1)]
    weights = np.log(sides[0]) - np.log(sides[1])
    # Where each language's texts lie on average tells where to cut, and how far apart the sides are.
    means = (table / table.sum(1, keepdims=True)) @ weights
    low = np.where(code > 0, means, np.inf).min(0)
    high = np.where(code < 0, means, -np.inf).max(0)
    high = np.where(np.isfinite(high), high, low - 1)
    gap = np.maximum(low - high, 1e-3)
    return Model(languages, code, weights, (low + high) / 2, gap / 2, gap / gap.sum() * len(gap))


def predicted(docs: DataFrame, model: Model | None) -> DataFrame:
    """Predict from ``text`` alone: doc_id, lang_pred, score, ambiguous.

    A NULL text or one without any letter is ``und`` with score 0, as is
    every text if there was nothing to learn from.  Numeric signs such as ²
    or ½ are no letters.  Each row is judged by its whole text alone, so
    repeated rows get equal results.  Of languages that fit equally well, the
    first by name is taken and the prediction marked as ambiguous.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch.column(1)):
                column = batch.column(1).slice(texts.first, len(texts))
                lettered = np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)
                if model is None:
                    found += [(UNKNOWN, 0.0, False)] * len(texts)
                    continue
                best, score, lead = model.decode(np.stack([p @ model.weights for p in profiles(texts)]))
                found += [(model.languages[b], s, a < CLEAR_LEAD) if known else (UNKNOWN, 0.0, False)
                          for b, s, a, known in zip(best.tolist(), score.tolist(), lead.tolist(), lettered)]
            if found:
                langs, scores, unsure = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(langs), pa.array(scores, pa.float64()), pa.array(unsure)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, ambiguous boolean")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``: doc_id, held_out, lang_pred, score, ambiguous.

    A fifth of the documents, marked ``held_out``, is never learned from.
    """
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return predicted(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                                         "ambiguous")
