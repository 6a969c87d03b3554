"""Stretches of text that say the same words over and over.

A run is a stretch of words that repeats with some period, four times or
more.  It covers four neighbouring multiples of its period, and the words there
are equal; so the words on the grid of every period give the candidates.  How
far each reaches is asked of a grammar over the words (``recompression``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umzug.llm.bytewords import Texts, slices
from umzug.llm.recompression import Grammar

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Candidates that are extended together.
CANDIDATES_TOGETHER = 1 << 18

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def grid_candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where four neighbouring multiples of a period hold the same word.

    Short periods are looked at one by one.  Long ones have few multiples, so
    there all periods are looked at together, multiple by multiple.
    """
    found, size = [], 0
    most, root = longest // LEAST_PERIODS, math.isqrt(len(words))
    for period in range(1, min(most, root) + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if len(hits):
            found.append((hits, np.full(len(hits), period)))
            size += len(hits)
        if size >= CANDIDATES_TOGETHER:
            yield tuple(map(np.concatenate, zip(*found)))
            found, size = [], 0
    for k in range(1, len(words) // (root + 1) + 1):
        lo, hi = root + 1, min(most, (len(words) - 1) // (k + 3))
        if lo > hi:
            break
        a, b, c, d = (words[m * lo:m * hi + 1:m] for m in range(k, k + 4))
        periods = lo + np.flatnonzero((a == b) & (b == c) & (c == d))
        if len(periods):
            found.append((k * periods, periods))
            size += len(periods)
        if size >= CANDIDATES_TOGETHER:
            yield tuple(map(np.concatenate, zip(*found)))
            found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, end, period), sorted.

    ``words`` are numbers with one of its own before, between and after
    texts; ``longest`` is the number of words of the longest text.
    """
    grammar, last, runs = None, len(words) - 1, []

    def extended(at: np.ndarray, period: np.ndarray) -> np.ndarray:
        ends = at + period + grammar.common(at, at + period)
        mirrored = 2 * last + 1 - (at - 1)  # the place before, in the copy that runs backwards
        starts = at - grammar.common(mirrored - period, mirrored)
        long_enough = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs.append(np.stack([starts, ends, period], 1)[long_enough])
        return ends

    for at, period in grid_candidates(words, longest):
        grammar = grammar or Grammar(np.concatenate([words, words[::-1]]))
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        # Neighbouring candidates mostly lie in one run: those that the first one's run covers are done with it.
        first = np.ones(len(at), bool)
        first[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + period[1:])
        ends = extended(at[first], period[first])
        rest = np.flatnonzero(~first & (at + period >= ends[np.cumsum(first) - 1]))
        for lo in range(0, len(rest), CANDIDATES_TOGETHER):
            extended(at[rest[lo:lo + CANDIDATES_TOGETHER]], period[rest[lo:lo + CANDIDATES_TOGETHER]])
    if not runs:
        return np.zeros((0, 3), int)
    # A run is also found with multiples of its period; the smallest is its own.
    runs = np.unique(np.concatenate(runs), axis=0)
    own = np.ones(len(runs), bool)
    own[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[own]


def described(texts: Texts) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, and the text without repetitions."""
    split = [texts.data[lo:hi].tobytes().split() for lo, hi in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
    numbers: dict[bytes, int] = {}
    words, begins, mark = [np.zeros(1, int)], [], len(split) + 1
    at = 1
    for number, text in enumerate(split, 1):
        begins.append(at)
        words += [np.fromiter((numbers.setdefault(w, len(numbers)) for w in text), int, len(text)) + mark, np.array([number])]
        at += len(text) + 1
    runs = runs_of(np.concatenate(words), max(map(len, split), default=0))
    bounds = np.searchsorted(runs[:, 0], [*begins, at])
    for text, begin, lo, hi in zip(split, begins, bounds[:-1].tolist(), bounds[1:].tolist()):
        keep = np.ones(len(text), bool)
        own = []
        for start, end, period in (runs[lo:hi] - [begin, begin, 0]).tolist():
            keep[start + period:end] = False
            own.append({"start": start, "length": end - start, "period": period})
        own.sort(key=lambda r: (r["start"], r["period"]))
        kept = text if keep.all() else [text[i] for i in np.flatnonzero(keep)]
        yield own, b" ".join(kept).decode()


def with_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text: doc_id, ``runs`` and ``collapsed``, one row per row.

    ``runs`` lists (start, length, period) in words, in order; words end at
    ASCII white space.  ``collapsed`` has the first period of every run only,
    its words joined by one space.  A NULL or empty text has no runs and an
    empty ``collapsed``.  Repeated rows get equal results, and a very long
    text is read as a whole.  Columns other than doc_id and text are not
    looked at.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                runs, collapsed = zip(*described(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(collapsed)],
                    names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with most periods, fractions counted; of equal ones the first, then that of the smallest period."""
    return F.aggregate(runs, F.get(runs, 0), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def summarized(found: DataFrame) -> DataFrame:
    """One row of numbers and digests for each row of ``with_runs``.

    Returns doc_id, n_runs, start, length, period and exponent_milli of the
    strongest run (NULL without any), runs_sha256 and collapsed_sha256.
    """
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = found.withColumn("best", strongest(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
