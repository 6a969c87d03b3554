"""Removing long byte strings that occur more than once in a corpus.

A byte goes if it lies in any string of SPAN bytes that also starts somewhere
else.  Sorting all suffixes of a large corpus would move far more data than
the corpus has, so only places that can repeat are sorted:

1. Every window of SPAN bytes is named after an anchor, the piece of ANCHOR
   bytes within it that has the smallest hash.  Equal windows have equal
   anchors.  Neighbouring windows with the same anchor form a stretch.
2. Anchors that occur once in the corpus are dropped, and with them all
   stretches that cannot repeat.  Stretches that are equal as a whole repeat.
3. The other stretches of an anchor agree in part.  They are laid out around
   it, and a suffix array over them shows how far each of their windows
   agrees with the closest other one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from umzug.llm.bytewords import Texts, mixed, prefix_sums, slices, span_hashes
from umzug.llm.stored import BROADCAST_ROWS, bundled, content_key, small, stored, unbundled
from umzug.llm.suffix_order import suffix_order
from umzug.sources.tables import read_table

SPAN, ANCHOR = 200, 100
#: Stretches of one anchor that are sorted together; of more, every part names its windows to the others.
PART_STRETCHES = 4000
#: Symbols that one suffix array has at least, where there are so many.
SORTED_SYMBOLS = 20_000
PLACE_BITS = 30


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def stretches(texts: Texts) -> tuple[np.ndarray, ...]:
    """Stretches of all windows: text, start in it, windows, anchor's place after the start, its hash, digest, occurrence.

    The digest covers all bytes of a stretch.  The occurrence tells equal
    stretches at different places apart, and is the same in equal texts.
    """
    size = len(texts.data)
    if size < SPAN:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    sums = prefix_sums(texts.data)
    at = np.arange(size - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    # The place in the low bits makes the first of equal anchors the smallest.
    low = np.uint64((1 << PLACE_BITS) - 1)
    chosen = (_smallest((hashes & ~low) | at.astype(np.uint64), SPAN - ANCHOR + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(chosen)]
    whole = np.arange(len(chosen)) + SPAN <= texts.offsets[owner + 1]
    edge = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1]) | (owner[1:] != owner[:-1])])
    starts = np.flatnonzero(edge)
    counts = np.diff(np.append(starts, len(chosen)))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    text, anchors = owner[starts], chosen[starts]
    digests = span_hashes(sums, starts, starts + counts + SPAN - 1)
    digests = mixed(digests ^ (counts.astype(np.uint64) << np.uint64(20)) ^ (anchors - starts).astype(np.uint64))
    inside = starts - texts.offsets[text]
    text_hashes = span_hashes(sums, texts.offsets[:-1], texts.offsets[1:])
    occurrences = mixed(text_hashes[text] + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (text, inside, counts, anchors - starts, hashes[anchors].astype(np.int64), digests.astype(np.int64),
            occurrences.astype(np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0)):
            *_, anchor, _, occurrence = stretches(texts)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(occurrence)], names=["anchor", "place"])


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            text, *numbers, _ = stretches(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + texts.first)), *map(pa.array, numbers)],
                                             names=["key", "start", "n", "offset", "anchor", "digest"])


def _agreeing(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def _closest(sides: list[bytes]) -> tuple[list[int], int]:
    """How far each string agrees with the one closest to it, and how far all agree."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    most = [0] * len(sides)
    for a, b in zip(order, order[1:]):
        n = _agreeing(sides[a], sides[b])
        most[a], most[b] = max(most[a], n), max(most[b], n)
    return most, _agreeing(sides[order[0]], sides[order[-1]])


def repeated_starts(groups: list[list[tuple[bytes, bytes]]]) -> list[list[set[int]]]:
    """Which windows of the stretches in each group also occur in another stretch of their group.

    A stretch is given by the bytes before and after its anchor.  A window is
    given by how many bytes before the anchor it starts.

    All groups share one suffix array.  Bytes next to the anchor on which a
    whole group agrees become one symbol with it, of their common length, and
    bytes further out than any two stretches agree are left out.
    """
    text: list[int] = []
    weights: dict[int, int] = {}
    begins, runs = [], []
    for number, group in enumerate(groups):
        before, all_before = _closest([left[::-1] for left, _ in group])
        after, all_after = _closest([right for _, right in group])
        run = 258 + number
        weights[run] = all_before + ANCHOR + all_after
        for (left, right), b, a in zip(group, before, after):
            outer = left[max(0, len(left) - b - 1):len(left) - all_before]
            begins.append(len(text))
            runs.append((len(text) + len(outer), all_before))
            text += [*(c + 2 for c in outer), run, *(c + 2 for c in right[all_after:a + 1]), 1]
    text.append(0)
    order = suffix_order(text)
    rank = [0] * len(text)
    for at, suffix in enumerate(order):
        rank[suffix] = at

    def shared(suffix: int) -> int:
        """Bytes that a suffix has in common with the closest other one."""
        most = 0
        for near in (rank[suffix] - 1, rank[suffix] + 1):
            if near < len(order):
                a, b, total = suffix, order[near], 0
                while text[a] == text[b] and text[a] > 1:
                    total += weights.get(text[a], 1)
                    a, b = a + 1, b + 1
                most = max(most, total)
        return most

    found, number = [], 0
    for group in groups:
        found.append([])
        for _ in group:
            begin, (run, inner) = begins[number], runs[number]
            number += 1
            reach = shared(run)
            starts = set(range(max(0, SPAN - reach + inner), inner + 1))
            starts.update(inner + run - at for at in range(begin, run) if shared(at) >= SPAN)
            found[-1].append(starts)
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in stretches that arrive sorted by anchor and part.

    Where an anchor has several parts, every distinct window of this part is
    also returned with a ``probe``, by which the parts find their common ones.
    """
    waiting: list[list[dict]] = []
    symbols = 0

    def results() -> pa.RecordBatch:
        rows = []
        full = [g for g in waiting if len(g) > 1]
        found = repeated_starts([[(r["before"], r["after"]) for r in g] for g in full]) if full else []
        for group, repeated in [*zip(full, found), *((g, [set()]) for g in waiting if len(g) == 1)]:
            probed = set()
            for r, starts in zip(group, repeated):
                for back in range(r["offset"], r["offset"] - r["n"], -1):
                    start = r["start"] + r["offset"] - back
                    if back in starts:
                        if rows and rows[-1][0] is r["key"] and rows[-1][3] is None and rows[-1][2] == start + SPAN - 1:
                            rows[-1][2] += 1
                        else:
                            rows.append([r["key"], start, start + SPAN, None])
                    if r["parts"] > 1:
                        window = r["before"][len(r["before"]) - back:] + r["after"][:SPAN - ANCHOR - back]
                        probe = int.from_bytes(hashlib.blake2b(b"%d %d " % (r["anchor"], back) + window, digest_size=8).digest(),
                                               signed=True)
                        if back not in starts or probe not in probed:
                            rows.append([r["key"], start, start + SPAN, probe])
                            probed.add(probe)
        waiting.clear()
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                          names=["key", "start", "stop", "probe"])

    last = None
    key_type = None
    for batch in batches:
        key_type = batch.schema.field("key").type
        for r in batch.to_pylist():
            if last is None or (r["anchor"], r["part"]) != (last["anchor"], last["part"]):
                if symbols >= SORTED_SYMBOLS:
                    yield results()
                    symbols = 0
                waiting.append([])
            elif (r["key"], r["start"]) == (last["key"], last["start"]):
                continue  # the same text in another document
            waiting[-1].append(r)
            symbols += 20
            last = r
    if waiting:
        yield results()


def repeated_spans(docs: DataFrame, part_stretches: int = PART_STRETCHES) -> DataFrame:
    """Every maximal run of bytes to remove, once for each distinct text: key, start, stop.

    ``key`` is the ``content_key`` of the text.
    """
    texts = docs.where("text is not null").select(content_key("text").alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    shared = stored(texts.select("text").mapInArrow(_anchors, "anchor long, place long")
                    .groupBy("anchor").agg(F.min("place").alias("lo"), F.max("place").alias("hi"))
                    .where("lo != hi").select("anchor"), "shared-anchors")
    columns = f"key {key_type}, start long, n long, offset long, anchor long, digest long"
    rows = stored(texts.mapInArrow(_stretch_rows, columns).join(small(shared), "anchor"), "stretches")

    place = F.struct("key", "start", "n", "offset")
    distinct = stored(rows.groupBy("anchor", "digest").agg(F.min(place).alias("place"), F.max(place).alias("other"))
                      .select("anchor", "digest", "place", (F.col("place") != F.col("other")).alias("repeats")), "distinct-stretches")
    whole = (rows.join(distinct.where("repeats").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
             .select("key", "start", (F.col("start") + F.col("n") + SPAN - 1).alias("stop")))

    # Anchors with several different stretches, of which one at least is not yet known to repeat.
    partly = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.count_if(~F.col("repeats")).alias("open"))
              .where("kinds > 1 and open > 0").select("anchor", F.ceil(F.col("kinds") / part_stretches).alias("parts")))
    wanted = stored(distinct.join(partly, "anchor").select("anchor", "parts", "place.*")
                    .withColumn("part", F.pmod(F.xxhash64("key", "start"), "parts")), "compared-stretches")
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "part", "parts", "start", "n", "offset")).alias("wanted"))
    lists = F.broadcast(lists) if wanted.count() <= BROADCAST_ROWS else lists
    at = F.col("w.start") + F.col("w.offset")
    content = F.encode("text", "UTF-8")
    cut = (texts.join(lists, "key").select("key", content.alias("bytes"), F.explode("wanted").alias("w"))
           .select("key", "w.*", F.substring("bytes", F.col("w.start").cast("int") + 1, F.col("w.offset").cast("int")).alias("before"),
                   F.substring("bytes", at.cast("int") + ANCHOR + 1,
                               (F.col("w.n") - F.col("w.offset")).cast("int") + SPAN - ANCHOR - 1).alias("after")))
    compared = stored(cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "key", "start")
                      .mapInArrow(_compare, f"key {key_type}, start long, stop long, probe long"), "compared")
    probes = compared.where("probe is not null")
    met = (probes.select("probe", F.struct("key", "start").alias("at")).groupBy("probe")
           .agg(F.min("at").alias("lo"), F.max("at").alias("hi")).where("lo != hi").select("probe"))
    spans = (whole.unionByName(compared.where("probe is null").drop("probe"))
             .unionByName(probes.join(met, "probe", "left_semi").drop("probe")))

    size = F.octet_length("text").cast("long")
    copies = (docs.where(F.octet_length("text") >= SPAN).select(content_key("text").alias("key"), size.alias("stop"))
              .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("stop").alias("stop")).where("n > 1")
              .select("key", F.lit(0).cast("long").alias("start"), "stop"))
    in_text = Window.partitionBy("key").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.unionByName(copies).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run"))


def with_repeats_cut(docs: DataFrame, part_stretches: int = PART_STRETCHES) -> DataFrame:
    """Add ``removed``, the runs (start, stop) of bytes taken out, and ``left``, the bytes that stay.

    Windows are judged on the texts as they come, and never span two of them.
    Repeated rows are repeated texts.  A NULL text counts as empty.  Other
    columns stay; earlier ones of these two names are replaced.
    """
    runs = stored(repeated_spans(docs, part_stretches), "repeated-spans")
    lists = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    lists = F.broadcast(lists) if runs.count() <= BROADCAST_ROWS else lists
    kept = [c for c in docs.columns if c.lower() not in ("removed", "left")]

    @F.pandas_udf("binary")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def cut(text: str, spans: list) -> bytes:
            data, parts, at = text.encode(), [], 0
            for span in spans:
                parts.append(data[at:span["start"]])
                at = span["stop"]
            return b"".join(parts) + data[at:]

        return texts.combine(removed, cut)

    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    joined = docs.select(*kept, content_key("text").alias("_key")).join(lists.withColumnRenamed("key", "_key"), "_key", "left")
    touched = joined.where("removed is not null").withColumn("left", without("text", "removed"))
    clean = joined.where("removed is null").withColumn("removed", none).withColumn(
        "left", F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return touched.unionByName(clean).drop("_key")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by what is left of it, and drop documents that lose all of it.

    ``n_chars``, if there, follows the new text.  Characters of which a cut
    leaves only some bytes go as a whole.
    """
    @F.pandas_udf("string")
    def readable(left: pd.Series) -> pd.Series:
        return left.map(lambda data: bytes(data).decode(errors="ignore"))

    followed = [c for c in docs.columns if c == "n_chars"]
    found = with_repeats_cut(bundled(docs, *followed))
    cut = found.where("size(removed) > 0 and octet_length(left) > 0").withColumn("text", readable("left"))
    for name in followed:
        cut = cut.withColumn(name, F.length("text").cast(docs.schema[name].dataType))
    return unbundled(found.where("size(removed) = 0").unionByName(cut), docs.columns)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated strings of 200 bytes from all ``documents``.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    found = with_repeats_cut(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("left")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256"))
