"""Grouping near-duplicate documents with HyperMinHash sketches.

A document is the set of its five-word shingles.  The sketch keeps, for each
of 128 buckets of shingle hashes, the smallest hash in a compressed form: its
number of leading zeros and the ten bits after them.  Documents that agree in
a band of four registers are candidates.  Candidates whose estimated
similarity, corrected for chance agreement, is clearly too low are dropped;
the others are compared on their full sets.

Equal sets count once.  Within a band, documents are first compared with one
hub only, the one that shares most bands with others; usually the others were
copied from it.  Strays, which are not connected with the band's hub, are then
compared with the whole band, so that every pair of a band is either connected
or compared.  A second, finer sketch of 1,024 registers rules out most of those
pairs; for short texts it is nearly the whole set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from umzug.llm.bytewords import Texts, mixed, slices, words
from umzug.llm.stored import content_key, small, stored
from umzug.operators.graph import min_label_components
from umzug.sources.tables import read_table

SHINGLE_WORDS = 5
#: Linked from so many percent of common shingles.
SIMILAR_PERCENT = 75
BUCKET_BITS, MANTISSA_BITS = 7, 10
REGISTERS = 1 << BUCKET_BITS
#: The finer sketch, for pairs that the first one can't rule out.
FINE_BITS = 10
BAND_REGISTERS = 4
#: A band's key ends in so many bits of its number; 32 bands.
BAND_BITS = 5
#: Buckets from which an empty one borrows: the first of these that isn't empty, in an order of its own.
LENDERS = np.random.RandomState(11).randint(0, REGISTERS, (REGISTERS, 64))
#: Standard errors below the threshold at which an estimate rules a pair out.
SURE_ERRORS = 4
#: Full sets held in memory together, and documents that stream past one copy of them.
SETS_TOGETHER, SETS_MEMBERS = 64, 1000
#: Sketches held in memory together.
SKETCHES_TOGETHER = 256


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words end at ASCII white space, and A-Z count as a-z.  A text of one to
    four words is a single shingle; one without words has none.
    """
    _, _, hashes, first = words(texts, lower=True)
    step = np.uint64(0xC2B2AE3D27D4EB4F)
    shingles = np.full(max(0, len(hashes) - SHINGLE_WORDS + 1), SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = mixed(shingles * step + hashes[k:k + len(shingles)])
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(shingles[lo:hi - SHINGLE_WORDS + 1])
        else:
            whole = np.full(min(1, hi - lo), hi - lo, np.uint64)
            for word in hashes[lo:hi]:
                whole = mixed(whole * step + word)
            yield whole


def least_hashes(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """The smallest hash of every bucket of a sorted set, compressed; 0 for an empty bucket."""
    out = np.zeros(1 << bucket_bits, np.uint16)
    if not len(shingles):
        return out
    width = 64 - bucket_bits
    buckets = (shingles >> np.uint64(width)).astype(int)
    least = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    # Without its last bits a value is exact as a float, whose exponent and fraction are what is wanted.
    values = (shingles[least] & np.uint64((1 << width) - 16)) | np.uint64(16)
    fraction, exponent = np.frexp(values.astype(np.float64))
    out[buckets[least]] = ((width - exponent + 1) << MANTISSA_BITS) + ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of 64-bit hashes, all zeros for an empty one.

    Small sets leave buckets empty.  These borrow from others, so that a band
    of registers always stands for several shingles of the set.
    """
    out = least_hashes(shingles, BUCKET_BITS)
    known = out > 0
    filled, empty = np.flatnonzero(known), np.flatnonzero(~known)
    if len(filled) and len(empty):
        lends = known[LENDERS[empty]]
        first = LENDERS[empty, lends.argmax(1)]
        following = filled[np.searchsorted(filled, empty) % len(filled)]
        out[empty] = out[np.where(lends.any(1), first, following)]
    return out


def estimated(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row.

    ``n`` and ``m`` are the set sizes; they give the number of registers that
    agree by chance, which is taken off.
    """
    ratio = np.minimum(n, m) / np.maximum(np.maximum(n, m), 1)
    chance = 0.169919487 * 2.0 ** (BUCKET_BITS - MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.clip(((a == b).sum(1) - chance) / REGISTERS, 0, 1)


def finely_plausible(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: int) -> np.ndarray:
    """Whether fine sketches, row by row of ``a``, leave a similarity above the threshold possible.

    The registers filled on either side are a random part of the union, drawn
    without repeats, so the estimate is exact where that part is the whole.
    """
    wanted = SIMILAR_PERCENT / 100
    filled = ((a > 0) | (b > 0)).sum(1)
    union = np.maximum((n + m) / (1 + wanted), filled)
    error = np.sqrt(wanted * (1 - wanted) / filled * (1 - filled / union))
    return ((a == b) & (a > 0)).sum(1) + 1 >= (wanted - SURE_ERRORS * error) * filled


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, key, n_shingles, a 128-bit digest of the set (a, b) and its two sketches, per document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                rows = []
                for found in shingle_sets(texts):
                    digest = [int(mixed(found ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2)]
                    rows.append((len(found), *digest, registers(found).tobytes(), least_hashes(found, FINE_BITS).tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [c.slice(texts.first, len(texts)) for c in batch.columns[:2]] + columns,
                    names=["doc_id", "key", "n_shingles", "a", "b", "registers", "fine"])

    rows = docs.select("doc_id", content_key("doc_id", "text").alias("key"), "text")
    fields = [*rows.schema.fields[:2], *[T.StructField(n, T.LongType()) for n in ("n_shingles", "a", "b")],
              *[T.StructField(n, T.BinaryType()) for n in ("registers", "fine")]]
    return rows.mapInArrow(sketch, T.StructType(fields))


def lowest_estimate(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimates below this rule a pair of sets of these sizes out."""
    wanted = SIMILAR_PERCENT / 100
    filled = REGISTERS * -np.expm1(-np.minimum(n, m) / REGISTERS)  # the other registers only repeat these
    return np.where(np.minimum(n, m) < wanted * np.maximum(n, m), 2, wanted - SURE_ERRORS * np.sqrt(wanted * (1 - wanted) / filled))


def plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (node, hub) whose sketches leave a similarity above the threshold possible."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 3))
                n, m = (batch.column(c).to_numpy() for c in (4, 5))
                yield batch.select([0, 1]).filter(pa.array(estimated(a, b, n, m) >= lowest_estimate(n, m)))

    sides = [nodes.select(F.col("node").alias(n), F.col("registers").alias(f"{n}_r"), F.col("n_shingles").alias(f"{n}_n"))
             for n in ("node", "hub")]
    return (pairs.join(sides[0], "node").join(sides[1], "hub").select("node", "hub", "node_r", "hub_r", "node_n", "hub_n")
            .mapInArrow(keep, "node long, hub long"))


def stray_pairs(members: DataFrame, hubs: DataFrame, groups: DataFrame, nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Plausible pairs of a stray (as ``hub``) and any member of its band in another group.

    ``near`` is the group of the band's hub.  Sketches of strays are held in
    memory, a block at a time, while the band's other sketches stream past;
    only plausible pairs become rows.  Each does so once: in the first band
    that the two share, and for two strays on the side of the greater node.
    As their groups differ, one of them is a stray in every band they share.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, strays, table = None, [], None
        for batch in batches:
            rows = []
            for band, block, turn, node, group, near, raw, fine, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (band, block) != at:
                    at, strays, table = (band, block), [], None
                if turn == 0:
                    strays.append((node, group, n, np.frombuffer(raw, np.uint16), np.frombuffer(fine, np.uint16)))
                    continue
                if table is None:
                    table = [np.array(c) for c in zip(*strays)]
                others, other_groups, sizes, coarse, detailed = table
                similar = estimated(coarse, np.frombuffer(raw, np.uint16), sizes, n)
                first_shared = (coarse == np.frombuffer(raw, np.uint16)).reshape(len(coarse), -1, BAND_REGISTERS).all(2).argmax(1)
                once = (first_shared == band % (1 << BAND_BITS)) & ((group == near) | (others < node))
                open_pairs = np.flatnonzero((similar >= lowest_estimate(sizes, n)) & (other_groups != group) & once)
                for k in open_pairs[finely_plausible(detailed[open_pairs], np.frombuffer(fine, np.uint16), sizes[open_pairs], n)]:
                    rows.append((node, int(others[k]), near, float(similar[k])))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.float64())],
                                             names=["node", "hub", "near", "similar"])

    near = hubs.join(groups.select(F.col("node").alias("hub"), F.col("group").alias("near")), "hub").select("band", "near")
    placed = members.select("band", "node").join(groups, "node").join(near, "band")
    blocks = (placed.where("group != near").groupBy("band")
              .agg(F.ceil(F.count(F.lit(1)) / SKETCHES_TOGETHER).alias("blocks")))
    placed = stored(placed.join(blocks, "band"), "open-bands")
    strays = placed.where("group != near").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("turn", F.lit(0))
    others = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("turn", F.lit(1))
    compared = stored(placed.select("node").distinct().join(nodes.select("node", "key", "registers", "n_shingles"), "node"), "open-nodes")
    fine = sketches.select("key", "fine").join(small(compared.select("key", "node")), "key").select("node", "fine").dropDuplicates(["node"])
    return (strays.unionByName(others).join(compared.join(fine, "node"), "node")
            .select("band", "block", "turn", "node", "group", "near", "registers", "fine", "n_shingles")
            .repartition("band", "block").sortWithinPartitions("band", "block", "turn")
            .mapInArrow(compare, "node long, hub long, near long, similar double")
            .groupBy("node", "hub").agg(F.min("near").alias("near"), F.max("similar").alias("similar")))


def linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (node, hub, near) whose full sets are similar enough.

    The sets of hubs with the same ``near`` are held in memory, some at a
    time, while those of their partners stream past.  Where there are many
    partners, several tasks get a copy of the hubs.
    """
    key = ["near", "some"]
    hubs = pairs.select("near", "hub").distinct()
    counts = hubs.groupBy("near").agg(F.ceil(F.count(F.lit(1)) / SETS_TOGETHER).alias("n"))
    some = F.pmod(F.xxhash64("hub"), "n").alias("some")
    asked = pairs.join(counts, "near").select("near", some, "node", "hub").groupBy(*key, "node").agg(F.collect_set("hub").alias("hubs"))
    parts = asked.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / SETS_MEMBERS).alias("parts"))
    asked = asked.join(parts, key).select("node", *key, F.pmod(F.xxhash64("node"), "parts").alias("part"), F.lit(1).alias("turn"), "hubs")
    held = (hubs.join(counts, "near").select("near", some, "hub").join(parts, key)
            .select(F.col("hub").alias("node"), *key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                    F.lit(0).alias("turn"), F.array("hub").alias("hubs")))
    roles = stored(asked.unionByName(held).join(nodes.select("node", "key"), "node")
                   .groupBy("key", "node").agg(F.collect_list(F.struct(*key, "part", "turn", "hubs")).alias("roles")), "roles")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(texts.first, len(texts)) for c in (batch.column(0), batch.column(2))]
                    + [pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())], names=["node", "roles", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known = None, {}
        for batch in batches:
            rows = []
            for node, near, part_of, part, turn, hubs, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (near, part_of, part) != at:
                    at, known = (near, part_of, part), {}
                own = np.frombuffer(raw, np.uint64)
                if turn == 0:
                    known[node] = own
                    continue
                for hub in hubs:
                    common = len(np.intersect1d(own, known[hub], assume_unique=True))
                    if 100 * common >= SIMILAR_PERCENT * (len(own) + len(known[hub]) - common):
                        rows.append((node, hub))
            columns = list(zip(*rows)) or [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "hub"])

    with_text = docs.select(content_key("doc_id", "text").alias("key"), "text").join(small(roles), "key")
    role_type = roles.schema["roles"].dataType.simpleString()
    return (with_text.select("node", "text", "roles").mapInArrow(sets, f"node long, roles {role_type}, shingles binary")
            .select("node", F.explode("roles").alias("r"), "shingles").select("node", "r.*", "shingles")
            .repartition(*key, "part").sortWithinPartitions(*key, "part", "turn")
            .mapInArrow(compare, "node long, hub long"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The group of every node, named by its smallest node."""
    inside = links.select("node").union(links.select("hub")).distinct()
    joined = min_label_components(inside.select(F.col("node").alias("id"), F.col("node").alias("label")),
                                  links.select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    return stored(nodes.select("node").join(joined.withColumnRenamed("id", "node"), "node", "left")
                  .select("node", F.coalesce("component", "node").alias("group")), "groups")


def grouped(docs: DataFrame) -> DataFrame:
    """Connected groups of near-duplicates, one row per document.

    Returns doc_id, key (the row's ``content_key`` over doc_id and text),
    n_shingles, component_id, the smallest doc_id of the group, and
    ``chosen``, the key of the one row that should stay.  Documents without
    words are linked with nothing.  Repeated rows are one document with one
    key; NULL ids name no group unless the group has no other.
    """
    sketches = stored(sketched(docs), "sketches")
    same = ["n_shingles", "a", "b"]
    nodes = stored(sketches.where("n_shingles > 0").groupBy(*same)
                   .agg(F.min("doc_id").alias("least_id"), F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key"),
                        F.first("registers").alias("registers"))
                   .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    width = 2 * BAND_REGISTERS
    bands = [F.shiftleft(F.xxhash64(F.substring("registers", at, width)), BAND_BITS) + F.lit(number).cast("long")
             for number, at in enumerate(range(1, 2 * REGISTERS, width))]
    members = nodes.select("node", F.explode(F.array(*bands)).alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "band-members")
    standing = members.groupBy("node").agg(F.sum("size").alias("standing"))
    members = stored(members.select("band", "node").join(standing, "node"), "band-members")

    hubs = stored(members.groupBy("band").agg(F.max(F.struct("standing", "node")).alias("best"))
                  .select("band", F.col("best.node").alias("hub")), "hubs")
    pairs = members.select("band", "node").join(hubs, "band").where("node != hub").select("node", "hub").distinct()
    pairs = stored(plausible(pairs, nodes), "plausible-pairs").withColumn("near", F.col("hub"))
    links = stored(linked(pairs, nodes, docs), "links")
    groups = connected(nodes, links)
    # Most strays that belong to a group at all are linked to the member most like them; the rest is compared in full.
    pairs = stored(stray_pairs(members, hubs, groups, nodes, sketches), "stray-pairs")
    best = pairs.groupBy("hub").agg(F.max_by(F.struct("node", "near"), F.struct("similar", "node")).alias("best")).select("best.*", "hub")
    for compared in (best, pairs):
        apart = compared.join(groups, "node").join(groups.select(F.col("node").alias("hub"), F.col("group").alias("other")), "hub")
        apart = stored(apart.where("group != other").select("node", "hub", "near"), "pairs-apart")
        if apart.limit(1).count():
            links = links.unionByName(stored(linked(apart, nodes, docs), "links"))
            groups = connected(nodes, links)

    groups = nodes.join(groups, "node")
    names = groups.groupBy("group").agg(F.min("least_id").alias("component_id"),
                                        F.min_by("key", F.struct(F.col("least_id").isNull(), "least_id", "key")).alias("chosen"))
    of_set = groups.select(*same, "group").join(names, "group").drop("group")
    return (sketches.drop("registers", "fine").join(of_set, same, "left")
            .select("doc_id", "key", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), F.coalesce("chosen", "key").alias("chosen")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every group, with all its columns.

    Of rows with equal doc_id and text one stays, as they are one document.
    Documents without words stay.
    """
    chosen = grouped(docs).select(F.col("chosen").alias("chosen_document")).distinct()
    return (docs.join(chosen, content_key("doc_id", "text") == F.col("chosen_document"), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents``: doc_id, n_shingles, component_id, kept."""
    return grouped(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
