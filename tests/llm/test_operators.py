"""The other corpus operators on small made-up tables."""

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, made_up_documents
from umzug.llm import archive, decontamination, language, packing, quality_rules, quality_votes, sharding, url_rules


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


def test_benchmark_words_are_found_exactly(spark, docs):
    long = made_up_documents()[15][1].split()
    items = [(1, " ".join(long[500:530]).upper()), (2, "one, two"), (3, None), (4, "!!"), (None, " ".join(long[90:103])), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    spans = [(str(i or ""), w[k:k + min(13, len(w))]) for i, t in items for w in [words(t)] for k in range(max(0, len(w) - 12) or bool(w))]
    wanted = Counter()
    for doc_id, text, *_ in made_up_documents():
        own, hit, found = words(text), set(), set()
        for item, span in spans:
            for at in range(len(own) - len(span) + 1):
                if own[at:at + len(span)] == span:
                    hit.update(range(at, at + len(span)))
                    found.add(item)
        wanted[doc_id, len(own), len(hit), ",".join(sorted(found))] += 1
    found = decontamination.marked(docs, benchmark).select("doc_id", "n_words", "n_hit", F.array_join("items", ","))
    assert Counter(map(tuple, found.collect())) == wanted
    assert decontamination.marked(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_sigma_at_the_end_of_a_word_is_found_whatever_follows(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒ"), (2, "ΟΔΟΣ ΑΒ"), (3, "ΟΔΟΙ ΑΒ")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ΟΔΟΣ ΑΒ")], "item_id long, text string")
    assert {r["doc_id"]: r["n_hit"] for r in decontamination.marked(docs, benchmark).collect()} == {1: 2, 2: 2, 3: 0}


def test_url_rules_take_the_longest(spark):
    urls = {"http://A.example.ORG/en/12?x": ("example.org/en/1", "block"), "https://example.org/es/": ("example.org/es/", "block"),
            "http://org/x": ("org/", "allow"), "http://borg/x": (None, "allow"), "http://example.org": (None, "allow"),
            "http://a.com/de/": ("com/de/", "block"), "http://casino.example.net/": (None, "block"), "no address": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "http://x.com/fr": (None, "allow")}
    pages = spark.createDataFrame([(None, u, "clash") for u in urls], "page_id long, url string, verdict string")
    found = url_rules.judged(pages, [url_rules.SITE_RULES, url_rules.PATTERN_RULES]).collect()
    assert {r["url"]: (r["pattern"][2:] if r["tier"] == 0 else None, r["verdict"]) for r in found} == urls


def test_packed_pieces_fill_sequences_without_gaps(docs):
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=256)
    found = packing.packed(pieces, size=256, block_pieces=20).collect()
    assert len(found) == pieces.count() and {r["doc_id"] for r in found} == {r[0] for r in made_up_documents()}
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(r["length"] for r in found) / 256 + 3


def test_thousands_of_empty_texts_are_all_packed(spark):
    lengths = F.when(F.col("id") % 10 == 0, 900).otherwise(1).cast("long")
    for pieces, least in ((spark.range(9000).withColumn("length", F.lit(1).cast("long")), 3),
                          (spark.range(9000).withColumn("length", lengths), 225)):
        found = packing.packed(pieces).groupBy("sequence_id").agg(F.count("id").alias("n"), F.sum("length").alias("fill")).collect()
        assert sum(r["n"] for r in found) == 9000
        assert max(r["fill"] for r in found) <= 4096 and len(found) <= least + 2


def test_pieces_meet_partners_from_other_blocks(spark):
    length = F.when(F.xxhash64("id") % 2 == 0, 2500).otherwise(1596).cast("long")
    pieces = spark.range(4000).withColumn("length", length)
    found = packing.packed(pieces, block_pieces=100).groupBy("sequence_id").agg(F.count("id").alias("n"), F.sum("length").alias("fill"))
    sequences = found.collect()
    assert sum(r["n"] for r in sequences) == 4000 and max(r["fill"] for r in sequences) == 4096
    assert len(sequences) == max(pieces.where("length = 2500").count(), 2000)


def test_sequences_can_be_built_from_packed_ids(docs):
    found = packing.pack_table(docs.union(docs.limit(5)), with_ids=True).collect()
    assert len({r["doc_id"] for r in found}) == len({r[0] for r in made_up_documents()})
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
    for r in found:
        assert len(r["ids"]) == r["length"] and zlib.crc32(struct.pack(f"<{r['length']}I", *r["ids"])) == r["ids_crc32"]


def test_exchanges_empty_bins():
    bins = packing.Bins(10)
    lengths = [6, 3, 5, 4, 2]
    bins.items, bins.fill = [[0, 1], [2, 3], [4]], [9, 9, 2]
    bins.improve(lengths)
    assert sum(bins.fill) == 20 and sorted(bins.fill) == [0, 10, 10]


def test_shards_are_even_and_stable(spark):
    names = [f"s{n}" for n in range(10)]
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.25 * 5003
    rows = spark.range(2000).select(F.when(F.col("id") < 1000, F.col("id")).alias("id"), F.lit("x").alias("shard"))
    placed = sharding.with_shards(rows, "id", names, 5003)
    assert placed.count() == 2000 and placed.groupBy("shard").count().agg(F.max("count")).first()[0] < 300


def test_archive_gives_back_every_record(spark, tmp_path):
    rows = [(1, "http://a", "same é"), (2, "http://b\r\nX: y", "same é"), (3, None, None), (4, "u", ""), (5, "u", "other"), (5, "u", "other"),
            (None, "u", "same é")]
    folder = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = Counter(map(tuple, archive.record_index(spark, folder).collect()))
    kinds = ["revisit", "response", "revisit", "response", "response", "response", "revisit"]
    refers = [2, None, 4, None, None, None, 2]
    payloads = [(r[2] or "").encode() for r in rows]
    assert found == Counter((r[0], len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), k, to)
                            for r, p, k, to in zip(rows, payloads, kinds, refers))
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    assert Counter(bytes(r["payload"]) for r in archive.read_records(spark, folder).collect()) == Counter(payloads)


def test_languages_and_quality_on_held_out_documents(spark, medium_dir):
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    found = language.identify_languages(spark, medium_dir).where("held_out").join(truth.where("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = quality_votes.score_quality(spark, medium_dir).where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_codewords_of_many_languages_differ_in_many_bits():
    for languages in (8, 12, 20):
        code = language.codewords(languages)
        distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(distances) >= 0.35 * code.shape[1]


def test_predictions_without_anything_to_learn_from(docs):
    assert {r["lang_pred"] for r in language.predicted(docs, language.fit(docs.limit(0))).collect()} == {"und"}
    assert {r["score"] for r in quality_votes.scored(docs, None).collect()} == {0.5}


def test_text_counts_equal_plain_loops(docs):
    wanted = Counter()
    for doc_id, text, *_ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        wanted[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
               len(lines) - len(set(lines)), len(repeated)] += 1
    found = quality_rules.with_counts(docs).select("doc_id", *[f"counts.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    assert Counter(map(tuple, found.collect())) == wanted


def test_rules_reject_what_the_labels_call_bad(spark):
    rows = [(i, " ".join(f"word{(i * 7 + k) % 501}" + ("!!" if i % 5 == 0 else "") for k in range(40))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(600)], "doc_id long, quality int")
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert len(found) == 600 and all(r["kept"] == (r["doc_id"] % 5 != 0) for r in found)
