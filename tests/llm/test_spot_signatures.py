"""Signatures of texts against a loop over their words."""

import random
import re

from pyspark.sql import functions as F

from umzug.llm import spot_signatures as spots


def plain_chains(text: str | None, spare: set[str]) -> set[tuple[str, ...]]:
    """Each anchor, and the beginning of the text, with up to two content words that follow."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    is_anchor = [w in spots.ANCHORS or w in spare for w in words]
    out = set()
    for at in [-1, *(i for i, a in enumerate(is_anchor) if a)]:
        chain, passed = [words[at] if at >= 0 else ""], 0
        for word, anchor in zip(words[at + 1:at + 40], is_anchor[at + 1:at + 40]):
            passed = passed + 1 if anchor else 0
            if passed > spots.PASSED_ANCHORS or len(chain) > spots.CHAIN_WORDS:
                break
            if not anchor:
                chain.append(word)
        out.add(tuple(chain))
    return out - {("",)}


def made_up_texts() -> list[str | None]:
    draw = random.Random(6)
    vocabulary = [*spots.ANCHORS[:25], *("word%d" % i for i in range(60)), "Ünïcode", "ß", "x1"]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 60))) for _ in range(80)]
    return [None, "", " .,!\n", "the", "word", "the the the", "the " * 30 + "end", "Word, THE\nhouse!", "the-great_house", "a b " * 20000, *texts]


def test_signatures_equal_a_plain_loop(spark):
    texts = made_up_texts()
    words = sorted({w for t in texts for w in re.findall(r"[^\W_]+", (t or "").lower())})
    spare = {r["w"] for r in spark.createDataFrame([(w,) for w in words], "w string")
             .where(F.pmod(F.hash("w"), F.lit(spots.SPARE_ANCHORS)) == 0).collect()}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = {r["doc_id"]: r["signatures"] for r in spots.with_signatures(docs).collect()}
    joined = {" ".join([spots.MARK + c[0], *c[1:]]) for t in texts for c in plain_chains(t, spare)}
    hashes = {r["s"]: r["h"] for r in spark.createDataFrame([(s,) for s in joined], "s string").select("s", F.hash("s").alias("h")).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sorted({hashes[" ".join([spots.MARK + c[0], *c[1:]])] for c in plain_chains(text, spare)}), text


def test_likeness(spark):
    rows = [([], []), ([1], []), ([1, 2, 3], [2, 3, 4]), ([5], [5]), ([1], list(range(1, 41)))]
    pairs = spark.createDataFrame(rows, "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(spots.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5, 1.0, 0.0]


def test_fingerprints_of_equal_texts_are_equal(spark):
    docs = spark.createDataFrame([(1, "the quick fox"), (2, "the quick fox"), (3, None)], "doc_id long, text string")
    prints = [r[0] for r in spots.with_signatures(docs).select(spots.fingerprint(F.col("signatures"))).collect()]
    assert prints[0] == prints[1] and len(prints[0]) % 8 == 0 and prints[2] == ""
    assert spots.with_signatures(docs.where("false")).count() == 0
