"""Grouping the spelling variants of a corpus's words.

Two words are near if one letter is inserted, deleted or replaced.  Then
their letter counts differ by two at most, as squared distance.  Words are
dealt into blocks by length and by the numbers of letters from two parts of the
alphabet; near words lie in equal or neighbouring blocks.  For two blocks one
matrix product gives all squared distances, and only words at most two apart
are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.llm.stored import stored

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of these; capitals beyond A-Z stay as they are.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shorter and rarer words are left out.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
FORM_TIMES = 5
#: The parts of the alphabet whose letters are counted for the blocks; the rest is the third.
PARTS = ("a-e", "f-n")
#: How blocks of near words can differ: in length, and in letters of the two parts.
STEPS = ((0, 0, 0), (0, 1, -1), (0, 1, 0), (0, 0, 1), (1, 0, 0), (1, 1, 0), (1, 0, 1))
#: Words of a block that are compared together.
TILE_WORDS = 2000
#: Letters of candidate words that are compared at once.
LETTERS_TOGETHER = 1 << 22
#: Letters are counted by the last five bits of their code: a to z apart, accented ones together with some others.
COUNTED = 32


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word that is long and frequent enough occurs in all texts."""
    words = F.regexp_extract_all(F.translate("text", A_TO_Z, A_TO_Z.lower()), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT))


def letter_codes(words: list[str]) -> np.ndarray:
    """A row of letters for each of some equally long words; all letters in question have one-byte codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """A row of letter counts for each word."""
    flat = codes % COUNTED + COUNTED * np.arange(len(codes))[:, None]
    # Squares of longer words need more digits than a single-precision number has.
    exact = np.float32 if codes.shape[1] < 2000 else np.float64
    return np.bincount(flat.ravel(), minlength=len(codes) * COUNTED).reshape(-1, COUNTED).astype(exact)


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one replaced letter makes a word of ``a`` that of ``b``, row by row, or one inserted letter if those are longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    differ = np.ones((2, len(a), a.shape[1] + 1), bool)
    differ[0, :, :-1], differ[1, :, :-1] = a != b[:, :-1], (a != b[:, 1:])[:, ::-1]
    from_start, from_end = differ.argmax(2)
    return from_start + from_end >= a.shape[1]


def near_pairs(left: list[str], right: list[str] | None) -> np.ndarray:
    """Places of near words in two blocks, or within one if ``right`` is None; those of ``right`` aren't shorter."""
    codes = letter_codes(left), letter_codes(left if right is None else right)
    a, b = map(letter_counts, codes)
    # With half the squared lengths as further columns, the product is half the squared distance, negative.
    half_a, half_b = ((m * m).sum(1, keepdims=True) / 2 for m in (a, b))
    close = np.hstack([a, -half_a, np.ones_like(half_a)]) @ np.hstack([b, np.ones_like(half_b), -half_b]).T >= -1
    pairs = np.argwhere(np.triu(close, 1) if right is None else close)
    together = max(1, LETTERS_TOGETHER // codes[1].shape[1])
    near = [one_letter_apart(codes[0][some[:, 0]], codes[1][some[:, 1]])
            for some in (pairs[lo:lo + together] for lo in range(0, len(pairs), together))]
    return pairs[np.concatenate(near)] if near else pairs


def compare_blocks(rows: pa.Table) -> pa.Table:
    """Near words of the blocks on side 0 and side 1, each pair in both directions."""
    sides = [rows.filter(pc.equal(rows["side"], side)).combine_chunks() for side in (0, 1)]
    words = [side["word"].to_pylist() for side in sides]
    other = int(rows["two"][0].as_py())
    if not words[0] or not words[other]:  # a tile can be empty
        return rows.slice(0, 0).select(["word", "word", "n"]).rename_columns(["word", "near", "near_n"])
    i, j = near_pairs(words[0], words[1] if other else None).T
    a, b = sides[0].take(pa.array(i)), sides[other].take(pa.array(j))
    return pa.concat_tables(pa.table([x["word"], y["word"], y["n"]], names=["word", "near", "near_n"]) for x, y in ((a, b), (b, a)))


def near_words(counts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(word, near, near_n): every word with each of its near words; ``counts`` is written already."""
    block = ["letters", "p0", "p1"]
    parts = [F.length(F.regexp_replace("word", f"[^{part}]+", "")).alias(f"p{i}") for i, part in enumerate(PARTS)]
    placed = counts.select("word", "n", F.length("word").alias("letters"), *parts)
    blocks = placed.groupBy(*block).agg(F.ceil(F.count(F.lit(1)) / tile_words).cast("int").alias("tiles"))
    placed = placed.join(blocks, block).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in STEPS])
    stepped = blocks.select(*block, "tiles", F.explode(steps).alias("step"))
    for i, c in enumerate(block):
        stepped = stepped.withColumn(f"other_{c}", F.col(c) + F.col("step")[i])
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in [*block, "tiles"]])
    same_block = F.col("step") == F.array(*map(F.lit, STEPS[0]))
    pairs = (stepped.join(others, [f"other_{c}" for c in block])
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)))
             .where(~same_block | (F.col("tile") <= F.col("other_tile"))))
    a = F.struct(*block, "tile")
    b = F.struct(*[F.col(f"other_{c}").alias(c) for c in [*block, "tile"]])
    sides = (pairs.select(a.alias("a"), b.alias("b"), (a != b).alias("two"))
             .withColumn("s", F.explode(F.filter(F.array(
                 F.struct(F.lit(0).alias("side"), F.col("a").alias("at")), F.struct(F.lit(1).alias("side"), F.col("b").alias("at"))),
                 lambda s: F.col("two") | (s["side"] == 0))))
             .select("a", "b", "two", "s.side", "s.at.*"))
    return (sides.join(placed, [*block, "tile"]).select("a", "b", "two", "side", "word", "n")
            .groupBy("a", "b").applyInArrow(compare_blocks, "word string, near string, near_n long"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add the last form of the chain that begins at each word of (word, form).

    Every round doubles the steps that are followed.  Forms are several times
    as frequent as their variants, so chains are short.
    """
    rows = stored(forms.select("word", "form", F.col("form").alias("root")), "roots")
    while True:
        ahead = rows.select(F.col("word").alias("root"), F.col("root").alias("further"))
        rows = stored(rows.join(ahead, "root", "left").select(
            "word", "form", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not rows.where("moved").limit(1).count():
            return rows.drop("moved")
        rows = rows.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all texts: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word, if at least five times as
    frequent as the word itself; of equally frequent ones the first in
    code-point order.  ``root`` is where following forms ends, the word itself
    without a form.  NULL and empty texts have no words; repeated rows count
    each time; a table without words gives an empty result.  Texts of any
    length are read whole, and other columns are not looked at.
    """
    counts = stored(word_counts(docs), "word-counts")
    near = (near_words(counts).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    fits = -F.col("best.less") >= FORM_TIMES * F.col("n")
    words = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")), "words")
    roots = with_roots(words.where("form is not null")).select("word", "root")
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
