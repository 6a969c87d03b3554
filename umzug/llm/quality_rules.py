"""Quality rules learned from labelled documents.

Texts are described by a few counts.  A decision list for rejecting documents
is then learned by sequential covering: a rule grows condition by condition
on two thirds of the labelled documents, is cut back on the rest, and the
documents that it covers are set aside before the next rule.  The result is
an ordered Spark expression that a person can read.

The counts, the learning and the verdicts are all DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.llm.stored import stored
from umzug.sources.tables import read_table

#: Words in a window that counts as a repetition when it is found again.
REPEAT_WORDS = 5
#: Documents with fewer words, or a larger share of repeated ones, are rejected without any learning.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Share of bad documents among what a rule rejects, measured where it has not grown.
MIN_PRECISION = 0.95
MAX_RULES, MAX_CONDITIONS = 12, 4
#: Thresholds tried for each feature are this many quantiles of the good and of the bad documents.
QUANTILES = 16

#: What rules may look at: shares and means, so that long and short texts compare.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "signs_per_word": "n_signs / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def with_counts(docs: DataFrame, into: str = "counts") -> DataFrame:
    """Add a struct of counts over the whole ``text``; a NULL text counts as empty.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and for the
    rules n_signs and n_capitals.
    """
    k = REPEAT_WORDS
    window = ", ".join(f"_words[i + {n}]" for n in range(k))
    steps = {
        "_text": "coalesce(text, '')",
        "_words": r"array_remove(split(_text, '[\\x20\\x09-\\x0D]+'), '')",
        "_lines": r"filter(split(_text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')",
        # The hash of a window and its place share one number, so that one sort brings equal windows together.
        "_bits": "int(ceil(log2(size(_words) + 2)))",
        "_windows": f"""if(size(_words) <= {k}, array(0L), sort_array(transform(sequence(0, size(_words) - {k}),
            i -> shiftleft(xxhash64({window}), _bits) | bigint(i))))""",
        "_repeats": "exists(sequence(1, greatest(1, size(_windows) - 1)), i -> "
                    "shiftright(_windows[i - 1] ^ get(_windows, i), _bits) = 0)",
        "_places": f"""if(coalesce(_repeats, false), sort_array(transform(filter(_windows, (w, i) ->
            {_same_window('get(_windows, i - 1)')} or {_same_window('get(_windows, i + 1)')}),
            w -> w & (shiftleft(1L, _bits) - 1))), array())""",
    }
    columns = docs.columns
    for name, step in steps.items():
        docs = docs.withColumn(name, F.expr(step))
    counts = {
        "n_words": "bigint(size(_words))",
        "word_chars": "bigint(length(array_join(_words, '')))",
        "n_symbols": "bigint(length(regexp_replace(_text, '[^#*$%&|<>]+', '')))",
        "n_dup_lines": "bigint(size(_lines) - size(array_distinct(_lines)))",
        "n_repeat_words": f"""aggregate(_places, named_struct('end', 0L, 'n', 0L), (a, p) ->
            named_struct('end', p + {k}, 'n', a.n + p + {k} - greatest(a.end, p)), a -> a.n)""",
        "n_signs": r"bigint(length(regexp_replace(_text, '[\\p{L}\\p{N}\\s]+', '')))",
        "n_capitals": r"bigint(length(regexp_replace(_text, '\\P{Lu}+', '')))",
    }
    return docs.select(*columns, F.struct(*[F.expr(e).alias(n) for n, e in counts.items()]).alias(into))


def _same_window(other: str) -> str:
    """Whether window ``w`` has the same words as another: equal hashes first, then the words."""
    at = "int({} & (shiftleft(1L, _bits) - 1)) + 1"
    return (f"(shiftright(w ^ {other}, _bits) = 0 and slice(_words, {at.format('w')}, {REPEAT_WORDS})"
            f" = slice(_words, {at.format(other)}, {REPEAT_WORDS}))")


def base_failed(counts: str = "counts") -> Column:
    """Whether a text is too short or repeats itself too much, whatever the learned rules say."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least ``cut``, or below it."""

    feature: str
    cut: float
    at_least: bool

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.cut:.6g}"

    def column(self, features: str) -> Column:
        value = F.col(f"{features}.{self.feature}")
        return value >= F.lit(self.cut) if self.at_least else value < F.lit(self.cut)


Rule = tuple[Condition, ...]


def _all(rule: Rule, features: str = "features") -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(features)
    return out


def features(counts: str = "counts") -> Column:
    """The features of FEATURES, from a struct of counts."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_signs", "n_capitals")

    def located(text: str) -> str:
        for name in names:
            text = text.replace(name, f"{counts}.{name}")
        return text

    return F.struct(*[F.expr(located(e)).alias(n) for n, e in FEATURES.items()])


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about the bad documents that stay covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The condition that gains most on ``rows``, and the bad and good rows that it leaves.

    One pass counts the rows between neighbouring thresholds of every
    feature; sums of these counts give the rows on either side of each.
    """
    bins = F.array(*[F.struct(F.lit(f).alias("feature"), sum(
        ((F.col(f"features.{f}") >= F.lit(c)).cast("int") for c in cuts[f]), F.lit(0)).alias("bin")) for f in cuts])
    counts: dict[str, list[list[int]]] = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
    for r in (rows.select("bad", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
              .agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count(F.lit(1)).alias("n")).collect()):
        counts[r["feature"]][r["bin"]] = [r["bad"], r["n"] - r["bad"]]
    best: tuple[float, Condition | None, int, int] = (1e-9, None, 0, 0)
    for feature, per_bin in counts.items():
        bad, good = (sum(b[side] for b in per_bin) for side in (0, 1))
        below = [0, 0]
        for cut, (b, g) in zip(cuts[feature], per_bin):
            below = [below[0] + b, below[1] + g]
            for at_least, left in ((False, below), (True, [bad - below[0], good - below[1]])):
                gain = _gain(*left, bad, good)
                if gain > best[0]:
                    best = gain, Condition(feature, cut, at_least), *left
    return best[1:]


def learned_rules(rows: DataFrame) -> list[Rule]:
    """Learn an ordered list of rules that bad documents meet.

    ``rows`` has a struct ``features`` and a boolean ``bad``; ``part`` is 0 or
    1 where rules grow and 2 where they are cut back.  Without any bad or any
    good row there are no rules.
    """
    wanted = [i / (QUANTILES - 1) for i in range(QUANTILES)]
    ends = rows.groupBy("bad").agg(*[F.percentile_approx(f"features.{f}", wanted, 10_000).alias(f) for f in FEATURES]).collect()
    if len(ends) < 2:
        return []
    cuts = {f: sorted({c for r in ends for c in r[f]}) for f in FEATURES}
    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        growing = left.where("part < 2")
        while len(rule) < MAX_CONDITIONS:
            condition, bad, good = _best_condition(growing.where(_all(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        # Drop the last conditions if the rest does better on the other documents.
        lengths = range(1, len(rule) + 1)
        seen = left.where("part = 2").agg(*[F.count_if(_all(rule[:n]) & (F.col("bad") == bad)).alias(f"n{n}{int(bad)}")
                                            for n in lengths for bad in (True, False)]).first()
        worth = {n: (seen[f"n{n}1"] - seen[f"n{n}0"]) / (seen[f"n{n}1"] + seen[f"n{n}0"] + 1) for n in lengths}
        best = max(lengths, key=lambda n: (worth[n], -n))
        bad, good = seen[f"n{best}1"], seen[f"n{best}0"]
        if not bad or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule[:best])
        left = left.where(~_all(rule[:best]))
    return rules


def rejected_by(rules: list[Rule], features: str = "features") -> Column:
    """The first rule that a document meets, as text, or NULL."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_all(rule, features), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judged(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``counts``, ``base_failed``, ``rejected_by`` and ``kept`` to every document.

    ``labels`` has doc_id and quality, 0 for bad; rows with another or no
    quality are not learned from.  Documents that fail the base rules are not
    learned from either.  Texts are read once and written with their counts,
    unless ``keep_text`` is off.  All other columns stay; earlier ones of these names
    are replaced.
    """
    own = ("counts", "features", "base_failed", "rejected_by", "kept")
    described = with_counts(docs.select(*[c for c in docs.columns if c.lower() not in own]))
    described = stored(described if keep_text else described.drop("text"), "text-counts")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).alias("bad"))
    rows = (described.where(~base_failed()).select("doc_id", features().alias("features"))
            .join(known, F.col("doc_id") == F.col("_labelled"))
            .select("features", "bad", F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")))
    rules = learned_rules(stored(rows, "labelled-features"))
    return (described.withColumn("features", features()).withColumn("base_failed", base_failed())
            .withColumn("rejected_by", rejected_by(rules)).drop("features")
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents`` by rules learned from ``labels.quality``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rejected_by.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = judged(docs, read_table(spark, folder, "labels"), keep_text=False)
    return found.select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                           "n_repeat_words")], "base_failed", "kept", "rejected_by")
