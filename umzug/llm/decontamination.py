"""Finding benchmark passages in training documents by winnowing.

Every run of words is hashed in short pieces, and of each few neighbouring
pieces only the smallest hash is kept as a fingerprint.  A passage shared by
a document and a benchmark item, if long enough, has the same pieces in both,
hence at least one common fingerprint.  Documents that share fingerprints
with an item are then compared with it word by word.

All of it is DataFrame expressions; no text passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.llm.stored import content_key, small, stored
from umzug.sources.tables import read_table

#: Words that must agree in a row.  Items with fewer count as a whole.
SPAN = 13
#: Words in a hashed piece of a long item, and how many pieces compete: 6 + 8 - 1 = SPAN.
PIECE, WINDOW = 6, 8
#: Share of a document's words from which it counts as contaminated.
CONTAMINATED_FROM = 1 / 20
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_list(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def exact_words(text: Column) -> Column:
    """Words after lower-casing A-Z and no other letters."""
    return word_list(F.translate(text, A_TO_Z, A_TO_Z.lower()))


def loose_words(text: Column) -> Column:
    """Words after lower-casing all letters: faster, and equal wherever ``exact_words`` are.

    Whether a capital sigma becomes ς or σ depends on what follows the word, so both count as σ.
    """
    return word_list(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _positions(words: str, length: int) -> Column:
    """Where ``length`` words in a row begin."""
    room = F.size(words) >= length
    return F.when(room, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))


def with_fingerprints(rows: DataFrame, words: str, into: str, piece: int, doublings: int) -> DataFrame:
    """Add the smallest hash of every 2**doublings neighbouring pieces, each once.

    The last windows are shorter than the others, so that a text of at least
    one piece has fingerprints.
    """
    rows = rows.withColumn(into, F.transform(
        _positions(words, piece), lambda i: F.xxhash64(*[F.get(F.col(words), i + n) for n in range(piece)])))
    for step in range(doublings):
        ahead = 1 << step
        rows = rows.withColumn(into, F.transform(into, lambda h, i: F.least(h, F.get(F.col(into), i + ahead))))
    return rows.withColumn(into, F.array_distinct(into))


def benchmark_spans(items: DataFrame, span: int = SPAN) -> DataFrame:
    """Items with words: item, words, loose, and ``length``, the number of words that must agree."""
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         exact_words(F.col("text")).alias("words"), loose_words(F.col("text")).alias("loose"))
            .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(span))))


def _runs(words: str, length: int) -> Column:
    """Place, length and hash of every ``length`` words in a row."""
    return F.transform(_positions(words, length), lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i + 1, length), F.lit(length)).alias("run")))


def _covered(spans: Column) -> Column:
    """Number of places within any of the (at, length) spans, sorted by place."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["end"], s["at"] + s["length"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(a["end"], s["at"]))).alias("n")),
        lambda a: a["n"])


def marked(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (sorted ids as text) and ``hits`` to every row of ``docs``.

    ``hits`` lists the places (at, length) of words that agree with an item.
    All other columns stay; earlier columns of those names are replaced.
    Rows with equal doc_id and text get equal results, however often they
    repeat.  Empty and NULL texts on either side agree with nothing, and a
    NULL item_id is the item named by an empty text.
    """
    items = stored(benchmark_spans(benchmark, span), "benchmark-spans")
    shortest = items.where(F.col("length") < span).agg(F.min("length")).first()[0]
    # Long items use winnowing; for shorter ones every piece counts, as they have no room for windows.
    kinds = [("long", F.col("length") == span, min(PIECE, span), 3 if span >= PIECE + WINDOW - 1 else 0)]
    if shortest:
        kinds.append(("short", F.col("length") < span, shortest, 0))
    key = content_key("doc_id", "text")
    prints = docs.select(key.alias("key"), loose_words(F.col("text")).alias("words"))
    of_items = []
    for name, which, piece, doublings in kinds:
        prints = with_fingerprints(prints, "words", name, piece, doublings)
        of_items.append(with_fingerprints(items.where(which).select("loose"), "loose", "prints", piece, doublings)
                        .select(F.explode_outer("prints").alias("print")))
    wanted = of_items[0] if len(of_items) == 1 else of_items[0].union(of_items[1])
    wanted = small(stored(wanted.distinct(), "benchmark-prints"))
    all_prints = F.concat(*[F.col(name) for name, *_ in kinds])
    suspects = (prints.select("key", F.explode_outer(all_prints).alias("print")).join(wanted, "print", "left_semi")
                .select("key").distinct())
    suspects = stored(suspects, "suspects")

    # Word by word: every run of the required length in a suspect against those of the items.
    texts = (docs.select(key.alias("key"), "text").join(small(suspects), "key", "left_semi")
             .groupBy("key").agg(F.first("text").alias("text")).select("key", exact_words(F.col("text")).alias("words")))
    lengths = [r[0] for r in items.select("length").distinct().collect()]
    none = F.array().cast("array<struct<at:int,length:int,run:bigint>>")
    runs = F.concat(none, *[_runs("words", n) for n in sorted(lengths)])
    item_runs = stored(items.select("item", F.explode_outer(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
        lambda i: F.xxhash64(F.slice("words", i, F.col("length")), F.col("length")))).alias("run")).distinct(), "benchmark-runs")
    found = (texts.select("key", F.explode_outer(runs).alias("r")).select("key", "r.*").join(small(item_runs), "run")
             .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("at", "length"))).alias("hits"),
                                 F.sort_array(F.collect_set("item")).alias("items"))
             .withColumn("n_hit", _covered(F.col("hits"))))
    own = ("n_words", "n_hit", "items", "hits")
    kept = [F.col(c) for c in docs.columns if c.lower() not in own]
    counted = docs.select(*kept, key.alias("_key"), F.size(loose_words(F.col("text"))).cast("long").alias("n_words"))
    found = small(stored(found.withColumnRenamed("key", "_key"), "benchmark-hits"), 100_000)
    return counted.join(found, "_key", "left").select(
        *kept, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("hits", F.array().cast("array<struct<at:int,length:int>>")).alias("hits"))


def contaminated() -> Column:
    """Whether a marked document repeats enough of the benchmark to be left out of training."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / CONTAMINATED_FROM) >= F.col("n_words"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all ``documents`` with ``benchmark``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated.
    """
    found = marked(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
