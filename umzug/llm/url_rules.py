"""Allowing and blocking pages by URL rules.

A rule list can be long, and running all of its patterns on every URL is not
affordable.  Each rule is therefore filed under one literal word that every
matching URL contains, the one that fewest URLs of the corpus have.  The
words of a URL fetch the candidate rules, and only those run their patterns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.sources.tables import read_table

WORD = re.compile("[a-z0-9]+")
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``pattern`` stands for addresses, that is host and path without query.

    ``||`` at the start means the beginning of the host or of one of its
    parent domains, ``^`` any character but a letter or digit, or either end
    of the address, and ``*`` any run of characters.  Everything else, case
    included, stands for itself.
    """

    pattern: str
    verdict: str

    def regex(self) -> str:
        body = self.pattern.removeprefix("||")
        parts = {"*": ".*", "^": "(?:^|$|[^a-zA-Z0-9])"}
        return (r"^(?:[^/]*\.)?" if self.pattern.startswith("||") else "") + "".join(
            parts.get(c, re.escape(c)) for c in body)

    def words(self) -> list[str]:
        """Words that every matching address has whole, in lower case."""
        body = self.pattern.removeprefix("||")
        anchored = self.pattern.startswith("||")
        found = []
        for m in WORD.finditer(body.lower()):
            left = anchored if m.start() == 0 else body[m.start() - 1] != "*"
            if left and m.end() < len(body) and body[m.end()] != "*":
                found.append(m[0])
        return found


def site_rule(address: str, verdict: str) -> Rule:
    """Rule for a host with its subdomains and the paths that begin like the given one."""
    return Rule("||" + address, verdict)


#: The most specific of these decides; a URL that none fits is up to PATTERN_RULES.
SITE_RULES = [site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
              site_rule("com/fr/", "allow"), site_rule("com/de/", "block")]
#: Words in the address that mark advertising, adult and spam sites.
PATTERN_RULES = [Rule(f"^{word}^", "block") for word in (
    "ads", "adserver", "adult", "casino", "clickbait", "escort", "gambling", "pharmacy", "pills", "poker", "porn",
    "sex", "tracker", "viagra", "warez", "xxx")]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), A_TO_Z, A_TO_Z.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_counts(address: Column, rows: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many rows each of the given words occurs."""
    found = F.array_intersect(F.split(F.lower(address), "[^a-z0-9]+"), F.split(F.lit(" ".join(words)), " "))
    return {r["word"]: r["count"] for r in rows.select(F.explode(found).alias("word")).groupBy("word").count().collect()}


def filed_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Numbers of the rules under the rarest word of each; those without a word under the empty one."""
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        index.setdefault(min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=""), []).append(number)
    return index


def judged(pages: DataFrame, tiers: list[list[Rule]], otherwise: str = "allow") -> DataFrame:
    """Add host, path, the winning rule's ``pattern`` and ``tier``, and its ``verdict``.

    Rules of an earlier tier win over later ones; within a tier the longest
    pattern wins, and of equally long ones the first.  Where no rule fits,
    pattern and tier are NULL and the verdict is ``otherwise``.  A NULL url,
    or one without ``://``, has an empty host and path.  Every row is judged
    by itself, so repeated rows and ids do no harm.
    """
    own = ("host", "path", "pattern", "tier", "verdict")
    kept = [c for c in pages.columns if c.lower() not in own]
    split = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = [rule for tier in tiers for rule in tier]
    ranks = [(-t, len(rule.pattern)) for t, tier in enumerate(tiers) for rule in tier]
    words = sorted({w for rule in rules for w in rule.words()})
    index = filed_rules(rules, word_counts(F.concat("host", "path"), split, words) if words else {})

    @F.pandas_udf("int")
    def winner(addresses: pd.Series) -> pd.Series:
        patterns = [re.compile(rule.regex(), re.S) for rule in rules]

        def best(address: str) -> int:
            filed = {n for word in {"", *WORD.findall(address.lower())} for n in index.get(word, ())}
            fitting = [n for n in filed if patterns[n].search(address)]
            return max(fitting, key=lambda n: (ranks[n], -n), default=-1)

        return addresses.map(best).astype("int32")

    def of_rule(values: list) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("_rule"))

    number = F.when(F.col("_rule") >= 0, F.col("_rule"))
    found = split.withColumn("_rule", winner(F.concat("host", "path"))).withColumn("_rule", number)
    return found.select(
        *kept, "host", "path", of_rule([rule.pattern for rule in rules]).alias("pattern"),
        of_rule([t for t, tier in enumerate(tiers) for _ in tier]).alias("tier"),
        F.coalesce(of_rule([rule.verdict for rule in rules]), F.lit(otherwise)).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of ``pages``: page_id, host, path, rule, verdict, pattern.

    ``rule`` is the site rule that decided, or NULL; ``pattern`` is the word
    pattern that decided where no site rule fits.
    """
    found = judged(read_table(spark, folder, "pages").select("page_id", "url"), [SITE_RULES, PATTERN_RULES])
    return found.select("page_id", "host", "path", F.expr("if(tier = 0, substr(pattern, 3), null)").alias("rule"),
                        "verdict", F.expr("if(tier = 1, pattern, null)").alias("pattern"))
