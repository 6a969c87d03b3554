"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from umzug.llm import spelling


def plain_distance_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    capitals = {ord(c): c.lower() for c in spelling.A_TO_Z}
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(capitals)))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if plain_distance_one(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts() -> list[str | None]:
    draw, words = random.Random(4), []
    for _ in range(40):
        word = "".join(draw.choice("abmnzéÿ÷") for _ in range(draw.randint(6, 9)))
        words += [word] * draw.choice((5, 30, 200))
        for _ in range(6):
            i, c = draw.randrange(len(word)), draw.choice("abmnzé")
            near = draw.choice((word[:i] + word[i + 1:], word[:i] + c + word[i:], word[:i] + c + word[i + 1:]))
            words += [near] * draw.choice((4, 5, 6, 25, 150))
    words += ["spelling"] * 200 + ["speling"] * 30 + ["sepling"] * 6 + ["seling"] * 5 + ["É" * 7] * 5 + ["é" * 7] * 30 + ["x" * 3000] * 5 + ["x" * 3001] * 25
    draw.shuffle(words)
    texts = [" ".join(w.upper() if w.isascii() and draw.random() < .1 else w for w in words[i:i + 50]) for i in range(0, len(words), 50)]
    return [None, "", "12 34", *texts, texts[0]]


@pytest.mark.parametrize("tile_words", [spelling.TILE_WORDS, 7])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (tile_words,))
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    expected = plain_variants(texts)
    assert found == expected
    assert any(v[0] and v[0] != v[1] for v in expected.values())  # there are chains of forms


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short words",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.where("false")).collect() == []
