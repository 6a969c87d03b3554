"""Runs of repeated words against a plain search over all periods."""

import hashlib
import random

import numpy as np

from umzug.llm.recompression import Grammar
from umzug.llm.word_runs import summarized, with_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of at least four periods and six words, with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_grammar_tells_how_far_places_agree():
    draw = np.random.RandomState(1)
    for letters, n in ((1, 70), (2, 300), (3, 500), (50, 400)):
        text = np.append(draw.randint(1, letters + 1, n), 0)
        x, y = draw.randint(0, n, (2, 3000))
        x, y = np.minimum(x, y)[x != y], np.maximum(x, y)[x != y]
        expected = []
        for a, b in zip(x, y):
            k = 0
            while text[a + k] == text[b + k]:
                k += 1
            expected.append(k)
        assert Grammar(text).common(x, y).tolist() == expected


def made_up_texts() -> list[str | None]:
    draw = random.Random(2)
    texts = [None, "", " \n\t ", "one", "la " * 6, "la la la la la", "La la " * 9, "a b " * 4, "x " + "a b c " * 5 + "a b",
             "no\x0bno\x0cno\rno\tno\nno", "no no " * 3, "ab " * 5000, ("ab " * 50 + "c ") * 60]
    for letters in (1, 2, 2, 3, 4, 30):
        texts += [" ".join(draw.choice("abcdefghijklmnopqrstuvwxyzäöüß"[:letters]) for _ in range(draw.randint(1, 120))) for _ in range(60)]
    for _ in range(60):
        period = [draw.choice("abcde") for _ in range(draw.randint(1, 40))]
        texts.append(" ".join((["x", "y"] * draw.randint(0, 3) + period * draw.randint(2, 9))[:draw.randint(3, 300)]))
    return texts


def test_runs_equal_a_plain_search(spark):
    rows = [(n, text, "clash") for n, text in enumerate(made_up_texts())]
    rows += [rows[8], (None, rows[8][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = with_runs(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows} | {None: rows[8][1]}
    for r in found:
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs, texts[r["doc_id"]]
        assert r["collapsed"] == plain_collapse(words, runs)


def test_summary_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c"), (2, "q " * 7 + "r " * 7), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in summarized(with_runs(docs)).collect()}
    assert tuple(found[1])[1:6] == (2, 9, 6, 1, 6000)
    assert found[1]["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,6,1\n").hexdigest()
    assert found[1]["collapsed_sha256"] == hashlib.sha256(b"a b x c").hexdigest()
    assert tuple(found[2])[1:6] == (2, 0, 7, 1, 7000)
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[3]) == (3, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert summarized(with_runs(docs)).collect() == []
