"""Near-duplicate groups and repeated text against plain loops over small tables."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, made_up_documents
from umzug.llm import near_duplicates, repeated_text
from umzug.llm.suffix_order import suffix_order


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


def test_groups_equal_those_of_all_pairs(docs):
    sets = []
    for doc_id, text, *_ in made_up_documents():
        words = (text or "").encode().lower().split()
        shingles = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.append((doc_id, shingles))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    wanted = Counter((doc_id, len(s), min((d for (d, _), g in zip(sets, group) if g == group[i] and d is not None), default=None))
                     for i, (doc_id, s) in enumerate(sets))
    found = near_duplicates.grouped(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == wanted


def test_one_document_of_a_group_stays_with_its_columns(docs):
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert len([i for i in ids if i in (6, 7, 8, 9)]) == 1 and {0, 1, 2, 3, 15} <= set(ids)


@pytest.mark.parametrize("part_stretches", [4000, 2])
def test_repeated_bytes_are_cut_exactly(docs, part_stretches):
    rows, span = made_up_documents(), repeated_text.SPAN
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(d[i:i + span] for d in data for i in range(len(d) - span + 1))
    wanted = Counter()
    for row, d in zip(rows, data):
        gone = set()
        for i in range(len(d) - span + 1):
            if seen[d[i:i + span]] > 1:
                gone.update(range(i, i + span))
        left = bytes(c for i, c in enumerate(d) if i not in gone)
        wanted[row[0], sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest()] += 1
    found = repeated_text.with_repeats_cut(docs, part_stretches)
    assert Counter(map(tuple, found.select("doc_id", F.size("removed"), F.sha2("left", 256)).collect())) == wanted


def test_empty_tables_stay_empty(docs):
    none = docs.limit(0)
    assert near_duplicates.grouped(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0


def test_suffix_order_sorts_suffixes():
    draw = random.Random(1)
    for _ in range(3000):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 15))] + [0]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])
