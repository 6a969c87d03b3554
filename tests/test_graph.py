"""Graph and similarity operators against brute-force versions on small graphs."""

import itertools
import pathlib
import random

import numpy as np

from umzug.operators.graph import bfs_hops, min_label_components, pagerank, undirected
from umzug.operators.similarity import candidate_pairs, jaccard_self_join
from umzug.session import checkpoint_dir


def _edges(n, m, seed):
    rnd = random.Random(seed)
    return [(f"n{rnd.randrange(n):03d}", f"n{rnd.randrange(n):03d}") for _ in range(m)]


def _checkpointed(spark):
    """Bytes under the checkpoint folder."""
    return sum(p.stat().st_size for p in pathlib.Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*") if p.is_file())


def test_components_match_union_find(spark):
    edges = _edges(60, 45, 1)
    nodes = sorted({x for e in edges for x in e})
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    ndf = spark.createDataFrame([(x, x) for x in nodes], "id string, label string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in min_label_components(ndf, edf).collect()}
    assert got == want


def test_bfs_matches_brute_force(spark):
    edges = _edges(40, 60, 2)
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    src = edges[0][0]
    want, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj.get(x, ()):
                if y not in want:
                    want[y] = want[x] + 1
                    nxt.append(y)
        frontier = nxt
    edf = undirected(spark.createDataFrame(edges, "src string, dst string"))
    got = {r["id"]: r["hops"] for r in bfs_hops(edf, spark.createDataFrame([(src,)], "id string")).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    edges = sorted(set(e for e in _edges(30, 70, 3) if e[0] != e[1]))
    nodes = sorted({f"n{i:03d}" for i in range(30)})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1 / n)
    for _ in range(500):
        inflow = np.zeros(n)
        for a, b in edges:
            inflow[idx[b]] += r[idx[a]] / out[idx[a]]
        r = 0.15 / n + 0.85 * (inflow + r[out == 0].sum() / n)
    got = {row["id"]: row["rank"] for row in pagerank(
        spark.createDataFrame([(x,) for x in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9


def test_jaccard_join_is_exact(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    sets = {f"t{i:02d}": sorted(set(rnd.sample(words, rnd.randint(1, 6)))) for i in range(80)}
    want = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(set(sa) & set(sb)) / len(set(sa) | set(sb))
        if j >= 0.8:
            want[(a, b)] = j
    df = spark.createDataFrame(list(sets.items()), "id string, tokens array<string>")
    got = {(r["id_1"], r["id_2"]): r["similarity"] for r in jaccard_self_join(df).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_rounds_of_components_do_not_store_names(spark):
    names = [f"{i:03d}" + "x" * 5000 for i in range(60)]
    nodes = spark.createDataFrame([(x, x) for x in names], "id string, label string")
    edges = spark.createDataFrame(list(itertools.pairwise(names)), "src string, dst string")
    before = _checkpointed(spark)
    assert {r["component"] for r in min_label_components(nodes, edges).collect()} == {names[0]}
    assert _checkpointed(spark) - before < 4 * 60 * 5003


def test_rounds_of_pagerank_do_not_store_names(spark):
    a, b, c = (x + "x" * 50_000 for x in "abc")
    nodes = spark.createDataFrame([(x,) for x in (a, b, c)], "id string")
    edges = spark.createDataFrame([(a, b), (b, a), (b, c), (c, a)], "src string, dst string")
    before = _checkpointed(spark)
    assert abs(sum(r["rank"] for r in pagerank(nodes, edges).collect()) - 1) < 1e-9
    assert _checkpointed(spark) - before < 4 * 150_000


def test_sets_with_too_short_rests_are_not_compared(spark):
    ranked = spark.createDataFrame([(1, [1, 5, 6, 7, 8]), (2, [2, 5, 9, 10, 11]), (3, [1, 5, 6, 7, 12])], "set bigint, ranks array<bigint>")
    assert [tuple(r) for r in candidate_pairs(ranked, 4, 5).collect()] == [(1, 3)]
