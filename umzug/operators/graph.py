"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round is a join of the current state with the edge list followed by
a grouped aggregate; the state is checkpointed to the shared checkpoint
folder every few rounds so that lineage stays short and a lost executor
only recomputes from the last checkpoint.  The only values brought to the
Spark driver are per-round scalars (a change count, a rank sum).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.operators.ids import assign_dense_ids
from umzug.session import checkpoint_dir

# PageRank approaches its limit by degrees; reaching this raises rather than
# returning an unconverged answer.
MAX_ROUNDS = 10_000


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components labelled by the smallest label in each component.

    ``nodes`` has ``id`` and ``label`` (NULL for nodes that should never
    name a component, such as shared-attribute nodes); a non-NULL label must
    be the id of a node in the same component.  ``edges`` has undirected
    ``src``/``dst``.  Returns (id, component).

    Each round takes the smallest label among a node and its neighbours,
    then jumps: a node adopts its label's own label when smaller.  Labels
    only shrink and always name a node of the component, so the loop ends
    with the component minimum, in about logarithmically many rounds in
    the component diameter instead of one round per hop.
    """
    checkpoint_dir(nodes.sparkSession)
    if dict(nodes.dtypes)["id"] == "bigint":
        return _spread_labels(nodes, edges)
    # Every round shuffles all nodes, so they go by short numbers in the order of their ids.
    numbers = assign_dense_ids(nodes.select("id").distinct(), ["id"], id_col="node").checkpoint()

    def numbered(df: DataFrame, *cols: str) -> DataFrame:
        for c in cols:
            df = df.join(numbers.select(F.col("id").alias(c), F.col("node").alias(f"_{c}")), c, "left").drop(c).withColumnRenamed(f"_{c}", c)
        return df

    labels = _spread_labels(numbered(nodes.select("id", "label"), "id", "label"), numbered(edges.select("src", "dst"), "src", "dst"))
    names = numbers.select(F.col("node").alias("component"), F.col("id").alias("_name"))
    return (labels.withColumnRenamed("id", "node").join(numbers, "node").join(names, "component", "left")
            .select("id", F.col("_name").alias("component")))


def _spread_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """:func:`min_label_components` for numbered nodes."""
    adj = undirected(edges).checkpoint()
    labels = nodes.select("id", F.col("label").alias("component")).checkpoint()
    while True:
        offered = adj.join(labels, adj["src"] == labels["id"]).select(
            F.col("dst").alias("id"), "component", F.lit(None).cast("bigint").alias("old"))
        hop = (labels.withColumn("old", F.col("component")).unionByName(offered)
               .groupBy("id").agg(F.min("component").alias("component"), F.min("old").alias("old")))
        parent = hop.select(F.col("id").alias("_pid"), F.col("component").alias("_pc"))
        updated = (hop.join(parent, hop["component"] == parent["_pid"], "left")
                   .select("id", F.least("component", "_pc").alias("component"), "old").checkpoint())
        labels = updated.drop("old")
        if updated.where(~F.col("component").eqNullSafe(F.col("old"))).limit(1).count() == 0:
            return labels


def bfs_hops(adjacency: DataFrame, source: DataFrame) -> DataFrame:
    """Least number of hops from the source node(s) to every reachable node.

    ``adjacency`` has directed ``src``/``dst`` (pass both directions for an
    undirected graph); ``source`` has one column ``id``.  Returns (id, hops).
    """
    checkpoint_dir(source.sparkSession)
    adj = adjacency.checkpoint()
    seen = source.select("id", F.lit(0).alias("hops")).distinct().checkpoint()
    frontier = seen.select("id")
    for hop in itertools.count(1):
        reached = (frontier.join(adj, frontier["id"] == adj["src"]).select(F.col("dst").alias("id")).distinct()
                   .join(seen.select("id"), "id", "left_anti")).checkpoint()
        if reached.limit(1).count() == 0:
            return seen
        seen = seen.unionByName(reached.select("id", F.lit(hop).alias("hops"))).checkpoint()
        frontier = reached


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             check_every: int = 10) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``nodes`` has ``id``; ``edges`` directed ``src``/``dst`` between nodes
    (repeats are merged).  The ranks are the solution of
    rank(v) = (1-d)/N + d * (sum of rank(u)/out(u) over in-neighbours u + D/N),
    D the rank held by nodes without out-edges.  Teleport and D give every
    node the same amount, so the ranks are in proportion to the solution of
    score(v) = 1 + d * sum of score(u)/out(u), and add up to 1.

    Only scores of nodes with in-edges and out-edges depend on each other, so
    rounds run over these alone, until the L1 change over ``check_every``
    rounds, which bounds the change of the last round, falls below ``tol``
    as a share of the whole.  All other scores follow from them in one step.
    """
    checkpoint_dir(nodes.sparkSession)
    numbers = nodes.select("id").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    n = numbers.count()
    if n == 0:
        return numbers.select("id", F.lit(0.0).alias("rank"))
    src, dst = (numbers.select(F.col("id").alias(c), F.col("node").alias(f"_{c}")) for c in ("src", "dst"))
    e = (edges.select("src", "dst").distinct().join(src, "src").join(dst, "dst")
         .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    out = e.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("w"))
    liked = e.select(F.col("dst").alias("src")).distinct().withColumn("inner", F.lit(True))
    # An edge passes on the share w of its source's score; inner sources have in-edges themselves.
    weighted = (e.join(out.join(liked, "src", "left"), "src")
                .select("src", "dst", "w", F.coalesce("inner", F.lit(False)).alias("inner")).checkpoint())
    inner_nodes = weighted.where("inner").select(F.col("src").alias("dst")).distinct()
    inner_edges = weighted.where("inner").join(inner_nodes, "dst", "left_semi").select("src", "dst", "w").checkpoint()
    fixed = (inner_nodes.withColumn("w", F.lit(1.0)).unionByName(
        weighted.where("not inner").join(inner_nodes, "dst", "left_semi").select("dst", "w"))
        .groupBy("dst").agg(F.sum("w").alias("w"))).checkpoint()

    def step(scores: DataFrame) -> DataFrame:
        passed = inner_edges.join(scores, "src").select("dst", (F.col("w") * F.col("score")).alias("w"))
        return (fixed.unionByName(passed).groupBy(F.col("dst").alias("src")).agg(F.sum("w").alias("score")))

    scores = fixed.select(F.col("dst").alias("src"), F.lit(1.0).alias("score")).checkpoint()
    for _ in range(0, MAX_ROUNDS, check_every):
        before = scores
        for _ in range(check_every):
            scores = step(scores)
        scores = scores.checkpoint()
        delta = (scores.join(before.withColumnRenamed("score", "_prev"), "src")
                 .agg(F.coalesce(F.sum(F.abs(F.col("score") - F.col("_prev"))), F.lit(0.0))).first()[0])
        if delta < tol * n:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    inflow = (weighted.join(scores, "src", "left").groupBy(F.col("dst").alias("node"))
              .agg(F.sum(F.col("w") * F.coalesce("score", F.lit(1.0))).alias("inflow")))
    total = n + inflow.agg(F.coalesce(F.sum("inflow"), F.lit(0.0))).first()[0]
    return numbers.join(inflow, "node", "left").select(
        "id", ((F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))) / F.lit(total)).alias("rank"))
