"""Graph algorithms over edge DataFrames, written as iterated joins and aggregations.

Every round's result is checkpointed to the shared checkpoint folder, so lineage stays short and
a lost executor recomputes at most one round. Aggregations combine map-side, so a node with a
huge degree never gathers all its edges in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.plans.ranking import row_index


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as ``(lo, hi)`` with ``lo < hi``; self-loops dropped."""
    e = edges.where(F.col(src) != F.col(dst))
    return e.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi")).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """Adjacency ``(node, nbr)`` in both directions from ``(lo, hi)`` pairs."""
    return pairs.select(F.col("lo").alias("node"), F.col("hi").alias("nbr")).unionByName(
        pairs.select(F.col("hi").alias("node"), F.col("lo").alias("nbr")))


def _large_star(pairs: DataFrame) -> DataFrame:
    adj = both_ways(pairs)
    m = adj.groupBy("node").agg(F.min("nbr").alias("m")).select("node", F.least("m", "node").alias("m"))
    out = adj.where(F.col("nbr") > F.col("node")).join(m, "node")
    return out.select(F.col("m").alias("lo"), F.col("nbr").alias("hi")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    m = pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    j = pairs.join(m, pairs["hi"] == m["node"])
    spokes = j.where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    centre = m.select(F.col("m").alias("lo"), F.col("node").alias("hi"))
    return spokes.unionByName(centre).distinct()


def connected_components(nodes: DataFrame, pairs: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: the least node id of each node's component.

    Alternates the large-star and small-star steps until every edge joins a leaf to its root,
    which takes O(log^2 n) rounds.
    """
    p = pairs.checkpoint()
    for _ in range(max_rounds):
        p = _small_star(_large_star(p)).checkpoint()
        inner = p.select(F.col("hi").alias("lo")).distinct()
        if p.join(inner, "lo", "left_semi").isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = p.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def label_propagation(nodes: DataFrame, pairs: DataFrame, rounds: int = 10, checkpoint_every: int = 2) -> DataFrame:
    """``(node, label)`` after synchronous rounds of majority label propagation.

    Each node with neighbours takes the label most of them hold, ties to the least label.
    """
    adj = both_ways(pairs).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for i in range(rounds):
        votes = adj.join(labels.withColumnRenamed("node", "nbr"), "nbr").groupBy("node", "label").agg(
            F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("node").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("label"))).alias("b"))
        labels = labels.join(best, "node", "left").select(
            "node", F.coalesce(F.col("b.label"), F.col("label")).alias("label"))
        if (i + 1) % checkpoint_every == 0:
            labels = labels.checkpoint()
    return labels


def pagerank(nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85,
             checkpoint_every: int = 5) -> DataFrame:
    """``(node, rank)`` after power iterations; dangling rank is spread evenly, ranks sum to 1.

    Nodes are numbered first, and each number keeps the list of its targets beside its rank, so an
    iteration shuffles little more than one number and one share of rank for each edge.

    Each iteration's ranks are cached and materialized (by the dangling-mass sum the next iteration
    needs) before the previous ones are released; every ``checkpoint_every`` iterations they are
    checkpointed, which bounds both lineage and the work a lost executor repeats.
    """
    numbers = row_index(nodes.select("node"), "node", "id").checkpoint()
    n = numbers.count()
    links = edges.join(numbers.toDF("src", "id"), "src").join(numbers.toDF("dst", "target"), "dst")
    targets = links.groupBy("id").agg(F.collect_list("target").alias("targets"))
    ranks = numbers.select("id").join(targets, "id", "left").withColumn("rank", F.lit(1.0 / n)).checkpoint()

    def dangling_mass(r: DataFrame) -> float:
        return r.where(F.col("targets").isNull()).agg(F.sum("rank")).first()[0] or 0.0

    previous = None
    dangling = dangling_mass(ranks)
    for i in range(iterations):
        share = (F.col("rank") / F.size("targets")).alias("share")
        contrib = ranks.select(F.explode("targets").alias("id"), share).groupBy("id").agg(F.sum("share").alias("c"))
        nxt = ranks.join(contrib, "id", "left").select(
            "id", "targets", ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
        nxt = nxt.checkpoint() if (i + 1) % checkpoint_every == 0 else nxt.persist()
        if i + 1 < iterations:
            dangling = dangling_mass(nxt)
        if previous is not None:
            previous.unpersist()
        previous, ranks = nxt, nxt
    return numbers.join(ranks, "id").select("node", "rank")


def triangle_counts(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(node, degree, triangles)`` for undirected ``(lo, hi)`` pairs.

    Edges are oriented from the lower-degree end to the higher (ties by id), so every triangle is
    found once, from its lowest vertex, and no vertex expands more than about sqrt(2m) wedges.
    """
    adj = both_ways(pairs)
    deg = adj.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    d = deg.select(F.col("node").alias("_n"), F.col("degree").alias("_d"))
    e = (pairs.join(d.withColumnRenamed("_n", "lo").withColumnRenamed("_d", "dlo"), "lo")
         .join(d.withColumnRenamed("_n", "hi").withColumnRenamed("_d", "dhi"), "hi"))
    lo_first = (F.col("dlo") < F.col("dhi")) | ((F.col("dlo") == F.col("dhi")) & (F.col("lo") < F.col("hi")))
    oriented = e.select(F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("a"),
                        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("b")).checkpoint()
    wedges = oriented.alias("x").join(oriented.alias("y"), F.col("x.a") == F.col("y.a")) \
        .where(F.col("x.b") < F.col("y.b")).select(F.col("x.a").alias("a"), F.col("x.b").alias("b"), F.col("y.b").alias("c"))
    closing = wedges.select("a", "b", "c", F.least("b", "c").alias("lo"), F.greatest("b", "c").alias("hi"))
    closed = closing.join(pairs, ["lo", "hi"], "left_semi")
    per_node = closed.select(F.explode(F.array("a", "b", "c")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles"))
    return (nodes.join(deg, "node", "left").join(per_node, "node", "left")
            .select("node", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
