"""The friendship graph of the current users: edges, mutual pairs, components, communities,
influence and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.entities import USER
from ratelake.operators import graph
from ratelake.operators.transforms import explode_delimited
from ratelake.plans.curate import current_lines, source_lines
from ratelake.session import shared_root


def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, friend_id)`` from each current user's friend list, trimmed, 'None' and blanks out."""
    users = current_lines(spark, root, USER, "friends").select("user_id", "friends")
    pieces = explode_delimited(users, "friends", ",", "f")
    f = F.regexp_replace("f", r"^\s+|\s+$", "")
    return pieces.select("user_id", f.alias("friend_id")).where((F.col("friend_id") != "") & (F.col("friend_id") != "None")) \
        .distinct()


def user_friend_edges(spark: SparkSession, root: str) -> DataFrame:
    """One row per current user and distinct friend it lists, with whether the friend has a line."""
    known = source_lines(spark, root, USER).select(F.col("user_id").alias("friend_id")).distinct() \
        .withColumn("friend_known", F.lit(True))
    e = friend_edges(spark, root).join(known, "friend_id", "left")
    return e.select("user_id", "friend_id", F.coalesce("friend_known", F.lit(False)).alias("friend_known"))


def mutual_friendships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different users who list each other."""
    e = friend_edges(spark, root).where(F.col("user_id") != F.col("friend_id"))
    fwd = e.where(F.col("user_id") < F.col("friend_id")).select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    back = e.where(F.col("user_id") > F.col("friend_id")).select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"))
    return fwd.join(back, ["user_a", "user_b"], "inner")


def graph_nodes(spark: SparkSession, root: str, edges: DataFrame | None = None) -> DataFrame:
    """Every user id of the user file and every listed friend id."""
    edges = friend_edges(spark, root) if edges is None else edges
    ids = source_lines(spark, root, USER).select(F.col("user_id").alias("node"))
    return ids.unionByName(edges.select(F.col("friend_id").alias("node"))).distinct()


def friend_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the friendship graph, each computed once and checkpointed."""
    shared_root(spark)
    edges = friend_edges(spark, root).checkpoint()
    return graph_nodes(spark, root, edges).checkpoint(), edges


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    return graph.undirected(e)


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """Each user's connected component (its least node id) and the component's size."""
    nodes, edges = friend_graph(spark, root)
    cc = graph.connected_components(nodes, _undirected(edges))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


def friend_label_communities(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Communities after ``rounds`` of label propagation, with their sizes."""
    nodes, edges = friend_graph(spark, root)
    labels = graph.label_propagation(nodes, _undirected(edges), rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("user_id"), "label", "community_size")


def friend_pagerank(spark: SparkSession, root: str, iterations: int = 20) -> DataFrame:
    """PageRank of every user in the directed friendship graph."""
    nodes, edges = friend_graph(spark, root)
    e = edges.where(F.col("user_id") != F.col("friend_id")) \
        .select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    ranks = graph.pagerank(nodes, e, iterations)
    return ranks.select(F.col("node").alias("user_id"), "rank")


def friend_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's number of distinct neighbours and of friendship triangles it belongs to."""
    nodes, edges = friend_graph(spark, root)
    t = graph.triangle_counts(nodes, _undirected(edges))
    return t.select(F.col("node").alias("user_id"), "degree", "triangles")


# Reference SQL (DuckDB) for the edge and pair jobs, over the source tables registered as views.
_EDGES = """
cur_user AS (SELECT * FROM user_file QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
edges AS (SELECT DISTINCT user_id, friend_id FROM (
            SELECT user_id, regexp_replace(unnest(string_split(friends, ',')), '^\\s+|\\s+$', '', 'g') AS friend_id
            FROM cur_user WHERE friends IS NOT NULL)
          WHERE friend_id <> '' AND friend_id <> 'None')
"""

USER_FRIEND_EDGES_SQL = f"""
WITH {_EDGES}
SELECT user_id, friend_id, friend_id IN (SELECT user_id FROM user_file) AS friend_known FROM edges
"""

MUTUAL_FRIENDSHIPS_SQL = f"""
WITH {_EDGES}
SELECT a.user_id AS user_a, a.friend_id AS user_b
FROM edges a JOIN edges b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE a.user_id < a.friend_id
"""

FRIEND_TRIANGLES_SQL = f"""
WITH {_EDGES},
nodes AS (SELECT user_id AS node FROM user_file UNION SELECT friend_id FROM edges),
und AS (SELECT DISTINCT least(user_id, friend_id) AS lo, greatest(user_id, friend_id) AS hi FROM edges
        WHERE user_id <> friend_id),
adj AS (SELECT lo AS node, hi AS nbr FROM und UNION ALL SELECT hi, lo FROM und),
tri AS (SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM und x JOIN und y ON x.lo = y.lo AND x.hi < y.hi
        JOIN und z ON z.lo = x.hi AND z.hi = y.hi),
per AS (SELECT node, count(*) AS triangles FROM (SELECT a AS node FROM tri UNION ALL SELECT b FROM tri
                                                UNION ALL SELECT c FROM tri) GROUP BY 1),
deg AS (SELECT node, count(*) AS degree FROM adj GROUP BY 1)
SELECT n.node AS user_id, coalesce(d.degree, 0) AS degree, coalesce(p.triangles, 0) AS triangles
FROM nodes n LEFT JOIN deg d USING (node) LEFT JOIN per p USING (node)
"""
