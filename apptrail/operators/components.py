"""Connected components of any graph, and clusters of developer batches that share apps.

A developer seeded under several sheet entries shows up as several batches with
the same apps. Batches are vertices and a shared app connects them; every app's
smallest batch stands for its group, so no pairs within an app are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.session import checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """Each vertex `u` with the smallest of itself and its neighbours `v`."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every vertex of the edges (u, v): the smallest vertex reachable from it.

    Vertices are repeatedly linked to the smallest vertex near them, in turns
    among their larger and their smaller neighbours, which shortens every path
    by about half a turn. It ends when every component is a star around its
    smallest vertex, however long its paths were. Edges with a null are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    vertices = edges.where("u is not null and v is not null")
    edges = vertices.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = _nearest(both).checkpoint()
        larger = both.join(near, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct().checkpoint()
        near = _nearest(larger).checkpoint()
        edges = (larger.join(near, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(near.select("u", F.col("least").alias("v"))).where("u != v").distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
        if now == state:
            break
        state = now
    alone = vertices.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return (alone.join(edges.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component_id")))


def developer_app_components(entries: DataFrame) -> DataFrame:
    member = entries.select("app_name", "batch_id").distinct()
    first = member.groupBy("app_name").agg(F.min("batch_id").alias("u"))
    labels = connected_components(member.join(first, "app_name").select("u", F.col("batch_id").alias("v"))).checkpoint()
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component_id").select(F.col("id").alias("batch_id"), "component_id", "size")


# Reference SQL (DuckDB): a recursive walk over batches sharing an app.
DEVELOPER_APP_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT app_name, batch_id FROM changelog_entries),
e AS (SELECT DISTINCT a.batch_id AS src, b.batch_id AS dst FROM m a JOIN m b USING (app_name)),
reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
),
comp AS (SELECT src AS batch_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT batch_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp"""
