"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources.sinks import drop_snapshot, write_snapshot


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row (``node``, ``component``) per node that has an edge; the component is its smallest node.

    Every round replaces the edges around each node by edges to the smallest
    neighbour, first for the larger neighbours and then for the smaller ones.
    Paths shrink by halves, the number of edges never grows, and the rounds end
    when every node points straight at its component's smallest node.  Nodes
    with very many edges are met by map-side minima and a join that Spark can
    split.  Each round is a written table, so a lost executor costs one round.
    Null ends and loops are ignored; an empty edge table gives an empty result.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    links = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    path = f"{folder}/0"
    links = write_snapshot(links, path)
    state, step = _state(links), 0
    while state[0]:
        step += 1
        following = f"{folder}/{step}"
        shorter = write_snapshot(_towards_smallest(links), following)
        now = _state(shorter)
        drop_snapshot(spark, path)
        links, path = shorter, following
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("u").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], int(row["s"] or 0)


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over edges (u, v) with u > v."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = (
        both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    ).distinct()
    down = larger.groupBy("u").agg(F.min("v").alias("m"))
    moved = larger.join(down, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(down.select("u", F.col("m").alias("v"))).distinct()
