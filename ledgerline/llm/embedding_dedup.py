"""Near-duplicate embeddings by quantised tile products with error bounds.

Vectors of one label are dealt into blocks, and every pair of blocks is one
tile.  A unit vector ``x`` is held as ``s * q`` with whole numbers ``q`` from -127
to 127, and ``e = |x - s * q|`` is measured, not estimated.  The product of two
quantised vectors then differs from the true cosine by at most
``e1 + (1 + e1) * e2``, so only rows and columns of a tile with a pair possibly
above the threshold are computed again in double precision: nothing is missed.

Equal vectors are compared once.  A tile reports a link count for each vector
and as few links as connect its vectors, so even a tile full of links gives no
more rows than it has vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.links import spanning_links
from ledgerline.operators.components import connected_components
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: Vectors in a block, about.
BLOCK = 2048


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers, scale and exact error of each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors of one block have at least the cosine ``threshold`` with which of another."""
    sizes = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (q1, s1, e1), (q2, s2, e2) = (quantise(x / n[:, None]) for x, n in zip((left, right), sizes, strict=True))
    possible = np.zeros((len(left), len(right)))
    for k in range(0, q1.shape[1], 1024):  # sums of so many products are whole in single precision
        possible += q1[:, k : k + 1024].astype(np.float32) @ q2[:, k : k + 1024].astype(np.float32).T
    possible *= s1[:, None] * s2[None, :]
    possible += (e1[:, None] + (1 + e1[:, None]) * e2[None, :]) + 1e-9
    possible = possible >= threshold
    rows, cols = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    exact = (left[rows] @ right[cols].T) / (sizes[0][rows][:, None] * sizes[1][cols][None, :])
    found = np.zeros_like(possible)
    found[np.ix_(rows, cols)] = exact >= threshold
    return found


def _tiles(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                blocks = [batch.column(c)[k].values for c in (0, 1)]
                ids, copies = ([b.field(name).to_numpy() for b in blocks] for name in ("id", "copies"))
                vectors = [b.field("vector").flatten().to_numpy().reshape(len(b), -1).astype(np.float64) for b in blocks]
                same = batch.column(2)[k].as_py()
                link = close_pairs(*vectors, threshold)
                if same:
                    np.fill_diagonal(link, False)
                rows = [(int(ids[0][i]), int(ids[1][j]), 0) for i, j in spanning_links(link)]
                sides = [(ids[0], link @ copies[1])] + ([] if same else [(ids[1], copies[0] @ link)])
                for names, counts in sides:
                    rows += [(int(names[i]), None, int(counts[i])) for i in np.flatnonzero(counts)]
                yield pa.record_batch([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["id", "other", "n"])

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, in double precision.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other
    vectors linked with it), ``component_id`` (the smallest id reachable over
    links, its own included) and ``kept`` (it is that id).  A vector links with
    nothing if its label is null, if it is null, empty or zero, or if it holds a
    null or a value that is not finite.  Vectors of different lengths never
    link.  Ids name vectors: rows that share an id and vector count as copies.
    A row without an id is kept without a component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near_duplicate_vectors")
    slim = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = slim.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd)
    usable = usable.where(F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    # Equal vectors of one label, summed up before they are shuffled.
    keys = ["label", "size", "vector"]
    classes = write_snapshot(
        usable.groupBy(*keys).agg(F.min("id").alias("class"), F.count("id").alias("copies")), f"{folder}/classes"
    )
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("class") / BLOCK).alias("blocks"))
    dealt = write_snapshot(
        classes.join(blocks, ["label", "size"])
        .groupBy("label", "size", F.pmod(F.xxhash64("class"), F.col("blocks")).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("class").alias("id"), "copies", "vector"))).alias("members")),
        f"{folder}/blocks",
    )
    other = dealt.select("label", "size", F.col("block").alias("second"), F.col("members").alias("others"))
    tiles = dealt.join(other, ["label", "size"]).where("block <= second")
    tiles = tiles.select("members", "others", F.expr("block = second").alias("same")).repartition(
        spark.sparkContext.defaultParallelism * 4)
    links = write_snapshot(tiles.mapInArrow(_tiles(threshold), "id long, other long, n long"), f"{folder}/links")

    joined = connected_components(links.where("other is not null"), "id", "other")
    counts = links.groupBy("id").agg(F.sum("n").alias("near"))
    named = (
        classes.join(counts, F.col("class") == F.col("id"), "left").drop("id")
        .join(joined, F.col("class") == F.col("node"), "left")
        .select(*keys, (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("component_id"))
    )
    placed = usable.join(named, keys).select("id", "n_links", "component_id").dropDuplicates(["id"])
    return (
        slim.select("id").join(placed, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
