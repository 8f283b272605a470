"""Hard negatives by a vertical scan of branch-and-bound over dimensions.

Vectors are stored by columns, in blocks: all first places, all second places,
and so on.  An anchor reads the columns in descending order of its own places'
size.  What the columns not yet read can add to a product lies between bounds
that follow from each column's least and largest value, so rows that can no
longer be among the best, or no longer fall into a window of scores, leave the
bitmap of candidates.  Rows left after the last column have exact products.

The first scan finds each anchor's positives, the best rows of its own label;
the second one finds, for each positive, the best rows of other labels whose
products fall into the window below the positive's.  Every block returns a few
rows for each anchor, and the best of all blocks are chosen afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: Rows, and anchors, in a block at most.
BLOCK, ANCHORS = 8192, 1024
#: Blocks of rows that are brought to one task together with a copy of all anchors, at most.
TOGETHER = 64
#: Columns read between two looks at the candidates.
COLUMNS = 8
#: Products of larger places may not fit a 64-bit number.
LARGEST = 1 << 26

PACKED = "keys binary, ids binary, labels binary, codes binary, scores array<array<bigint>>"
FOUND = "key long, anchor_id long, place long, id long, score long"


def _matrix(codes: pa.Array) -> np.ndarray:
    """Vectors as columns of a table, shorter ones filled up with zeros."""
    sizes = codes.value_lengths().to_numpy()
    table = np.zeros((len(codes), int(sizes.max(initial=0))), np.int32)
    table[np.arange(table.shape[1]) < sizes[:, None]] = codes.flatten().to_numpy()
    return table.T


def _blocks(size: int):
    """Pack rows of (key, id, label, codes, scores) into blocks whose codes are stored by columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch[first : first + size]
                fields = [part.column(c).to_numpy() for c in range(3)] + [_matrix(part.column(3))]
                columns = [pa.array([f.tobytes()], pa.binary()) for f in fields]
                scores = pa.array([part.column(4).to_pylist()], pa.list_(pa.list_(pa.int64())))
                yield pa.record_batch([*columns, scores], ["keys", "ids", "labels", "codes", "scores"])

    return run


class Scan:
    """The rows of one block, by columns."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.codes = ids[order], labels[order], codes[:, order].astype(np.int64)
        self.least, self.largest = self.codes.min(axis=1), self.codes.max(axis=1)

    def rest(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor's order of columns, and what all columns from each one on add at least and at most."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[order] * np.stack([self.least[order], self.largest[order]]), axis=0)
        sums = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
        return order, sums[0], sums[1]

    def best(self, anchor: np.ndarray, rows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` rows with the largest products, ties by smaller id, and the products."""
        order, low, high = self.rest(anchor)
        product = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), COLUMNS):
            some = order[k : k + COLUMNS]
            product += anchor[some] @ self.codes[some[:, None], rows]
            after = min(k + COLUMNS, len(order))
            if len(rows) > wanted:
                bound = np.partition(product, -wanted)[-wanted] + low[after]
                alive = product + high[after] >= bound
                rows, product = rows[alive], product[alive]
        return self._first(rows, product, wanted)

    def within(self, anchor: np.ndarray, rows: np.ndarray, windows: np.ndarray, wanted: int
               ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of (least, largest) product, the ``wanted`` best rows in it, and the products."""
        order, low, high = self.rest(anchor)
        product = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), COLUMNS):
            some = order[k : k + COLUMNS]
            product += anchor[some] @ self.codes[some[:, None], rows]
            after = min(k + COLUMNS, len(order))
            alive = (product + high[after] >= windows[:, 0].min()) & (product + low[after] <= windows[:, 1].max())
            rows, product = rows[alive], product[alive]
        out = []
        for least, largest in windows:
            inside = (product >= least) & (product <= largest)
            out.append(self._first(rows[inside], product[inside], wanted))
        return out

    def _first(self, rows: np.ndarray, product: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.lexsort((self.ids[rows], -product))[:wanted]
        return self.ids[rows[first]], product[first]


def _tiles(find):
    """Apply ``find(scan, id, label, vector, scores)`` to each anchor of a block of anchors and a block of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, labels, codes, keys, names, own, anchors = (
                    np.frombuffer(batch.column(c)[k].as_py(), np.int32 if c in (2, 6) else np.int64) for c in range(7))
                codes, anchors = codes.reshape(-1, len(ids)), anchors.reshape(-1, len(names)).astype(np.int64)
                width = max(len(codes), len(anchors))
                codes, anchors = (np.pad(x, ((0, width - len(x)), (0, 0))) for x in (codes, anchors))
                scan, scores = Scan(ids, labels, codes), batch.column(7)[k].as_py()
                rows = [(int(keys[a]), int(names[a]), *found) for a in range(len(names))
                        for found in find(scan, names[a], own[a], anchors[:, a], scores[a])]
                yield pa.record_batch([pa.array([r[c] for r in rows], pa.int64()) for c in range(5)],
                                      ["key", "anchor_id", "place", "id", "score"])

    return run


def _positives(wanted: int):
    def find(scan: Scan, name: int, label: int, anchor: np.ndarray, _) -> Iterator[tuple]:
        rows = np.arange(*np.searchsorted(scan.labels, [label, label + 1]))
        for other, score in zip(*scan.best(anchor, rows[scan.ids[rows] != name], wanted), strict=True):
            yield 0, int(other), int(score)

    return find


def _negatives(wanted: int, percent: int):
    def find(scan: Scan, name: int, label: int, anchor: np.ndarray, scores: list[int]) -> Iterator[tuple]:
        first, last = np.searchsorted(scan.labels, [label, label + 1])
        rows = np.concatenate([np.arange(first), np.arange(last, len(scan.labels))])
        windows = np.array([(-(-percent * s // 100), s) for s in scores], np.int64)
        for place, found in enumerate(scan.within(anchor, rows, windows, wanted)):
            for other, score in zip(*found, strict=True):
                yield place, int(other), int(score)

    return find


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score almost as well.

    A place x of a vector counts as ``floor(scale * x)``, and a row's score is
    the inner product with the anchor; ties go to the smaller id.  Positives are
    the anchor's best rows of its own label, negatives the best rows of other
    labels that score at most as high as the positive and at least ``percent``
    percent of that.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, with a null or non-finite place, or
    with one beyond ``LARGEST / scale``, take no part.  A shorter vector counts
    as filled up with zeros.  Rows that share an id count each for itself, but
    are never one another's positives.  Labels are whole numbers.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard_negatives")
    place = F.col(vector_col).cast("array<double>")
    sound = F.forall(place, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
    rows = usable.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(place, lambda x: F.floor(x * scale).cast("int")).alias("codes"),
        F.lit(None).cast("array<bigint>").alias("scores"), is_anchor.alias("chosen"))
    anchors = write_snapshot(rows.where("chosen").drop("chosen"), f"{folder}/anchors")
    blocks = write_snapshot(
        rows.drop("chosen").mapInArrow(_blocks(BLOCK), PACKED).select("ids", "labels", "codes"), f"{folder}/blocks")
    n_blocks = blocks.count()
    lanes = max(1, min(n_blocks, max(4 * spark.sparkContext.defaultParallelism, n_blocks // TOGETHER)))
    dealt = blocks.withColumn("lane", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(lanes)))

    def scan(chosen: DataFrame, find, name: str) -> DataFrame:
        """What the anchors find in all blocks; each block moves once, and the anchors to every lane of blocks."""
        packed = chosen.mapInArrow(_blocks(ANCHORS), PACKED).select(
            "keys", *(F.col(c).alias(f"own_{c}") for c in ("ids", "labels", "codes")), "scores",
            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
        pairs = dealt.repartition(lanes, "lane").join(packed.repartition(lanes, "lane"), "lane")
        found = pairs.select("ids", "labels", "codes", "keys", "own_ids", "own_labels", "own_codes", "scores")
        return write_snapshot(found.mapInArrow(_tiles(find), FOUND), f"{folder}/{name}")

    def best(found: DataFrame, wanted: int) -> DataFrame:
        by_score = Window.partitionBy("key", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= wanted)

    near = write_snapshot(best(scan(anchors, _positives(positives), "near"), positives), f"{folder}/positives")
    scores = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    far = scan(anchors.drop("scores").join(scores, "key"), _negatives(negatives, percent), "far")
    place_of = near.select("key", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return best(far, negatives).join(place_of, ["key", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
