"""Near-duplicate documents by SuperMinHash signatures, verified on full shingle sets.

A document's set holds its distinct runs of five lower-cased words.  In a
SuperMinHash signature every shingle walks through the slots in its own random
order and brings rank ``step + fraction``; a slot keeps the lowest rank.  Slots
that an earlier step filled can't change any more, so the walk stops as soon as
all slots are filled: after two or three steps for an ordinary document.

Signatures are cut into bands, and documents that agree on a band are
candidates.  Every link is confirmed on the full sets.  A document in a band's
group is first compared with the group's smallest member only, which joins the
copies of one text with one comparison each.  Members that are still apart are
then compared with their whole group, in blocks: a block pair is one matrix
product inside a task and gives at most one link per member, so no pairs pile
up, however large the group, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.bloom import Bloom, rows_of
from ledgerline.llm.links import spanning_links
from ledgerline.operators.components import connected_components
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

SHINGLE = 5
SLOTS = 128
#: 32 bands of 4 slots miss a pair of similarity 0.75 once in 190,000 times.
BANDS = 32
#: Shingles in a block of a large group, on average.
BLOCK = 100_000
#: Bits of the filter that picks candidates' texts for the comparison.
FILTER_BITS = 1 << 25

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text: one for a text of fewer words, none for one without words."""
    data, offsets = W.text_bytes(column)
    for i, j in W.slices(offsets):
        words, bounds = W.hash_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower=True)
        grams = W.window_hashes(words, width)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                yield np.array([W.sequence_hash(words[a:b])], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row per set; the row of an empty set has no meaning."""
    found = np.full(len(sets) * slots, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
    for step in range(slots):
        if not len(items):
            break
        draw = W.mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (((draw >> np.uint64(48)) * np.uint64(slots - step)) >> np.uint64(16)).astype(np.int64)
        row = np.arange(len(items))
        slot = order[row, pick]
        order[row, pick] = order[:, step]
        at = owner * slots + slot
        free = found[at] == _EMPTY
        np.minimum.at(found, at[free], draw[free] & np.uint64(2**48 - 1))
        open_sets = (found.reshape(-1, slots) == _EMPTY).any(axis=1)
        alive = open_sets[owner]
        if not alive.all():
            items, owner, order = items[alive], owner[alive], order[alive]
    return found.reshape(-1, slots)


def band_keys(found: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of each signature."""
    rows = found.shape[1] // bands
    grouped = found[:, : bands * rows].reshape(-1, bands, rows)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(rows):
        total = W.mix(total + grouped[:, :, k])
    return total


def slot_marks(found: np.ndarray) -> np.ndarray:
    """The last four bits of every slot, 16 slots to a value."""
    nibbles = (found & np.uint64(15)).reshape(len(found), -1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
    return np.bitwise_or.reduce(nibbles, axis=2)


def may_link(x: str, y: str, part: int, whole: int, slots: int = SLOTS) -> Column:
    """Whether sets of sizes ``x.n`` and ``y.n`` with these marks can be similar enough.

    Slots agree with the probability of the similarity.  A pair at the limit
    falls 5.3 standard deviations below it, and is lost, once in 17 million times.
    """
    agree = (1 + 15 * part / whole) / 16
    least = int(slots * agree - 5.3 * (slots * agree * (1 - agree)) ** 0.5)
    unequal = []
    for k in range(slots // 16):
        z = F.col(f"{x}.marks")[k].bitwiseXOR(F.col(f"{y}.marks")[k])
        z = z.bitwiseOR(F.shiftrightunsigned(z, 1))
        z = z.bitwiseOR(F.shiftrightunsigned(z, 2))
        unequal.append(F.bit_count(z.bitwiseAND(F.lit(0x1111111111111111))))
    size = f"{whole} * least({x}.n, {y}.n) >= {part} * greatest({x}.n, {y}.n)"
    return F.expr(size) & (sum(unequal[1:], unequal[0]) <= F.lit(slots - least))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        done, held, size = 0, [], 0
        for one in shingle_sets(batch.column(1)):
            held.append(one)
            size += len(one)
            if size > 100_000:
                yield _sketch_rows(ids[done : done + len(held)], held)
                done, held, size = done + len(held), [], 0
        if held:
            yield _sketch_rows(ids[done:], held)
        W.give_back()


def _sketch_rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    found = signatures(sets)
    keys = W.as_long(band_keys(found))
    sums = [np.array([W.mix(s ^ np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64) for k in (1, 2)]
    bands, marks = (
        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1], x.ravel())
        for x in (keys, W.as_long(slot_marks(found)))
    )
    return pa.record_batch(
        [ids, np.array([len(s) for s in sets], np.int64), W.as_long(sums[0]), W.as_long(sums[1]), bands, marks],
        ["id", "n", "s1", "s2", "bands", "marks"],
    )


def _confirmed(part: int, whole: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(whole * both >= part * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
            W.give_back()

    return run


def linked(left: list[np.ndarray], right: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """Which sets of one block are similar enough to which of another, as a matrix."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    both = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(shared), 4096):
        some = shared[k : k + 4096]
        both += _present(left, some) @ _present(right, some).T
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :]
    return whole * both.astype(np.int64) >= part * (sizes - both.astype(np.int64))


def _present(sets: list[np.ndarray], among: np.ndarray) -> np.ndarray:
    items = np.concatenate(sets)
    at = np.minimum(np.searchsorted(among, items), len(among) - 1)
    hit = among[at] == items
    out = np.zeros((len(sets), len(among)), np.float32)
    out[np.repeat(np.arange(len(sets)), [len(x) for x in sets])[hit], at[hit]] = 1
    return out


def _block_links(part: int, whole: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for x, y in zip(batch.column(0), batch.column(1), strict=True):
                ids, sets = [], []
                for block in (x.values, y.values):
                    ids.append(block.field("id").to_numpy())
                    sets.append([np.frombuffer(v.as_buffer(), np.uint64) for v in block.field("grams")])
                link = linked(*sets, part, whole) & (ids[0][:, None] != ids[1][None, :])
                pairs += [(int(ids[0][i]), int(ids[1][j])) for i, j in spanning_links(link)]
            yield pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part: int = 75, whole: int = 100) -> DataFrame:
    """Group documents linked by ``whole * |A and B| >= part * |A or B|`` over their shingle sets.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (it is that smallest id).  A null or wordless text
    has no shingles and links with nothing.  Rows that share an id share their
    component; a row without an id is kept, with no component.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = write_snapshot(
        slim.mapInArrow(_sketches, "id long, n long, s1 long, s2 long, bands array<long>, marks array<long>"), f"{folder}/sketches"
    )
    # Texts with the same set are one class from here on.
    classes = sketch.where("n > 0 and id is not null").groupBy("s1", "s2").agg(F.min("id").alias("class"))
    classes = write_snapshot(classes, f"{folder}/classes")
    single = sketch.join(classes, ["s1", "s2"]).where("id = class")
    keys = single.select(F.explode("bands").alias("key"), F.struct("id", "n", "marks").alias("one"))
    groups = (
        keys.groupBy("key").agg(F.min("one.id").alias("lead_id"), F.max("one.id").alias("last"))
        .where("lead_id < last").select("key", "lead_id")
    )
    members = write_snapshot(keys.join(groups, "key"), f"{folder}/members")

    wanted = Bloom(FILTER_BITS, 2, seed=10).filled(members.select("one.id"), "id")
    sets = write_snapshot(_sets_of(slim, wanted), f"{folder}/sets")
    leads = members.where("one.id = lead_id").select("key", F.col("one").alias("lead")).dropDuplicates(["key"])
    pairs = (
        members.where("one.id != lead_id").join(leads, "key").where(may_link("one", "lead", part, whole))
        .select(F.col("lead.id").alias("a"), F.col("one.id").alias("b")).distinct()
    )
    one, two = (sets.select(F.col("id").alias(x), F.col("grams").alias(f"{x}_grams")) for x in "ab")
    checked = pairs.join(two, "b").join(one, "a").select("a", "b", "a_grams", "b_grams")
    links = write_snapshot(checked.mapInArrow(_confirmed(part, whole), "a long, b long"), f"{folder}/links")
    joined = connected_components(links)
    more = write_snapshot(
        _unconnected_blocks(members, joined, sets).mapInArrow(_block_links(part, whole), "a long, b long"),
        f"{folder}/more_links",
    )
    if not more.isEmpty():
        joined = connected_components(links.union(more))
    return (
        sketch.join(classes, ["s1", "s2"], "left")
        .join(joined.withColumnRenamed("node", "class"), "class", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.coalesce("component", "class")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def _sets_of(slim: DataFrame, wanted: Bloom) -> DataFrame:
    """The shingle sets of the documents that the filter holds; those of all others never leave their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.select([0, 1]).filter(pa.array(wanted.contains(rows_of(batch.column(2), wanted.hashes))))
            grams = pa.array([x.tobytes() for x in shingle_sets(some.column(1))], pa.binary())
            yield pa.record_batch([some.column(0), grams], ["id", "grams"])
            W.give_back()

    return (
        slim.where("id is not null").withColumn("at", wanted.positions(F.col("id")))
        .mapInArrow(run, "id long, grams binary").dropDuplicates(["id"])
    )


def _unconnected_blocks(members: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of blocks of one band's group: members that have not joined its first member, and all members."""
    named = joined.withColumnRenamed("component", "of")
    placed = (
        members.select("key", "lead_id", F.col("one.id").alias("id"), F.col("one.n").alias("n"))
        .join(named.withColumnRenamed("node", "id"), "id", "left")
        .join(named.select(F.col("node").alias("lead_id"), F.col("of").alias("lead_of")), "lead_id", "left")
        .withColumn("apart", F.coalesce("of", "id") != F.coalesce("lead_of", "lead_id"))
    )
    # Two members need no more than the comparison they have had.
    open_groups = (
        placed.groupBy("key").agg(F.sum("n").alias("size"), F.max("apart").alias("open"), F.count("id").alias("count"))
        .where("open and count > 2").select("key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    blocks = (
        placed.join(open_groups, "key").join(sets, "id")
        .groupBy("key", "apart", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("id", "grams")).alias("sets"))
    )
    first = blocks.where("apart").select("key", F.col("block").alias("first"), F.col("sets").alias("x"))
    return first.join(blocks, "key").where("not apart or first <= block").select("x", F.col("sets").alias("y"))
