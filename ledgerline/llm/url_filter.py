"""URL rules by a cascade of Bloom filters.

A Bloom filter of listed keys also lets some other keys through.  All keys that
the corpus can ask for are known, so those false positives are known too: a
second filter encodes them, a third the listed keys that the second lets
through by mistake, and so on until no mistake is left.  A key is listed if the
first filter that misses it is an even one.  The answer is exact for the whole
corpus, and URLs are judged where they are read, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bloom import Bloom
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

BITS_PER_KEY = 8
HASHES = 3
#: Bits of a filter at most: 32 MB.  A longer list makes more levels, not mistakes.
MOST_BITS = 1 << 28


@dataclass
class Cascade:
    """Filters that tell the keys of one table from those of another."""

    levels: list[Bloom]

    @classmethod
    def between(cls, listed: DataFrame, others: DataFrame, seed: int) -> Cascade:
        """``listed`` and ``others`` have a column ``key`` of distinct keys and none in common."""
        levels: list[Bloom] = []
        inside, outside = listed, others
        while n := inside.count():
            bits = min(MOST_BITS, BITS_PER_KEY * n + 64)
            level = Bloom(bits, HASHES, seed + len(levels)).filled(inside, "key")
            levels.append(level)
            inside, outside = _passing(outside, level), inside
        return cls(levels)

    def positions(self, keys: Column) -> list[Column]:
        """For an array of keys, the bits to look at on each level."""
        return [F.flatten(F.transform(keys, level.positions)) for level in self.levels]

    def contains(self, positions: list[np.ndarray], n: int) -> np.ndarray:
        """Whether each of ``n`` keys is listed."""
        found, open_keys = np.zeros(n, bool), np.ones(n, bool)
        for k, (level, at) in enumerate(zip(self.levels, positions, strict=True)):
            open_keys &= level.contains(at.reshape(-1, HASHES))
            found[open_keys] = k % 2 == 0
        return found


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).flatten().to_numpy().reshape(-1, HASHES)
            yield batch.select([0]).filter(pa.array(level.contains(at)))

    return keys.select("key", level.positions(F.col("key")).alias("at")).mapInArrow(run, "key string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"^(?s:.*?)://", ""), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return low, F.substring(rest, F.length(host) + 1, F.length(rest))


def _askable(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit a URL, longest first: host and parent domains, each with the path's beginnings."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    ranked = F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("rank"), k.alias("key")))
    return F.transform(F.array_sort(ranked), lambda r: r["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path, or
    null) and ``verdict``, which is ``default`` where no rule fits, as for a null
    URL or one without ``://``.  Rules with a null are left out; repeated ones
    count once; where one rule has both verdicts, it blocks.  Other columns are
    ignored.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "url_rules")
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    listed = write_snapshot(
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("length"))
        .agg(F.max(F.col("verdict") == "block").alias("block")),
        f"{folder}/listed",
    )
    lengths = sorted(r["length"] for r in listed.select("length").distinct().collect())
    if not lengths:
        return _named(parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}), id_col)
    keys = _askable(F.col("host"), F.col("path"), lengths)
    # Many URLs ask for the same few keys, so they are made distinct before the anti join.
    universe = parts.select(F.explode(keys).alias("key")).distinct()
    unlisted = write_snapshot(universe.join(listed, "key", "left_anti"), f"{folder}/unlisted")
    rule = Cascade.between(listed.select("key").distinct(), unlisted, seed=100)
    blocked = Cascade.between(listed.where("block").select("key").distinct(),
                              listed.where("not block").select("key").distinct(), seed=200)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(3)
            n = np.diff(asked.offsets.to_numpy())
            texts = asked.flatten()
            bits = [c.flatten().to_numpy() for c in batch.columns[4:]]
            is_rule = rule.contains(bits[: len(rule.levels)], len(texts))
            is_block = blocked.contains(bits[len(rule.levels) :], len(texts))
            at = np.flatnonzero(is_rule)
            owner, first = np.unique(np.repeat(np.arange(len(n)), n)[at], return_index=True)
            place = np.full(len(n), -1)
            place[owner] = at[first]
            fits = pa.array(place, pa.int64(), mask=place < 0)
            verdict = np.where(place < 0, default, np.where(is_block[place], "block", "allow")) if len(texts) else [default] * len(n)
            yield pa.record_batch([*batch.columns[:3], texts.take(fits), pa.array(verdict, pa.string())],
                                  ["id", "host", "path", "rule", "verdict"])

    asked = parts.withColumn("keys", keys)
    bits = [c.alias(f"bits{k}") for k, c in enumerate(rule.positions(F.col("keys")) + blocked.positions(F.col("keys")))]
    kind = pages.schema[id_col].dataType.simpleString()
    judged = asked.select("id", "host", "path", "keys", *bits).mapInArrow(
        run, f"id {kind}, host string, path string, rule string, verdict string"
    )
    return _named(judged, id_col)


def _named(judged: DataFrame, id_col: str) -> DataFrame:
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
