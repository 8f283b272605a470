"""Deduplication operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import words as W
from ledgerline.llm.decontamination import benchmark_passages, closest_passage
from ledgerline.llm.embedding_dedup import close_pairs, near_duplicate_vectors
from ledgerline.llm.minhash_dedup import near_duplicates, shingle_sets, signatures
from ledgerline.llm.substring_dedup import _whole, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Random words; some texts share passages, some are copies with a few words changed."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    base = [rng.choices(words, k=rng.choice((8, 40, 200))) for _ in range(40)]
    passage = rng.choices(words, k=33)
    texts: list[str | None] = [" ".join(b) for b in base]
    for b in base[:20]:
        changed = list(b)
        for _ in range(len(b) // 40):
            changed[rng.randrange(len(b))] = "Changed"
        texts.append("  ".join(changed))
        texts.append(" ".join(b[: len(b) // 2] + passage + b[len(b) // 2 :]).title())
    return texts + [texts[0], texts[0], None, "", " \t\n", "one", "One", "two", "é ü", "a " * 500, "a " * 500, "x" * 300_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k * 3 + 1, t, "clash", k) for k, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, id string, key long").repartition(3)


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_near_duplicates(texts):
    sets = {}
    for row in texts.collect():
        words = WORD.findall((row.text or "").translate(LOWER))
        sets[row.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicates(texts).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }


def test_signatures_estimate_similarity():
    items = np.random.default_rng(2).integers(1, 2**63, 400, dtype=np.uint64)
    found = signatures([np.sort(items[:300]), np.sort(items[100:]), items[:3]], 128)
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.2 and len(np.unique(found[2])) <= 128


def test_words_are_cut_like_the_pattern():
    texts = made_up_texts() + ["long " * 600_000]
    data, offsets = W.text_bytes(pa.array(texts))
    for i, j in W.slices(offsets):
        _, bounds = W.hash_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        assert np.diff(bounds).tolist() == [len(WORD.findall(t or "")) for t in texts[i:j]]
    assert len(list(shingle_sets(pa.array([None, "", "a"])))) == 3


def test_repeated_passages(texts):
    seen, expected = set(), {}
    for row in sorted(texts.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered[k : k + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, c in zip(words, covered, strict=True) if not c]
        expected[row.doc_id] = (" ".join(kept), len(words), sum(covered))
    found = remove_repeated_passages(texts).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert sum(e[2] for e in expected.values()) > 500


def test_benchmark_passages(spark):
    item = "the quick brown fox jumps over the lazy dog and runs far away from here"
    near = item.replace("lazy", "sleepy").replace("far ", "")
    rows = [(1, f"Intro. {item.upper()} end"), (2, f"x {near} y"), (3, "the quick brown fox jumps, then stops"),
            (4, None), (5, ""), (6, item.replace(" ", "\n")), (None, item)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item long")
    bench = spark.createDataFrame([(8, item), (9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(docs, bench).collect()}
    assert found == {(1, 8, 0), (2, 8, 2), (6, 8, 0), (None, 8, 0)}
    assert benchmark_passages(docs, bench.limit(0)).isEmpty()


def test_item_without_its_first_word_opens_a_document(spark):
    item = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, item.removeprefix("w0 ") + " and more"), (2, item.removeprefix("w0 w1 w2 "))], "doc_id long, text string")
    bench = spark.createDataFrame([(8, item)], "item_id long, text string")
    assert {(r.doc_id, r.edits) for r in benchmark_passages(docs, bench).collect()} == {(1, 1), (2, 3)}


def test_short_items_are_found_unchanged(spark):
    docs = spark.createDataFrame([(1, "Q: What is the capital of France? Paris"), (2, "what is the capital of Spain?"),
                                  (3, "who wrote it first")], "doc_id long, text string")
    bench = spark.createDataFrame([(8, "What is the capital of France?"), (9, "Who wrote it first"), (10, "wrote it first")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(docs, bench).collect()} == {(1, 8, 0), (3, 9, 0)}


def test_closest_passage_against_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 20))
        row = list(range(len(item) + 1))
        best = row[-1]
        for word in text:
            new = [0]
            for k, own in enumerate(item, 1):
                new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (own != word)))
            row, best = new, min(best, new[-1])
        assert closest_passage(item, text)[0] == best


def test_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    vectors = np.vstack([base, base[:6] + rng.normal(size=(6, 16)) * 0.13, base[:3]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [1.0] * 15 + [None], 1),
           (104, vectors[0].tolist(), None), (105, [], 0), (106, vectors[0].tolist()[:8], 0), (107, [float("inf")] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    exact = vectors.astype(float)
    cosine = exact @ exact.T / np.outer(*[np.linalg.norm(exact, axis=1)] * 2)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if a % 2 == b % 2 and cosine[a, b] >= 0.98]
    expected = components([r[0] for r in rows + odd], links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (sum(i in link for link in links), c, c == i) for i, c in expected.items()}
    assert (close_pairs(exact, exact, 0.98) == (cosine >= 0.98)).all() and links


def test_words_are_split_about_a_megabyte_of_text_at_a_time():
    texts = ["word " * 100_000] * 6
    parts = list(_whole(iter([pa.record_batch([pa.array(range(6)), pa.array(texts)], ["id", "text"])])))
    assert len(parts) >= 3 and [i for p in parts for i in p.column(0).to_pylist()] == list(range(6))
    assert all(n == 100_000 for p in parts for n in p.column(2).to_pylist())
