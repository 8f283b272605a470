"""Byte pairs, spelling variants and hard negatives against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, spelling
from ledgerline.llm.hard_negatives import hard_negatives

TEXTS = [None, "", " ", "It's  here,\n\n\tisn't it? 12345 <|endoftext|>", "é漢🙂 " * 40, " " * 300_000 + "\n" * 300_000, "ab" * 60_000]


def library():
    lines = map(bytes.split, byte_pairs.read_vocabulary().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library_and_decode(spark):
    rnd = random.Random(3)
    texts = TEXTS + ["".join(rnd.choice("abst '\n.1é漢\t") for _ in range(rnd.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(k % 300, t, "kept") for k, t in enumerate(texts)], "id long, text string, decoded string")
    encoded = byte_pairs.encode(docs)
    assert encoded.columns == ["id", "decoded", "ids"]
    rows = byte_pairs.decode(encoded).collect()
    coder = library()
    assert Counter((r.id, tuple(r.ids)) for r in rows) == Counter(
        (k % 300, tuple(coder.encode_ordinary(t or ""))) for k, t in enumerate(texts))
    assert Counter(bytes(r.decoded) for r in rows) == Counter((t or "").encode() for t in texts)


def test_odd_ids_have_no_bytes(spark):
    rows = spark.createDataFrame([([64, None, -5, 10**6, 65],), (None,), ([],)], "ids array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode(rows).collect()] == [b"ab", b"", b""]


def brute_variants(texts, least, times):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    out = {}
    for w, n in counts.items():
        close = [v for v in counts if v != w and near(v, w)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= times * n else None
        out[w] = (form, n, len(close), counts.get(form))

    def root(w):
        return root(out[w][0]) if out[w][0] else w

    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


def test_spelling_variants_equal_brute_force(spark):
    rnd = random.Random(5)
    long = "x" * 30 + "abcdefghijklmno"
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randint(5, 8))) for _ in range(250)]
    words += [long, long[:-1], long[1:], "y" + long[1:], long[:20] + "q" + long[20:], "z" * 39, "z" * 40, "z" * 41, "Tomorrow", "tomorow"]
    texts = [None, "", "× ÷ 12"] + [" ".join([w] * int(2 ** rnd.uniform(0, 7))) for w in words]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    rows = spelling.spelling_variants(docs, least=2, times=3).collect()
    want = brute_variants(texts, 2, 3)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert len(rows) == len(want) and any(len(w) >= 40 and x[3] for w, x in want.items())


def brute_negatives(rows):
    sound = [(i, c, [math.floor(256 * x) for x in v]) for i, v, c in rows
             if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in sound)
    codes = np.array([v + [0] * (width - len(v)) for *_, v in sound])
    out = []
    for at, (name, label, _) in enumerate(sound):
        if name % 4:
            continue
        scores = codes @ codes[at]
        ranked = sorted(range(len(sound)), key=lambda k: (-scores[k], sound[k][0]))
        for p in [k for k in ranked if sound[k][1] == label and k != at][:5]:
            fits = [k for k in ranked if sound[k][1] != label and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            out += [(name, sound[p][0], n, sound[k][0], scores[p], scores[k]) for n, k in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [16, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr("ledgerline.llm.hard_negatives.BLOCK", size)
    rnd = random.Random(size)
    rows = [(k, [rnd.choice([-0.5, 0.25, 0.5, rnd.random()]) for _ in range(20)], k % 3) for k in range(150)]
    rows += [(200, None, 1), (204, [float("nan")] * 20, 1), (208, [None] * 20, 1), (212, [0.5] * 20, None), (216, [0.5] * 7, 2),
             (220, [0.0] * 20, 1), (224, [], 0), (None, [0.5] * 20, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = hard_negatives(table.repartition(4), F.col("vec_id") % 4 == 0).collect()
    assert sorted(map(tuple, got)) == brute_negatives(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs)).collect() == []
    assert spelling.spelling_variants(docs).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect() == []
