"""Language, HTML, URL, packing, personal-data and scoring operators on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lm_scoring
from ledgerline.llm.byte_pairs import read_vocabulary
from ledgerline.llm.html_text import extract_main_text, main_text
from ledgerline.llm.language_id import hash_fold, identify_language, language_prototypes
from ledgerline.llm.lm_scoring import Trie, score_documents
from ledgerline.llm.packing import Encoder, fill_sequences, pack_documents
from ledgerline.llm.pii import find_personal_data, redact, spans_text
from ledgerline.llm.url_filter import judge_urls


def test_language_accuracy_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = hash_fold("doc_id", 4) == 2
    found = identify_language(docs.where(held_out), language_prototypes(docs.where(~held_out)))
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",)], "text string").withColumn("score", F.lit("clash"))
    assert {(r.lang_pred, r.score) for r in identify_language(odd, {}).collect()} == {("und", 0.0)}


def test_html():
    page = ('<header>Top</header><div class="cookie-notice">Notice</div><main><h1>Fish &amp; chips</h1><p>one <b>tw</b>o<br>'
            'three<p>four<ul><li>a<li>b</ul><div id="comments"><div>No</div></div><script>"</main>"</script></main><footer>End')
    assert main_text(page) == "Fish & chips one two three four a b"
    assert main_text("<p>unclosed <i>text") == "unclosed text" and main_text("") == ""


def test_html_keeps_all_parts_of_the_article():
    assert main_text('<main><p>Lead<article>One</article><article class="comment">No</article><article>Two, longer</article></main>') == (
        "Lead One Two, longer")
    for label in ('class="content has-sidebar"', 'id="page-with-footer"', 'class="menu-open"'):
        assert main_text(f"<div {label}><article>Text</article></div><div class='sidebar'>No</div>") == "Text"
    assert main_text('<div class="social"><p>Most of the text is here</div><div class="share">No</div>') == "Most of the text is here"
    assert main_text('<article>Text</article><div id="comments"><p>A much longer remark</div>') == "Text"


def test_wrapper_drops_constant_texts(spark):
    body = "<div><p>Read our daily letter</p><p>Story {0} begins here, told at some length.</p><p>It ends with {0}.</p></div>"
    rows = [(k, "http://a.org/x", body.format(f"number {k}"), "clash") for k in range(8)] + [(8, None, None, ""), (9, "x", "", "")]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert found[3] == "Story number 3 begins here, told at some length. It ends with number 3."
    assert found[8] == found[9] == "" and len(found) == 10


def test_wrapper_of_a_host_with_a_stub_page(spark):
    body = "<div><p>Read our daily letter</p><p>Story {0} begins here, told at some length.</p></div>"
    rows = [(k, "http://a.org/x", body.format(f"number {k}")) for k in range(8)] + [(8, "http://a.org/y", "Moved")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 begins here, told at some length." and found[8] == "Moved"


def test_urls(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.net", "/x", "block"),
                                   ("b.net", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://A.net/en/1?q": ("a.net/en/", "allow"), "http://w.a.net/e": ("net/", "block"), "http://xa.net/en/": ("net/", "block"),
             "http://b.net/xy#t": ("b.net/x", "block"), "http://b.net": (None, "allow"), "http://net.org/": (None, "allow"),
             "no host": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http:///": (None, "allow")}
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(cases)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(cases))] == list(cases.values())
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_packing_keeps_every_token(spark, sf001):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, "  a  b\n c <|endoftext|> d"), (-4, " x"), (-5, "y "), (-6, "a  b")], docs.schema)).cache()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: np.array([*coder.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    pieces = pack_documents(docs).toPandas()
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
    assert pieces["length"].sum() == sum(map(len, ids.values()))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["length"].cumsum() - own["length"] == own["offset"]).all() and own["length"].sum() <= 1024


def test_long_white_space_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own, other = Encoder(read_vocabulary(folder)), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 1_000_000, "a b " + "\n" * 1_000_000 + " x<|endoftext|> " + " " * 30_000 + "y", "\t" * 19_999):
        assert np.frombuffer(own(text), np.uint32).tolist() == other.encode(text, add_special_tokens=False).ids


def test_long_documents_respect_the_loss_limit(spark):
    docs = spark.createDataFrame([(1, "a b " * 20, "c d " * 300), (2, "a b " * 200, "c d")], "doc_id long, prompt string, text string")
    pieces = pack_documents(docs, prompt_col="prompt", length=128, loss=64).toPandas()
    asked = {1: 41, 2: 401}  # a space at the end is a token of its own
    free = [max(0, min(p.start + p.length, asked[p.doc_id]) - p.start) for p in pieces.itertuples()]
    bearing = (pieces["length"] - free).groupby(pieces["sequence_id"]).sum()
    assert bearing.max() <= 64 and pieces.groupby("sequence_id")["length"].sum().max() <= 128
    assert pieces["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first().sum()


def test_sequences_respect_all_limits():
    rng = np.random.default_rng(6)
    sizes = [(int(n), int(rng.integers(0, n + 1))) for n in rng.integers(1, 100, 300)]
    covered = Counter()
    for sequence in fill_sequences(sizes, 128, 4, 64):
        assert len(sequence) <= 4 and sum(n for _, _, n in sequence) <= 128
        assert sum(max(0, s + n - max(s, sizes[p][1])) for p, s, n in sequence) <= 64
        covered.update((p, s + k) for p, s, n in sequence for k in range(n))
    assert set(covered.values()) == {1} and len(covered) == sum(n for n, _ in sizes)


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    cases = {
        "é a@b.example.com_d@e.f x@y": "email:2:17,email:17:23",
        "1.2.3.4.5.6.7.8 999.1.1.1 00255.0.0.1": "ip:0:7,ip:8:15,ip:26:37",
        "+1 (269) 555-3296 4524132264652876": "phone:0:17,card:18:34",
        "iban DE89 3704 0044 0532 0130 00": "iban:5:32",
        "ssn 123-45-6789": "national_id:4:15",
        "no 123-45-6789": "", "5 " * 20_000: "", "a" * 100_000 + "@x.y": f"email:0:{100_004}", None: "", "": "",
    }
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(cases)], "doc_id long, text string, spans string")
    found = find_personal_data(rows).select("doc_id", spans_text(F.col("spans")).alias("s"), redact(F.col("text"), F.col("spans")).alias("t"))
    got = {r.doc_id: r for r in found.collect()}
    assert [got[k].s for k in range(len(cases))] == list(cases.values())
    assert got[2].t == "[PHONE] [CARD]" and got[5].t == "no 123-45-6789" and got[8].t is None


def test_one_telling_word_counts_for_a_list(spark):
    # All numbers are made up for the test.
    phones = [f"415-555-010{k}" for k in range(6)]
    cases = {
        f"call {phones[0]} or {phones[1]}": "call [PHONE] or [PHONE]",
        "SSN 123-45-6789, 987-65-4321": "SSN [NATIONAL_ID], [NATIONAL_ID]",
        "SSN 123-45-6789, 987-65-4321 and 123-45-6780": "SSN [NATIONAL_ID], [NATIONAL_ID] and [NATIONAL_ID]",
        "SSN 123-45-6789, part 987-65-4321": "SSN [NATIONAL_ID], part [NATIONAL_ID]",
        "call " + ", ".join(phones): "call " + ", ".join(["[PHONE]"] * 6),
        f"call {phones[0]}. The parts in this box are numbered {phones[1]}": f"call [PHONE]. The parts in this box are numbered {phones[1]}",
    }
    rows = find_personal_data(spark.createDataFrame([(t,) for t in cases], "text string"))
    assert {r.text: r.clean for r in rows.select("text", redact(F.col("text"), F.col("spans")).alias("clean")).collect()} == cases


def test_scores(spark):
    texts = ["The cat sat", "the cat ran off", "a dog", None, "", "zebra cat", "The cat sat"]
    rows = spark.createDataFrame([(k, t, k < 3) for k, t in enumerate(texts)], "doc_id long, text string, row boolean")
    found = {r.doc_id: r for r in score_documents(rows, F.col("row")).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t in tokens[:3] for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for k, own in enumerate(tokens):
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
    assert found[0].score == found[6].score > found[5].score


def test_scores_do_not_depend_on_what_tasks_hold(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(60)
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "Ωß 漢字 zzqx"), (None, "the")], docs.schema)).cache()
    training = F.col("doc_id") % 3 != 0
    expected = {r.doc_id: r.score for r in score_documents(docs, training).collect()}
    monkeypatch.setattr(lm_scoring, "MOST_ENTRIES", 500)
    found = {r.doc_id: r.score for r in score_documents(docs, training).collect()}
    assert found == pytest.approx(expected) and len(found) == docs.count()


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(7)
    trie = Trie(rng.integers(0, 6, (500, 5)).astype(np.uint64) @ (np.uint64(256) ** np.arange(5, dtype=np.uint64)), np.ones(500))
    for context in (0x01020304, 0, 0x61626364):
        assert (10 ** trie.score(np.uint64(context << 8) + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1)
