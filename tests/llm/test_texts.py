"""Text operators against plain Python over small odd tables."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from mercato.llm import html_text, token_files
from mercato.llm.byte_bpe import PATTERN, decode_documents, encode_documents
from mercato.llm.dom import Page
from mercato.llm.language_model import WordCode, score_texts
from mercato.llm.lines import drop_shared_lines
from mercato.llm.phrases import covered_words, find_phrases
from mercato.llm.quality import quality_selection
from mercato.llm.shards import byte_shards
from mercato.llm.simhash import ball_keys, fingerprint, simhash_groups
from mercato.llm.token_files import token_index, write_tokens
from tests.llm.conftest import ODD_TEXTS, PLAIN

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def test_shards_are_contiguous_and_even(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = byte_shards(docs, 8).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 66
    for k in range(8):
        assert [r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows)))


def test_shards_of_odd_and_empty_tables(docs):
    rows = {r.doc_id: r for r in byte_shards(docs, 3).collect()}
    assert rows[4].size == 16 and rows[4].text_crc32 == 0
    assert all(rows[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(ODD_TEXTS))
    assert byte_shards(docs.limit(0), 3).count() == 0


def test_shared_lines_stay_in_the_first_document(docs):
    rows = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert rows[9].text == "Shared footer line\nfirst body" and rows[9].n_dropped == 0
    assert rows[10].text == "second body\n" and (rows[10].n_lines, rows[10].n_dropped) == (3, 1)
    assert rows[12].text == "" and rows[12].n_dropped == 2
    assert rows[4].text == "" and rows[4].n_lines == 1 and rows[0].row == "own"
    assert drop_shared_lines(docs.limit(0)).count() == 0


def brute_fingerprint(text, k):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    prints = [brute_fingerprint(t, 4) for t in ODD_TEXTS]
    assert [fingerprint(t, 4) for t in ODD_TEXTS] == prints
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r.doc_id: r.component_id for r in simhash_groups(docs).collect()} == dict(enumerate(group))
    assert simhash_groups(docs.limit(0)).count() == 0


def test_ball_keys_meet_at_every_distance():
    rng = np.random.default_rng(3)
    for bits in (1, 2, 3, 4):
        keys = ball_keys(bits)
        for _ in range(60):
            x = int(rng.integers(1 << 63))
            y = x ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
            assert {(x & m) ^ f for m, f in keys} & {(y & m) ^ f for m, f in keys}


def test_phrases_are_found_word_for_word(spark, docs):
    items = spark.createDataFrame([(1, PLAIN), (2, "One"), (3, None), (4, "no such words"), (5, PLAIN)], "item_id int, text string")
    found = {r.doc_id: r for r in find_phrases(docs, items).withColumn("hit", covered_words(F.col("phrases"))).collect()}
    n = len(PLAIN.split())
    assert found[0].hit == found[1].hit == found[2].hit == n and found[12].hit == n
    # One changed word leaves the phrases before and after it that are long enough.
    at = PLAIN.split().index("seven")
    assert found[3].hit == sum(k for k in (at, n - at - 1) if k >= 10) and len(found[3].near_phrases) > 0
    assert found[7].hit == 1 and found[4].hit == found[5].hit == 0 and found[4].n_words == 0
    assert {i for p in found[0].phrases for i in p["items"]} == {1, 5}
    assert find_phrases(docs, items.limit(0)).filter(F.size("phrases") > 0).count() == 0


def test_byte_bpe_equals_the_public_library_and_decodes(docs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    coded = {r.doc_id: r for r in decode_documents(encode_documents(docs, RANKS), RANKS).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert np.frombuffer(coded[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(coded[i].decoded) == (text or "").encode()


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    write_tokens(docs, str(tmp_path / "tokens"), file)
    library, start = Tokenizer.from_file(file), 0
    for r in token_index(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_are_looked_up_without_the_marks_around_them():
    texts = ["word, word; 12% word", None, "", "l\u00e0 l\u00e0. don't\n\n end\u2003 \u00d7 x"]
    chunks, starts = token_files.split_chunks(pa.array(texts).fill_null("").slice(0))
    assert chunks.to_pylist() == ["word", ",", " word", ";", " 12", "%", " word",
                                  "l\u00e0", " l\u00e0", ".", " don", "'t", "\n\n end\u2003 \u00d7", " x"]
    assert starts.tolist() == [0, 7, 7, 7, 14]
    assert token_files.split_chunks(pa.array(["ab c", "d e"]).slice(1))[0].to_pylist() == ["d", " e"]


def test_token_ids_equal_the_library_for_mixed_scripts_and_when_words_are_forgotten(monkeypatch):
    # Texts are strung together at random for the test.
    parts = [*"abZ  \n\n\t\r'.,*-57", *"\u00e9\u00d7\u00df\u024f\u0250\u0301\xa0\x85\u3000\u2003\u2028\u1680\u200b\u6f22\u0436\u00b2\u0663\u201d\x00\x1c\U0001f600",
             "'s", "'re", "<|endoftext|>", " the", "ing", "\r\n"]
    draw, file = random.Random(5), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "REMEMBERED", 20_000)
    monkeypatch.setattr(token_files, "WORDS", 100)
    encode, library = token_files.encoder.__wrapped__(file), Tokenizer.from_file(file)
    library.encode_special_tokens = True
    for _ in range(6):
        texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(2000)]
        assert encode(pa.array(texts)).to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_scores_follow_the_training_texts(docs):
    rows = {r.doc_id: r for r in score_texts(docs, training=F.col("doc_id") != 1).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[4].n_tokens == 1
    assert rows[1].n_tokens == rows[1].n_known == len(PLAIN.split()) + 1
    assert rows[1].score > rows[1].base_score  # other texts hold its line
    assert all(r.score < 0 for r in rows.values())


def test_quality_selection_parts_labelled_kinds(spark):
    # Clean text and symbol noise, made up for the test.
    rows = [(i, " ".join(PLAIN.split()[i % 7:]) if i % 4 else "%% $$ ## " * 20, int(i % 4 > 0), 0) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_selection(table, table.filter("doc_id < 120")).collect()}
    assert np.mean([kept[i] == (i % 4 > 0) for i in range(200)]) > 0.97
    assert quality_selection(table, table.limit(0)).filter("not kept").count() == 0


def test_quality_selection_drops_well_written_toxic_text(spark):
    # One insult in clean text and symbol noise, made up for the test.
    texts = [PLAIN + " you idiots", PLAIN, PLAIN + " again", "%% $$ ## " * 20]
    rows = [(i, texts[i % 4], int(i % 4 < 3), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_selection(table, table.filter("doc_id < 300")).collect()}
    assert all(kept[i] == (i % 4 in (1, 2)) for i in range(400))


def test_main_text_of_unseen_layouts(spark):
    trees = html_text.fit_trees(spark, pages=300)
    pages = spark.createDataFrame([
        (1, "<body><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>One  <b>two<br>three<p>Four</article><footer>End</footer>"),
        (2, None), (3, ""), (4, "<body><div class=menu><ul><li><a>x</a></ul></div><main><p>Body text, long enough to read.</p></main><scr")],
        "page_id int, html string")
    texts = {r.page_id: r.text for r in html_text.main_text(pages, trees).collect()}
    assert texts == {1: "Title & more\nOne two three\nFour", 2: "", 3: "", 4: "Body text, long enough to read."}
    assert len(Page("<p>" * 3000).elements) > 3000


def test_text_beside_the_article_goes_and_its_own_bare_text_stays(spark):
    article = "<p>The river rose again last night, and the town woke to water in its streets.</p><p>Nobody was hurt, the mayor said.</p>"
    plain = "The river rose again last night, and the town woke to water in its streets.\nNobody was hurt, the mayor said."
    bare = "More was told at some length, in a paragraph that has no element."
    pages = [f"<div>Advertisement<article>{article}</article></div>",
             f"<body>Skip to content<nav><a href='#'>Home</a></nav><article>{article}</article>All rights reserved</body>",
             f"<body><div id='page'>Sponsored<div class='content'>{article}{bare}<br><br>{bare}</div></div></body>"]
    assert html_text.extract(pages, html_text.fit_trees(spark)) == [plain, plain, f"{plain}\n{bare} {bare}"]


def test_hidden_parts_of_a_page_end_without_their_end_tags():
    def shown(html):
        page = Page(html)
        return page.blocks(np.ones(len(page.elements), bool))

    assert shown("<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two") == ["One", "Two"]
    assert shown("<head><title>T</title><noscript><img src=x></noscript><p>One") == ["One"]
    assert shown("<html><head><title>T</head><body>One") == shown("<html><head><title>T<body>One") == ["One"]
    for tag in ("button", "select", "object", "iframe", "svg"):
        assert shown(f"<body><div><{tag}><b>no</b></div><p>One</p>") == ["One"]
        assert shown(f"<body><div><{tag}><div>no</div>no</{tag}>One</div>") == ["One"]
    assert shown("<body><ul><li>One<button>no<li>Two</ul>") == ["One", "Two"]
    assert shown("<body><button>no<button>no</button>One") == ["One"]


def test_elements_know_their_place_among_many_siblings():
    page = Page("<p>x</p>" * 1000)
    paragraphs = [i for i, e in enumerate(page.elements) if e.tag == "p"]
    assert np.allclose(page.features()[paragraphs, -3], np.arange(1000) / 1000)


def test_long_unseen_words_cost_what_their_spelling_costs(spark):
    # Random letters, made up for the test.
    word = "".join(np.random.default_rng(5).choice(list("abcdefghijklmnop"), 4000))
    table = spark.createDataFrame([(1, PLAIN), (2, word), (3, word * 2)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(table, training=F.col("doc_id") == 1).collect()}
    assert rows[2].bits_per_byte > 3.9  # each letter is one of 16
    assert rows[3].score < 1.9 * rows[2].score


def test_a_known_word_is_likelier_after_the_word_it_follows(spark):
    # Made-up texts in which one word always follows another.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.permutation(["red fox", "old owl", "big bear", "shy deer", "wet frog", "sly cat"]))) for i in range(400)]
    rows += [(1000, "wet frog shy deer red fox"), (1001, "frog wet deer shy fox red")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(table, training=F.col("doc_id") < 1000).collect()}
    assert abs(scores[1000].base_score - scores[1001].base_score) < 1e-9
    assert scores[1000].score > scores[1001].score + 3


def test_word_codes_are_free_of_prefixes():
    code = WordCode([40, 9, 9, 5, 2, 1, 1, 30])
    codes = [format(c, f"0{n}b") for c, n in zip(code.code, code.size)]
    assert not any(i != k and b.startswith(a) for i, a in enumerate(codes) for k, b in enumerate(codes))
    assert WordCode([7]).size.tolist() == [0]
