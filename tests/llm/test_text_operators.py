"""Operators that judge each document alone, against plain Python."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unitecon.llm import fingerprints, html_text, id_coding, id_files, language_model, quality, rules
from unitecon.llm import text as words
from unitecon.llm.bpe import BytePairCodec, MergingCodec

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR is not set")
BLANKS = "[\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return BytePairCodec(file.read())


@needs_vocabulary
def test_ids_and_texts_equal_the_library(codec):
    draw = random.Random(5)
    bits = ["a", "aa", "the", " the", "e", " ", "  ", "\n", "\n\n", "\t", "'s", "'LL", "12", "é", "日本", "👍🏽", "<|endoftext|>", "!!", "\xa0", "\x1c", "_", "²", "\x00", "\r\n"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    texts += ["".join(draw.choice("abcdefghinorstu") for _ in range(draw.randint(1, 14))) for _ in range(5000)]
    texts += ["a" * 20_000, " " * 500, "ab" * 3000]
    library = Tokenizer.from_file(VOCABULARY)
    made = codec.encode_batch(texts)
    for text, own, theirs in zip(texts, made, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own, "<u4").tolist() == theirs.ids, repr(text[:80])
        assert codec.decode(own) == library.decode(theirs.ids, skip_special_tokens=False)


@needs_vocabulary
def test_merging_words_anew_gives_the_ids_of_the_library():
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = MergingCodec(file.read())
    draw = random.Random(6)
    bits = ["a", " the", "ing", " ", "  ", "\n", "\n\n", "\t", "'s", "'LL", "12", "é", "日本", "👍🏽", "<|endoftext|>", "!!", "\xa0", "\u3000", "\x1c", "\x85", "\x00", "\r\n"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 25))) for _ in range(5000)]
    texts += ["".join(draw.choice("abcdefghinorstu") for _ in range(draw.randint(1, 14))) for _ in range(5000)]
    texts += ["a" * 20_000, " " * 5000 + "end", "<|endoftext|>" + "\n" * 2000 + " x"]
    theirs = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    for text, own, expected in zip(texts, codec.encode_batch(texts), theirs):
        assert np.frombuffer(own, "<u4").tolist() == expected.ids, repr(text[:80])


def test_tokens_that_merges_never_make_are_not_made():
    single = {chr(c): i for i, c in enumerate([*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)])}
    # "abc" is a token, but "bc" merges first and nothing joins "a" to it.
    vocab = single | {"bc": 256, "ab": 257, "abc": 258}
    model = {"type": "BPE", "vocab": vocab, "merges": ["b c", "a b", "ab c"]}
    codec = MergingCodec(json.dumps({"model": model, "added_tokens": []}))
    ids = np.frombuffer(codec.encode_batch(["abc"])[0], "<u4").tolist()
    assert ids == [vocab["a"], vocab["bc"]]


@pytest.mark.parametrize("ids", [[], [7], [50256] * 3, list(range(1000)), [5, 5, 9] * 20_000, np.random.RandomState(1).randint(0, 50257, 9000)])
def test_coded_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    block = id_coding.encode_block(ids, 50257)
    assert (id_coding.decode_block(block) == ids).all()


def test_a_damaged_block_is_noticed():
    block = bytearray(id_coding.encode_block(np.arange(5000, dtype=np.uint32), 50257))
    block[-700] ^= 16
    with pytest.raises(id_coding.DamagedBlock):
        id_coding.decode_block(bytes(block))


@needs_vocabulary
def test_id_files_hold_all_documents_in_order(spark, odd_docs, no_docs, codec, scratch_dir, monkeypatch):
    monkeypatch.setattr(id_files, "BLOCK", 1000)
    path = f"{scratch_dir}/ids"
    id_files.write_id_files(odd_docs, VOCABULARY, path)
    got = id_files.read_id_files(spark, path, lambda ids: ids.tobytes(), "ids binary").orderBy("start").collect()
    docs = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_docs.collect()), key=lambda d: d[:2])
    assert [r.doc_id for r in got] == [i if known else None for known, i, _ in docs]
    assert [bytes(r.ids) for r in got] == [x + b"\0\0\0\0" for x in codec.encode_batch([d[2] for d in docs])]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got]).tolist()[:-1]]
    id_files.write_id_files(no_docs, VOCABULARY, f"{scratch_dir}/no-ids")
    assert id_files.read_id_files(spark, f"{scratch_dir}/no-ids", len, "n bigint").count() == 0


def _measures(text: str) -> tuple[int, ...]:
    words = [w for w in re.split(BLANKS, text) if w]
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in rules.SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_equal_plain_counts(odd_docs, no_docs):
    cascade = rules.ordered(odd_docs, rules.BASE_RULES + rules.TEXT_RULES)
    assert {r.name for r in cascade} == {r.name for r in rules.BASE_RULES + rules.TEXT_RULES}
    got = rules.with_measures(odd_docs).withColumn("broken", rules.first_broken(cascade)).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        own = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert own == _measures(row.text or "")
        assert row.broken or own[0] >= 20
    assert rules.ordered(no_docs, rules.BASE_RULES) == rules.BASE_RULES


def test_the_order_of_rules_never_changes_who_passes(odd_docs):
    every = rules.BASE_RULES + rules.TEXT_RULES
    rows = rules.with_measures(odd_docs).select(rules.first_broken(every).alias("a"), rules.first_broken(every[::-1]).alias("b"))
    assert all((row.a is None) == (row.b is None) for row in rows.collect())


def test_winnowing_keeps_the_rightmost_least_run(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("ab") for _ in range(n)) for n in (0, 1, 4, 5, 6, 20, 21, 90, 400)]
    rows = fingerprints.with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "own")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - 5, F.lit(0))), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(5)]))
    hashes = F.transform(F.filter(F.split("text", " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    for row in rows.withColumn("w", hashes).withColumn("runs", runs).collect():
        if not row.w:
            assert row.own.hashes == []
            continue
        order = [(h % 2**64) >> 33 for h in row.runs]
        windows = [range(s, min(s + 16, len(order))) for s in range(max(len(order) - 15, 1))]
        kept = sorted({min(w, key=lambda i: (order[i], -i)) for w in windows})
        assert row.own.positions == kept and row.own.hashes == [row.runs[i] for i in kept]


def test_the_next_document_is_the_one_with_the_next_lower_id(spark, monkeypatch, no_docs):
    monkeypatch.setattr(fingerprints, "GROUP", 4)
    ids = random.Random(3).sample(range(-(10**12), 10**12), 60) + list(range(20))
    rows = fingerprints.with_next_document(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string").repartition(5)).collect()
    ordered = sorted(ids, reverse=True)
    assert {r.doc_id: r.next.doc_id for r in rows} == dict(zip(ordered, ordered[1:] + ordered[:1]))
    assert fingerprints.with_next_document(no_docs).count() == 0


def test_language_model_base_scores_are_exact_for_any_number_of_shards(odd_docs, no_docs, monkeypatch):
    held_out = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))
    tokens = lambda text: (text or "").translate(LOWER).encode().split() + [None]
    train = Counter(t for r in odd_docs.where(~held_out).collect() for t in tokens(r.text))
    total, kinds = sum(train.values()), len(train)
    results = []
    for size in (1 << 30, 40_000):
        monkeypatch.setattr(language_model, "SHARD_BYTES", size)
        got = language_model.score_texts(odd_docs, odd_docs.where(~held_out), held_out).collect()
        assert sorted(r.n_tokens for r in got) == sorted(len(tokens(r.text)) for r in odd_docs.collect())
        texts = {r.doc_id: r.text for r in odd_docs.collect()}
        for row in got:
            own = tokens(texts[row.doc_id])
            base = sum(math.log10((train[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
            assert row.train_tokens == total and row.n_known == sum(train[t] > 0 for t in own)
            assert row.base_score == pytest.approx(base)
        results.append(sorted((r.doc_id or 0, r.n_tokens, r.score) for r in got))
    for (_, size, one), (_, _, other) in zip(*results):  # pair counts are known to a factor of two
        assert abs(one - other) <= math.log10(2) * size
    assert language_model.score_texts(no_docs, no_docs, held_out).count() == 0
    assert language_model.score_texts(odd_docs, no_docs, held_out).count() == odd_docs.count()


def _shard(text: str) -> language_model.Shard:
    """Model of one text in a single hash range."""
    tokens = language_model._tokens(text.encode())
    words, counts = np.unique(tokens, return_counts=True)
    pairs, pair_counts = np.unique(language_model._pair_keys(tokens), return_counts=True)
    levels = 1 + np.log2(pair_counts).astype(np.int64)
    row = {"range": 0, "words": words.tobytes(), "word_counts": counts.tobytes(), "filter": language_model.fill_filter(pairs, levels)}
    return language_model.Shard([row], 1)


def test_probabilities_after_a_rare_word_add_up_to_one():
    shard = _shard(" ".join(f"w{i}" for i in range(20_000)))
    base, sums = shard.counts / shard.counts.sum(), []
    for before in shard.words[:100]:
        keys = language_model._pair_keys(np.column_stack([np.full(len(base), before), shard.words]).ravel())[1::2]
        sums.append(((shard.count_pairs(keys) + language_model.WEIGHT * base) / (1 + language_model.WEIGHT)).sum())
    assert np.mean(sums) == pytest.approx(1, abs=0.05)  # some counts are a level too high


def test_pairs_with_an_unknown_word_never_count(monkeypatch):
    monkeypatch.setattr(language_model, "FIRST_PROBES", 1)  # half of all absent pairs seem present
    shard, total = _shard(" ".join(f"w{i}" for i in range(1000))), 1001
    base = 0.5 / total
    texts = [" ".join(f"new{i}-{k}" for k in range(5)).encode() for i in range(50)]
    got = language_model._score_some(texts, shard, 0.5, total)[3]
    words = np.log10(language_model.WEIGHT * base / (1 + language_model.WEIGHT)) + 4 * np.log10(base)
    assert got == pytest.approx(words + np.log10(1.5 / total))


def test_quality_is_learnt_and_never_from_held_out_rows(spark, odd_docs, no_docs):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choice(["sun", "rain", "the", "of", "river", "stone"]) for _ in range(60))
    docs = spark.createDataFrame([(i, good() if i % 2 else good().replace(" ", "*** ")) for i in range(300)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = quality.score_quality(docs, quality.train_quality(docs, labels)).where(quality.held_out()).collect()
    assert scores and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scores)
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scores)
    flipped = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert (quality.train_quality(docs, labels) == quality.train_quality(docs, flipped)).all()
    none = quality.train_quality(odd_docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(odd_docs, none).collect()} == {0.5}
    assert quality.score_quality(no_docs, none).count() == 0


#: Made up for the test: a template with everything that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="menu-open">
<header><nav><a href="/">Home</a></nav></header><div id="cookie-notice">We use cookies</div>
<div class="layout"><div class="text"><h2>{0} &amp; more</h2><p>First <b>bo</b>ld&nbsp;{0}.<p>After<br>that<ul><li>one<li>{1}</ul>
<form>Sign up</form><div class="ad">Buy</div></div><div class="sidebar">Top ten</div>
<section class="comments"><p>I liked this very much, thanks for writing such a long text.</p></section></div><footer>Imprint</footer></body></html>"""


def test_articles_are_read_without_what_surrounds_them(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"word{i}", "two" * i)) for i in range(1, 9)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "http://b.example/x", PAGE.format("only", "cut")[:480]), (23, "nonsense", "just text")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)).collect()}
    for i in range(1, 9):
        assert got[i] == f"word{i} & more First bold word{i}. After that one {'two' * i}"
    assert got[20] == got[21] == "" and got[22].startswith("only & more") and got[23] == "just text"


def test_wrappers_do_not_grow_with_ids_of_single_pages():
    wrapper = []
    for i in range(30):
        page = f'<div id="page-{i}"><article id="post-{i}" class="post post-{i} tag-{chr(97 + i % 26)}"><p>Story {i}</p></article></div>'
        wrapper = html_text.align(wrapper, html_text.pattern(html_text.parse(page))) if wrapper else html_text.pattern(html_text.parse(page))
    assert [part["name"] for part in wrapper] == ["div"]
    assert [part["name"] for part in wrapper[0]["parts"]] == ["article.post"]


def _page_texts(spark, pages: list[str]) -> list[str]:
    """Texts of pages of one host."""
    rows = [(i, f"http://one.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("around", ['article class="post tag-social"', 'div class="content has-sidebar"', 'div class="widget"', "form"])
def test_elements_with_most_of_the_text_are_no_asides(spark, around):
    story = "<p>Story {0} of a day by the sea, told at some length.</p><figure><img src=x><figcaption>Boat {0}</figcaption></figure>"
    page = f'<nav>Home</nav><{around}>{story}<div class="share">Tell all</div></{around.split()[0]}><div class="sidebar">Hot {{0}}</div>'
    assert _page_texts(spark, [page.format(i) for i in range(3)]) == [f"Story {i} of a day by the sea, told at some length. Boat {i}" for i in range(3)]


def test_stories_are_found_beside_teasers_in_article_elements(spark):
    page = '<div class="story"><p>{0} is the number of this long story.</p><p>It goes on for {0} more words, and then it ends.</p></div>'
    page += '<div class="more"><article class="card">Read {0}</article><article class="card">See {0}</article></div>'
    texts = _page_texts(spark, [page.format(i) for i in range(3)])
    assert texts == [f"{i} is the number of this long story. It goes on for {i} more words, and then it ends." for i in range(3)]
    assert _page_texts(spark, ["<ul><li>One<li>Two</ul><article><h1>Head</h1><p>The only page of its host.</p></article>"]) == ["Head The only page of its host."]


def test_stories_with_the_same_opening_are_not_part_of_the_template(spark):
    opening = "The council of the town gives notice to all who live or work in it that from the first day of the month "
    page = '<div class="date">May {0}</div><div class="text"><p>' + opening + "road {0} is closed.</p></div>"
    assert _page_texts(spark, [page.format(i) for i in range(3)]) == [f"{opening}road {i} is closed." for i in range(3)]


#: Made up for the test: markup that never ends, and far more elements than usual.
HOSTILE = {
    "nested": ("<div>" * 5000 + "<p>Deep down {0}</p>" + "</div>" * 5000, "Deep down {0}"),
    "never closed": ("<p>Story {0}</p>" + "<a " * 100_000, "Story {0}"),
    "open quotes": ("<p>Story {0}</p>" + '<a x="' * 100_001, "Story {0}"),
    "closed too often": ("<div>" * 20_000 + "Story {0}" + "</p>" * 20_000, "Story {0}"),
    "glossary": ("<dl>" + "<dt>Word<dd>Sense {0}" * 5000 + "</dl>", " ".join(["Word Sense {0}"] * 5000)),
}


@pytest.mark.parametrize("kind", HOSTILE)
def test_pages_of_any_shape_are_read(spark, kind):
    page, text = HOSTILE[kind]
    assert _page_texts(spark, [page.format(i) for i in range(2)]) == [text.format(i) for i in range(2)]


def test_repeated_groups_keep_wrappers_short():
    draw = random.Random(5)
    wrapper: list[dict] = []
    for _ in range(20):
        body = "".join(f"<{tag}>x</{tag}>" for tag in draw.choices(["h2", "p", "ul"], k=draw.randint(0, 200)))
        wrapper = html_text.align(wrapper, html_text.pattern(html_text.parse(f"<h1>Head</h1>{body}<hr>")))
    assert wrapper[0]["name"] == "h1" and sorted(part["name"] for part in wrapper) == ["h1", "h2", "hr", "p", "ul"]
    assert [part["name"] for part in wrapper if part.get("repeated")] == [part["name"] for part in wrapper[1:4]]


def test_long_texts_hash_like_short_ones(monkeypatch):
    draw = random.Random(6)
    text = b"".join(draw.choice([b" ", b"\n", b"\x0b", b"ab", b"Xy,", "é".encode(), b"q" * 50]) for _ in range(3000))
    for kinds in (words.BLANKS, words.PUNCTUATION):
        monkeypatch.setattr(words, "PIECE_BYTES", 1 << 30)
        whole = words.word_hashes(text, kinds)
        for size in (1, 7, 1000):
            monkeypatch.setattr(words, "PIECE_BYTES", size)
            assert words.word_hashes(text, kinds).tolist() == whole.tolist()
            assert len(words.word_hashes(b" " * 20, kinds)) == 0 and len(words.word_hashes(b"x" * 20, kinds)) == 1
