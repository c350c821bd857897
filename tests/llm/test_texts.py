"""Operators on texts against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from emberflow.llm import blocks, byte_pieces, licenses, lm_scores, mixing, near_duplicates, repetition, toxicity
from emberflow.llm.extraction import main_text
from emberflow.llm.words import word_slices

ODD = [None, "", " \n\t ", "one", "é ß x 世界", "word " * 400]


def documents(spark, texts, first=0):
    rows = [(first + i, x, "clash", "clash") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, component_id string")


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_repeats_equal_brute_force():
    rng = random.Random(3)
    texts = ODD[:5] + ["".join(rng.choice(["a ", "b ", "é\n", "cc "]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    for _, _, words in word_slices(pa.array(texts), lower=False):
        found = repetition.longest_repeats(words)
        for text, low, high in zip(texts, words.first[:-1], words.first[1:], strict=True):
            own = [w for w in (text or "").encode().split()]
            for i in range(len(own)):
                want = 0
                for j in range(len(own)):
                    n = 0
                    while i != j and i + n < len(own) and j + n < len(own) and own[i + n] == own[j + n]:
                        n += 1
                    want = max(want, n)
                assert found[low:high][i] == want


def test_quality_verdicts(spark):
    rng = random.Random(1)
    clean = " ".join(f"w{rng.randint(0, 9999)}" for _ in range(200))
    passage = " ".join(f"p{i}" for i in range(70))
    rows = repetition.text_quality(documents(spark, [*ODD, clean, clean, f"{passage} x {passage}"])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False] * 6 + [True, True, False]
    assert repetition.text_quality(documents(spark, [])).count() == 0


def test_long_repeats_fail_alone_and_headings_do_not(spark):
    passage, rest = " ".join(f"p{i}" for i in range(120)), [f"r{i}" for i in range(260)]
    heading = " ".join(f"h{i}" for i in range(13))
    twice = " ".join([passage, *rest[:130], passage, *rest[130:]])
    rows = repetition.text_quality(documents(spark, [twice, " ".join([heading, *rest[:50], heading])])).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False), (False, True)]


@pytest.mark.parametrize("part", [1024, 8])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(blocks, "PART", part)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base, passage = prose(rng, words, 120).split(), prose(rng, words, 90)
    texts = ODD + ["ONE", prose(rng, words, 60)] * 2
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(120)] = rng.choice(words)
        texts += [" ".join(copy), f"{prose(rng, words, 25)} {passage} {prose(rng, words, 25)}"]
    long = prose(rng, words, 500).split()
    for _ in range(60):
        copy = list(long)
        for _ in range(rng.randint(8, 18)):
            copy[rng.randrange(500)] = rng.choice(words)
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().encode().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_byte_pieces_equal_the_rank_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.RANK_FILE)
    codec = byte_pieces.codec_from(path)
    ranks = {piece: rank for rank, piece in enumerate(byte_pieces.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=byte_pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab é世🙂\n\t '  ▁<unk>\x001") for _ in range(50)) for _ in range(200)]
    for row, text in zip(byte_pieces.token_digests(documents(spark, texts), codec).orderBy("doc_id").collect(), texts, strict=True):
        ids = plain.encode_ordinary(text or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_byte_pieces_keep_nothing_of_the_texts():
    codec = byte_pieces.codec_from(os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.RANK_FILE))
    codec.encode("a first text")
    tracemalloc.start()
    for i in range(200):
        codec.encode(" ".join(f"w{i}x{j}" for j in range(500)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


@pytest.mark.parametrize("end", ["", "x", "\n", "\nx", " 's"])
def test_long_white_space_is_cut_as_by_the_split_pattern(monkeypatch, end):
    codec = byte_pieces.codec_from(os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.RANK_FILE))
    text = "one" + " \u3000" * 60_000 + end + " two"
    ids = codec.encode(text).tolist()
    monkeypatch.setattr(byte_pieces, "LONG_GAP", len(text))
    assert ids == codec.encode(text).tolist()
    text = "one" + " " * 2_000_000 + end
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_scores_prefer_known_pairs_and_base_is_exact(spark):
    training = ["red fish swims", "red fish swims", "blue bird flies", None]
    counts = Counter(w for t in training for w in [*(t or "").split(), None])
    total, kinds = sum(counts.values()), len(counts)
    texts = ["Red fish swims", "fish red flies", "", "never seen"]
    rows = lm_scores.score_texts(documents(spark, texts), documents(spark, training)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        want = sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*text.lower().split(), None])
        assert row.train_tokens == total and abs(row.base_score - want) < 1e-9
    assert rows[0].score > rows[1].score


def test_count_filter_grows_with_its_entries(spark):
    for n in (2_000, 100_000):
        segments = lm_scores.segments_for(n, n // lm_scores.PAIR_SAMPLE)
        stored = lm_scores.fit_filter(documents(spark, [" ".join(f"w{i}" for i in range(n))]), segments)
        unseen = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
        assert len(stored.bits) * 8 < 2 * lm_scores.SEGMENT_BITS + 2 * n * lm_scores.ENTRY_BITS
        assert np.mean(stored.levels(unseen) > 0) < 0.05
    full = lm_scores.CountFilter(np.full(lm_scores.SEGMENT_BITS // 8, 255, dtype=np.uint8), np.array([7]))
    assert set(full.levels(unseen)) == {7}


def test_scores_do_not_depend_on_how_the_filter_is_reached(spark, monkeypatch):
    rng = random.Random(8)
    texts = ODD + [prose(rng, [f"w{i}" for i in range(400)], rng.randint(1, 300)) for _ in range(80)]
    rows = documents(spark, texts)
    want = lm_scores.score_texts(rows, rows.where("doc_id % 3 > 0")).orderBy("doc_id").collect()
    monkeypatch.setattr(lm_scores, "BROADCAST_SEGMENTS", 0)
    monkeypatch.setattr(lm_scores, "COMMON_WORDS", 100)
    found = lm_scores.score_texts(rows, rows.where("doc_id % 3 > 0")).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for a, b in zip(want, found, strict=True):
        assert a[:4] == b[:4] and abs(a.base_score - b.base_score) < 1e-9 and abs(a.score - b.score) < 0.01 * abs(a.score)


def test_toxicity_finds_altered_insults(spark):
    rng = random.Random(4)
    words = [a + b + c for a in ("ta", "mo", "li", "re") for b in ("na", "ro", "ti", "su") for c in ("", "n", "ra", "lo")]
    texts = [prose(rng, words, 30) for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    texts = [f"{t} {rng.choice(['blockhead', 'nitwit'])} {t[:20]}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    new = ["tana block-head rera", "you blockxhead", "b l o c k h e a d", "tana roti moran", None, ""]
    rows = toxicity.score_toxicity(documents(spark, texts + new), labels).orderBy("doc_id").collect()
    assert np.mean([r.predicted == (i % 3 == 0) for i, r in enumerate(rows[:300])]) > 0.98
    assert [r.predicted for r in rows[300:]] == [1, 1, 1, 0, 0, 0]


def test_rates_reach_their_targets(spark):
    texts = [*["the cat and the dog"] * 60, *["der hund und die katze"] * 20, None]
    rows = documents(spark, texts)
    labelled = rows.selectExpr("doc_id", "text", "case when text like 'the%' then 'en' when text like 'der%' then 'de' end as domain")
    rates = mixing.document_rates(rows, labelled, {"en": 0.5, "de": 0.5}).collect()
    share = sum(r.rate * r.n_tokens * r.chances["de"] for r in rates) / sum(r.n_tokens for r in rates)
    assert abs(share - 0.5) < 0.02 and min(r.rate for r in rates) >= 0


def test_licences_are_found_and_others_are_not(spark):
    rng = random.Random(6)
    plain = [prose(rng, ["a", "work", "of", "version", "tale", "free", "the", "sea"], 30) for _ in range(60)]
    texts = [*plain, "Intro\nReleased under the MIT License.\nMore", "Licensed under CC BY-NC 4.0.", None, ""]
    rows = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[]] * 60 + [["MIT"], ["CC BY-NC"], [], []]


def test_wrapped_licences_are_found(spark):
    gpl = """/* Copyright of the authors
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() {}"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:
# 1. Redistributions of source code must retain the above copyright notice"""
    narrow = "A tale.\n" + "\n".join(" ".join(gpl.replace("*", "").split()[5:32][i:i + 5]) for i in range(0, 27, 5)) + "\nThe end."
    rng = random.Random(7)
    plain = [prose(rng, ["a", "work", "of", "version", "tale", "free", "the", "sea"], 30) for _ in range(60)]
    rows = licenses.find_licenses(documents(spark, [gpl, mit, bsd, narrow, f"{mit}\n\n{plain[0]}\n{gpl}", *plain])).orderBy("doc_id").collect()
    assert [(r.licenses, r.n_notices) for r in rows[:5]] == [(["GPL"], 1), (["MIT"], 1), (["BSD"], 1), (["GPL"], 1), (["GPL", "MIT"], 2)]
    assert all(r.licenses == [] for r in rows[5:])


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<title>t</title><nav><a href=a>menu</a></nav><div id="content"><h1>Title &amp; more</h1><section><p>First,
        para<b>gr</b>aph with <a href="x">link</a> text, long enough to count.</section><section><p>Short.<ul><li>One<li>Two</ul>
        <form>Search</form></section><div class="cookie-notice">We use cookies</div><section id="comments"><p>Great, thanks,
        very much!</section></div><footer>(c), all, rights</footer>"""
    assert main_text(page) == "Title & more First, paragraph with link text, long enough to count. Short. One Two"
    assert [main_text(x) for x in (None, "", "plain &lt;b&gt;", "<script>x</script>")] == ["", "", "plain <b>", ""]


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap"><article><p>{}</article></div>', '<div class="has-sidebar"><main><p>{}</main></div>',
    '<section class="social-policy"><p>{}</section>', '<form id="page"><div class="nav">Home</div><div><p>{}</div></form>'])
def test_articles_in_misnamed_wrappers_are_kept(wrapper):
    article = "The council met again, and it spoke at length of ships, tides and trade. " * 4
    page = f'<div class="ad">Buy this now</div>{wrapper.format(article)}<div class="comments"><p>{"I agree, sir. " * 90}</div>'
    assert main_text(page) == article.strip()
    advert = f'<div class="ad">{article}</div><article><p>Short, but mine.</article>'
    assert main_text(advert) == "Short, but mine."
