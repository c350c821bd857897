"""Ranked search against scores of every pair, on small made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

from emberflow.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def rank_all(documents, items, top):
    """Every document scored for every item."""
    found = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    found = [x for x in found if x[1]]
    n, total, held = len(found), sum(sum(c.values()) for _, c in found), Counter(t for _, c in found for t in c)
    result = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in found:
            size = 50 + 50 * sum(counts.values()) * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * size))
                        for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def test_ranks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    monkeypatch.setattr(lexical_search, "FIRST_VECTORS", 40)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 9)
    rng = random.Random(4)
    words = [f"{rng.choice(['w', 'É', 'ß', 'Q'])}{int(rng.paretovariate(0.7)) % 300}" for _ in range(400)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", ", "]) for _ in range(n))
    documents = [(i, prose(rng.randint(1, 80))) for i in range(600)]
    # Odd rows: no text, no terms, copies that tie, one very long text.
    documents += [(1000, None), (1001, ""), (1002, "-- !"), (1003, prose(9000))] + [(2000 + i, documents[5][1]) for i in range(30)]
    items = [(i, prose(12)) for i in range(20)] + [(50, documents[5][1]), (50, documents[5][1]), (51, None), (52, "unheard of")]
    docs = spark.createDataFrame([(i, x, "clash", 1) for i, x in documents], "doc_id long, text string, score string, rank int").repartition(3)
    got = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top=10)
    assert sorted(map(tuple, got.collect())) == rank_all(documents, items, 10)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(None, "some words"), (1, "some words"), (2, "else")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.rank_documents(documents, items).orderBy("rank").collect()] == [(1, None), (2, 1)]
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0
