"""Ranked search against scoring every document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sample_texts import ODD_TEXTS, prose, table
from vaultflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ITEMS = [(1, prose(1, 120)[:200]), (1, prose(1, 120)[:200]), (2, "One two, TWO: the ŽLUŤOUČKÝ kůň"), (3, None), (4, "--- ..."), (None, "two"),
         (5, "nowhere8 found9"), (6, prose(90, 30, 40)), (7, "aaaa 漢字"), (8, "w0001 w0002 w0003 w0001")]


def every_score(docs, text, page):
    terms = [TERM.findall((t or "").translate(LOWER)) for _, t in docs]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    holding = Counter(w for own in terms for w in set(own))
    found = []
    for (doc, _), own in zip(docs, terms):
        counts = Counter(own)
        m = 100 - 25 + 25 * len(own) * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * m))
                    for w in TERM.findall(text.translate(LOWER)) if counts[w])
        if score > 0 and doc is not None:
            found.append((-score, doc))
    return [(k, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:page], 1)]


@pytest.mark.parametrize("terms, cells", [(16_384, 1 << 23), (40, 2000)])  # everything at once; many query groups and small shards
def test_ranking_equals_scoring_every_document(spark, monkeypatch, terms, cells):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    docs = ODD_TEXTS + [(1000 + k, prose(k, 5 + 3 * k, 40 + k)) for k in range(150)] + [(2000 + k, prose(90, 25, 40)) for k in range(30)]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = defaultdict(list)
    for r in lexical_search.rank_documents(table(spark, docs).repartition(3), items, page=7).collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    want = {i: own for i, text in ITEMS if i is not None and text and (own := every_score(docs, text, 7))}
    assert {i: sorted(own) for i, own in got.items()} == want


def test_blocks_are_skipped_only_below_the_last_hit():
    """Bounds leave most documents unscored, and the best stay the same."""
    rng = np.random.default_rng(2)
    sizes = np.full(3000, 12)
    terms = np.concatenate([np.sort(rng.choice(200, 12, replace=False, p=(w := 1 / np.arange(1, 201)) / w.sum())) for _ in sizes])
    shard = lexical_search.Shard(np.arange(3000), sizes, terms, rng.integers(1, 900_000, len(terms)), 200)
    query = lexical_search.Query(np.array([2, 40, 90, 150]), np.array([300, 2000, 3000, 4000]), 10)
    scored = query.search(shard)
    every = shard.impacts[:, query.terms] @ query.weights
    assert query.ids.tolist() == np.lexsort((shard.ids, -every))[:10].tolist() and scored < 1000


def test_terms_of_long_texts_are_not_cut():
    text = ("ab " * 10 + "c" * 50 + " ") * 3
    saved, lexical_search.BLOCK_BYTES = lexical_search.BLOCK_BYTES, 7
    try:
        assert [w for part in lexical_search.terms_of(text.encode()) for w in part] == text.encode().split()
    finally:
        lexical_search.BLOCK_BYTES = saved


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.rank_documents(table(spark, []), items).count() == 0
    assert lexical_search.rank_documents(table(spark, ODD_TEXTS), items.limit(0)).count() == 0
