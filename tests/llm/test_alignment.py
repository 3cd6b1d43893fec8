"""Links and groups of two tokenizers' tokens against comparing every pair of byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sample_texts import ODD_TEXTS, prose, table
from vaultflow.llm import rank_bpe, token_alignment
from vaultflow.llm.bpe import byte_letters, default_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")
TEXTS = [(i, t if t is None or len(t) < 5000 else t[:700]) for i, t in ODD_TEXTS] + [
    (100, "<|endoftext|> and <s> </s> <unk>"), (101, "  two  spaces\n\nlines "), (102, "▁ a sign of the pieces themselves"), (103, " "),
    (104, "नमस्ते 漢字 🙂"), (105, "the end the end the end")]


def spans(tokens):
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain_alignment(text):
    """Ids of both sides, overlap links and groups, by comparing all tokens of a text."""
    if not text:
        return [], [], [], []
    library = plain_alignment.library
    a = library.encode(" " + text, add_special_tokens=False).ids
    b = plain_alignment.pieces.encode(text)
    back = {c: k for k, c in byte_letters().items()}
    a_bytes = [bytes(back[c] for c in library.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
               for p in map(plain_alignment.pieces.id_to_piece, b)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    links = [(i, j, min(x[1], y[1]) - max(x[0], y[0])) for i, x in enumerate(a_spans) for j, y in enumerate(b_spans)
             if max(x[0], y[0]) < min(x[1], y[1])]
    cuts = sorted({x[1] for x in a_spans} & {x[1] for x in b_spans})
    groups = [(sum(x[1] <= c for x in a_spans), sum(x[1] <= c for x in b_spans)) for c in cuts]
    return a, b, links, groups


@pytest.fixture(scope="module", autouse=True)
def libraries():
    plain_alignment.library = Tokenizer.from_file(default_tokenizer())
    plain_alignment.library.encode_special_tokens = True
    plain_alignment.pieces = SentencePieceProcessor(model_file=token_alignment.default_pieces())


def test_links_and_groups_equal_comparing_all_tokens(spark):
    rows = token_alignment.align_tokens(table(spark, TEXTS)).collect()
    got = sorted((str(r.doc_id), r.a_tokens, r.b_tokens, [tuple(x) for x in r.links], [tuple(x) for x in r.groups]) for r in rows)
    assert got == sorted((str(i), *plain_alignment(t)) for i, t in TEXTS)


def test_counts_of_the_corpus_come_back_to_every_text(spark, monkeypatch):
    texts = TEXTS + [(200 + k, prose(k, 60, 50)) for k in range(20)]
    found = [(i, *plain_alignment(t)) for i, t in texts]
    counts = Counter((a[x], b[y]) for _, a, b, links, _ in found for x, y, _ in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for i, a, b, links, groups in found:
        own = [(a[x], b[y]) for x, y, _ in links]
        ends = list(zip([(0, 0), *groups], groups))
        named = ";".join(",".join(map(str, a[x:u])) + "|" + ",".join(map(str, b[y:v])) for (x, y), (u, v) in ends)
        want.append((str(i), len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
                     hashlib.sha256(named.encode()).hexdigest() if a else "", sum((u - x) * (v - y) for (x, y), (u, v) in ends)))
    docs = table(spark, texts).repartition(3)
    for most in (token_alignment.BROADCAST_PAIRS, 0):  # by broadcast, and by a join of both sides
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", most)
        assert sorted((str(r[0]), *r[1:]) for r in token_alignment.summarize_alignment(docs).collect()) == sorted(want)


def test_products_equal_those_of_full_matrices():
    rng = np.random.default_rng(3)
    a, b = rng.random((7, 9)) < 0.4, rng.random((9, 5)) < 0.4

    def csr(full):
        return token_alignment.Csr(np.concatenate([[0], np.cumsum(full.sum(1))]), np.nonzero(full)[1])

    product, values = token_alignment.row_products(csr(a), csr(b))
    full = np.zeros((7, 5), int)
    full[np.repeat(np.arange(7), np.diff(product.starts)), product.columns] = values
    assert (full == a.astype(int) @ b.astype(int)).all()


def test_group_links_join_all_tokens_of_a_group():
    """Tokens of 2, 3 and 1 bytes against 4, 1 and 1: one group of two by two, then one by one."""
    aligned = token_alignment.Alignment(np.array([2, 3, 1]), np.array([4, 1, 1]))
    links = aligned.group_links()
    assert [links.columns[x:y].tolist() for x, y in zip(links.starts, links.starts[1:])] == [[0, 1], [0, 1], [2]]
    assert aligned.group_link_counts().tolist() == [2, 2, 1] and len(aligned.linked()[0]) == 4


def test_very_long_texts_are_aligned_in_parts(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as first, open(token_alignment.default_pieces(), "rb") as second:
        pair = token_alignment.load_pair(first.read(), second.read())
    text = "some words  and\n more of them, " * 30
    whole = token_alignment.AlignedTexts(pair, [text, "x"])
    monkeypatch.setattr(rank_bpe, "LONG_TEXT", 50)
    cut = token_alignment.AlignedTexts(pair, [text, "x"])
    for name in ("a", "b", "a_at", "b_at", "group_at", "link_at"):
        assert (getattr(whole, name) == getattr(cut, name)).all()


def test_empty_table(spark):
    assert token_alignment.summarize_alignment(table(spark, [])).count() == 0
