"""Ranked byte-level BPE against the tiktoken library."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from sample_texts import ODD_TEXTS, table
from vaultflow.llm import rank_bpe

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TRICKY = ["don't  we'LL I'm", "  lead", "trail  ", "a\n\n\nb", "12345 67", "x\t\ty", "<|endoftext|> end", "é ​ z", "　a \x1cb\x85c",
          "²½ Ⅷ ١٢٣", "\x00\x01", "'s 's", "A'sB", "qzjxkvqq " * 3, "ab" * 2000, "🙂" * 70, "नमस्ते दुनिया"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(rank_bpe.default_ranks(), "rb") as file:
        return rank_bpe.load_ranks(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_tokens_equal_the_library(spark, library):
    rows = ODD_TEXTS + [(100 + k, t) for k, t in enumerate(TRICKY)]
    want = sorted((str(i), len(ids := library.encode_ordinary(t or "")), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted((str(r[0]), *r[1:]) for r in rank_bpe.rank_round_trip_digests(table(spark, rows)).collect()) == want


def test_decoding_gives_the_bytes_back(spark):
    back = rank_bpe.decode_with_ranks(rank_bpe.encode_with_ranks(table(spark, ODD_TEXTS)))
    assert sorted((str(r[0]), bytes(r[1]).decode()) for r in back.collect()) == sorted((str(i), t or "") for i, t in ODD_TEXTS)


def test_every_whole_token_has_its_own_place(vocabulary):
    """The hash is perfect and minimal: its keys fill exactly as many places as there are keys."""
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 5000).astype(np.uint64))
    for some in (keys, keys[:1], keys[:2], keys[:0]):
        assert sorted(rank_bpe.PerfectHash(some).look_up(some).tolist()) == list(range(len(some)))


def test_very_long_texts_are_cut_where_words_begin(vocabulary, library, monkeypatch):
    texts = ["one two  three\n four's " * 40 + "x" * 300, "", "ab cd" * 50]
    monkeypatch.setattr(rank_bpe, "LONG_TEXT", 64)
    ids, offsets = vocabulary.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode_ordinary_batch(texts)


def test_empty_table(spark):
    assert rank_bpe.rank_round_trip_digests(table(spark, [])).count() == 0
