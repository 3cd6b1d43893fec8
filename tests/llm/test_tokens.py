"""Tokens and sequences against the tokenizers library."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sample_texts import ODD_TEXTS, table
from vaultflow.llm.bpe import decode_documents, default_tokenizer, encode_documents, round_trip_digests
from vaultflow.llm.packing import pack_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(default_tokenizer())
    found.no_truncation()
    found.no_padding()
    return found


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_tokens_equal_the_library(spark, library):
    tricky = [(100 + k, t) for k, t in enumerate(
        ["don't  we'LL I'm", "  lead", "trail  ", "a\n\n\nb", "12345 67", "x\t\ty", "<|endoftext|> end", "é ​ z", "　a \x1cb\x85c", "²½ Ⅷ ١٢٣", "\x00\x01", "'s 's", "A'sB"])]
    rows = ODD_TEXTS + tricky
    want = sorted((str(i), len(ids := ids_of(library, t)), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()) for i, t in rows)
    assert sorted((str(r[0]), *r[1:]) for r in round_trip_digests(table(spark, rows)).collect()) == want


def test_decoding_gives_the_texts_back(spark):
    docs = table(spark, ODD_TEXTS)
    back = decode_documents(encode_documents(docs))
    assert sorted((str(r[0]), r[1]) for r in back.collect()) == sorted((str(i), t or "") for i, t in ODD_TEXTS)


def test_sequences_hold_every_token_once(spark, library):
    texts = ODD_TEXTS + [(1000 + k, "few words here " * (k % 40)) for k in range(500)]
    rows = pack_documents(table(spark, texts).repartition(5), capacity=512).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    want = defaultdict(list)
    for i, t in texts:
        ids = np.array([*ids_of(library, t), 0], "<u4")
        at, size = 0, len(ids) % 512 or 512
        piece = 0
        while at < len(ids):
            want[i].append((piece, at, size, zlib.crc32(ids[at:at + size].tobytes())))
            piece, at, size = piece + 1, at + size, 512
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 512 + 1


def test_empty_table(spark):
    assert round_trip_digests(table(spark, [])).count() == pack_documents(table(spark, [])).count() == 0
