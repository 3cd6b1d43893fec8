"""How the tokens of two tokenizers lie on each other, byte by byte.

Both tokenizers cut the same bytes, so each is a sparse matrix of tokens by
bytes. Its rows are kept in compressed form (CSR). The product of one matrix with
the other's transpose links the tokens that share bytes, and its values say how
many. It is made row by row after Gustavson: an entry of a row names a row of the
other matrix, and all rows so named are added up. Where tokens of both sides end
at the same byte, a group ends. Tokens by groups are matrices too; their product
links all tokens of a group. As a long group would have very many such links, only
the product's size is worked out for whole corpora.

How often two ids are linked is counted over the corpus. Documents keep their
linked ids with numbers of times, so these counts come back to them by one join,
without a second tokenization.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vaultflow.llm.bpe import ByteBpe, default_tokenizer
from vaultflow.llm.columns import flat_text, ranges, row_blocks
from vaultflow.llm.rank_bpe import long_text_parts
from vaultflow.session import WorkFolder

PIECE_FILE = "piece_bpe_32k.model"
BROADCAST_PAIRS = 2_000_000  # pairs of ids with a count; beyond that, documents are shuffled to them
ROWS_OF_A_TASK = 33  # bits
IDS = np.int64(1 << 21)  # above every token id and every row of a block


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


class Csr(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(lengths: np.ndarray) -> Csr:
    """Tokens by bytes: each row has the next ``lengths[i]`` columns."""
    return Csr(np.concatenate([[0], np.cumsum(lengths)]), np.arange(int(lengths.sum())))


def transposed(matrix: Csr, n_columns: int) -> Csr:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    return Csr(np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=n_columns))]),
               rows[np.argsort(matrix.columns, kind="stable")])


def product_sizes(a: Csr, b: Csr) -> np.ndarray:
    """How many terms each row of the product a b adds up; links, if every pair shares one column only."""
    terms = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return np.diff(terms[a.starts])


def row_products(a: Csr, b: Csr) -> tuple[Csr, np.ndarray]:
    """The product a b, row by row, and its values: how many columns of a's row and b's column are common."""
    sizes = np.diff(b.starts)[a.columns]
    columns = b.columns[ranges(b.starts[a.columns], sizes)]
    rows = np.repeat(np.arange(len(a.starts) - 1), product_sizes(a, b))
    falls = (columns[1:] < columns[:-1]) & (rows[1:] == rows[:-1])
    if falls.any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))[:len(rows)])
    return (Csr(np.searchsorted(rows[first], np.arange(len(a.starts))), columns[first]), np.diff(np.append(first, len(rows))))


class Alignment:
    """Two tokenizations of the same bytes, given by the tokens' lengths in bytes."""

    def __init__(self, a_lengths: np.ndarray, b_lengths: np.ndarray):
        a, b = spans(a_lengths), spans(b_lengths)
        n_bytes = int(a.starts[-1])
        self.links, self.shared_bytes = row_products(a, transposed(b, n_bytes))
        a_ends, b_ends = a.starts[1:], b.starts[1:]
        self.ends = np.intersect1d(a_ends, b_ends, assume_unique=True)  # bytes at which groups end
        self.a_group, self.b_group = (np.searchsorted(self.ends, x) for x in (a_ends, b_ends))
        self._by_group = (Csr(np.arange(len(a_ends) + 1), self.a_group),
                          transposed(Csr(np.arange(len(b_ends) + 1), self.b_group), len(self.ends)))

    def linked(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the two tokens of every overlap link."""
        return np.repeat(np.arange(len(self.links.starts) - 1), np.diff(self.links.starts)), self.links.columns

    def group_link_counts(self) -> np.ndarray:
        """For each token of the first side, how many of the other's are in its group."""
        return product_sizes(*self._by_group)

    def group_links(self) -> Csr:
        """The tokens of the other side that are in the same group; very many in long groups."""
        return row_products(*self._by_group)[0]


class TokenizerPair:
    """A byte-level BPE (side a) and a piece model with byte fallback (side b)."""

    def __init__(self, description: str, piece_model: bytes):
        # without added tokens, their strings in a text are ordinary text
        self.bpe = ByteBpe(json.dumps(json.loads(description) | {"added_tokens": []}))
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        content = [self._piece_bytes(k) for k in range(self.pieces.get_piece_size())]
        self.content = [self.bpe.token_bytes, np.array([*content, b""], object)[:-1]]
        self.lengths = [np.array([len(x) for x in side], np.int64) for side in self.content]
        self.names = [{end: np.array([b"%d" % k + end for k in range(len(side))] + [b""], object) for end in ends}
                      for side, ends in zip(self.content, ((b",", b"|"), (b",", b";")))]

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[1:-1], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, n + 1 offsets) of both sides for a space and each text; a text that a side changes has no ids."""
        expected = [" " + text for text in texts]
        ids, offsets = self.bpe.encode(expected)
        sides = [[ids[x:y].astype(np.int64) for x, y in zip(offsets, offsets[1:])],
                 [np.array(x, np.int64) for x in self.pieces.encode(texts, num_threads=1)]]
        same = [all(b"".join(content[side[k]].tolist()) == text.encode("utf-8", "replace") for content, side in zip(self.content, sides))
                for k, text in enumerate(expected)]
        sides = [[own if fits else own[:0] for own, fits in zip(side, same)] for side in sides]
        return [(np.concatenate([*side, np.zeros(0, np.int64)]), np.concatenate([[0], np.cumsum([len(x) for x in side], dtype=np.int64)]))
                for side in sides]

    def group_names(self, a: np.ndarray, b: np.ndarray, aligned: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """Ids as text, group after group, each with the sign that follows it; and where each group ends."""
        sizes = [np.bincount(x, minlength=len(aligned.ends)) for x in (aligned.a_group, aligned.b_group)]
        a_before, b_before = (np.cumsum(x) - x for x in sizes)
        out = np.empty(len(a) + len(b), object)
        for ids, group, others, names, last in (
                (a, aligned.a_group, b_before, self.names[0], b"|"), (b, aligned.b_group, a_before + sizes[0], self.names[1], b";")):
            ends = np.append(group[1:] != group[:-1], True)[:len(ids)]
            out[np.arange(len(ids)) + others[group]] = np.where(ends, names[last][ids], names[b","][ids])
        return out, a_before + b_before + sizes[0] + sizes[1]


@functools.lru_cache(maxsize=1)
def load_pair(description: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(description, piece_model)


def text_parts(text: str) -> Iterator[str]:
    """The text in parts that each follow a space, like the text itself, in which no token goes on from one to the next."""
    for k, part in enumerate(long_text_parts(text)):
        yield part[1:] if k else part


class AlignedTexts:
    """Both tokenizations of a block of texts, one text after the other, and where each text begins."""

    def __init__(self, pair: TokenizerPair, texts: list[str]):
        parts = [list(text_parts(text)) if text else [] for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in parts])
        (a, a_at), (b, b_at) = pair.encode([x for own in parts for x in own])
        changed = np.zeros(len(texts), bool)
        changed[owner[np.diff(a_at) == 0]] = True
        if changed.any():  # of a text in parts, all others go too
            keep = ~changed[owner]
            a, b = (ids[np.repeat(keep, np.diff(at))] for ids, at in ((a, a_at), (b, b_at)))
            a_at, b_at = (np.concatenate([[0], np.cumsum(np.diff(at)[keep])]) for at in (a_at, b_at))
            owner = owner[keep]
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.a, self.b, self.a_at, self.b_at = a, b, a_at[edges], b_at[edges]
        lengths = pair.lengths[0][a]
        self.aligned = Alignment(lengths, pair.lengths[1][b])
        byte_at = np.concatenate([[0], np.cumsum(lengths)])[self.a_at]
        self.group_at = np.searchsorted(self.aligned.ends, byte_at, "right")
        self.link_at = self.aligned.links.starts[self.a_at]

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pairs, times, where each text's begin): every text's distinct pairs of linked ids, a * IDS + b, and their links."""
        row, column = self.aligned.linked()
        text = np.repeat(np.arange(len(self.link_at) - 1), np.diff(self.link_at))
        key, times = np.unique((text * IDS + self.a[row]) * IDS + self.b[column], return_counts=True)
        return key % (IDS * IDS), times, np.searchsorted(key, np.arange(len(self.link_at)) * IDS * IDS)


def _lists(values: list[np.ndarray], starts: np.ndarray, names: list[str] | None = None) -> pa.ListArray:
    """One list for each text, of numbers or of structs."""
    columns = [pa.array(x.astype(np.int32)) for x in values]
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays(columns, names) if names else columns[0])


def _blocks(shared, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, TokenizerPair, AlignedTexts]]:
    """The doc_ids and aligned texts of a batch, in blocks of about a MB."""
    pair = load_pair(*shared.value)
    for first, end in row_blocks(flat_text(batch.column("text"))[1]):
        texts = [x or "" for x in batch.column("text").slice(first, end - first).to_pylist()]
        yield batch.column("doc_id").slice(first, end - first), pair, AlignedTexts(pair, texts)


def _share(docs: DataFrame, tokenizer: str | None, pieces: str | None):
    """Both tokenizers' files (a few MB, whatever the data) as one broadcast value."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as first, open(pieces or default_pieces(), "rb") as second:
        return docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """(doc_id, a_tokens, b_tokens, links, groups) of every whole text.

    Both sides tokenize a space and the text. ``links`` are the pairs of tokens, by
    their places from 0, that share ``n_bytes`` bytes; ``groups`` say how many tokens
    of each side come before the end of each group. Null and empty texts, and texts
    that a tokenizer changes, have no tokens. Repeated rows and null ids give a row each.
    """
    shared = _share(docs, tokenizer, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, block in _blocks(shared, batch):
                row, column = block.aligned.linked()
                text = np.repeat(np.arange(len(ids)), np.diff(block.link_at))
                last = np.searchsorted(block.aligned.a_group, np.arange(len(block.aligned.ends)), "right"), np.searchsorted(
                    block.aligned.b_group, np.arange(len(block.aligned.ends)), "right")
                group_text = np.repeat(np.arange(len(ids)), np.diff(block.group_at))
                yield pa.RecordBatch.from_arrays(
                    [ids, _lists([block.a], block.a_at), _lists([block.b], block.b_at),
                     _lists([row - block.a_at[text], column - block.b_at[text], block.aligned.shared_bytes], block.link_at, ["a", "b", "n_bytes"]),
                     _lists([last[0] - block.a_at[group_text], last[1] - block.b_at[group_text]], block.group_at, ["a", "b"])],
                    ["doc_id", "a_tokens", "b_tokens", "links", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, a_tokens array<int>, b_tokens array<int>, links array<struct<a: int, b: int, n_bytes: int>>, "
             "groups array<struct<a: int, b: int>>")


def _digests(docs: DataFrame, tokenizer: str | None, pieces: str | None) -> DataFrame:
    shared = _share(docs, tokenizer, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << ROWS_OF_A_TASK
        for batch in batches:
            for ids, pair, block in _blocks(shared, batch):
                names, name_ends = pair.group_names(block.a, block.b, block.aligned)
                name_at = np.concatenate([[0], name_ends])[block.group_at]
                texts = [b"".join(names[x:y].tolist())[:-1] for x, y in zip(name_at, name_at[1:])]
                near = np.concatenate([[0], np.cumsum(block.aligned.group_link_counts())])[block.a_at]
                key, times, key_at = block.linked_ids()
                pairs = pa.ListArray.from_arrays(pa.array(key_at.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(key), pa.array(times.astype(np.int32))], ["pair", "times"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(ids))), ids, *(pa.array(np.diff(x)) for x in (block.a_at, block.b_at, block.group_at, block.link_at, near)),
                     pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in texts]), pairs],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "pairs"])
                row += len(ids)

    return docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, "
             "pairs array<struct<pair: long, times: int>>")


def summarize_alignment(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the two tokenizations of every whole text fit, and how usual its links are in the corpus.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256,
    n_group_links). A pair of ids counts as often as the corpus links it; ``n_best`` are
    the links whose pair no other pair with the same second id exceeds, and
    ``count_sum`` adds up the counts of a text's links. ``groups_sha256`` is the digest
    of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``. Texts without tokens, as in
    ``align_tokens``, have zeros and an empty digest. Every repeated row counts.
    """
    work = WorkFolder(docs.sparkSession, "token-alignment")
    aligned = work.keep(_digests(docs, tokenizer, pieces), "aligned")
    linked = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.pair", "p.times")
    counted = linked.groupBy("pair").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % int(IDS)))
    counts = work.keep(counted.select("pair", "count", (F.col("count") == highest).alias("best")), "counts")
    known = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = linked.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")]
    return aligned.drop("pairs").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256", "n_group_links")
