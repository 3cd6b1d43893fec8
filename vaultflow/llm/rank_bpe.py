"""Byte-level BPE encoding and decoding with a list of ranked tokens.

Each word of a text is looked up in two tiers. Most words are tokens as a whole:
a minimal perfect hash of the vocabulary gives the one token that a word can be,
and comparing their characters tells whether it is. This is done for all words
of a block of texts at once. The other words are merged from their bytes: the
parts form a linked list, a heap holds the neighbours that can merge, and the
lowest rank goes first, the leftmost of equals. The time for a word without any
spaces, however long, so stays close to proportional to its length.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultflow.llm.bpe import LONG_TEXT, WORD_GAP, character_tables, encoded_blocks, word_starts
from vaultflow.llm.columns import STEP, mix, powers, ranges

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BUCKET_KEYS = 3  # keys of a bucket of the perfect hash, on average
SEEDS = np.arange(1, 257, dtype=np.uint64)
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64  # longer words are merged anew each time


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: n keys get the places 0 to n - 1.

    Keys fall into small buckets. Each bucket, the fullest first, takes the first
    seed that moves all its keys to free places; a bucket of one key names its
    place directly.
    """

    def __init__(self, keys: np.ndarray):
        self.size = np.uint64(max(len(keys), 1))
        self.buckets = np.uint64(len(keys) // BUCKET_KEYS + 1)
        self.seeds, self.places = np.zeros(int(self.buckets), np.uint64), np.full(int(self.buckets), -1, np.int64)
        bucket = (keys % self.buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(int(self.buckets) + 1))
        free = np.ones(int(self.size), bool)
        sizes = np.diff(edges)
        for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)].tolist():
            own, first = keys[order[edges[b]:edges[b + 1]]], np.uint64(0)
            while True:
                places = np.sort(self._moved(own[None, :], (SEEDS + first)[:, None]), 1)
                fits = free[places].all(1) & (places[:, 1:] != places[:, :-1]).all(1)
                if fits.any():
                    break
                first += np.uint64(len(SEEDS))
            at = int(fits.argmax())
            self.seeds[b] = SEEDS[at] + first
            free[places[at]] = False
        single = np.flatnonzero(sizes == 1)
        self.places[single] = np.flatnonzero(free)[:len(single)]

    def _moved(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds * np.uint64(STEP)) % self.size).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; keys that the hash wasn't made of get the place of some other."""
        bucket = (keys % self.buckets).astype(np.int64)
        return np.where(self.places[bucket] >= 0, self.places[bucket], self._moved(keys, self.seeds[bucket]))


def points_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def hash_words(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that begin at ``starts``, each up to the next."""
    up, down = powers(1 << max(20, (len(points) - 1).bit_length()))
    return mix(np.add.reduceat(character_tables()[1][points] * up[:len(points)], starts) * down[starts])


class RankBpe:
    """One vocabulary of tokens whose ranks are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.token_bytes = np.full(max(ranks.values()) + 1, b"", object)
        texts, ids = [], []
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
            try:
                texts.append(token.decode())
                ids.append(rank)
            except UnicodeDecodeError:  # part of a character, so never a whole word
                continue
        lengths = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(lengths) - lengths
        self.points = points_of("".join(texts))
        keys = hash_words(self.points, starts)
        self.hash = PerfectHash(keys)
        place = self.hash.look_up(keys)
        self.ids, self.starts, self.lengths = (np.zeros(len(texts), np.int64) for _ in range(3))
        self.ids[place], self.starts[place], self.lengths[place] = ids, starts, lengths
        self.remembered: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one unsigned 32-bit array, and the n + 1 offsets."""
        parts = [part for text in texts for part in long_text_parts(text)]
        found = [self._encode_block(block) for block in part_blocks(parts)]
        if len(found) == 1 and len(parts) == len(texts):
            return found[0]
        counts = np.concatenate([np.diff(offsets) for _, offsets in found])
        part_ends = np.cumsum([sum(1 for _ in long_text_parts(text)) for text in texts])
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return np.concatenate([ids for ids, _ in found]), offsets[np.concatenate([[0], part_ends])]

    def _encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        points = points_of(joined)
        edges = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
        if not len(points):
            return np.zeros(0, "<u4"), edges
        starts = np.flatnonzero(word_starts(points, edges[:-1][np.diff(edges) > 0]))
        ends = np.append(starts[1:], len(points))
        tokens, whole = self._whole_words(points, starts, ends)
        rest = np.flatnonzero(~whole)
        merged = [self._merged(joined[a:b]) for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
        counts = np.ones(len(starts), np.int64)
        counts[rest] = [len(ids) for ids in merged]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(int(before[-1]), "<u4")
        ids[before[:-1][whole]] = tokens[whole]
        ids[ranges(before[rest], counts[rest])] = [x for own in merged for x in own]
        return ids, before[np.searchsorted(starts, edges)]

    def _whole_words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token that each word can be, and whether it is that token, character by character."""
        place = self.hash.look_up(hash_words(points, starts))
        lengths = ends - starts
        whole = self.lengths[place] == lengths
        at, size = np.flatnonzero(whole), lengths[whole]
        if len(at):
            same = points[ranges(starts[at], size)] == self.points[ranges(self.starts[place[at]], size)]
            whole[at] = np.logical_and.reduceat(same, np.cumsum(size) - size)
        return self.ids[place], whole

    def _merged(self, word: str) -> list[int]:
        ids = self.remembered.get(word)
        if ids is None:
            ids = self.merge(word.encode("utf-8", "replace"))
            if len(word) <= REMEMBERED_LENGTH:
                if len(self.remembered) >= REMEMBERED_WORDS:
                    self.remembered.clear()
                self.remembered[word] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word, merged from its single bytes."""
        size, ranks = len(word), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(ranks[pair], k, k + 2) for k in range(size - 1) if (pair := word[k:k + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if not 0 < middle < end or after[middle] != end:
                continue  # one of the two parts has merged with another since
            after[start], after[middle], before[end] = end, 0, start
            if end < size:
                self._offer(heap, word, start, after[end])
            if start:
                self._offer(heap, word, before[start], end)
        ids, at = [], 0
        while at < size:
            ids.append(ranks[word[at:after[at]]])
            at = after[at]
        return ids

    def _offer(self, heap: list[tuple[int, int, int]], word: bytes, start: int, end: int) -> None:
        if end - start <= self.longest and (rank := self.ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.token_bytes[ids].tolist())


def long_text_parts(text: str) -> Iterator[str]:
    """The text, cut if it is very long, at single spaces between words: these begin a word in any case."""
    at = 0
    while len(text) - at > LONG_TEXT and (gap := WORD_GAP.search(text, at + LONG_TEXT)):
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


def part_blocks(parts: list[str]) -> Iterator[list[str]]:
    """Consecutive parts of about ``LONG_TEXT`` characters together."""
    block, size = [], 0
    for part in parts:
        if block and size + len(part) > 2 * LONG_TEXT:
            yield block
            block, size = [], 0
        block.append(part)
        size += len(part)
    yield block


@functools.lru_cache(maxsize=2)
def load_ranks(content: bytes) -> RankBpe:
    """The vocabulary of a rank file (base64 token and rank on each line), built once per worker process."""
    return RankBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})


def share_ranks(df: DataFrame, rank_file: str | None):
    """The rank file's content (under a MB, whatever the data) as a broadcast value."""
    with open(rank_file or default_ranks(), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_with_ranks(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, tokens array<int>) of every whole text; null and empty texts have no tokens."""
    shared = share_ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(shared.value)
        for batch in batches:
            for first, end, ids, offsets in encoded_blocks(batch, bpe):
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def decode_with_ranks(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, content binary) from (doc_id, tokens array<int>): the tokens' bytes, none for null."""
    shared = share_ranks(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(shared.value)
        for batch in batches:
            content = [bpe.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content, pa.binary())], ["doc_id", "content"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, content binary")


def rank_round_trip_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every whole text and keep only digests of both results.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256): the hash of the ids as
    little-endian unsigned 32-bit integers and of the bytes decoded from them.
    Null texts count as empty; repeated rows and null ids give a row each, and
    other columns are not looked at.
    """
    shared = share_ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(shared.value)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for _, _, ids, offsets in encoded_blocks(batch, bpe):
                counts.extend(np.diff(offsets).tolist())
                for a, b in zip(offsets, offsets[1:]):
                    of_ids.append(hashlib.sha256(ids[a:b].data).hexdigest())
                    of_bytes.append(hashlib.sha256(bpe.decode(ids[a:b])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
