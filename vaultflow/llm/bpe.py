"""Byte-level BPE encoding and decoding of document texts.

Encoding works on blocks of texts in flat arrays. Word boundaries come from
character classes, and words are told apart by 64-bit hashes. Words not seen
before are merged together: their symbols lie in one array, each round takes
the lowest-rank pair of every word, found by binary search over the sorted pair
keys of the merge table, and merges all its places; words leave the array when
no pair of theirs can merge. A worker remembers the ids of the words it has
met; that memory is emptied at a fixed size, which changes no result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vaultflow.llm.columns import flat_text, mix, powers, ranges, row_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
SLOTS = 1 << 21
REMEMBERED_WORDS = SLOTS // 2
NO_RANK = 1 << 40
LONG_TEXT = 1 << 20
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
LETTER, NUMBER, OTHER, SPACE = range(4)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and random 64-bit value of every code point."""
    points = [chr(c) if not 0xD800 <= c < 0xE000 else "a" for c in range(0x110000)]
    everything = "".join(points)
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            kinds[run.start():run.end()] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin: runs of letters, numbers or other signs, each with one space before it.

    Of longer white space the last character stands apart from the rest, and the
    English endings 's 't 'm 'd 're 've 'll are words of their own.
    """
    size = len(points)
    kinds = character_tables()[0][points]
    fresh = np.zeros(size + 1, bool)
    fresh[text_starts] = True
    fresh[size] = True
    change = fresh[:size].copy()
    change[1:] |= kinds[1:] != kinds[:-1]
    blank = kinds == SPACE
    starts = change.copy()
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~fresh[1:size]
    starts[1:] &= ~((points[:-1] == 32) & ~blank[1:] & ~fresh[1:size])
    mark = np.flatnonzero((points == 39) & starts)
    mark = mark[mark + 1 < size]
    mark = mark[~fresh[mark + 1] & (kinds[mark + 1] == LETTER)]
    after = points[mark + 1]
    third = np.where(fresh[mark + 2], 0, points[np.minimum(mark + 2, size - 1)])
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = ((after == ord("r")) | (after == ord("v"))) & (third == ord("e")) | (after == ord("l")) & (third == ord("l"))
    starts[mark[one | two] + 1] = False
    rest = np.concatenate([mark[one] + 2, mark[two] + 3])
    starts[rest[rest < size]] = True
    return starts


class ByteBpe:
    """One byte-level BPE vocabulary, read from a tokenizer's JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        vocab: dict[str, int] = dict(spec["model"]["vocab"])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        back = {c: b for b, c in letters.items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = np.full(max([*vocab.values(), *added.values()]) + 1, b"", object)
        for token, number in vocab.items():
            self.token_bytes[number] = bytes(back[c] for c in token)
        for token, number in added.items():
            self.token_bytes[number] = token.encode()
        self.added = added
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._forget()

    def _forget(self) -> None:
        self.slots, self.numbers = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one unsigned 32-bit array, and the n + 1 offsets."""
        parts = [self._parts(text) for text in texts]
        if all(len(text) == 1 for text in parts):
            return self._encode_plain(texts)
        ids, offsets = self._encode_plain(["" if p in self.added else p for text in parts for p in text])
        out, ends, k = [], [0], 0
        for text in parts:
            for part in text:
                out.append(np.array([self.added[part]], "<u4") if part in self.added else ids[offsets[k]:offsets[k + 1]])
                k += 1
            ends.append(ends[-1] + sum(map(len, out[len(out) - len(text):])))
        return np.concatenate(out), np.array(ends, np.int64)

    def _parts(self, text: str) -> list[str]:
        """The text cut around added tokens and, if very long, at spaces where words end in any case."""
        parts = [text] if self.marks is None else self.marks.split(text)
        if len(text) <= LONG_TEXT:
            return parts
        cut = []
        for part in parts:
            while len(part) > LONG_TEXT and (gap := WORD_GAP.search(part, LONG_TEXT)):
                cut.append(part[:gap.start()])
                part = part[gap.start():]
            cut.append(part)
        return cut

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        edges = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
        if not len(points):
            return np.zeros(0, "<u4"), edges
        starts = np.flatnonzero(word_starts(points, edges[:-1][np.diff(edges) > 0]))
        up, down = powers(1 << max(20, (len(points) - 1).bit_length()))
        hashes = np.add.reduceat(character_tables()[1][points] * up[:len(points)], starts) * down[starts]
        hashes = mix(hashes) | np.uint64(1)
        words = self._numbers_of(hashes, starts, joined)
        lengths = self.offsets[words + 1] - self.offsets[words]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.offsets[words], lengths)].astype("<u4"), before[np.searchsorted(starts, edges)]

    def _numbers_of(self, hashes: np.ndarray, starts: np.ndarray, joined: str) -> np.ndarray:
        """Numbers of the words with these hashes; new words are merged and remembered first."""
        words, missing = self._look_up(hashes)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if len(self.offsets) + len(new) > REMEMBERED_WORDS:
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
            at = missing[first]
            ends = np.append(starts, len(joined))[at + 1]
            ids, offsets = self.merge_words([joined[a:b].encode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends.tolist())])
            self._remember(new, np.arange(len(new)) + len(self.offsets) - 1)
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            words[missing], _ = self._look_up(hashes[missing])
        return words

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remembered word numbers, and where there are none."""
        slot = (hashes >> np.uint64(20)).astype(np.int64) & (len(self.slots) - 1)
        held = self.slots[slot]
        words = self.numbers[slot].astype(np.int64)
        missing = [np.zeros(0, np.int64)]
        left = np.flatnonzero(held != hashes)
        while len(left):
            empty = self.slots[slot[left]] == 0
            missing.append(left[empty])
            left = left[~empty]
            slot[left] = (slot[left] + 1) & (len(self.slots) - 1)
            words[left] = self.numbers[slot[left]]
            left = left[self.slots[slot[left]] != hashes[left]]
        return words, np.sort(np.concatenate(missing))

    def _remember(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        while 2 * len(self.offsets) + 2 * len(hashes) > len(self.slots):  # a single block can hold very many words
            old = self.slots != 0
            hashes, numbers = np.concatenate([self.slots[old], hashes]), np.concatenate([self.numbers[old], numbers])
            self.slots, self.numbers = np.zeros(2 * len(self.slots), np.uint64), np.zeros(2 * len(self.slots), np.int32)
        slot = (hashes >> np.uint64(20)).astype(np.int64) & (len(self.slots) - 1)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.slots[slot[left]] == 0]
            self.slots[slot[free]] = hashes[free]
            won = free[self.slots[slot[free]] == hashes[free]]
            self.numbers[slot[won]] = numbers[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slot[left] = (slot[left] + 1) & (len(self.slots) - 1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word (given as bytes), merged together in rounds; n + 1 offsets."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self._ranks(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, sizes)
            ended = lowest == NO_RANK
            done_symbols.append(symbols[ended])
            done_owners.append(owner[ended])
            hit = np.flatnonzero((rank == lowest) & ~ended)
            # of a pair that overlaps itself, as in "aaa", every second place merges, from the left
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1), hit, 0)[:len(hit)])
            hit = hit[(hit - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stay = ~ended
            stay[hit + 1] = False
            hit = (np.cumsum(stay) - 1)[hit]
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            changed = np.zeros(len(symbols), bool)
            changed[hit] = changed[np.maximum(hit - 1, 0)] = True
            changed = np.flatnonzero(changed)
            rank[changed] = self._ranks(symbols, owner, changed)
        owner = np.concatenate(done_owners)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])
        return np.concatenate(done_symbols)[np.argsort(owner, kind="stable")], offsets

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that begins at each place; NO_RANK if it can't merge."""
        after = np.minimum(places + 1, len(symbols) - 1)
        key = symbols[places] << 32 | symbols[after]
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        fits = (self.pair_keys[at] == key) & (owner[places] == owner[after]) & (after > places)
        return np.where(fits, self.pair_ranks[at], NO_RANK)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.token_bytes[ids].tolist()).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_bpe(description: str) -> ByteBpe:
    """The vocabulary of this description, built once per worker process."""
    return ByteBpe(description)


def share_description(df: DataFrame, tokenizer: str | None):
    """The tokenizer's JSON text (a few MB, whatever the data) as a broadcast value."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encoded_blocks(batch: pa.RecordBatch, bpe: ByteBpe) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, offsets) of blocks of a batch's column ``text``; null is empty."""
    column = batch.column("text")
    _, offsets = flat_text(column)
    for first, end in row_blocks(offsets):
        yield first, end, *bpe.encode([x or "" for x in column.slice(first, end - first).to_pylist()])


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, tokens array<int>) of every whole text; null and empty texts have no tokens."""
    shared = share_description(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(shared.value)
        for batch in batches:
            for first, end, ids, offsets in encoded_blocks(batch, bpe):
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, tokens array<int>); null tokens give an empty text."""
    shared = share_description(encoded, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every whole text and keep only digests of both results.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256): the hash of the ids
    as little-endian unsigned 32-bit integers and of the decoded text's UTF-8,
    which show whether a corpus tokenises alike under two versions and whether
    decoding gives the texts back. Null texts count as empty; repeated rows and
    null ids give a row each.
    """
    shared = share_description(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(shared.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for _, _, ids, offsets in encoded_blocks(batch, bpe):
                counts.extend(np.diff(offsets).tolist())
                for a, b in zip(offsets, offsets[1:]):
                    of_ids.append(hashlib.sha256(ids[a:b].data).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode(ids[a:b]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
