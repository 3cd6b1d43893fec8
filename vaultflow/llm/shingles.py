"""Hashes of word shingles, computed for many texts at once.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
A text's shingles are its distinct runs of five words; a text of fewer words is
one shingle as a whole, and a text without words has none. Shingles are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vaultflow.llm.columns import BLOCK_BYTES, flat_text, mix, powers, row_blocks

WORDS_PER_SHINGLE = 5
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[WHITE] = 0
    return values


BYTE_VALUES = _byte_values()
PLACES = mix(np.arange(1001, 1001 + WORDS_PER_SHINGLE, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows that lie in ``data``, and each row's n + 1 word offsets."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # cut where a word has ended
            gaps = np.flatnonzero(WHITE[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else _word_end(data, offsets, end)
        part = data[at:end]
        inside = ~WHITE[part]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        starts[rows] |= inside[rows]
        starts = np.flatnonzero(starts)
        if len(starts):
            up, down = powers(1 << max(20, (len(part) - 1).bit_length()))
            hashes.append(mix(np.add.reduceat(BYTE_VALUES[part] * up[:len(part)], starts) * down[starts]))
            places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def _word_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The next white space or row start after ``at``."""
    row = int(offsets[np.searchsorted(offsets, at)])
    gap = np.flatnonzero(WHITE[data[at:row]])
    return at + int(gap[0]) + 1 if len(gap) else row


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow column; null has none."""
    data, offsets = flat_text(column)
    for first, end in row_blocks(offsets, 4 * BLOCK_BYTES):
        a, b = offsets[first], offsets[end]
        words, at = word_hashes(data[a:b], offsets[first:end + 1] - a)
        n = WORDS_PER_SHINGLE
        runs = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n if len(runs) else 0):
            runs += words[k:len(runs) + k] * PLACES[k]
        runs = mix(runs)
        for i, j in zip(at.tolist(), at[1:].tolist()):
            if j - i >= n:
                yield np.unique(runs[i:j - n + 1])
            elif j > i:
                yield mix((words[i:j] * PLACES[:j - i]).sum(keepdims=True, dtype=np.uint64) + np.uint64(j - i))
            else:
                yield words[:0]
