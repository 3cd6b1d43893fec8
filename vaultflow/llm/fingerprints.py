"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest of a text's distinct shingle hashes
(all of them, if fewer), as base64 text. Fingerprints of a document's parts
merge into that of the whole; two fingerprints estimate the resemblance and
containment of the shingle sets, and one gives the number of distinct shingles.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultflow.llm.shingles import shingle_sets

SIZE = 128


def to_text(hashes: np.ndarray) -> str:
    return binascii.b2a_base64(hashes.astype("<u8").tobytes(), newline=False).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(binascii.a2b_base64(fingerprint), "<u8")


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of all parts together."""
    return np.unique(np.concatenate(sketches))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all shingles of both; 1 for two empty texts."""
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    distinct = len(both) - int(twice.sum())
    if not distinct:
        return 1.0
    kept = min(size, distinct)
    # the kept smallest distinct hashes end where so many hashes have begun
    last = both[np.flatnonzero(np.append(True, ~twice))[kept - 1]]
    return float((twice & (both[1:] <= last)).sum() / kept)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size=size), size)
    return min(1.0, common / distinct_shingles(a, size))


def fingerprint_columns(df: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None,
                        keep: list[str] | None = None, size: int = SIZE) -> DataFrame:
    """Fingerprints of whole text columns, and how alike pairs of them are.

    ``texts`` maps each new column to the text column it is made from;
    ``likeness`` maps new columns to pairs of those new columns. The columns in
    ``keep`` pass through. A null text counts as empty: its fingerprint is the
    empty string, which resembles another empty one fully and anything else
    not at all. Equal texts have equal fingerprints; every row gives one row.
    """
    keep, likeness = keep or [], likeness or {}
    kept = df.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"`{c}` string" for c in texts), *(f"`{c}` double" for c in likeness)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = {c: [s[:size] for s in shingle_sets(batch.column(source))] for c, source in texts.items()}
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(map(to_text, sketches[c]), pa.string()) for c in texts]
            columns += [pa.array(map(resemblance, sketches[a], sketches[b], [size] * len(batch)), pa.float64()) for a, b in likeness.values()]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *texts, *likeness])

    return df.select(*dict.fromkeys([*keep, *texts.values()])).mapInArrow(run, schema)
