"""Language identification by the nearest centroid of character n-grams.

A text is a vector of hashed letter trigrams, lower-cased, with everything that
is no letter as a word edge; counts are damped, weighted by inverse document
frequency and normalised. Each language has several centroids, found by
clustering its training texts, so that a language may have more than one kind
of text. The nearest centroid by cosine decides; texts without letters, or
further away than nearly all training texts are from theirs, are rejected as ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.bpe import LETTER, character_tables
from vaultflow.llm.columns import flat_text, row_blocks
from vaultflow.llm.training import HASH_RANGE

TRAINING_ROWS = 6_000  # of each language at most
BUCKETS = 2048
CENTROIDS = 4
SHARPNESS = 20.0
BLOCK_ROWS = 512  # texts counted at once, however short
REJECTED = 0.002  # share of a language's training texts that lie further away than the distance it sets
UNKNOWN = "und"


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of (texts, buckets) trigram counts; a text without letters is all zeros."""
    _, offsets = flat_text(column)
    for first, end in ((at, min(at + BLOCK_ROWS, end)) for first, end in row_blocks(offsets) for at in range(first, end, BLOCK_ROWS)):
        texts = [(x or "").lower() for x in column.slice(first, end - first).to_pylist()]
        points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
        letter = character_tables()[0][points] == LETTER
        signs = np.where(letter, points, 0).astype(np.uint32)
        middle = np.flatnonzero(letter)
        grams = signs[middle - 1] * np.uint32(0x9E3779B1) + signs[middle] * np.uint32(0x85EBCA77) + signs[middle + 1] * np.uint32(0xC2B2AE3D)
        grams = (grams ^ grams >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(21)
        ends = np.cumsum([len(x) + 1 for x in texts])
        rows = np.searchsorted(ends, middle, "left")
        yield np.bincount(rows * BUCKETS + grams, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # inverse document frequencies
    centroids: np.ndarray  # (languages, centroids, buckets)
    max_distance: float = 1.0  # cosine distance beyond which a text is in no known language

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _normalised(np.log1p(counts) * self.weights)

    def similarities(self, counts: np.ndarray) -> np.ndarray:
        """Cosine with the nearest centroid of every language."""
        shape = self.centroids.shape
        return (self.vectors(counts) @ self.centroids.reshape(-1, shape[2]).T).reshape(-1, *shape[:2]).max(2)


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster_centres(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from starting points that lie far apart."""
    centres = [_normalised(vectors.mean(0))]
    while len(centres) < count:
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(1))])
    found = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(1)
        found = np.array([_normalised(vectors[nearest == k].mean(0)) if (nearest == k).any() else found[k] for k in range(count)])
    return found


def train_language(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` texts of each known ``lang`` at most, taken by a hash of doc_id."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    chosen = (known.join(F.broadcast(shares), "lang")
              .filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < F.col("share") * HASH_RANGE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.uint16).tobytes() for block in trigram_counts(batch.column("text")) for x in np.minimum(block, 65535)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "counts"])

    def frequencies(own: pa.Table) -> pa.Table:
        return pa.table({"n": pa.array([len(own)], pa.int64()), "texts_with": pa.array([(_counts(own) > 0).sum(0).astype(np.int64).tobytes()], pa.binary())})

    table = chosen.select("lang", "text").mapInArrow(run, "lang string, counts binary").persist()
    seen = table.groupBy("lang").applyInArrow(frequencies, "n long, texts_with binary").collect()
    if not seen:
        table.unpersist()
        return LanguageModel((), np.ones(BUCKETS), np.zeros((0, CENTROIDS, BUCKETS)))
    texts_with = sum(np.frombuffer(r["texts_with"], np.int64) for r in seen)
    weights = np.log((1 + sum(r["n"] for r in seen)) / (1 + texts_with)) + 0.1

    def centres(own: pa.Table) -> pa.Table:
        vectors = _normalised((np.log1p(_counts(own).astype(np.float32)) * weights).astype(np.float32))
        found = cluster_centres(vectors, CENTROIDS).astype(np.float64)
        near = (vectors @ found.T).max(1)[vectors.any(1)]
        return pa.table({"lang": own.column("lang").slice(0, 1), "centres": pa.array([found.tobytes()], pa.binary()),
                         "distance": pa.array([1 - float(np.quantile(near, REJECTED, method="lower")) if len(near) else 0.0])})

    rows = sorted(table.groupBy("lang").applyInArrow(centres, "lang string, centres binary, distance double").collect())
    table.unpersist()
    centroids = np.array([np.frombuffer(r["centres"]).reshape(CENTROIDS, BUCKETS) for r in rows])
    return LanguageModel(tuple(r["lang"] for r in rows), weights, centroids, min(1.0, max(r["distance"] for r in rows) + 1e-6))


def _counts(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint16).reshape(-1, BUCKETS)


def identify_language(docs: DataFrame, model: LanguageModel, max_distance: float | None = None) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    ``und`` with score 0 if the text is null or has no letter, if its cosine
    distance from every centroid is over ``max_distance`` (by default the model's
    own; 1 rejects no text with letters), or if the model knows no language. Ties go
    to the language that sorts first.
    """
    limit = model.max_distance if max_distance is None else max_distance
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for counts in trigram_counts(batch.column("text")):
                if not model.languages:
                    names += [UNKNOWN] * len(counts)
                    scores += [0.0] * len(counts)
                    continue
                near = model.similarities(counts)
                odds = np.exp(SHARPNESS * (near - near.max(1, keepdims=True)))
                known = counts.any(1) & ((1 - near.max(1) <= limit) | (limit >= 1))
                names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(near.argmax(1).tolist(), known.tolist())]
                scores += np.where(known, 1 / odds.sum(1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
