"""Toxicity by compression distance: which dictionary shortens a text's windows more.

A window is one word, or a part of a long one, written as a code for each of its
beginnings. Words end at white space and at punctuation; a run of more letters
than a window holds is read from every letter on, so that later parts of
compounds and scripts without spaces count as well. The codes mean that a
match in a dictionary means that a known beginning came back, never that some
letters within a word look alike. One zstandard dictionary holds beginnings
that toxic training texts have far more often than chance allows, the other the
common beginnings of ordinary texts. A window counts as toxic if the toxic
dictionary makes it shorter than the ordinary one by a calibrated number of
bytes; a text's score follows from its toxic windows among all its windows, by
the rates that both kinds of training text show.
"""

from __future__ import annotations

import functools
import hashlib
import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.columns import flat_text, row_blocks
from vaultflow.llm.training import labelled_texts
from vaultflow.session import bound_batches

TRAINING_ROWS = 6_000  # of each class at most
SHORTEST, LONGEST = 3, 9  # letters of a beginning
CODE_BYTES = 12
ORDINARY_BEGINNINGS = 3_000
TOXIC_BEGINNINGS = 2_000
CHANCE = 1e-6  # of a beginning to be so much more frequent in toxic texts by accident
REMEMBERED_WORDS = 300_000
REMEMBERED_LETTERS = 64  # longer runs hardly come back


def beginnings(word: str) -> list[str]:
    """The word's first letters, from ``SHORTEST`` on, and the whole word with its end if short."""
    word = word[:LONGEST] + " " if len(word) <= LONGEST else word[:LONGEST]
    return [word[:n] for n in range(min(SHORTEST, len(word)), len(word) + 1)]


@functools.cache
def _signs() -> dict[int, str]:
    """A space for every punctuation mark and symbol."""
    return {k: " " for k in range(sys.maxunicode + 1) if unicodedata.category(chr(k))[0] in "PS"}


def pieces(run: str) -> list[str]:
    """The words of a run without white space."""
    return [run] if run.isalnum() else run.translate(_signs()).split()


def starts(piece: str) -> range:
    """Where the windows of a word begin: at each letter if it is too long for one."""
    return range(len(piece) - SHORTEST + 1 if len(piece) > LONGEST else 1)


def coded(parts: list[str]) -> bytes:
    return b"".join(hashlib.blake2b(p.encode("utf-8", "replace"), digest_size=CODE_BYTES).digest() for p in parts)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    threshold: int = 1
    toxic_rate: float = 0.02
    ordinary_rate: float = 1e-5
    prior: float = 0.1

    def score(self, hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Probability that texts with so many toxic windows are toxic."""
        odds = (math.log(self.prior / (1 - self.prior)) + hits * math.log(self.toxic_rate / self.ordinary_rate)
                - windows * (self.toxic_rate - self.ordinary_rate))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class Windows(dict):
    """Run without white space -> (toxic windows, windows); runs are compressed when first met.

    Windows that overlap a toxic one are not counted again.
    """

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.threshold = model.threshold
        self.known = frozenset(model.toxic)
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=15, chain_log=15, search_log=4, strategy=zstandard.STRATEGY_DFAST, min_match=7,
            write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.compressors = []
        for parts in (model.ordinary, model.toxic):
            content = zstandard.ZstdCompressionDict(coded([*parts, "", ""]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
        self.gain = functools.lru_cache(REMEMBERED_WORDS)(self.gain)

    def gain(self, start: str) -> int:
        """Bytes that the toxic dictionary saves against the ordinary one."""
        window = coded(beginnings(start))
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def toxic(self, start: str) -> bool:
        # without a known beginning the toxic dictionary cannot save a byte
        return not self.known.isdisjoint(beginnings(start)) and self.gain(start) >= self.threshold

    def __missing__(self, run: str) -> tuple[int, int]:
        hits, total = 0, 0
        for piece in pieces(run):
            total += -(-len(piece) // LONGEST)
            free = 0
            for at in starts(piece):
                if at >= free and self.toxic(piece[at:at + LONGEST + 1]):
                    hits, free = hits + 1, at + LONGEST
        found = hits or int(self.toxic(run[:LONGEST + 1])), max(total, 1)
        if len(run) <= REMEMBERED_LETTERS:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            self[run] = found
        return found


def window_counts(column: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Toxic windows and all windows of every text."""
    _, offsets = flat_text(column)
    hits, total = [], []
    for first, end in row_blocks(offsets):
        for text in column.slice(first, end - first).to_pylist():
            found = [windows[run] for run in (text or "").lower().split()]
            hits.append(sum(h for h, _ in found))
            total.append(sum(n for _, n in found))
    return np.array(hits, np.int64), np.array(total, np.int64)


def _beginning_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, toxic texts with it, ordinary texts with it), summed in blocks."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            runs = set(text.lower().split())
            words = runs | {piece[at:at + LONGEST + 1] for run in runs for piece in pieces(run) for at in starts(piece)}
            counts[label].update({p for w in words for p in beginnings(w)})
        parts = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array([counts[1][p] for p in parts], pa.int64()),
                                          pa.array([counts[0][p] for p in parts], pa.int64())], ["part", "toxic", "ordinary"])


def _by_chance(toxic: int, ordinary: int, share: float) -> float:
    """Bound on the chance that so many of a part's texts are toxic (Chernoff)."""
    total = toxic + ordinary
    seen = toxic / total
    if seen <= share:
        return 1.0
    rest = (1 - seen) * math.log((1 - seen) / (1 - share)) if seen < 1 else 0.0
    return math.exp(-total * (seen * math.log(seen / share) + rest))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts of each class; without toxic ones nothing is toxic."""
    bound_batches(docs.sparkSession)
    sample = labelled_texts(docs, labels, "toxic", rows).select("text", F.least("label", F.lit(1)).alias("label"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_texts, ordinary_texts = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_texts or not ordinary_texts:
        return ToxicityModel((), (), prior=min(max(toxic_texts, 1e-3), 0.999))
    share = toxic_texts / (toxic_texts + ordinary_texts)
    parts = (sample.mapInArrow(_beginning_counts, "part string, toxic long, ordinary long")
             .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).persist())
    suspects = (parts.filter((F.col("toxic") >= 3) & (F.col("toxic") * ordinary_texts > 20 * F.col("ordinary") * toxic_texts))
                .orderBy(F.desc("toxic"), "part").limit(20 * TOXIC_BEGINNINGS).collect())
    toxic: dict[str, int] = {}
    for row in sorted(suspects, key=lambda r: (len(r["part"]), r["part"])):
        known = any(row["part"][:n] in toxic for n in range(1, len(row["part"])))
        if not known and _by_chance(row["toxic"], row["ordinary"], share) < CHANCE:
            toxic[row["part"]] = row["toxic"]
    chosen = sorted(toxic, key=lambda p: (-toxic[p], p))[:TOXIC_BEGINNINGS]
    common = [r["part"] for r in parts.filter("ordinary > 0").orderBy(F.desc("ordinary"), "part")
              .limit(ORDINARY_BEGINNINGS).collect() if r["part"] not in toxic]
    parts.unpersist()
    model = ToxicityModel(tuple(chosen), tuple(common))
    gain = Windows(model).gain
    known_toxic, known_ordinary = [gain(p) for p in chosen], [gain(p) for p in common]
    if known_toxic:  # halfway between what ordinary words reach and what toxic ones do
        threshold = max(1, math.ceil((np.quantile(known_ordinary or [0], 0.999) + np.quantile(known_toxic, 0.1)) / 2))
        model = ToxicityModel(model.toxic, model.ordinary, threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model)
        for batch in batches:
            hits, total = window_counts(batch.column("text"), windows)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(hits), pa.array(total)], ["label", "hits", "total"])

    rates = {r["label"]: (r["hits"], r["total"]) for r in sample.mapInArrow(count, "label int, hits long, total long")
             .groupBy("label").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total")).collect()}
    ordinary_rate = (rates[0][0] + 1) / (rates[0][1] + 1000)
    toxic_rate = max((rates[1][0] + 1) / (rates[1][1] + 1000), 10 * ordinary_rate)
    return ToxicityModel(model.toxic, model.ordinary, model.threshold, toxic_rate, ordinary_rate, min(max(share, 0.01), 0.2))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every whole text; 1 from a score of 0.5.

    Null and empty texts have no toxic window, so they score below the share of
    toxic texts. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shared.value)
        for batch in batches:
            score = shared.value.score(*window_counts(batch.column("text"), windows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, that score below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(*window_counts(batch.column("text"), windows)) < 0.5))

    return docs.mapInArrow(run, docs.schema)
