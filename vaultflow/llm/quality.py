"""Document quality: kernel ridge regression on statistics of the text.

Each text gives a few ratios: letters in capitals, digits, signs, repeated and
distinct words, line and word lengths. Random Fourier features turn them into a
space where a linear fit behaves like one with a Gaussian kernel. The fit needs
only sums over rows, so every partition adds up its part of the normal
equations, over all labelled documents. Isotonic regression turns the fitted
value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.columns import flat_text, row_blocks
from vaultflow.llm.shingles import WHITE, word_hashes
from vaultflow.session import WorkFolder, bound_batches

STATISTICS = ("length", "capitals", "digits", "stops", "signs", "doubled_signs", "lines", "word_length", "repeated", "distinct")
FEATURES = 160
WIDTH = 2.0  # of the Gaussian kernel, in standard deviations
RIDGE = 1e-3
STEPS = 1000  # of the calibration's grid

CODES = np.arange(256)
CAPITAL = (CODES >= 65) & (CODES <= 90)
DIGIT = (CODES >= 48) & (CODES <= 57)
LETTER = CAPITAL | (CODES >= 97) & (CODES <= 122) | (CODES >= 128)
STOP = np.isin(CODES, [ord(c) for c in ".,;:?'\"-()"])
SIGN = ~(LETTER | DIGIT | STOP | WHITE)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for every text; all zeros for a null or empty one."""
    data, offsets = flat_text(column)
    rows = [np.zeros((0, len(STATISTICS)))]
    for first, end in row_blocks(offsets):
        part, at = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        words, of = word_hashes(part, at)
        sign = SIGN[part]
        doubled = sign.copy()
        doubled[1:] &= part[1:] == part[:-1]
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        doubled[at[:-1][at[:-1] < len(part)]] = again[of[:-1][of[:-1] < len(words)]] = False  # nothing stands before a text's start

        def total(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

        count = np.maximum(np.diff(of), 1)
        letters = np.maximum(total(LETTER[part], at), 1)
        distinct = np.array([len(np.unique(words[i:j])) for i, j in zip(of.tolist(), of[1:].tolist())], float)
        values = np.stack([
            np.log1p(np.diff(of)), total(CAPITAL[part], at) / letters, total(DIGIT[part], at) / count, total(STOP[part], at) / count,
            total(sign, at) / count, total(doubled, at) / count, total(part == 10, at) / count, np.minimum(letters / count, 40.0),
            total(again, of) / count, np.log1p(distinct) / np.log1p(count)], 1)
        rows.append(np.where(np.diff(at)[:, None] > 0, values, 0.0))
    return np.concatenate(rows)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray  # probability at each step of the fitted value's grid

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.concatenate([waves, x, np.ones((len(x), 1))], 1)

    def steps(self, statistics: np.ndarray) -> np.ndarray:
        return np.rint(np.clip(self.features(statistics) @ self.weights, 0, 1) * STEPS).astype(np.int64)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics...) of every whole text."""
    bound_batches(docs.sparkSession)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, values.T.copy())], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS], 1)


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rising step function closest to good / total, with as many steps (pools of neighbours)."""
    pools: list[list[float]] = []
    for g, n in zip(good.tolist(), total.tolist()):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(width), g / n if n else 0.0) for g, n, width in pools])


def train_quality(statistics: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on every row of ``statistics`` that has a label in ``labels.quality``."""
    known = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.least(F.max("quality"), F.lit(1)).cast("double").alias("label")))
    rows = statistics.join(known, "doc_id").select("label", *STATISTICS).persist()
    moments = rows.agg(*[F.avg(c) for c in STATISTICS], *[F.stddev_pop(c) for c in STATISTICS], F.avg("label")).first()
    size, random = len(STATISTICS), np.random.default_rng(seed)
    if moments[0] is None:
        share = np.full(STEPS + 1, 0.5)
        return QualityModel(np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(size + 2), share)
    model = QualityModel(np.array(moments[:size]), np.maximum(moments[size:2 * size], 1e-6), random.normal(0, 1 / WIDTH, (size, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + size + 1), np.zeros(STEPS + 1))
    width = len(model.weights) + 1
    above, right = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            z = np.concatenate([model.features(_values(batch)), batch.column("label").to_numpy()[:, None]], 1)
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above))), pa.array(total[above, right])], ["place", "value"])

    sums = rows.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((width, width))
    matrix[above[sums["place"]], right[sums["place"]]] = sums["value"]
    matrix += np.triu(matrix, 1).T
    count = matrix[-2, -2]
    weights = np.linalg.solve(matrix[:-1, :-1] + RIDGE * count / width * np.eye(width - 1), matrix[:-1, -1])
    model = QualityModel(model.mean, model.spread, model.directions, model.phases, weights, model.calibrated)

    def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.steps(_values(batch))), batch.column("label")], ["step", "label"])

    found = rows.mapInArrow(grid, "step long, label double").groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("total")).toPandas()
    rows.unpersist()
    good, total = np.full(STEPS + 1, 1e-3 * moments[-1]), np.full(STEPS + 1, 1e-3)
    good[found["step"]] += found["good"]
    total[found["step"]] += found["total"]
    return QualityModel(model.mean, model.spread, model.directions, model.phases, weights, isotonic(good, total))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) of every row; 1 from a score of 0.5. Without labels every score is 0.5."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(shared.value.calibrated[shared.value.steps(_values(batch))], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(run, "doc_id long, score double, predicted int")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents and score all of them; texts are read once.

    Null and empty texts count as texts of no words. Every row gives one row.
    """
    statistics = WorkFolder(docs.sparkSession, "quality").keep(document_statistics(docs), "statistics")
    return score_quality(statistics, train_quality(statistics, labels))


def drop_poor(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that score 0.5 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.calibrated[shared.value.steps(text_statistics(batch.column("text")))] >= 0.5))

    return docs.mapInArrow(run, docs.schema)
