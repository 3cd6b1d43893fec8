"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, at the median of a
projection on the line between two of them. Every row then gets its leaf in
every tree. A query walks all trees at once: one priority queue holds the
branches of the whole forest by how far the query lies on the wrong side of
their splits, and the nearest leaves are taken until they hold a given share of
the sample. Rows in those leaves are compared by exact distance. Rows and
queries meet in packed blocks of bounded size, and each block passes on only
the nearest rows of every query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.training import HASH_RANGE
from vaultflow.session import WorkFolder

SAMPLE_ROWS = 16_000
TREES = 10
DEPTH = 8
LEAF_ROWS = 16
SHARE = 0.09  # of the sample's places in all trees that a query looks at
LEAST_PLACES = 2000
ROW_BLOCK = 8192
QUERY_BLOCK = 1024
BLOCK_SCHEMA = "block long, size int, ids binary, vectors binary, leaves binary"


@dataclass(frozen=True)
class Forest:
    directions: np.ndarray  # (trees, splits, dimensions)
    thresholds: np.ndarray  # (trees, splits)
    sizes: np.ndarray  # sample rows in each leaf, (trees, leaves)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in every tree."""
        found = np.zeros((len(vectors), len(self.sizes)), np.uint8)
        for tree, (directions, thresholds) in enumerate(zip(self.directions, self.thresholds)):
            node = np.zeros(len(vectors), np.int64)
            while len(thresholds) and node[:1].size and node[0] < len(thresholds):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > thresholds[node])
            found[:, tree] = node - len(thresholds)
        return found

    def visited(self, query: np.ndarray) -> np.ndarray:
        """Flags of the leaves, over all trees, that the query looks at."""
        splits, leaves = self.thresholds.shape[1], self.sizes.shape[1]
        sides = (self.directions @ query - self.thresholds).tolist()
        sizes = self.sizes.tolist()
        flags = np.zeros(self.sizes.shape, bool)
        wanted = max(SHARE * float(self.sizes.sum()), LEAST_PLACES)
        queue = [(0.0, tree, 0) for tree in range(len(sizes))]
        while queue and wanted > 0:
            far, tree, node = heapq.heappop(queue)
            while node < splits:  # go down on the query's side, and queue the other one
                side = sides[tree][node]
                heapq.heappush(queue, (far + side * side, tree, 2 * node + (1 if side > 0 else 2)))
                node = 2 * node + (2 if side > 0 else 1)
            flags[tree, node - splits] = True
            wanted -= sizes[tree][node - splits]
        return flags.reshape(len(sizes) * leaves)


def grow_forest(sample: np.ndarray, trees: int = TREES, seed: int = 5) -> Forest:
    depth = int(np.clip(np.log2(max(len(sample), 1) / LEAF_ROWS), 0, DEPTH))
    random, splits = np.random.default_rng(seed), 2**depth - 1
    directions, thresholds = np.zeros((trees, splits, sample.shape[1])), np.zeros((trees, splits))
    sizes = np.zeros((trees, splits + 1), np.int64)
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(splits):
            rows = members.pop(node)
            pair = sample[random.choice(rows, 2)] if len(rows) else np.zeros((2, sample.shape[1]))
            line = pair[0] - pair[1]
            if not line.any():
                line = random.normal(size=sample.shape[1])
            line /= np.linalg.norm(line)
            along = sample[rows] @ line
            threshold = float(np.median(along)) if len(rows) else 0.0
            directions[tree, node], thresholds[tree, node] = line, threshold
            members[2 * node + 1], members[2 * node + 2] = rows[along <= threshold], rows[along > threshold]
        sizes[tree] = [len(members[splits + k]) for k in range(splits + 1)]
    return Forest(directions, thresholds, sizes)


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there, not zero, and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], forest, size: int, queries: bool) -> Iterator[pa.RecordBatch]:
    """Rows packed ``size`` at a time, with their leaves, or for queries the leaves to visit."""
    number = 0
    for batch in batches:
        for at in range(0, len(batch), size):
            part = batch.slice(at, size)
            vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(len(part), -1)
            leaves = np.packbits([forest.value.visited(v) for v in vectors], axis=1) if queries else forest.value.leaves(vectors)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()), "size": pa.array([len(part)], pa.int32()),
                "ids": [part.column("id").to_numpy().astype(np.int64).tobytes()], "vectors": [vectors.tobytes()], "leaves": [leaves.tobytes()]})
            number += 1


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, query_id: int, query: np.ndarray,
                     flags: np.ndarray, rough: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's nearest rows among those in visited leaves, ties by smaller id, and their exact distances."""
    trees = leaves.shape[1]
    flags = flags.reshape(trees, -1)
    found = np.zeros(len(ids), bool)
    for tree in range(trees):
        found |= flags[tree][leaves[:, tree]]
    rows = np.flatnonzero(found & (ids != query_id))
    if len(rows) > count:
        near = rough[rows]
        last = np.partition(near, count - 1)[count - 1]
        rows = rows[near <= last + 1e-9 * (1 + abs(last) + float(query @ query))]
    distances = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
    best = np.lexsort((ids[rows], distances))[:count]
    return ids[rows][best], distances[best]


def _search(batches: Iterator[pa.RecordBatch], count: int, places: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            ids, query_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["query_ids"], np.int64)
            vectors = np.frombuffer(pair["vectors"], np.float64).reshape(len(ids), -1)
            queries = np.frombuffer(pair["query_vectors"], np.float64).reshape(len(query_ids), -1)
            leaves = np.frombuffer(pair["leaves"], np.uint8).reshape(len(ids), -1)
            flags = np.unpackbits(np.frombuffer(pair["visited"], np.uint8).reshape(len(query_ids), -1), axis=1, count=places).astype(bool)
            squares = (vectors**2).sum(1)
            out: tuple[list, list, list] = ([], [], [])
            for at in range(0, len(query_ids), 64):
                rough = squares - 2 * queries[at:at + 64] @ vectors.T
                for k, row in enumerate(rough, at):
                    near, distances = nearest_in_block(ids, vectors, leaves, int(query_ids[k]), queries[k], flags[k], row, count)
                    out[0].append(np.full(len(near), query_ids[k]))
                    out[1].append(near)
                    out[2].append(distances)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])


def nearest_neighbours(rows: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                       count: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query, by Euclidean distance.

    ``is_query`` picks the rows that search; every other row is a candidate.
    Ranks start at 1, ties go to the smaller id, and a query gets all candidates
    if there are fewer than ``count``. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do rows without an id or with
    another length than most; of rows that repeat an id, one counts.
    The forest is grown on about ``sample_rows`` rows, taken by a hash of the id.
    """
    work = WorkFolder(rows.sparkSession, "neighbours")
    valid = (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
             .filter(F.col("id").isNotNull() & usable_vector(F.col("vector"))))
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    if not lengths:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.filter(F.size("vector") == lengths[0]["length"]).dropDuplicates(["id"])
    share = min(1.0, sample_rows / lengths[0]["count"])
    sample = valid.filter(F.pmod(F.xxhash64("id"), F.lit(HASH_RANGE)) < share * HASH_RANGE).orderBy("id").select("vector").toPandas()
    forest = rows.sparkSession.sparkContext.broadcast(
        grow_forest(np.array(sample["vector"].tolist(), np.float64).reshape(len(sample), lengths[0]["length"])))
    row_blocks = work.keep(valid.select("id", "vector").mapInArrow(lambda b: _blocks(b, forest, ROW_BLOCK, False), BLOCK_SCHEMA), "rows")
    query_blocks = work.keep(valid.filter("asks").select("id", "vector").mapInArrow(lambda b: _blocks(b, forest, QUERY_BLOCK, True), BLOCK_SCHEMA)
                             .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("leaves").alias("visited")), "queries")
    # every block of queries goes to every block of rows: numbers of blocks, not of rows, multiply
    numbers = [r["block"] for r in row_blocks.select("block").collect()]
    spread = query_blocks.withColumn("block", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>")))
    # they meet by shuffle: Spark sizes the queries before they are spread, and would broadcast every copy of them
    parts, places = max(len(numbers), 1), forest.value.sizes.size
    found = (spread.repartition(parts, "block").hint("merge").join(row_blocks.repartition(parts, "block"), "block")
             .mapInArrow(lambda b: _search(b, count, places), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
