"""Ranked lexical search with posting lists that are cut into blocks of similar documents.

A first pass counts, for every document, its terms and the occurrences of those
that the queries ask for. From these counts come the corpus statistics, and with
them each document's vector of term impacts. The documents are then searched in
shards. Within a shard every term has a posting list, clustered into blocks by
the similarity of whole documents, and each block keeps a summary: the greatest
impact of any of its documents for every term. A query goes through its terms'
lists, the strongest first. The summary gives a bound that no document of the
block can exceed, so a block is skipped only if this bound is below the score of
the last document that would still be returned, and the search of a shard ends
when the terms that are left can't reach it either. The result is exact.

The best documents found so far stay with a task from shard to shard, so only a
fixed number of rows for each task and query is ranked across tasks. Queries are
taken in groups of bounded vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.columns import BLOCK_BYTES, flat_text, ranges
from vaultflow.operators.topk import top_k_per_group
from vaultflow.session import WorkFolder

PAGE = 20
QUERY_TERMS = 16_384  # distinct terms of the queries that are searched together
SHARD_CELLS = 1 << 23  # documents of a shard times terms
BLOCK_DOCUMENTS = 32
SKETCH = 32  # dimensions in which documents are compared when lists are clustered
K1, B, SCALE = 12, 25, 1000  # saturation in tenths, share of length in per cent, weights in thousandths


def _letters() -> bytes:
    """Every byte as it counts in a term: A-Z in lower case, and a space for what separates terms."""
    kept = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in kept else 32 for b in range(256))


LETTERS = _letters()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of about a MB of text each."""
    at = 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        part = text[at:end].translate(LETTERS)
        while end < len(text) and part[-1] != 32:  # a term goes on
            more = text[end:end + BLOCK_BYTES].translate(LETTERS)
            gap = more.find(b" ") + 1 or len(more)
            part, end = part + more[:gap], end + gap
        yield part.split()
        at = end


def term_weight(documents: int, holding: int) -> int:
    return math.floor(SCALE * math.log((2 * documents + 2) / (2 * holding + 1)))


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, terms array<int>, counts array<int>): a document's length and its occurrences of ``terms``."""
    number = {term: k for k, term in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            lengths, found, counts = [], [], []
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                length, own = 0, [np.zeros(0, np.int64)]
                for words in terms_of(data[a:b].tobytes()):
                    length += len(words)
                    own.append(np.array([number[w] for w in words if w in number], np.int64))
                term, count = np.unique(np.concatenate(own), return_counts=True)
                lengths.append(length)
                found.append(term.astype(np.int32))
                counts.append(count.astype(np.int32))
            at = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate([*x, np.zeros(0, np.int32)]))) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Shard:
    """Documents with their impacts, and the blocks of each term's posting list, made when first asked for."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids = ids
        owner = np.repeat(np.arange(len(ids)), sizes)
        self.impacts = np.zeros((len(ids), n_terms), np.float32)  # whole numbers below a million, so exact
        self.impacts[owner, terms] = impacts
        order = np.argsort(terms, kind="stable")
        self.postings, self.starts = owner[order], np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = self.impacts.max(0)
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (n_terms, SKETCH))
        sketch = self.impacts @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(documents, first of each block and the end, summaries) of a term's posting list."""
        if term not in self.made:
            members = self.postings[self.starts[term]:self.starts[term + 1]]
            centres = members[::BLOCK_DOCUMENTS]
            nearest = (self.sketch[members] @ self.sketch[centres].T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            members, nearest = members[order], nearest[order]
            first = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
            summaries = np.maximum.reduceat(self.impacts[members], first, axis=0)
            self.made[term] = members, np.append(first, len(members)), summaries
        return self.made[term]


class Query:
    """A query's weighted terms and the best documents found for it so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, page: int):
        self.terms, self.weights, self.page = terms, weights.astype(np.float64), page
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def needed(self) -> float:
        """The least score that still counts."""
        return max(self.scores[-1], 1.0) if len(self.scores) == self.page else 1.0

    def search(self, shard: Shard) -> int:
        """Look for better documents in a shard; returns how many were scored."""
        reach = self.weights * shard.highest[self.terms]
        order = np.argsort(-reach, kind="stable")
        left = np.cumsum(reach[order][::-1])[::-1]  # what the terms from here on can add up to
        seen = np.zeros(len(shard.ids), bool)
        for k, term in enumerate(self.terms[order].tolist()):
            if left[k] < self.needed():
                break
            members, edges, summaries = shard.blocks(term)
            # a document with an earlier term has been decided on by that term's list
            rest = order[k:]
            bounds = summaries[:, self.terms[rest]] @ self.weights[rest]
            open_blocks = np.flatnonzero(bounds >= self.needed())
            rows = members[ranges(edges[open_blocks], edges[open_blocks + 1] - edges[open_blocks])]
            rows = rows[~seen[rows]]
            seen[rows] = True
            self._keep(shard.ids[rows], shard.impacts[np.ix_(rows, self.terms)] @ self.weights)
        return int(np.count_nonzero(seen))

    def _keep(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed()
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        best = np.lexsort((ids, -scores))[:self.page]
        self.ids, self.scores = ids[best], scores[best]


def shards(batch: pa.RecordBatch, n_terms: int, documents: int, length: int) -> Iterator[Shard]:
    """A batch of counted documents in shards of bounded size, with their impacts."""
    step = max(SHARD_CELLS // max(n_terms, 1), 1)
    for first in range(0, len(batch), step):
        part = batch.slice(first, step)
        terms = part.column("terms")
        sizes = np.diff(terms.offsets.to_numpy())
        # the length's share can pass 64 bits before it is divided, so Python's integers take it
        lengths = np.array([100 - B + B * n * documents // length for n in part.column("n_terms").to_pylist()], np.int64)
        count = part.column("counts").flatten().to_numpy().astype(np.int64)
        impacts = SCALE**3 * count // (SCALE * count + K1 * np.repeat(lengths, sizes))
        yield Shard(part.column("doc_id").to_numpy(), sizes, terms.flatten().to_numpy(), impacts, n_terms)


def _search(counted: DataFrame, queries: list[tuple[int, int, list[bytes]]], terms: list[bytes], page: int) -> DataFrame:
    """(item, item_id, doc_id, score): each task's best documents for each query."""
    size = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    held = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = np.array([term_weight(size["documents"], held.get(k, 0)) for k in range(len(terms))], np.int64)
    number = {term: k for k, term in enumerate(terms)}
    asked = []
    for item, item_id, words in queries:
        own, repeats = np.unique(np.array([number[w] for w in words], np.int64), return_counts=True)
        asked.append((item, item_id, own, repeats * weight[own]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Query(own, weights, page) for _, _, own, weights in asked]
        for batch in batches:
            for shard in shards(batch, len(terms), size["documents"], size["length"]):
                for query in found:
                    query.search(shard)
        sizes = [len(q.ids) for q in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([x[k] for x in asked], sizes).astype(np.int64)) for k in (0, 1)]
            + [pa.array(np.concatenate([q.ids for q in found])), pa.array(np.concatenate([q.scores for q in found]).astype(np.int64))],
            ["item", "item_id", "doc_id", "score"])

    return (counted.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", "n_terms", "terms", "counts")
            .mapInArrow(run, "item long, item_id long, doc_id long, score long"))


def query_groups(items: DataFrame) -> Iterator[tuple[list[tuple[int, int, list[bytes]]], list[bytes]]]:
    """The queries (number, item_id, terms) in groups, each with its distinct terms."""
    group, terms, number = [], {}, 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = [w for part in terms_of((row["text"] or "").encode()) for w in part]
        if row["item_id"] is None or not words:
            continue
        if group and len(terms.keys() | set(words)) > QUERY_TERMS:
            yield group, list(terms)
            group, terms = [], {}
        group.append((number, row["item_id"], words))
        terms |= dict.fromkeys(words)
        number += 1
    if group:
        yield group, list(terms)


def rank_documents(docs: DataFrame, items: DataFrame, page: int = PAGE) -> DataFrame:
    """(item_id, rank, doc_id, score): the best ``page`` documents for the text of each item.

    A term is a run of ASCII letters and digits and of characters beyond ASCII,
    with A-Z in lower case. Frequent terms weigh less, and repeats in a document
    count the less the more there are and the longer it is. All arithmetic is on
    whole numbers, so scores are exact; equal ones go by doc_id. Items and texts
    that are null or have no terms match nothing; documents without a doc_id count
    in the statistics but aren't returned. A repeated item is searched once, and
    each of an item_id's different texts gives a ranking of its own.
    """
    work = WorkFolder(docs.sparkSession, "lexical-search")
    best = docs.sparkSession.createDataFrame([], "item long, item_id long, doc_id long, score long")
    for k, (queries, terms) in enumerate(query_groups(items)):
        counted = work.keep(count_terms(docs, terms), f"counted{k}")
        best = best.unionByName(work.keep(_search(counted, queries, terms, page), f"best{k}"))
    ranked = top_k_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], page, salt_on="doc_id")
    return ranked.select("item_id", "rank", "doc_id", "score")
