"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Texts are sets of word shingles. Equal sets are merged first. Each set gets a
SuperMinHash signature: every shingle takes a rank in each slot from a
permutation of the slots, so the slots are correlated and estimates vary less
than with independent hashes; ranks are tried in rising order, and a text is
finished as soon as no later rank could win a slot. Sets that share a band of
slots meet in a bucket. There every component of sets that are linked already, at
first every set, proposes the partner outside that looks most like one of its own;
the full shingle sets decide, and union-find joins what is confirmed. A bucket with very many sets is split
for that, and sets with many links, such as the original of many copies, are
shown to all its parts. Rounds go on until nothing new is proposed. Larger
buckets that still hold several components are then compared whole, every set
with every other, in tiles of two blocks, so that no link depends on how good a
partner looked or on where a bucket was split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.columns import mix, released
from vaultflow.llm.shingles import shingle_sets
from vaultflow.operators.graph import connected_components
from vaultflow.session import WorkFolder, bound_batches

SLOTS = 128
BAND_SLOTS = 4
BANDS = SLOTS // BAND_SLOTS
SIMILARITY = 75  # per cent of common shingles that link two documents
LOOKS_ALIKE = 0.56  # five standard errors below that
BLOCK_SETS = 2048  # sets of a bucket that are compared with each other
PARTNERS = 3
SMALL_GROUP = 8  # sets of a bucket that all propose each other
CENTRE_LINKS = 64  # links of a set that all parts of its buckets get to see
TILE_SETS = 1024  # sets of a block when whole buckets are compared
RARE = 16  # sets of a tile with a shingle, up to which these are paired one by one
EMPTY = np.uint64(2**64 - 1)
LINKS_PER_TASK = 1_000_000
BROADCAST_IDS = 2_000_000  # ids of 8 bytes; beyond that, texts are shuffled to them


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of sets of 64-bit hashes, 16 bits a slot."""
    table = np.full((len(sets), SLOTS), EMPTY)
    flat = table.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    start = (items % SLOTS).astype(np.int64)
    stride = (items >> np.uint64(8)).astype(np.int64) % (SLOTS // 2) * 2 + 1
    for rank in range(SLOTS):
        if not len(items):
            break
        slot = (start + rank * stride) % SLOTS
        value = np.uint64(rank << 56) | mix(items + np.uint64(rank + 1)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + slot, value)
        rows = np.unique(owner)
        going = np.zeros(len(sets), bool)
        going[rows] = table[rows].max(1) >= np.uint64((rank + 1) << 56)
        keep = going[owner]
        owner, items, start, stride = owner[keep], items[keep], start[keep], stride[keep]
    return (mix(table) & np.uint64(0xFFFF)).astype("<u2")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        done = 0
        waiting: list[np.ndarray] = []
        weight = 0
        for k, own in enumerate(shingle_sets(batch.column("text")), 1):
            waiting.append(own)
            weight += len(own)
            if weight > 300_000 or k == len(batch):
                signed = signatures(waiting)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(waiting)), pa.array([len(s) for s in waiting], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in waiting], pa.binary()),
                     pa.array([s.tobytes() for s in signed], pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
                done, waiting, weight = k, [], 0


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a == b, axis=-1) / SLOTS


def _outside(signed: np.ndarray, own: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How alike each of the rows is to each of the others, 0 within a component."""
    like = np.stack([_likeness(signed[row], signed[others]) for row in rows])
    like[own[rows][:, None] == own[others][None, :]] = 0
    return like


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, partner, likeness) within each group of rows with equal key and part, which come in order."""
    rest: pa.Table | None = None

    def groups(table: pa.Table) -> pa.RecordBatch:
        key = table.column("key").to_numpy() + table.column("part").to_numpy()
        ids, own = table.column("doc").to_numpy(), table.column("component").to_numpy()
        size = table.column("n_shingles").to_numpy()
        central = table.column("central").to_numpy()
        signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(-1, SLOTS)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lengths = np.diff(np.append(starts, len(key)))
        small = np.repeat(lengths <= SMALL_GROUP, lengths)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(ids[:0], ids[:0], np.zeros(0))]

        def keep(a: np.ndarray, b: np.ndarray, like: np.ndarray) -> None:
            fits = (like >= LOOKS_ALIKE) & (own[a] != own[b]) & (100 * np.minimum(size[a], size[b]) >= SIMILARITY * np.maximum(size[a], size[b]))
            found.append((ids[a[fits]], ids[b[fits]], like[fits]))

        for shift in range(1, SMALL_GROUP):
            a = np.flatnonzero(small[:-shift] & (key[shift:] == key[:-shift])) if len(key) > shift else starts[:0]
            keep(a, a + shift, _likeness(signed[a], signed[a + shift]))
        def keep_best(a: np.ndarray, b: np.ndarray, like: np.ndarray) -> None:
            """The best pair of each component, so that a joined group proposes no more than a single set."""
            order = np.lexsort((-like, own[a]))
            first = order[np.append(True, own[a][order][1:] != own[a][order][:-1])]
            keep(a[first], b[first], like[first])

        for start, length in zip(starts[lengths > SMALL_GROUP].tolist(), lengths[lengths > SMALL_GROUP].tolist()):
            inside = np.arange(start, start + length)
            if (own[inside] == own[start]).all():
                continue
            partners, alike = np.zeros(length, np.int64), np.zeros(length)
            for at in range(0, length, 32):
                like = _outside(signed, own, inside[at:at + 32], inside)
                partners[at:at + 32], alike[at:at + 32] = inside[like.argmax(1)], like.max(1)
            keep_best(inside, partners, alike)
            if len(centres := inside[central[inside]]):
                partners, alike = np.zeros(length, np.int64), np.zeros(length)
                for at in range(0, len(centres), 32):
                    like = _outside(signed, own, centres[at:at + 32], inside)
                    better = like.max(0) > alike
                    partners[better], alike[better] = centres[at + like.argmax(0)[better]], like.max(0)[better]
                keep_best(inside, partners, alike)
        doc, partner, like = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(partner), pa.array(like)], ["doc", "partner", "likeness"])

    for batch in released(batches):
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        key = table.column("key").to_numpy() + table.column("part").to_numpy()
        last = len(key) - int(np.argmax(key[::-1] != key[-1])) if len(key) and (key != key[-1]).any() else 0
        if last:
            yield groups(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield groups(rest)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole shingle sets are alike enough."""
    for batch in released(batches):
        linked = []
        for a, b in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))):
            both = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * both >= SIMILARITY * (len(a) + len(b) - both))
        yield batch.select(["doc", "partner"]).filter(pa.array(linked, pa.bool_()))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many items every two sets have in common, for pairs (a, b) with a < b."""
    table = np.zeros((len(sets), len(sets)))
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    lengths = np.diff(np.append(starts, len(items)))
    rare = np.repeat(lengths <= RARE, lengths)
    for shift in range(1, min(RARE, len(items))):
        a = np.flatnonzero(rare[:-shift] & (items[shift:] == items[:-shift]))
        np.add.at(table, (owner[a], owner[a + shift]), 1)
    column = np.repeat(np.cumsum(lengths > RARE) - 1, lengths)[~rare]
    owner = owner[~rare]
    for first in range(0, int((lengths > RARE).sum()), 1024):
        low, high = np.searchsorted(column, [first, first + 1024])
        has = np.zeros((len(sets), 1024), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        table += has @ has.T
    return table


def _compare(tile: pa.Table) -> pa.Table:
    """The links between sets of different components among all pairs of a tile."""
    doc, own = tile.column("doc").to_numpy(), tile.column("component").to_numpy()
    found = np.zeros((2, 0), np.int64)
    if (own != own[0]).any():
        sets = [np.frombuffer(x, np.uint64) for x in tile.column("shingles").to_pylist()]
        size, both = np.array([len(s) for s in sets]), common_counts(sets)
        linked = (100 + SIMILARITY) * both >= SIMILARITY * (size[:, None] + size[None, :])
        found = np.array(np.nonzero(np.triu(linked & (own[:, None] != own[None, :]), 1)))
    return pa.table({"doc": doc[found[0]], "partner": doc[found[1]]})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        found = [np.asarray(s, np.uint64).tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.binary())], ["doc", "shingles"])


def _links_of_whole_buckets(docs: DataFrame, rows: DataFrame, work: WorkFolder) -> DataFrame | None:
    """All links between components that share a bucket too large for every pair to be proposed."""
    mixed = (rows.groupBy("key").agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter((F.col("sets") > SMALL_GROUP) & (F.col("low") < F.col("high"))).select("key", F.ceil(F.col("sets") / TILE_SETS).alias("blocks")))
    open_rows = work.keep(rows.select("key", "doc", "component").join(mixed, "key"), "open")
    if open_rows.isEmpty():
        return None
    texts = _rows_of(docs.select(F.col("doc_id").alias("doc"), "text"), open_rows.select("doc").distinct()).dropDuplicates(["doc"])
    sets = work.keep(texts.mapInArrow(_shingles, "doc long, shingles binary"), "shingles")
    block = F.pmod(F.xxhash64("doc", "key"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    tiles = (open_rows.withColumn("block", block).withColumn("other", F.explode(others))
             .select("key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "doc", "component"))
    return work.keep(tiles.join(sets, "doc").groupBy("key", "a", "b").applyInArrow(_compare, "doc long, partner long").distinct(), "whole")


def _centres(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The most linked set of each component in a split bucket, once for every part."""
    degree = links.select(F.explode(F.array("doc", "partner")).alias("doc")).groupBy("doc").agg(F.count("*").alias("links"))
    best = (rows.filter("parts > 1").join(degree.filter(F.col("links") >= CENTRE_LINKS), "doc").groupBy("key", "component")
            .agg(F.max(F.struct("links", "doc", "n_shingles", "signature", "parts")).alias("c")))
    return best.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("c.parts") - 1)).alias("part"), "c.doc", "c.n_shingles",
                       "c.signature", "component", F.lit(True).alias("central"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's links as a forest in which every document names its group's smallest."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column("doc").to_pylist(), batch.column("partner").to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    docs = list(above)
    yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array([top(x) for x in docs], pa.int64())], ["src", "dst"])


def _rows_of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc`` is in ``ids``, without a shuffle while these are few enough."""
    return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc", "left_semi")


def _components(links: DataFrame) -> DataFrame:
    """(doc, component) by union-find: in one task if it can hold the links, else in every task and then across them."""
    tasks = -(-links.count() // LINKS_PER_TASK)
    forest = links.repartition(tasks).mapInArrow(_union_find, "src long, dst long")
    if tasks == 1:
        return forest.select(F.col("src").alias("doc"), F.col("dst").alias("component"))
    return connected_components(forest, []).select(F.col("node").alias("doc"), F.col("label").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if at least three quarters of their distinct shingles
    are common. ``component_id`` is the smallest doc_id that links reach, and
    ``kept`` marks the document that has it. A null or empty text has no
    shingles and is linked with nothing. Repeated rows share their component; a
    row without doc_id joins its text's component, or has none.
    """
    bound_batches(docs.sparkSession)
    work = WorkFolder(docs.sparkSession, "near-duplicates")
    signed = work.keep(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, signature binary"), "signed")
    # one document stands for all with the same set
    sets = work.keep(signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"))
                     .select("digest", F.col("s.doc_id").alias("doc"), "s.n_shingles", "s.signature"), "sets")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * (2 * BAND_SLOTS) + 1, F.lit(2 * BAND_SLOTS))))
    places = sets.select("doc", F.explode(bands).alias("key"))
    shared = places.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1")
    parts = F.ceil(F.col("sets") / BLOCK_SETS)
    part = F.pmod(F.xxhash64("doc", "key"), parts).cast("long")
    members = work.keep(places.join(shared, "key").select("key", part.alias("part"), parts.alias("parts"), "doc")
                        .join(sets.select("doc", "n_shingles", "signature"), "doc"), "members")
    split = not members.filter("parts > 1").isEmpty()
    groups = sets.select("doc", F.col("doc").alias("component")).limit(0)
    texts, links, tried, number, partners = None, None, None, 0, PARTNERS
    while True:
        number += 1
        rows = members.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        shown = rows.select("key", "part", "doc", "n_shingles", "signature", "component", F.lit(False).alias("central"))
        if split and links is not None:
            shown = shown.unionByName(_centres(rows, links))
        proposed = (shown
                    .repartition("key", "part").sortWithinPartitions("key", "part", "doc")
                    .mapInArrow(_propose, "doc long, partner long, likeness double")
                    .select(F.least("doc", "partner").alias("doc"), F.greatest("doc", "partner").alias("partner"), "likeness").distinct())
        if tried is not None:
            proposed = proposed.join(tried, ["doc", "partner"], "left_anti")
        # the most alike partners of each document go first
        each = proposed.select("doc", "partner", "likeness", F.explode(F.array("doc", "partner")).alias("own"))
        best = each.groupBy("own").agg(F.slice(F.sort_array(F.collect_list(F.struct("likeness", "doc", "partner")), asc=False), 1, partners).alias("p"))
        pairs = work.keep(best.select(F.explode("p").alias("p")).select("p.doc", "p.partner").distinct(), f"pairs{number}")
        if pairs.isEmpty():
            break
        wanted = work.keep(pairs.select(F.explode(F.array("doc", "partner")).alias("doc")).distinct(), f"wanted{number}")
        if texts is None:
            texts = work.keep(_rows_of(docs.select(F.col("doc_id").alias("doc"), "text"), wanted).dropDuplicates(["doc"]), "texts")
        own = _rows_of(texts, wanted)
        found = work.keep(pairs.join(own, "doc").join(own.select(F.col("doc").alias("partner"), F.col("text").alias("other")), "partner")
                          .select("doc", "partner", "text", "other").mapInArrow(_confirm, "doc long, partner long"), f"links{number}")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if found.isEmpty():
            partners = 2**31 - 1  # the best have no link, so all others are tried at once
            continue
        partners = PARTNERS
        links = found if links is None else links.unionByName(found)
        groups = work.keep(_components(links), f"groups{number}")
    found = _links_of_whole_buckets(docs, rows, work)
    if found is not None and not found.isEmpty():
        groups = work.keep(_components(found if links is None else links.unionByName(found)), "groups")
    named = sets.join(groups, "doc", "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; rows without a doc_id stay."""
    kept = near_duplicate_groups(docs).filter("kept").select("doc_id").distinct()
    return (docs.filter("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.filter("doc_id IS NULL")))
