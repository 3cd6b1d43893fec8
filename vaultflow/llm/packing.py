"""Packing of tokenised documents into fixed-length training sequences.

Hierarchical residual packing: every partition packs its own documents by
best fit, longest first. Bins that are nearly full are finished. The others
become items themselves: they are dealt to fewer tasks and packed into each
other by best fit, round after round, until one task holds the rest or a round
no longer saves sequences. A round moves only (bin, length) pairs, each task
gets a bounded number of them, and no document is cut unless it is longer than
a sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.bpe import encoded_blocks, load_bpe, share_description
from vaultflow.session import WorkFolder, bound_batches

CAPACITY = 2048
END_TOKEN = 0
NEARLY_FULL = 4  # tokens of free room with which a bin is finished
BINS_PER_TASK = 200_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset there, and the free room of every bin.

    ``open_bins[room]`` holds the bins with so much room; a bit mask of the
    rooms in use gives the tightest fit without a search.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = used >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                used ^= 1 << room
        else:
            room, target = capacity, len(rooms)
            rooms.append(capacity)
        bins[item], offsets[item] = target, capacity - room
        rooms[target] = left = room - length
        if left:
            open_bins[left].append(target)
            used |= 1 << left
    return bins, offsets, np.array(rooms, np.int64)


def _pack_partition(batches: Iterator[pa.RecordBatch], description, capacity: int, end_token: int) -> Iterator[pa.RecordBatch]:
    bpe = load_bpe(description.value)
    end = np.array([end_token], "<u4")
    doc_ids: list[pa.Array] = []
    rows, pieces, starts, lengths, checks = [], [], [], [], []
    seen = 0
    for batch in batches:
        doc_ids.append(batch.column("doc_id"))
        for first, _, ids, offsets in encoded_blocks(batch, bpe):
            for k, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                tokens = np.concatenate([ids[a:b], end])
                head = len(tokens) % capacity or capacity
                at = 0
                for piece, stop in enumerate(range(head, len(tokens) + 1, capacity)):
                    rows.append(seen + first + k)
                    pieces.append(piece)
                    starts.append(at)
                    lengths.append(stop - at)
                    checks.append(zlib.crc32(tokens[at:stop]))
                    at = stop
        seen += len(batch)
    if not rows:
        return
    sizes = np.array(lengths, np.int64)
    bins, offsets, rooms = best_fit(sizes, capacity)
    table = pa.table({
        "doc_id": pa.chunked_array(doc_ids).combine_chunks().take(pa.array(rows)), "piece": pa.array(pieces, pa.int32()),
        "start": pa.array(starts, pa.int64()), "length": sizes, "ids_crc32": pa.array(checks, pa.int64()),
        "bin": bins + (TaskContext.get().partitionId() << 32), "offset": offsets, "room": rooms[bins]})
    yield from table.to_batches(max_chunksize=50_000)


def _merge_bins(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs a task's underfull bins into each other; a merged bin is named after its first member."""
    table = [b for b in batches if len(b)]
    if not table:
        return
    table = pa.Table.from_batches(table)
    names, lengths = table.column("bin").to_numpy(), table.column("length").to_numpy()
    order = np.argsort(names, kind="stable")
    names, lengths = names[order], lengths[order]
    bins, offsets, rooms = best_fit(lengths, capacity)
    first = np.zeros(len(rooms), np.int64)
    first[bins[offsets == 0]] = names[offsets == 0]
    yield from pa.table({"bin": names, "into": first[bins], "shift": offsets, "room": rooms[bins]}).to_batches(max_chunksize=50_000)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Place every document's tokens, followed by ``end_token``, in sequences of at most ``capacity``.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), sequence_id, offset (place in the sequence, without gaps
    from 0). Only a document longer than a sequence is cut; its first piece
    takes the remainder. A null or empty text is just its end token; repeated
    rows are packed once each; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    work = WorkFolder(docs.sparkSession, "packing")
    shared = share_description(docs, tokenizer)
    items = work.keep(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack_partition(batches, shared, capacity, end_token),
        "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long, room long"), "items")
    placed = items.withColumnRenamed("bin", "sequence_id")
    bins = items.filter((F.col("offset") == 0) & (F.col("room") > NEARLY_FULL)).select("bin", (capacity - F.col("room")).alias("length"))
    count, tasks, rounds = bins.count(), 0, 0
    while count > 1 and tasks != 1:
        tasks, rounds = math.ceil(count / BINS_PER_TASK), rounds + 1
        merged = work.keep(bins.repartition(tasks, F.xxhash64("bin", F.lit(rounds))).mapInArrow(
            lambda batches: _merge_bins(batches, capacity), "bin long, into long, shift long, room long"), f"merge{rounds}")
        placed = (placed.join(merged.select(F.col("bin").alias("sequence_id"), "into", "shift"), "sequence_id", "left")
                  .withColumn("sequence_id", F.coalesce("into", "sequence_id"))
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0))).drop("into", "shift"))
        bins = merged.filter((F.col("shift") == 0) & (F.col("room") > NEARLY_FULL)).select("bin", (capacity - F.col("room")).alias("length"))
        before, count = count, bins.count()
        if count > 0.99 * before:
            break
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
